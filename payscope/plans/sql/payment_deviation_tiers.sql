{{audit_lines}}
SELECT CLAIM_LINE_ID, PRICE_SIGNAL_ELIGIBLE, PAYMENT_RESIDUAL_FINAL, ABS_PAYMENT_RESIDUAL_FINAL,
       RELATIVE_SURGE_RATIO_FINAL, PAYMENT_RATIO_TO_EXPECTED_FINAL, EXPECTED_PMT_FINAL_ZERO_FLAG, PAYMENT_DEVIATION_TIER
FROM audit
