{{audit_lines}}
SELECT CLAIM_LINE_ID, STAGE4_CLUSTER_KEY, STAGE4_POSITIVE_PAYMENT_RESIDUAL, STAGE4_RELATIVE_SURGE_PERCENTILE,
       STAGE4_POSITIVE_RESIDUAL_PERCENTILE, STAGE4_PRICE_RISK_SCORE, STAGE4_PRICE_TIER, STAGE4_PRICE_FLAG,
       STAGE4_THRESHOLD_SOURCE, STAGE4_APPLIED_SURGE_P95, STAGE4_APPLIED_SURGE_P99, STAGE4_APPLIED_RESIDUAL_P90,
       STAGE4_APPLIED_RESIDUAL_P95
FROM audit
