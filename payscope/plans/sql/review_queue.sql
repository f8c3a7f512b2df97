{{audit_lines}}
SELECT row_number() OVER (ORDER BY AUDIT_PRIORITY_SCORE DESC NULLS LAST, CLAIM_LINE_ID) AS queue_position,
       CLAIM_LINE_ID,
       coalesce(CLM_ID, CLAIM_LINE_ID, DESYNPUF_ID, 'UNKNOWN') AS claim_id,
       coalesce(HCPCS_CD_1, 'UNKNOWN') AS procedure_code,
       round(AUDIT_PRIORITY_SCORE, 2) AS audit_priority_score,
       upper(STAGE6_AUDIT_TIER[1]) || lower(STAGE6_AUDIT_TIER[2:]) AS audit_tier,
       '$' || format('{:,.2f}', coalesce(WORKING_PMT_AMT, 0.0)) AS working_payment,
       '$' || format('{:,.2f}', coalesce(EXPECTED_PMT_FINAL, 0.0)) AS expected_payment,
       CASE WHEN PAYMENT_RATIO_TO_EXPECTED_FINAL IS NULL THEN 'N/A' ELSE format('{:.2f}', PAYMENT_RATIO_TO_EXPECTED_FINAL) || 'x' END AS payment_ratio,
       CASE WHEN STAGE6_DATA_QUALITY_REVIEW THEN 'Yes' ELSE 'No' END AS data_quality_review
FROM audit WHERE STAGE6_AUDIT_TIER IN ('elevated', 'extreme')
