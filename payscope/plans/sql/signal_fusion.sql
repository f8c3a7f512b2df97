{{audit_lines}}
SELECT CLAIM_LINE_ID, STAGE6_STAGE4_AVAILABLE, STAGE6_STAGE5_AVAILABLE, STAGE6_DATA_QUALITY_REVIEW,
       STAGE6_ENSEMBLE_RISK_SCORE, STAGE6_FUSION_SOURCE, AUDIT_PRIORITY_SCORE
FROM audit
