{{audit_lines}}
SELECT CLAIM_LINE_ID, STAGE5_CLUSTER_KEY, STAGE5_MISSING_HCPCS_FLAG, STAGE5_IF_RISK_SCORE, STAGE5_SCORE_THRESHOLD_SOURCE,
       STAGE5_IF_TIER, STAGE5_IF_FLAG, STAGE5_PARTITION AS MODEL_PARTITION
FROM audit
