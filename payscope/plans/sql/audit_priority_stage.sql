{{audit_lines}}
SELECT CLAIM_LINE_ID, STAGE4_PRICE_RISK_SCORE, STAGE5_IF_RISK_SCORE, STAGE6_ENSEMBLE_RISK_SCORE, AUDIT_PRIORITY_SCORE,
       STAGE6_AUDIT_TIER, STAGE6_AUDIT_FLAG, STAGE6_FUSION_SOURCE, IS_STAGE6_PRICE_SCENARIO, IS_STAGE6_INJECTED_SCENARIO
FROM audit
