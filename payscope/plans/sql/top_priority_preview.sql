{{audit_lines}}
SELECT CAST(row_number() OVER (ORDER BY AUDIT_PRIORITY_SCORE DESC NULLS LAST, CLAIM_LINE_ID) AS INTEGER) AS preview_rank,
       CLAIM_LINE_ID, STAGE4_PRICE_RISK_SCORE, STAGE5_IF_RISK_SCORE, AUDIT_PRIORITY_SCORE, STAGE6_AUDIT_TIER, SCENARIO_TYPE
FROM audit
QUALIFY preview_rank <= 5
