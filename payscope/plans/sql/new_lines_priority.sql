-- New lines pass through the same chain with labels that keep them out of every calibration set.
WITH scored_lines AS (
    SELECT * REPLACE (
        CASE WHEN is_new THEN 1 ELSE SYNTHETIC_RECORD_CREATED END AS SYNTHETIC_RECORD_CREATED,
        CASE WHEN NOT is_new THEN MODEL_PARTITION END AS MODEL_PARTITION
    )
    FROM (SELECT *, coalesce(WORKING_FROM_DT >= TIMESTAMP '2010-01-01', true) AS is_new FROM main.scored_lines)
)
SELECT * FROM (
{{audit_lines}}
SELECT CLAIM_LINE_ID, STAGE4_PRICE_RISK_SCORE, STAGE4_PRICE_TIER, STAGE5_IF_RISK_SCORE, STAGE5_IF_TIER, STAGE6_FUSION_SOURCE,
       AUDIT_PRIORITY_SCORE, STAGE6_AUDIT_TIER, STAGE6_AUDIT_FLAG
FROM audit WHERE is_new
)
