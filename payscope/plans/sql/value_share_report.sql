{{audit_lines}}
, v AS (
    SELECT 'STAGE4_PRICE_TIER' AS column_name, STAGE4_PRICE_TIER AS value FROM audit
    UNION ALL SELECT 'STAGE5_IF_TIER', STAGE5_IF_TIER FROM audit
    UNION ALL SELECT 'STAGE6_AUDIT_TIER', STAGE6_AUDIT_TIER FROM audit
    UNION ALL SELECT 'STAGE6_FUSION_SOURCE', STAGE6_FUSION_SOURCE FROM audit
    UNION ALL SELECT 'SCENARIO_TYPE', SCENARIO_TYPE FROM audit
)
SELECT column_name, value, count(*) AS lines, count(*) * 100.0 / (SELECT count(*) FROM audit) AS percent
FROM v WHERE value IS NOT NULL GROUP BY column_name, value
