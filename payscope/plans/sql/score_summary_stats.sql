{{audit_lines}}
, v AS (
    SELECT 'STAGE4_PRICE_RISK_SCORE' AS score_column, STAGE4_PRICE_RISK_SCORE AS x FROM audit
    UNION ALL SELECT 'STAGE5_IF_RISK_SCORE', STAGE5_IF_RISK_SCORE FROM audit
    UNION ALL SELECT 'STAGE6_ENSEMBLE_RISK_SCORE', STAGE6_ENSEMBLE_RISK_SCORE FROM audit
)
SELECT score_column, count(x) AS n, min(x) AS min_value, quantile_cont(x, 0.25) AS p25, avg(x) AS mean_value,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM v GROUP BY score_column
