{{audit_lines}}
, d AS (SELECT * FROM audit WHERE SCENARIO_TYPE = 'duplicate_like_billing')
SELECT count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE PRICE_SIGNAL_ELIGIBLE) / count(*) ELSE 0.0 END AS pct_eligible,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE STAGE4_PRICE_FLAG = 1) / count(*) ELSE 0.0 END AS pct_flagged,
       median(STAGE4_PRICE_RISK_SCORE) AS median_score
FROM d
