{{audit_lines}}
, base AS (
    SELECT year(WORKING_FROM_DT) AS y, STAGE4_CLUSTER_KEY AS k, RELATIVE_SURGE_RATIO_FINAL AS s,
           greatest(PAYMENT_RESIDUAL_FINAL, 0.0) AS r
    FROM audit
    WHERE PRICE_SIGNAL_ELIGIBLE AND SYNTHETIC_RECORD_CREATED = 0 AND IS_ANOMALY_INJECTED = 0
      AND MODEL_PARTITION = 'holdout' AND WORKING_FROM_DT IS NOT NULL
), years AS (
    SELECT y, quantile_cont(s, 0.95) AS s95, quantile_cont(s, 0.99) AS s99, quantile_cont(r, 0.90) AS r90, quantile_cont(r, 0.95) AS r95
    FROM base GROUP BY y
), own AS (
    SELECT y, k, count(*) AS n, quantile_cont(s, 0.95) AS s95, quantile_cont(s, 0.99) AS s99,
           quantile_cont(r, 0.90) AS r90, quantile_cont(r, 0.95) AS r95
    FROM base GROUP BY y, k
), applied AS (
    SELECT a.y, t.k, coalesce(o.n, 0) AS n, t.n AS test_rows, coalesce(o.n, 0) >= 30 AS is_own,
           CASE WHEN o.n >= 30 THEN o.s95 ELSE a.s95 END AS s95, CASE WHEN o.n >= 30 THEN o.s99 ELSE a.s99 END AS s99,
           CASE WHEN o.n >= 30 THEN o.r90 ELSE a.r90 END AS r90, CASE WHEN o.n >= 30 THEN o.r95 ELSE a.r95 END AS r95
    FROM years a JOIN own t ON t.y = a.y + 1 LEFT JOIN own o ON o.y = a.y AND o.k = t.k
), judged AS (
    SELECT p.*, b.y AS row_year,
           CAST((b.s >= p.s99 AND b.r >= p.r95) OR (b.s >= p.s95 AND b.r >= p.r90) AS INT) AS flagged
    FROM applied p JOIN base b ON b.k = p.k AND b.y IN (p.y, p.y + 1)
)
SELECT y AS calibration_year, k AS STAGE4_CLUSTER_KEY,
       CASE WHEN is_own THEN 'cluster_holdout' ELSE 'global_holdout_fallback' END AS threshold_source,
       n AS calibration_rows, test_rows,
       avg(flagged) FILTER (WHERE row_year = y) AS flagged_share_same_year,
       avg(flagged) FILTER (WHERE row_year = y + 1) AS flagged_share_next_year
FROM judged GROUP BY y, k, is_own, n, test_rows
