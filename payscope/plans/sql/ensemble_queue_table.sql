{{audit_lines}}
, cohorts AS (SELECT * FROM (VALUES ('price_scenarios'), ('all_injected_scenarios')) t(cohort)),
rows AS (
    SELECT c.cohort, a.CLAIM_LINE_ID, a.STAGE6_ENSEMBLE_RISK_SCORE,
           CASE WHEN c.cohort = 'price_scenarios' THEN a.IS_STAGE6_PRICE_SCENARIO = 1 ELSE a.IS_STAGE6_INJECTED_SCENARIO = 1 END AS lab,
           (a.IS_ANOMALY_INJECTED = 0 AND a.STAGE6_ENSEMBLE_RISK_SCORE IS NOT NULL) AS cln
    FROM cohorts c CROSS JOIN audit a
), cohort_rows AS (SELECT * FROM rows WHERE cln OR lab),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY STAGE6_ENSEMBLE_RISK_SCORE DESC NULLS LAST, CLAIM_LINE_ID) AS rk,
           count(*) OVER (PARTITION BY cohort) AS n
    FROM cohort_rows
), cuts AS (SELECT * FROM (VALUES (0.05), (0.10)) t(cutoff)),
grid AS (SELECT cohort, cutoff FROM cohorts CROSS JOIN cuts),
sized AS (
    SELECT g.cohort, g.cutoff, r.*, least(greatest(CAST(floor(r.n * g.cutoff) AS BIGINT), 1), r.n) AS q
    FROM grid g LEFT JOIN ranked r ON r.cohort = g.cohort
)
SELECT cohort, cutoff, coalesce(max(q), 0) AS claims_in_queue,
       count(*) FILTER (WHERE rk <= q AND lab) AS scenarios_captured,
       coalesce(max(q), 0) - count(*) FILTER (WHERE rk <= q AND lab) AS clean_included,
       CASE WHEN coalesce(max(q), 0) > 0 THEN count(*) FILTER (WHERE rk <= q AND lab) / max(q) ELSE 0.0 END AS precision,
       CASE WHEN count(*) FILTER (WHERE lab) > 0 THEN count(*) FILTER (WHERE rk <= q AND lab) / count(*) FILTER (WHERE lab) ELSE 0.0 END AS recall
FROM sized GROUP BY cohort, cutoff
