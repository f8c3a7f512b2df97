{{audit_lines}}
, base AS (
    SELECT CLAIM_LINE_ID, STAGE5_IF_RISK_SCORE, SCENARIO_TYPE, is_clean AND STAGE5_PARTITION = 'holdout' AS clean_holdout FROM audit
), cohorts AS (
    SELECT * FROM (VALUES
        ('all_scenarios', ['extreme_payment_deviation', 'moderate_payment_deviation', 'duplicate_like_billing']),
        ('extreme', ['extreme_payment_deviation']),
        ('moderate', ['moderate_payment_deviation']),
        ('duplicates', ['duplicate_like_billing'])) t(cohort, types)
), rows AS (
    SELECT c.cohort, b.CLAIM_LINE_ID, b.STAGE5_IF_RISK_SCORE, coalesce(list_contains(c.types, b.SCENARIO_TYPE), false) AS scen
    FROM cohorts c JOIN base b ON b.clean_holdout OR coalesce(list_contains(c.types, b.SCENARIO_TYPE), false)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY STAGE5_IF_RISK_SCORE DESC NULLS LAST, CLAIM_LINE_ID) AS rk,
           count(*) OVER (PARTITION BY cohort) AS n
    FROM rows
), cuts AS (SELECT * FROM (VALUES (0.05), (0.10)) t(cutoff)),
grid AS (SELECT cohort, cutoff FROM cohorts CROSS JOIN cuts)
SELECT g.cohort, g.cutoff,
       coalesce(max(CAST(floor(r.n * g.cutoff) AS BIGINT)), 0) AS queue_size,
       count(*) FILTER (WHERE r.rk <= floor(r.n * g.cutoff) AND r.scen) AS captured,
       CASE WHEN coalesce(max(floor(r.n * g.cutoff)), 0) > 0
            THEN count(*) FILTER (WHERE r.rk <= floor(r.n * g.cutoff) AND r.scen) / max(floor(r.n * g.cutoff)) ELSE 0.0 END AS precision,
       CASE WHEN count(*) FILTER (WHERE r.scen) > 0
            THEN count(*) FILTER (WHERE r.rk <= floor(r.n * g.cutoff) AND r.scen) / count(*) FILTER (WHERE r.scen) ELSE 0.0 END AS recall
FROM grid g LEFT JOIN ranked r ON r.cohort = g.cohort
GROUP BY g.cohort, g.cutoff
