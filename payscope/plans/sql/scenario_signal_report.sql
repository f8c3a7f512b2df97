{{audit_lines}}
, types AS (SELECT * FROM (VALUES ('clean'), ('extreme_payment_deviation'), ('moderate_payment_deviation'), ('duplicate_like_billing')) t(SCENARIO_TYPE)),
agg AS (
    SELECT SCENARIO_TYPE, count(*) AS lines, median(WORKING_PMT_AMT) AS median_working_pmt, median(EXPECTED_PMT_FINAL) AS median_expected_pmt,
           median(PAYMENT_RESIDUAL_FINAL) AS median_residual,
           count(*) FILTER (WHERE RELATIVE_SURGE_RATIO_FINAL >= SURGE_P95_THRESHOLD) / count(*) AS share_above_p95,
           count(*) FILTER (WHERE RELATIVE_SURGE_RATIO_FINAL >= SURGE_P99_THRESHOLD) / count(*) AS share_above_p99,
           count(*) FILTER (WHERE PRICE_SIGNAL_ELIGIBLE) / count(*) AS share_eligible
    FROM audit GROUP BY SCENARIO_TYPE
)
SELECT t.SCENARIO_TYPE, coalesce(a.lines, 0) AS lines, a.median_working_pmt, a.median_expected_pmt, a.median_residual,
       a.share_above_p95, a.share_above_p99, a.share_eligible
FROM types t LEFT JOIN agg a USING (SCENARIO_TYPE)
