-- Audit-priority chain over scored_lines as common table expressions.
-- The final CTE "audit" holds every scored line with its deviation, price,
-- multivariate, fusion and audit-tier columns.
WITH dev AS (
    SELECT s.*,
        COALESCE(WORKING_PMT_AMT > 0 AND EXPECTED_PMT_FINAL > 0, false) AS PRICE_SIGNAL_ELIGIBLE,
        WORKING_PMT_AMT - EXPECTED_PMT_FINAL AS PAYMENT_RESIDUAL_FINAL,
        abs(WORKING_PMT_AMT - EXPECTED_PMT_FINAL) AS ABS_PAYMENT_RESIDUAL_FINAL,
        CASE WHEN WORKING_PMT_AMT > 0 AND EXPECTED_PMT_FINAL > 0
             THEN (WORKING_PMT_AMT - EXPECTED_PMT_FINAL) / EXPECTED_PMT_FINAL END AS RELATIVE_SURGE_RATIO_FINAL,
        CASE WHEN WORKING_PMT_AMT > 0 AND EXPECTED_PMT_FINAL > 0
             THEN WORKING_PMT_AMT / EXPECTED_PMT_FINAL END AS PAYMENT_RATIO_TO_EXPECTED_FINAL,
        CASE WHEN EXPECTED_PMT_FINAL = 0 THEN 1 ELSE 0 END AS EXPECTED_PMT_FINAL_ZERO_FLAG,
        SYNTHETIC_RECORD_CREATED = 0 AND IS_ANOMALY_INJECTED = 0 AS is_clean,
        trim(kmeans_cluster) AS k
    FROM scored_lines s
),
dev_thr AS (
    SELECT CASE WHEN count(*) > 0 THEN quantile_cont(RELATIVE_SURGE_RATIO_FINAL, 0.95) ELSE 1.0 END AS SURGE_P95_THRESHOLD,
           CASE WHEN count(*) > 0 THEN quantile_cont(RELATIVE_SURGE_RATIO_FINAL, 0.99) ELSE 2.0 END AS SURGE_P99_THRESHOLD
    FROM dev
    WHERE is_clean AND MODEL_PARTITION = 'holdout' AND ORIGINAL_PMT_AMT > 0 AND PRICE_SIGNAL_ELIGIBLE
),
dev2 AS (
    SELECT dev.*, dev_thr.*,
        CASE WHEN NOT PRICE_SIGNAL_ELIGIBLE THEN 'Not eligible'
             WHEN RELATIVE_SURGE_RATIO_FINAL >= SURGE_P99_THRESHOLD THEN 'High'
             WHEN RELATIVE_SURGE_RATIO_FINAL >= SURGE_P95_THRESHOLD THEN 'Medium'
             ELSE 'Standard' END AS PAYMENT_DEVIATION_TIER,
        CASE WHEN PRICE_SIGNAL_ELIGIBLE THEN greatest(PAYMENT_RESIDUAL_FINAL, 0.0) END AS pos
    FROM dev CROSS JOIN dev_thr
),
pcal AS (
    SELECT k, RELATIVE_SURGE_RATIO_FINAL AS surge, pos
    FROM dev2 WHERE PRICE_SIGNAL_ELIGIBLE AND is_clean AND MODEL_PARTITION = 'holdout'
),
kthr AS (
    SELECT k, count(*) AS n,
        quantile_cont(surge, 0.95) AS s95, quantile_cont(surge, 0.99) AS s99,
        quantile_cont(pos, 0.90) AS r90, quantile_cont(pos, 0.95) AS r95
    FROM pcal GROUP BY k
),
gthr AS (
    SELECT count(*) AS gn,
        quantile_cont(surge, 0.95) AS gs95, quantile_cont(surge, 0.99) AS gs99,
        quantile_cont(pos, 0.90) AS gr90, quantile_cont(pos, 0.95) AS gr95
    FROM pcal
),
pthr AS (
    SELECT keys.k,
        coalesce(kthr.n, 0) AS calibration_rows,
        coalesce(kthr.n, 0) >= 30 AS own,
        CASE WHEN coalesce(kthr.n, 0) >= 30 THEN 'cluster_holdout' ELSE 'global_holdout_fallback' END AS threshold_source,
        CASE WHEN coalesce(kthr.n, 0) >= 30 THEN s95 ELSE gs95 END AS surge_p95,
        CASE WHEN coalesce(kthr.n, 0) >= 30 THEN s99 ELSE gs99 END AS surge_p99,
        CASE WHEN coalesce(kthr.n, 0) >= 30 THEN r90 ELSE gr90 END AS residual_p90,
        CASE WHEN coalesce(kthr.n, 0) >= 30 THEN r95 ELSE gr95 END AS residual_p95,
        CASE WHEN coalesce(kthr.n, 0) >= 30 THEN kthr.n ELSE gn END AS set_n
    FROM (SELECT DISTINCT k FROM dev2 WHERE PRICE_SIGNAL_ELIGIBLE) keys
    LEFT JOIN kthr USING (k) CROSS JOIN gthr
),
pr AS (
    SELECT d.*, t.own, t.threshold_source, t.surge_p95, t.surge_p99, t.residual_p90, t.residual_p95, t.set_n,
        CASE WHEN d.PRICE_SIGNAL_ELIGIBLE THEN
            (SELECT count(*) FROM pcal c WHERE (NOT t.own OR c.k = d.k) AND c.surge < d.RELATIVE_SURGE_RATIO_FINAL) / t.set_n
        END AS pct_s,
        CASE WHEN d.PRICE_SIGNAL_ELIGIBLE THEN
            (SELECT count(*) FROM pcal c WHERE (NOT t.own OR c.k = d.k) AND c.pos < d.pos) / t.set_n
        END AS pct_p
    FROM dev2 d LEFT JOIN pthr t USING (k)
),
price AS (
    SELECT pr.*,
        k AS STAGE4_CLUSTER_KEY,
        pos AS STAGE4_POSITIVE_PAYMENT_RESIDUAL,
        pct_s AS STAGE4_RELATIVE_SURGE_PERCENTILE,
        pct_p AS STAGE4_POSITIVE_RESIDUAL_PERCENTILE,
        CASE WHEN PRICE_SIGNAL_ELIGIBLE THEN 0.70 * pct_s + 0.30 * pct_p END AS STAGE4_PRICE_RISK_SCORE,
        CASE WHEN NOT PRICE_SIGNAL_ELIGIBLE THEN 'not_eligible'
             WHEN RELATIVE_SURGE_RATIO_FINAL >= surge_p99 AND pos >= residual_p95 THEN 'extreme'
             WHEN RELATIVE_SURGE_RATIO_FINAL >= surge_p95 AND pos >= residual_p90 THEN 'elevated'
             ELSE 'standard' END AS STAGE4_PRICE_TIER,
        CASE WHEN PRICE_SIGNAL_ELIGIBLE THEN threshold_source ELSE 'not_eligible' END AS STAGE4_THRESHOLD_SOURCE,
        CASE WHEN PRICE_SIGNAL_ELIGIBLE THEN surge_p95 END AS STAGE4_APPLIED_SURGE_P95,
        CASE WHEN PRICE_SIGNAL_ELIGIBLE THEN surge_p99 END AS STAGE4_APPLIED_SURGE_P99,
        CASE WHEN PRICE_SIGNAL_ELIGIBLE THEN residual_p90 END AS STAGE4_APPLIED_RESIDUAL_P90,
        CASE WHEN PRICE_SIGNAL_ELIGIBLE THEN residual_p95 END AS STAGE4_APPLIED_RESIDUAL_P95
    FROM pr
),
price2 AS (
    SELECT price.*, CASE WHEN STAGE4_PRICE_TIER IN ('elevated', 'extreme') THEN 1 ELSE 0 END AS STAGE4_PRICE_FLAG
    FROM price
),
src_part AS (
    SELECT CLAIM_LINE_ID AS src_id, min(MODEL_PARTITION) AS src_partition
    FROM scored_lines WHERE MODEL_PARTITION IS NOT NULL GROUP BY 1
),
f0 AS (
    SELECT p.*,
        coalesce(p.MODEL_PARTITION, sp.src_partition, 'holdout') AS STAGE5_PARTITION,
        k AS STAGE5_CLUSTER_KEY,
        CASE WHEN HCPCS_CD_1 IS NULL OR trim(HCPCS_CD_1) IN ('', 'None', 'nan', 'NaN') THEN 1 ELSE 0 END AS STAGE5_MISSING_HCPCS_FLAG,
        CASE WHEN isnan(STAGE5_IF_RAW_ANOMALY_SCORE) THEN NULL ELSE STAGE5_IF_RAW_ANOMALY_SCORE END AS raw
    FROM price2 p LEFT JOIN src_part sp ON p.SOURCE_CLAIM_LINE_ID = sp.src_id
),
pool AS (
    SELECT k, STAGE5_MODEL_SOURCE AS msrc, raw FROM f0
    WHERE is_clean AND STAGE5_PARTITION = 'holdout' AND STAGE5_MISSING_HCPCS_FLAG = 0 AND raw IS NOT NULL
),
own_pool AS (
    SELECT k, count(*) AS n FROM pool WHERE msrc = 'cluster_specific' GROUP BY k HAVING count(*) > 50
),
f1 AS (
    SELECT f0.*, (f0.STAGE5_MODEL_SOURCE = 'cluster_specific' AND op.k IS NOT NULL) AS uses_own,
        CASE WHEN f0.STAGE5_MODEL_SOURCE = 'cluster_specific' AND op.k IS NOT NULL THEN op.n
             ELSE (SELECT count(*) FROM pool) END AS pool_n
    FROM f0 LEFT JOIN own_pool op ON f0.k = op.k
),
f2 AS (
    SELECT f1.*,
        (SELECT count(*) FROM pool c WHERE (NOT f1.uses_own OR (c.k = f1.k AND c.msrc = 'cluster_specific')) AND c.raw < f1.raw) AS below,
        (SELECT count(*) FROM pool c WHERE (NOT f1.uses_own OR (c.k = f1.k AND c.msrc = 'cluster_specific')) AND c.raw <= f1.raw) AS at_or_below
    FROM f1
),
forest AS (
    SELECT f2.*,
        CASE WHEN STAGE5_MISSING_HCPCS_FLAG = 0 AND raw IS NOT NULL AND pool_n > 0
             THEN (below + at_or_below + CASE WHEN at_or_below > below THEN 1 ELSE 0 END) / (2.0 * pool_n) END AS STAGE5_IF_RISK_SCORE,
        CASE WHEN STAGE5_MISSING_HCPCS_FLAG = 1 THEN 'not_applicable'
             WHEN raw IS NULL THEN 'unassigned'
             WHEN uses_own THEN 'cluster_' || k || '_holdout'
             ELSE 'global_holdout_fallback' END AS STAGE5_SCORE_THRESHOLD_SOURCE
    FROM f2
),
forest2 AS (
    SELECT forest.*,
        CASE WHEN STAGE5_MISSING_HCPCS_FLAG = 1 THEN 'data_quality_review'
             WHEN raw IS NULL THEN 'not_scored'
             WHEN STAGE5_IF_RISK_SCORE >= 0.99 THEN 'extreme'
             WHEN STAGE5_IF_RISK_SCORE >= 0.95 THEN 'elevated'
             ELSE 'standard' END AS STAGE5_IF_TIER
    FROM forest
),
fused AS (
    SELECT forest2.*,
        CASE WHEN STAGE5_IF_TIER IN ('elevated', 'extreme') THEN 1 ELSE 0 END AS STAGE5_IF_FLAG,
        STAGE4_PRICE_RISK_SCORE IS NOT NULL AS STAGE6_STAGE4_AVAILABLE,
        STAGE5_IF_RISK_SCORE IS NOT NULL AS STAGE6_STAGE5_AVAILABLE,
        (STAGE5_MISSING_HCPCS_FLAG = 1 OR (STAGE4_PRICE_RISK_SCORE IS NULL AND STAGE5_IF_RISK_SCORE IS NULL)) AS STAGE6_DATA_QUALITY_REVIEW
    FROM forest2
),
fused2 AS (
    SELECT fused.*,
        CASE WHEN STAGE6_DATA_QUALITY_REVIEW THEN NULL
             WHEN STAGE6_STAGE4_AVAILABLE AND STAGE6_STAGE5_AVAILABLE THEN 0.55 * STAGE4_PRICE_RISK_SCORE + 0.45 * STAGE5_IF_RISK_SCORE
             WHEN STAGE6_STAGE4_AVAILABLE THEN STAGE4_PRICE_RISK_SCORE
             ELSE STAGE5_IF_RISK_SCORE END AS STAGE6_ENSEMBLE_RISK_SCORE,
        CASE WHEN STAGE6_DATA_QUALITY_REVIEW THEN 'not_scored'
             WHEN STAGE6_STAGE4_AVAILABLE AND STAGE6_STAGE5_AVAILABLE THEN 'stage4_and_stage5'
             WHEN STAGE6_STAGE4_AVAILABLE THEN 'stage4_only'
             ELSE 'stage5_only' END AS STAGE6_FUSION_SOURCE
    FROM fused
),
athr AS (
    SELECT
        CASE WHEN count(*) FILTER (WHERE STAGE5_PARTITION = 'holdout' AND NOT STAGE6_DATA_QUALITY_REVIEW) > 0
             THEN quantile_cont(STAGE6_ENSEMBLE_RISK_SCORE, 0.95) FILTER (WHERE STAGE5_PARTITION = 'holdout' AND NOT STAGE6_DATA_QUALITY_REVIEW)
             ELSE quantile_cont(STAGE6_ENSEMBLE_RISK_SCORE, 0.95) END AS audit_p95,
        CASE WHEN count(*) FILTER (WHERE STAGE5_PARTITION = 'holdout' AND NOT STAGE6_DATA_QUALITY_REVIEW) > 0
             THEN quantile_cont(STAGE6_ENSEMBLE_RISK_SCORE, 0.99) FILTER (WHERE STAGE5_PARTITION = 'holdout' AND NOT STAGE6_DATA_QUALITY_REVIEW)
             ELSE quantile_cont(STAGE6_ENSEMBLE_RISK_SCORE, 0.99) END AS audit_p99
    FROM fused2 WHERE is_clean AND STAGE6_ENSEMBLE_RISK_SCORE IS NOT NULL
),
audit0 AS (
    SELECT fused2.*, athr.audit_p95, athr.audit_p99,
        STAGE6_ENSEMBLE_RISK_SCORE * 100.0 AS AUDIT_PRIORITY_SCORE,
        CASE WHEN STAGE6_ENSEMBLE_RISK_SCORE IS NULL THEN 'not_scored' ELSE 'clean_holdout_percentile' END AS STAGE6_THRESHOLD_SOURCE,
        CASE WHEN STAGE6_ENSEMBLE_RISK_SCORE IS NULL THEN 'not_scored'
             WHEN STAGE6_ENSEMBLE_RISK_SCORE >= athr.audit_p99 THEN 'extreme'
             WHEN STAGE6_ENSEMBLE_RISK_SCORE >= athr.audit_p95 THEN 'elevated'
             ELSE 'standard' END AS STAGE6_AUDIT_TIER,
        CASE WHEN SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation') THEN 1 ELSE 0 END AS IS_STAGE6_PRICE_SCENARIO,
        CASE WHEN SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation', 'duplicate_like_billing') THEN 1 ELSE 0 END AS IS_STAGE6_INJECTED_SCENARIO
    FROM fused2 CROSS JOIN athr
),
audit AS (
    SELECT audit0.*, CASE WHEN STAGE6_AUDIT_TIER IN ('elevated', 'extreme') THEN 1 ELSE 0 END AS STAGE6_AUDIT_FLAG
    FROM audit0
)
