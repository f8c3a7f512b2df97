WITH sp AS (SELECT CLAIM_LINE_ID AS src_id, min(MODEL_PARTITION) AS src_partition FROM scored_lines WHERE MODEL_PARTITION IS NOT NULL GROUP BY 1),
x AS (
    SELECT s.*, coalesce(s.MODEL_PARTITION, sp.src_partition, 'holdout') AS part
    FROM scored_lines s LEFT JOIN sp ON s.SOURCE_CLAIM_LINE_ID = sp.src_id
), tr AS (SELECT * FROM x WHERE SYNTHETIC_RECORD_CREATED = 0 AND IS_ANOMALY_INJECTED = 0 AND part = 'train'),
prov AS (
    SELECT ORIGINAL_PROVIDER_NPI, count(WORKING_PMT_AMT) AS vol, count(DISTINCT HCPCS_CD_1) AS div,
           median(WORKING_PMT_AMT) AS med, avg(WORKING_PMT_AMT) AS mean
    FROM tr GROUP BY 1
), pair AS (SELECT ORIGINAL_PROVIDER_NPI, HCPCS_CD_1, count(WORKING_PMT_AMT) AS pc FROM tr WHERE HCPCS_CD_1 IS NOT NULL GROUP BY ALL),
g AS (SELECT median(WORKING_PMT_AMT) AS gmed, avg(WORKING_PMT_AMT) AS gmean FROM tr),
ctx AS (
    SELECT x.CLAIM_LINE_ID, x.kmeans_cluster, x.HCPCS_CD_1, x.part, x.SYNTHETIC_RECORD_CREATED, x.IS_ANOMALY_INJECTED,
        CASE WHEN prov.ORIGINAL_PROVIDER_NPI IS NULL THEN 0 ELSE prov.vol END AS STAGE5_PROVIDER_CLAIM_VOLUME,
        CASE WHEN prov.ORIGINAL_PROVIDER_NPI IS NULL THEN 1 ELSE prov.div END AS STAGE5_PROVIDER_HCPCS_DIVERSITY,
        CASE WHEN prov.ORIGINAL_PROVIDER_NPI IS NULL THEN g.gmed ELSE prov.med END AS STAGE5_PROVIDER_MEDIAN_PAYMENT,
        CASE WHEN prov.ORIGINAL_PROVIDER_NPI IS NULL THEN g.gmean ELSE prov.mean END AS STAGE5_PROVIDER_MEAN_PAYMENT,
        coalesce(pair.pc, 0) AS STAGE5_PROVIDER_HCPCS_COUNT,
        CASE WHEN prov.ORIGINAL_PROVIDER_NPI IS NULL THEN 1 ELSE 0 END AS STAGE5_UNSEEN_PROVIDER_FLAG,
        x.WORKING_PMT_AMT, x.EXPECTED_PMT_FINAL
    FROM x LEFT JOIN prov ON x.ORIGINAL_PROVIDER_NPI = prov.ORIGINAL_PROVIDER_NPI
           LEFT JOIN pair ON x.ORIGINAL_PROVIDER_NPI = pair.ORIGINAL_PROVIDER_NPI AND x.HCPCS_CD_1 = pair.HCPCS_CD_1
           CROSS JOIN g
), ctx2 AS (
    SELECT *,
        CASE WHEN STAGE5_PROVIDER_CLAIM_VOLUME > 0 THEN STAGE5_PROVIDER_HCPCS_COUNT / STAGE5_PROVIDER_CLAIM_VOLUME ELSE 0.0 END AS STAGE5_PROVIDER_HCPCS_CONCENTRATION,
        CASE WHEN WORKING_PMT_AMT IS NULL THEN NULL ELSE ln(1 + greatest(WORKING_PMT_AMT, 0)) END AS LOG_WORKING_PAYMENT,
        CASE WHEN EXPECTED_PMT_FINAL IS NULL THEN NULL ELSE ln(1 + greatest(EXPECTED_PMT_FINAL, 0)) END AS LOG_EXPECTED_PAYMENT,
        ln(1 + greatest(STAGE5_PROVIDER_CLAIM_VOLUME, 0)) AS LOG_PROVIDER_CLAIM_VOLUME,
        ln(1 + greatest(STAGE5_PROVIDER_HCPCS_COUNT, 0)) AS LOG_PROVIDER_HCPCS_COUNT,
        0.0 AS LOG_PEER_GROUP_COUNT
    FROM ctx
)
SELECT CLAIM_LINE_ID, STAGE5_PROVIDER_CLAIM_VOLUME, STAGE5_PROVIDER_HCPCS_DIVERSITY, STAGE5_PROVIDER_MEDIAN_PAYMENT, STAGE5_PROVIDER_MEAN_PAYMENT,
       STAGE5_PROVIDER_HCPCS_COUNT, STAGE5_UNSEEN_PROVIDER_FLAG, STAGE5_PROVIDER_HCPCS_CONCENTRATION, LOG_WORKING_PAYMENT, LOG_EXPECTED_PAYMENT,
       LOG_PROVIDER_CLAIM_VOLUME, LOG_PROVIDER_HCPCS_COUNT, LOG_PEER_GROUP_COUNT
FROM ctx2
