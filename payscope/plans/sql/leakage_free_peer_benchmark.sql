WITH x AS (
    SELECT *, trim(kmeans_cluster) AS seg, coalesce(trim(HCPCS_CD_1), 'nan') AS proc FROM scored_lines
), src AS (
    SELECT * FROM x WHERE MODEL_PARTITION = 'train' AND IS_ANOMALY_INJECTED = 0 AND SYNTHETIC_RECORD_CREATED = 0 AND ORIGINAL_PMT_AMT > 0
), l1 AS (SELECT seg, proc, count(*) AS n, median(ORIGINAL_PMT_AMT) AS m FROM src GROUP BY ALL),
l2 AS (SELECT proc, count(*) AS n, median(ORIGINAL_PMT_AMT) AS m FROM src GROUP BY ALL),
l3 AS (SELECT seg, count(*) AS n, median(ORIGINAL_PMT_AMT) AS m FROM src GROUP BY ALL),
l4 AS (SELECT count(*) AS n, median(ORIGINAL_PMT_AMT) AS m FROM src),
j AS (
    SELECT x.CLAIM_LINE_ID, coalesce(l1.n, 0) AS n1, l1.m AS m1, coalesce(l2.n, 0) AS n2, l2.m AS m2, coalesce(l3.n, 0) AS n3, l3.m AS m3,
           l4.n AS n4, l4.m AS m4
    FROM x LEFT JOIN l1 ON x.seg = l1.seg AND x.proc = l1.proc LEFT JOIN l2 ON x.proc = l2.proc LEFT JOIN l3 ON x.seg = l3.seg CROSS JOIN l4
), k AS (
    SELECT CLAIM_LINE_ID,
        CASE WHEN n1 >= 5 THEN m1 WHEN n2 >= 10 THEN m2 WHEN n3 >= 30 THEN m3 ELSE m4 END AS MODEL_PEER_EXPECTED_PMT,
        CASE WHEN n1 >= 5 THEN 'cluster_hcpcs' WHEN n2 >= 10 THEN 'hcpcs_only' WHEN n3 >= 30 THEN 'cluster_only' ELSE 'global_fallback' END AS MODEL_PEER_GROUP_LEVEL,
        CASE WHEN n1 >= 5 THEN n1 WHEN n2 >= 10 THEN n2 WHEN n3 >= 30 THEN n3 ELSE n4 END AS MODEL_PEER_GROUP_COUNT
    FROM j
)
SELECT *, CASE WHEN MODEL_PEER_EXPECTED_PMT IS NULL THEN NULL ELSE ln(1 + greatest(MODEL_PEER_EXPECTED_PMT, 0)) END AS LOG_MODEL_PEER_EXPECTED_PMT FROM k
