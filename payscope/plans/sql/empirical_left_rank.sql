WITH s AS (SELECT *, trim(kmeans_cluster) AS k FROM scored_lines),
cal AS (SELECT k, WORKING_PMT_AMT AS v FROM s WHERE SYNTHETIC_RECORD_CREATED = 0 AND IS_ANOMALY_INJECTED = 0 AND MODEL_PARTITION = 'holdout' AND WORKING_PMT_AMT IS NOT NULL),
r AS (
    SELECT s.CLAIM_LINE_ID,
        (SELECT count(*) FROM cal c WHERE c.k = s.k AND c.v < s.WORKING_PMT_AMT) AS b,
        (SELECT count(*) FROM cal c WHERE c.k = s.k AND c.v <= s.WORKING_PMT_AMT) AS e,
        (SELECT count(*) FROM cal c WHERE c.k = s.k) AS n,
        s.WORKING_PMT_AMT AS x
    FROM s
)
SELECT CLAIM_LINE_ID, CASE WHEN n > 0 AND x IS NOT NULL THEN b / n END AS left_rank FROM r
