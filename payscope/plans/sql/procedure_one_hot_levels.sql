WITH lv AS (
    SELECT DISTINCT coalesce(HCPCS_CD_1, 'nan') AS t FROM scored_lines
    WHERE SYNTHETIC_RECORD_CREATED = 0 AND IS_ANOMALY_INJECTED = 0 AND ORIGINAL_PMT_AMT > 0
), idx AS (SELECT t, CAST(row_number() OVER (ORDER BY t) - 1 AS INTEGER) AS level_index FROM lv)
SELECT s.CLAIM_LINE_ID, idx.level_index, CAST((SELECT count(*) FROM lv) AS INTEGER) AS level_count
FROM scored_lines s LEFT JOIN idx ON coalesce(s.HCPCS_CD_1, 'nan') = idx.t
