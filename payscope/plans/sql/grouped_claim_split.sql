WITH claims AS (
    SELECT DISTINCT CLM_ID FROM scored_lines
    WHERE SYNTHETIC_RECORD_CREATED = 0 AND IS_ANOMALY_INJECTED = 0 AND ORIGINAL_PMT_AMT IS NOT NULL AND CLM_ID IS NOT NULL
), split AS (
    SELECT CLM_ID, CASE WHEN row_number() OVER (ORDER BY md5('42|' || CLM_ID), CLM_ID) <= ceil(0.2 * (SELECT count(*) FROM claims))
                        THEN 'holdout' ELSE 'train' END AS split
    FROM claims
)
SELECT CLM_ID, split FROM split
