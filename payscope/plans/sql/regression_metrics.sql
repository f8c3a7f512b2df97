SELECT MODEL_PARTITION, count(*) AS n, avg(abs(ORIGINAL_PMT_AMT - EXPECTED_PMT_FINAL)) AS mae,
       median(abs(ORIGINAL_PMT_AMT - EXPECTED_PMT_FINAL)) AS median_ae,
       sqrt(avg((ORIGINAL_PMT_AMT - EXPECTED_PMT_FINAL) ^ 2)) AS rmse,
       CASE WHEN var_pop(ORIGINAL_PMT_AMT) * count(*) > 0
            THEN 1 - sum((ORIGINAL_PMT_AMT - EXPECTED_PMT_FINAL) ^ 2) / (var_pop(ORIGINAL_PMT_AMT) * count(*)) END AS r2,
       CASE WHEN sum(abs(ORIGINAL_PMT_AMT)) > 0 THEN sum(abs(ORIGINAL_PMT_AMT - EXPECTED_PMT_FINAL)) / sum(abs(ORIGINAL_PMT_AMT)) * 100 END AS wape
FROM scored_lines WHERE SYNTHETIC_RECORD_CREATED = 0 AND IS_ANOMALY_INJECTED = 0 AND ORIGINAL_PMT_AMT > 0 AND EXPECTED_PMT_FINAL IS NOT NULL AND MODEL_PARTITION IN ('train', 'holdout')
GROUP BY MODEL_PARTITION
