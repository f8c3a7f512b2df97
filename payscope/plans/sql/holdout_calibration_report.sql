SELECT count(*) AS n, avg(ORIGINAL_PMT_AMT) AS actual_mean, avg(EXPECTED_PMT_FINAL) AS predicted_mean,
       median(ORIGINAL_PMT_AMT) AS actual_median, median(EXPECTED_PMT_FINAL) AS predicted_median,
       avg(WORKING_PMT_AMT - EXPECTED_PMT_FINAL) AS residual_mean, median(WORKING_PMT_AMT - EXPECTED_PMT_FINAL) AS residual_median,
       avg(abs(ORIGINAL_PMT_AMT - EXPECTED_PMT_FINAL)) AS mae,
       CASE WHEN sum(ORIGINAL_PMT_AMT) <> 0 THEN sum(abs(ORIGINAL_PMT_AMT - EXPECTED_PMT_FINAL)) / sum(ORIGINAL_PMT_AMT) * 100 END AS wape
FROM scored_lines WHERE SYNTHETIC_RECORD_CREATED = 0 AND IS_ANOMALY_INJECTED = 0 AND ORIGINAL_PMT_AMT > 0 AND EXPECTED_PMT_FINAL IS NOT NULL AND MODEL_PARTITION = 'holdout'
