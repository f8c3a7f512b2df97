SELECT 'STAGE5_IF_RAW_ANOMALY_SCORE' AS score_column,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x)) AS rows_checked,
       count(*) FILTER (WHERE NOT isnan(x) AND x < 0) AS below_zero,
       count(*) FILTER (WHERE NOT isnan(x) AND x > 1) AS above_one,
       count(*) FILTER (WHERE isnan(x)) AS nan_values,
       count(*) FILTER (WHERE NOT isnan(x) AND (x < 0 OR x > 1)) = 0 AS passed
FROM (SELECT STAGE5_IF_RAW_ANOMALY_SCORE AS x FROM scored_lines)
