{{audit_lines}}
SELECT k AS STAGE4_CLUSTER_KEY, calibration_rows, threshold_source, surge_p95, surge_p99, residual_p90, residual_p95
FROM pthr
