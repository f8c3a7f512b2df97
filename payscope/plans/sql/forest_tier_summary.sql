{{audit_lines}}
SELECT STAGE5_CLUSTER_KEY, STAGE5_IF_TIER, count(*) AS lines,
       count(*) FILTER (WHERE STAGE5_IF_FLAG = 1) AS flagged,
       count(*) FILTER (WHERE IS_ANOMALY_INJECTED = 1) AS scenario_lines,
       min(STAGE5_MODEL_SOURCE) AS model_source
FROM audit GROUP BY ALL
