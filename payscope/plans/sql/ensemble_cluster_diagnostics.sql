{{audit_lines}}
SELECT STAGE5_CLUSTER_KEY, count(*) AS lines,
       CASE WHEN count(*) FILTER (WHERE IS_ANOMALY_INJECTED = 0 AND STAGE6_ENSEMBLE_RISK_SCORE IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE IS_ANOMALY_INJECTED = 0 AND STAGE6_ENSEMBLE_RISK_SCORE IS NOT NULL AND STAGE6_AUDIT_FLAG = 1)
                 / count(*) FILTER (WHERE IS_ANOMALY_INJECTED = 0 AND STAGE6_ENSEMBLE_RISK_SCORE IS NOT NULL) ELSE 0.0 END AS clean_flag_rate,
       CASE WHEN count(*) FILTER (WHERE IS_STAGE6_INJECTED_SCENARIO = 1) > 0
            THEN count(*) FILTER (WHERE IS_STAGE6_INJECTED_SCENARIO = 1 AND STAGE6_AUDIT_FLAG = 1)
                 / count(*) FILTER (WHERE IS_STAGE6_INJECTED_SCENARIO = 1) ELSE 0.0 END AS scenario_recall,
       avg(STAGE6_ENSEMBLE_RISK_SCORE) AS mean_ensemble_score
FROM audit GROUP BY STAGE5_CLUSTER_KEY
