{{audit_lines}}
, ev AS (SELECT * FROM audit WHERE PRICE_SIGNAL_ELIGIBLE AND (IS_ANOMALY_INJECTED = 0 OR SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation')))
SELECT STAGE4_CLUSTER_KEY, count(*) AS rows,
       count(*) FILTER (WHERE IS_ANOMALY_INJECTED = 0) AS clean_rows,
       count(*) FILTER (WHERE SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation')) AS scenario_rows,
       CASE WHEN count(*) FILTER (WHERE IS_ANOMALY_INJECTED = 0) > 0
            THEN count(*) FILTER (WHERE IS_ANOMALY_INJECTED = 0 AND STAGE4_PRICE_FLAG = 1) / count(*) FILTER (WHERE IS_ANOMALY_INJECTED = 0)
            ELSE 0.0 END AS clean_flag_rate,
       CASE WHEN count(*) FILTER (WHERE SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation')) > 0
            THEN count(*) FILTER (WHERE SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation') AND STAGE4_PRICE_FLAG = 1)
                 / count(*) FILTER (WHERE SCENARIO_TYPE IN ('extreme_payment_deviation', 'moderate_payment_deviation'))
            ELSE 0.0 END AS scenario_recall,
       min(STAGE4_THRESHOLD_SOURCE) AS threshold_source
FROM ev GROUP BY STAGE4_CLUSTER_KEY
