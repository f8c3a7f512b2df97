{{audit_lines}}
SELECT SCENARIO_TYPE, count(*) AS lines, count(STAGE6_ENSEMBLE_RISK_SCORE) AS scored_lines,
       avg(AUDIT_PRIORITY_SCORE) AS mean_audit_priority,
       count(*) FILTER (WHERE STAGE6_AUDIT_FLAG = 1) / count(*) AS flagged_share
FROM audit GROUP BY SCENARIO_TYPE
