{{audit_lines}}
SELECT trim(ORIGINAL_PROVIDER_NPI) AS provider, count(*) AS flagged_lines, avg(AUDIT_PRIORITY_SCORE) AS mean_audit_priority
FROM audit WHERE STAGE6_AUDIT_FLAG = 1 GROUP BY 1
