{{audit_lines}}
, c AS (SELECT * FROM audit WHERE is_clean AND STAGE5_PARTITION = 'holdout' AND STAGE5_MISSING_HCPCS_FLAG = 0)
SELECT count(*) AS rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE STAGE5_IF_RISK_SCORE >= 0.95) / count(*) ELSE 0.0 END AS share_ge_095,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE STAGE5_IF_RISK_SCORE >= 0.99) / count(*) ELSE 0.0 END AS share_ge_099
FROM c
