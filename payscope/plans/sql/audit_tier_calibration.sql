{{audit_lines}}
SELECT CLAIM_LINE_ID, STAGE6_THRESHOLD_SOURCE, STAGE6_AUDIT_TIER, STAGE6_AUDIT_FLAG, audit_p95, audit_p99
FROM audit
