{{audit_lines}}
SELECT CLAIM_LINE_ID, coalesce(CLM_ID, CLAIM_LINE_ID) AS claim_id, AUDIT_PRIORITY_SCORE, STAGE6_AUDIT_TIER,
       (STAGE6_AUDIT_TIER IN ('elevated', 'extreme') AND NOT STAGE6_DATA_QUALITY_REVIEW) AS from_candidates
FROM audit
ORDER BY from_candidates DESC, AUDIT_PRIORITY_SCORE DESC NULLS LAST, CLAIM_LINE_ID
LIMIT 1
