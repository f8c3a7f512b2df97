{{audit_lines}}
SELECT CLAIM_LINE_ID, AUDIT_PRIORITY_SCORE,
       row_number() OVER (ORDER BY AUDIT_PRIORITY_SCORE DESC NULLS LAST, CLAIM_LINE_ID) AS queue_rank
FROM audit
