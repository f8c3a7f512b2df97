{{audit_lines}}
SELECT count(*) AS total_claims,
       count(*) FILTER (WHERE STAGE6_AUDIT_TIER IN ('elevated', 'extreme')) AS flagged_for_review,
       count(*) FILTER (WHERE STAGE6_AUDIT_TIER = 'extreme') AS extreme_claims,
       count(*) FILTER (WHERE STAGE6_AUDIT_TIER = 'elevated') AS elevated_claims
FROM audit
