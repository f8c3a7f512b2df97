{{prepared}},
days AS (SELECT provider, CLM_FROM_DT AS day, count(*) AS n, sum(paid) AS paid FROM clean GROUP BY 1, 2),
sums AS (
    SELECT x.provider, x.day, sum(y.n) FILTER (WHERE date_diff('day', y.day, x.day) < 90) AS n, sum(y.paid) FILTER (WHERE date_diff('day', y.day, x.day) < 90) AS paid,
           coalesce(sum(y.n) FILTER (WHERE date_diff('day', y.day, x.day) >= 90), 0) AS earlier
    FROM days x JOIN days y ON x.provider = y.provider AND date_diff('day', y.day, x.day) BETWEEN 0 AND 179 GROUP BY 1, 2
)
SELECT provider AS ORIGINAL_PROVIDER_NPI, day AS service_date, CAST(n AS BIGINT) AS lines_90d, paid AS payment_90d, CAST(earlier AS BIGINT) AS lines_before,
       CASE WHEN earlier > 0 AND date_diff('day', (SELECT min(day) FROM days), day) >= 179 THEN n / earlier - 1 END AS growth
FROM sums
