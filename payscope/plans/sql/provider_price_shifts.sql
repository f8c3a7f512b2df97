{{prepared}},
lines AS (SELECT provider, procedure, strftime(CLM_FROM_DT, '%Y-%m') AS month, paid FROM clean WHERE paid > 0),
usual AS (SELECT procedure, median(paid) AS usual FROM lines GROUP BY 1),
months AS (SELECT provider, month, median(paid / usual) AS x FROM lines JOIN usual USING (procedure) GROUP BY 1, 2),
known AS (SELECT provider, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS s FROM months GROUP BY 1 HAVING count(*) >= 12),
sums AS (
    SELECT m.provider, n, mean, s, row_number() OVER w AS k, sum(x) OVER w AS total, lead(month) OVER w AS after
    FROM months m JOIN known USING (provider) WINDOW w AS (PARTITION BY provider ORDER BY month)
),
best AS (SELECT *, row_number() OVER (PARTITION BY provider ORDER BY abs(total - k * mean) DESC, k) AS place FROM sums WHERE after IS NOT NULL),
tested AS (SELECT *, CASE WHEN s < 1e-9 THEN 0.0 ELSE abs(total - k * mean) / (s * sqrt(n)) END AS statistic FROM best WHERE place = 1)
SELECT provider AS ORIGINAL_PROVIDER_NPI, CAST(n AS INT) AS months, statistic AS shift_statistic, statistic > 1.36 AS shifted,
       CASE WHEN s >= 1e-9 THEN after END AS shift_month, CASE WHEN s >= 1e-9 THEN total / k END AS level_before,
       CASE WHEN s >= 1e-9 THEN (n * mean - total) / (n - k) END AS level_after
FROM tested
