WITH lines AS (
    SELECT coalesce(trim(PRF_PHYSN_NPI_1), 'nan') AS provider, LOAD_TS, CAST(LOAD_TS AS DATE) AS landed,
           CASE WHEN regexp_full_match(CLM_FROM_DT, '[0-9]{8}') THEN CAST(try_strptime(CLM_FROM_DT, '%Y%m%d') AS DATE) END AS service,
           CASE WHEN CLM_ID IS NOT NULL AND LINE_NUM IS NOT NULL THEN min(LOAD_TS) OVER (PARTITION BY CLM_ID, LINE_NUM) END AS first_ts
    FROM carrier_lines
)
SELECT provider, strftime(landed, '%Y-%m') AS landing_month, count(*) AS late_lines,
       count(*) FILTER (WHERE first_ts < LOAD_TS) AS late_corrections
FROM lines WHERE landed > service + INTERVAL 6 MONTH GROUP BY 1, 2
