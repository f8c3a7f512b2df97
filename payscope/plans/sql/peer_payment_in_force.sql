{{prepared}},
schedule AS (
    SELECT procedure, CAST(date_trunc('quarter', LOAD_TS) + INTERVAL 3 MONTH AS DATE) AS start, median(paid) AS peer
    FROM clean WHERE paid > 0 GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT c.CLM_ID, c.LINE_NUM, c.procedure AS ORIGINAL_HCPCS_CD, c.CLM_FROM_DT AS service_date, c.paid AS ORIGINAL_PMT_AMT,
       s.start AS in_force_from, s.peer AS peer_payment, c.paid / s.peer AS payment_ratio
FROM (SELECT * FROM claims WHERE CLM_FROM_DT IS NOT NULL AND procedure NOT IN ('', 'nan')) c
ASOF LEFT JOIN schedule s ON c.procedure = s.procedure AND c.CLM_FROM_DT >= s.start
