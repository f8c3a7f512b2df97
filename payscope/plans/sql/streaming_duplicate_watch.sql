WITH k AS (
    SELECT DESYNPUF_ID, trim(PRF_PHYSN_NPI_1) AS provider, trim(HCPCS_CD_1) AS procedure, CLM_ID, LOAD_TS,
           CASE WHEN regexp_full_match(CLM_FROM_DT, '[0-9]{8}') AND try_strptime(CLM_FROM_DT, '%Y%m%d') IS NOT NULL THEN CLM_FROM_DT END AS svc
    FROM carrier_lines
    WHERE DESYNPUF_ID IS NOT NULL AND DESYNPUF_ID <> '' AND trim(PRF_PHYSN_NPI_1) <> '' AND trim(HCPCS_CD_1) <> ''
)
SELECT DESYNPUF_ID, provider, procedure, count(*) AS lines, count(DISTINCT CLM_ID) AS distinct_claims,
       min(LOAD_TS) AS first_load_ts, max(LOAD_TS) AS last_load_ts, min(svc) AS first_service, max(svc) AS last_service
FROM k GROUP BY ALL HAVING count(*) >= 2
