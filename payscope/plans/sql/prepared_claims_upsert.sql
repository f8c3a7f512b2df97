SELECT CLM_ID, LINE_NUM, DESYNPUF_ID, CLM_FROM_DT, PRF_PHYSN_NPI_1, HCPCS_CD_1, LINE_NCH_PMT_AMT_1, LOAD_TS, versions
FROM (
    SELECT *, count(*) OVER (PARTITION BY CLM_ID, LINE_NUM) AS versions,
           row_number() OVER (
               PARTITION BY CLM_ID, LINE_NUM
               ORDER BY LOAD_TS DESC,
                        LINE_NCH_PMT_AMT_1 IS NOT NULL DESC, coalesce(LINE_NCH_PMT_AMT_1, '') DESC,
                        DESYNPUF_ID IS NOT NULL DESC, coalesce(DESYNPUF_ID, '') DESC,
                        CLM_FROM_DT IS NOT NULL DESC, coalesce(CLM_FROM_DT, '') DESC,
                        PRF_PHYSN_NPI_1 IS NOT NULL DESC, coalesce(PRF_PHYSN_NPI_1, '') DESC,
                        HCPCS_CD_1 IS NOT NULL DESC, coalesce(HCPCS_CD_1, '') DESC
           ) AS pick
    FROM carrier_lines WHERE CLM_ID IS NOT NULL AND LINE_NUM IS NOT NULL
)
WHERE pick = 1
