WITH claims AS (
    SELECT c.* REPLACE (
            CASE WHEN regexp_full_match(c.CLM_FROM_DT, '[0-9]{8}') THEN CAST(try_strptime(c.CLM_FROM_DT, '%Y%m%d') AS DATE) END AS CLM_FROM_DT,
            CASE WHEN regexp_full_match(c.CLM_THRU_DT, '[0-9]{8}') THEN CAST(try_strptime(c.CLM_THRU_DT, '%Y%m%d') AS DATE) END AS CLM_THRU_DT),
        coalesce(CASE WHEN isfinite(try_cast(trim(c.LINE_NCH_PMT_AMT_1) AS DOUBLE)) THEN try_cast(trim(c.LINE_NCH_PMT_AMT_1) AS DOUBLE) END, 0.0) AS paid,
        coalesce(trim(c.HCPCS_CD_1), 'nan') AS procedure, coalesce(trim(c.PRF_PHYSN_NPI_1), 'nan') AS provider
    FROM carrier_lines c JOIN beneficiaries b ON c.DESYNPUF_ID = b.DESYNPUF_ID
),
clean AS (
    SELECT * FROM claims
    WHERE procedure NOT IN ('', 'nan') AND provider NOT IN ('', 'nan') AND CLM_FROM_DT IS NOT NULL AND paid >= 0
)
