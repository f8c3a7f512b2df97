WITH prep AS (
    SELECT c.DESYNPUF_ID, c.CLM_ID, c.LINE_NUM,
        CASE WHEN regexp_full_match(c.CLM_FROM_DT, '[0-9]{8}') THEN try_strptime(c.CLM_FROM_DT, '%Y%m%d')::DATE END AS CLM_FROM_DT,
        c.CLM_THRU_DT, c.PRF_PHYSN_NPI_1, c.HCPCS_CD_1,
        coalesce(CASE WHEN isnan(try_cast(trim(c.LINE_NCH_PMT_AMT_1) AS DOUBLE)) OR isinf(try_cast(trim(c.LINE_NCH_PMT_AMT_1) AS DOUBLE)) THEN NULL
                      ELSE try_cast(trim(c.LINE_NCH_PMT_AMT_1) AS DOUBLE) END, 0.0) AS LINE_NCH_PMT_AMT_1,
        c.PROVIDER_SPECIALTY, c.LOAD_TS,
        b.BENE_BIRTH_DT, b.BENE_SEX_IDENT_CD, b.SP_STATE_CODE, b.SP_ALZHDMTA, b.SP_CHF, b.SP_CHRNKIDN, b.SP_CNCR, b.SP_COPD,
        b.SP_DEPRESSN, b.SP_DIABETES, b.SP_ISCHMCHT, b.SP_OSTEOPRS, b.SP_RA_OA, b.SP_STRKETIA
    FROM carrier_lines c JOIN beneficiaries b ON c.DESYNPUF_ID = b.DESYNPUF_ID
),
prep2 AS (SELECT *, LINE_NCH_PMT_AMT_1 AS ORIGINAL_PMT_AMT FROM prep),
f0 AS (
    SELECT *,
        coalesce(trim(HCPCS_CD_1), 'nan') AS ORIGINAL_HCPCS_CD,
        coalesce(trim(PRF_PHYSN_NPI_1), 'nan') AS ORIGINAL_PROVIDER_NPI,
        coalesce(CLM_ID, 'nan') || '_' || coalesce(CAST(LINE_NUM AS VARCHAR), 'nan') AS BASE_LINE_ID
    FROM prep2
),
f1 AS (
    SELECT *,
        ORIGINAL_HCPCS_CD NOT IN ('', 'nan') AS HAS_VALID_HCPCS,
        ORIGINAL_PROVIDER_NPI NOT IN ('', 'nan') AS HAS_VALID_PROVIDER,
        CLM_FROM_DT IS NOT NULL AS HAS_VALID_DATE,
        ORIGINAL_PMT_AMT > 0 AS HAS_POSITIVE_PAYMENT,
        count(*) OVER (PARTITION BY ORIGINAL_PROVIDER_NPI) < 3 AS IS_SPARSE_PROVIDER,
        row_number() OVER (PARTITION BY BASE_LINE_ID ORDER BY LOAD_TS, ORIGINAL_PMT_AMT, ORIGINAL_HCPCS_CD NULLS FIRST, ORIGINAL_PROVIDER_NPI NULLS FIRST,
            DESYNPUF_ID NULLS FIRST, CLM_FROM_DT NULLS FIRST, CLM_THRU_DT NULLS FIRST, PROVIDER_SPECIALTY NULLS FIRST, HCPCS_CD_1 NULLS FIRST, PRF_PHYSN_NPI_1 NULLS FIRST) - 1 AS ord
    FROM f0
),
flags AS (
    SELECT *,
        HAS_VALID_HCPCS AND HAS_VALID_PROVIDER AND HAS_VALID_DATE AND ORIGINAL_PMT_AMT >= 0 AS CLEAN_ANALYSIS_ELIGIBLE,
        CASE WHEN (SELECT count(*) - count(DISTINCT BASE_LINE_ID) FROM f0) > 0 THEN BASE_LINE_ID || '_IDX' || ord ELSE BASE_LINE_ID END AS CLAIM_LINE_ID
    FROM f1
)
SELECT CLAIM_LINE_ID, count(*) OVER (PARTITION BY trim(DESYNPUF_ID), ORIGINAL_PROVIDER_NPI, ORIGINAL_HCPCS_CD) AS group_size,
       CASE WHEN count(*) OVER (PARTITION BY trim(DESYNPUF_ID), ORIGINAL_PROVIDER_NPI, ORIGINAL_HCPCS_CD) > 1 THEN 1 ELSE 0 END AS DUPLICATE_CANDIDATE_FLAG
FROM flags
