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
prep2 AS (SELECT *, LINE_NCH_PMT_AMT_1 AS ORIGINAL_PMT_AMT FROM prep)
SELECT DESYNPUF_ID, CLM_ID, LINE_NUM, CLM_FROM_DT, CLM_THRU_DT, PRF_PHYSN_NPI_1, HCPCS_CD_1, LINE_NCH_PMT_AMT_1, PROVIDER_SPECIALTY,
       LOAD_TS, ORIGINAL_PMT_AMT, BENE_BIRTH_DT, BENE_SEX_IDENT_CD, SP_STATE_CODE, SP_ALZHDMTA, SP_CHF, SP_CHRNKIDN, SP_CNCR, SP_COPD,
       SP_DEPRESSN, SP_DIABETES, SP_ISCHMCHT, SP_OSTEOPRS, SP_RA_OA, SP_STRKETIA
FROM prep2
