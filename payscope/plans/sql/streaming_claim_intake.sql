SELECT c.DESYNPUF_ID, c.CLM_ID, c.LINE_NUM,
       CASE WHEN regexp_full_match(c.CLM_FROM_DT, '[0-9]{8}') THEN try_strptime(c.CLM_FROM_DT, '%Y%m%d')::DATE END AS CLM_FROM_DT,
       c.PRF_PHYSN_NPI_1, c.HCPCS_CD_1,
       coalesce(CASE WHEN isnan(try_cast(trim(c.LINE_NCH_PMT_AMT_1) AS DOUBLE)) OR isinf(try_cast(trim(c.LINE_NCH_PMT_AMT_1) AS DOUBLE)) THEN NULL
                     ELSE try_cast(trim(c.LINE_NCH_PMT_AMT_1) AS DOUBLE) END, 0.0) AS ORIGINAL_PMT_AMT,
       c.LOAD_TS
FROM carrier_lines c WHERE c.CLM_ID IS NOT NULL AND c.DESYNPUF_ID IN (SELECT DESYNPUF_ID FROM beneficiaries)
