WITH b AS (
    SELECT *, CASE WHEN regexp_full_match(BENE_BIRTH_DT, '[0-9]{8}') THEN try_strptime(BENE_BIRTH_DT, '%Y%m%d')::DATE END AS birth FROM beneficiaries
), x AS (
    SELECT s.CLAIM_LINE_ID, date_diff('day', b.birth, CAST(s.WORKING_FROM_DT AS DATE)) / 365.25 AS raw_age,
        (CASE WHEN b.SP_ALZHDMTA = 1 THEN 1 ELSE 0 END + CASE WHEN b.SP_CHF = 1 THEN 1 ELSE 0 END + CASE WHEN b.SP_CHRNKIDN = 1 THEN 1 ELSE 0 END
         + CASE WHEN b.SP_CNCR = 1 THEN 1 ELSE 0 END + CASE WHEN b.SP_COPD = 1 THEN 1 ELSE 0 END + CASE WHEN b.SP_DEPRESSN = 1 THEN 1 ELSE 0 END
         + CASE WHEN b.SP_DIABETES = 1 THEN 1 ELSE 0 END + CASE WHEN b.SP_ISCHMCHT = 1 THEN 1 ELSE 0 END + CASE WHEN b.SP_OSTEOPRS = 1 THEN 1 ELSE 0 END
         + CASE WHEN b.SP_RA_OA = 1 THEN 1 ELSE 0 END + CASE WHEN b.SP_STRKETIA = 1 THEN 1 ELSE 0 END) AS CHRONIC_CONDITION_COUNT
    FROM scored_lines s LEFT JOIN b ON s.DESYNPUF_ID = b.DESYNPUF_ID
), y AS (SELECT *, CASE WHEN raw_age IS NULL OR raw_age < 0 OR raw_age > 120 THEN 1 ELSE 0 END AS AGE_MISSING_FLAG FROM x)
SELECT CLAIM_LINE_ID,
       CASE WHEN AGE_MISSING_FLAG = 0 THEN raw_age ELSE coalesce((SELECT median(raw_age) FROM y WHERE AGE_MISSING_FLAG = 0), 65.0) END AS PATIENT_AGE,
       AGE_MISSING_FLAG, CAST(CHRONIC_CONDITION_COUNT AS INTEGER) AS CHRONIC_CONDITION_COUNT
FROM y
