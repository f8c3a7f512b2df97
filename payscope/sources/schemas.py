"""Declared schemas of the four input tables (never inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven chronic-condition codes of the beneficiary summary, 1 = yes, 2 = no.
CONDITION_COLUMNS = [
    "SP_ALZHDMTA",
    "SP_CHF",
    "SP_CHRNKIDN",
    "SP_CNCR",
    "SP_COPD",
    "SP_DEPRESSN",
    "SP_DIABETES",
    "SP_ISCHMCHT",
    "SP_OSTEOPRS",
    "SP_RA_OA",
    "SP_STRKETIA",
]

S, I, L, D, TS, DT, B = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
    T.BooleanType(),
)


def _schema(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CARRIER_SCHEMA = _schema(
    [
        ("DESYNPUF_ID", S),
        ("CLM_ID", S),
        ("LINE_NUM", I),
        ("CLM_FROM_DT", S),
        ("CLM_THRU_DT", S),
        ("PRF_PHYSN_NPI_1", S),
        ("HCPCS_CD_1", S),
        ("LINE_NCH_PMT_AMT_1", S),
        ("PROVIDER_SPECIALTY", S),
        ("LOAD_TS", TS),
    ]
)

BENEFICIARY_SCHEMA = _schema(
    [
        ("DESYNPUF_ID", S),
        ("BENE_BIRTH_DT", S),
        ("BENE_DEATH_DT", S),
        ("BENE_SEX_IDENT_CD", I),
        ("BENE_RACE_CD", I),
        ("SP_STATE_CODE", I),
        ("BENE_COUNTY_CD", I),
    ]
    + [(c, I) for c in CONDITION_COLUMNS]
)

SCORED_SCHEMA = _schema(
    [
        ("CLAIM_LINE_ID", S),
        ("CLM_ID", S),
        ("LINE_NUM", I),
        ("DESYNPUF_ID", S),
        ("ORIGINAL_PROVIDER_NPI", S),
        ("HCPCS_CD_1", S),
        ("kmeans_cluster", S),
        ("WORKING_FROM_DT", TS),
        ("ORIGINAL_PMT_AMT", D),
        ("WORKING_PMT_AMT", D),
        ("EXPECTED_PMT_FINAL", D),
        ("MODEL_PARTITION", S),
        ("IS_ANOMALY_INJECTED", I),
        ("SCENARIO_TYPE", S),
        ("INJECTION_MULTIPLIER", D),
        ("SYNTHETIC_RECORD_CREATED", I),
        ("SOURCE_CLAIM_LINE_ID", S),
        ("STAGE5_IF_RAW_ANOMALY_SCORE", D),
        ("STAGE5_MODEL_SOURCE", S),
    ]
)

MEMO_SCHEMA = _schema(
    [
        ("memo_id", L),
        ("CLAIM_LINE_ID", S),
        ("model_name", S),
        ("generated_at", TS),
        ("memo_text", S),
    ]
)

TABLE_SCHEMAS = {
    "carrier_lines": CARRIER_SCHEMA,
    "beneficiaries": BENEFICIARY_SCHEMA,
    "scored_lines": SCORED_SCHEMA,
    "review_memos": MEMO_SCHEMA,
}

# Columns each raw source must carry before claims can be prepared.
REQUIRED_CARRIER = [
    "DESYNPUF_ID",
    "CLM_ID",
    "CLM_FROM_DT",
    "PRF_PHYSN_NPI_1",
    "HCPCS_CD_1",
    "LINE_NCH_PMT_AMT_1",
]
REQUIRED_BENEFICIARY = [
    "DESYNPUF_ID",
    "BENE_BIRTH_DT",
    "BENE_SEX_IDENT_CD",
    "SP_STATE_CODE",
] + CONDITION_COLUMNS
