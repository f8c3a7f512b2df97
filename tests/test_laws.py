"""Laws of the sampling, review, memo and storage operators on small hand-built rows."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

from payscope.operators import memos
from payscope.sources.sinks import export_table


def _packet(spark, **over):
    base = {
        "CLAIM_LINE_ID": "L1", "CLM_ID": "C1", "HCPCS_CD_1": "Y0214", "STAGE5_CLUSTER_KEY": "0",
        "WORKING_PMT_AMT": 100.0, "EXPECTED_PMT_FINAL": 50.0, "PAYMENT_RESIDUAL_FINAL": 50.0,
        "RELATIVE_SURGE_RATIO_FINAL": 1.0, "PAYMENT_RATIO_TO_EXPECTED_FINAL": 2.0,
        "STAGE4_PRICE_RISK_SCORE": 0.97, "STAGE4_PRICE_TIER": "elevated", "STAGE5_IF_RISK_SCORE": 0.9,
        "STAGE5_IF_TIER": "standard", "STAGE6_ENSEMBLE_RISK_SCORE": 0.94, "AUDIT_PRIORITY_SCORE": 94.0,
        "STAGE6_AUDIT_TIER": "elevated", "STAGE6_FUSION_SOURCE": "stage4_and_stage5",
        "STAGE6_DATA_QUALITY_REVIEW": False, "STAGE5_MISSING_HCPCS_FLAG": 0,
    }
    base.update(over)
    types = {bool: "boolean", int: "int", float: "double", str: "string"}
    schema = ", ".join(f"{k} {types.get(type(v), 'string')}" for k, v in base.items())
    return spark.createDataFrame([tuple(base.values())], schema)


# Memo texts below are made up for the test.
GOOD = {
    "review_recommendation": "Prioritize for payment-integrity analyst review.",
    "priority_summary": "Payment is twice the expected amount.",
    "evidence": [{"signal": "Payment Deviation", "finding": "Ratio 2.0x.", "source_fields": ["payment_ratio_to_expected"]}],
    "recommended_checks": ["Compare with other lines of the claim."],
    "data_quality_status": "ok",
    "limitations": "Scores support human review only.",
}


def _memo_rows(spark, texts):
    rows = [(i, "L1", "writer", dt.datetime(2011, 1, 1), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "memo_id long, CLAIM_LINE_ID string, model_name string, generated_at timestamp, memo_text string")


def test_memo_parsing_rejects_bad_texts(spark):
    bad_type = dict(GOOD, recommended_checks="none")
    missing = {k: v for k, v in GOOD.items() if k != "limitations"}
    texts = [json.dumps(GOOD), None, "", json.dumps(GOOD)[:40], "Here it is: " + json.dumps(GOOD), "```json\n" + json.dumps(GOOD) + "\n```",
             json.dumps(bad_type), json.dumps(missing), json.dumps(dict(GOOD, extra=1))]
    got = memos.parse_memos(_memo_rows(spark, texts)).orderBy("memo_id").toPandas()
    assert got["parse_ok"].tolist() == [True, False, False, False, False, False, False, False, True]
    assert got["parse_error"].isna().tolist() == got["parse_ok"].tolist()
    assert got.loc[0, "evidence_count"] == 1


def test_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", dt.datetime(2009, 1, 2, 3, 4, 5), 1.5), ("b", None, None)], "CLAIM_LINE_ID string, WORKING_FROM_DT timestamp, WORKING_PMT_AMT double"
    )
    pq, csv = str(tmp_path / "p"), str(tmp_path / "c")
    stored = export_table(df, pq, csv).orderBy("CLAIM_LINE_ID").collect()
    assert stored[0].WORKING_FROM_DT == "2009-01-02 03:04:05" and stored[1].WORKING_FROM_DT is None
    back = spark.read.option("header", True).csv(csv).orderBy("CLAIM_LINE_ID").collect()
    assert back[0].WORKING_FROM_DT == "2009-01-02 03:04:05"
    export_table(df.limit(1), pq, csv)
    assert spark.read.parquet(pq).count() == 1
