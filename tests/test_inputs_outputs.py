"""Inputs with other columns than declared, unreadable numbers, CSV output, memo texts and missing peers."""

import pytest
from pyspark.sql import functions as F

from payscope.functions.columns import clean_double
from payscope.operators.memos import parse_memos
from payscope.plans import scored_queries
from payscope.plans.store import input_fingerprint
from payscope.sources.sinks import write_csv


def test_undeclared_score_column_is_checked(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/scored_lines.parquet").withColumn("NEW_SCORE", F.lit(7.0))
    lines.write.parquet(f"{tmp_path}/scored_lines.parquet")
    assert "NEW_SCORE" in str(scored_queries.score_bounds_validation(spark, str(tmp_path)).collect())


def test_only_decimal_numbers_are_amounts(spark):
    texts = ["12.5", " -3 ", "1e2", ".5", "12d", "0x1p3", "NaN", "", None, "1,2"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_double("t", 0.0)).collect()
    assert [r[0] for r in rows] == [12.5, -3.0, 100.0, 0.5, 0, 0, 0, 0, 0, 0]


def test_csv_keeps_outer_spaces(spark, tmp_path):
    write_csv(spark.createDataFrame([(" 1 ",)], "segment string"), f"{tmp_path}/out")
    assert spark.read.csv(f"{tmp_path}/out", header=True).first()[0] == " 1 "


def test_changed_csv_input_has_another_fingerprint(spark, tmp_path):
    path = tmp_path / "carrier_lines.csv"
    path.write_text("a\n1\n")
    first = input_fingerprint(spark, [f"{tmp_path}/carrier_lines.parquet"])
    path.write_text("a\n1\n2\n")
    assert input_fingerprint(spark, [f"{tmp_path}/carrier_lines.parquet"]) != first


def test_memo_is_one_object_and_nothing_else(spark):
    # Made-up memo texts.
    good = '{"review_recommendation":"a","priority_summary":"b","data_quality_status":"c","limitations":"d","recommended_checks":[],"evidence":[]}'
    texts = [good, f" {good} ", good + good, good + " then {x}", f"{good},{good}", None]
    memos = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "memo_id long, memo_text string")
    assert [r.parse_ok for r in parse_memos(memos).orderBy("memo_id").collect()] == [True, True, False, False, False, False]
