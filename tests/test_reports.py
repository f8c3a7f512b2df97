"""Reports on small rows whose answers are worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from payscope.operators.evaluate import welch_test
from payscope.plans.scored_queries import claim_review_batch


def test_welch_statistics(spark):
    clean, extreme = [0.1, 0.2, 0.4, 0.5], [0.7, 0.9, 0.8]
    rows = [("clean", 0, "holdout", s) for s in clean] + [("extreme_payment_deviation", 1, "holdout", s) for s in extreme]
    rows += [("clean", 0, "train", 0.99), ("clean", 0, "holdout", None)]
    lines = spark.createDataFrame(rows, "SCENARIO_TYPE string, IS_ANOMALY_INJECTED int, STAGE5_PARTITION string, STAGE5_IF_RISK_SCORE double")
    got = {r.group: r for r in welch_test(lines.selectExpr("*", "0 AS SYNTHETIC_RECORD_CREATED", "0 AS STAGE5_MISSING_HCPCS_FLAG")).collect()}
    assert set(got) == {"extreme_payment", "all_injected"}
    row = got["extreme_payment"]
    a, b = np.var(clean, ddof=1) / 4, np.var(extreme, ddof=1) / 3
    t, dof = (np.mean(clean) - np.mean(extreme)) / np.sqrt(a + b), (a + b) ** 2 / (a**2 / 3 + b**2 / 2)
    x = np.linspace(-abs(t), abs(t), 200_001)
    density = (1 + x**2 / dof) ** (-(dof + 1) / 2)
    wide = np.tan(np.linspace(-np.pi / 2 + 1e-9, np.pi / 2 - 1e-9, 2_000_001))
    total = np.trapezoid((1 + wide**2 / dof) ** (-(dof + 1) / 2), wide)
    assert (row.n_clean, row.n_group) == (4, 3)
    assert row.t_stat == pytest.approx(t) and row.dof == pytest.approx(dof)
    assert row.p_value == pytest.approx(1 - np.trapezoid(density, x) / total, abs=1e-4)
    assert row.cohens_d == pytest.approx((np.mean(extreme) - np.mean(clean)) / np.sqrt((4 * a + 3 * b) / 2))


def test_welch_without_variance_is_null(spark):
    rows = [("clean", 0, 0.5)] * 3 + [("extreme_payment_deviation", 1, 0.5)] * 3
    lines = spark.createDataFrame(rows, "SCENARIO_TYPE string, IS_ANOMALY_INJECTED int, STAGE5_IF_RISK_SCORE double")
    got = welch_test(lines.selectExpr("*", "'holdout' AS STAGE5_PARTITION", "0 AS SYNTHETIC_RECORD_CREATED", "0 AS STAGE5_MISSING_HCPCS_FLAG"))
    assert {(r.t_stat, r.cohens_d) for r in got.collect()} == {(None, None)}


def test_review_records_copy_writer_and_time(spark, sf0001):
    records = claim_review_batch(spark, sf0001).select("memo_id", "model_name", "generated_at")
    memos = spark.read.parquet(f"{sf0001}/review_memos.parquet").select("memo_id", "model_name", "generated_at")
    assert records.count() > 0 and records.exceptAll(memos).isEmpty()
