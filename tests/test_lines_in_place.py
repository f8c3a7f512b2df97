"""Wide claim lines are neither sorted nor dealt out anew where small tables decide about them."""

from threading import Barrier
from types import SimpleNamespace

from payscope.operators import  segment
from payscope.operators.multivariate import forest_risk
from payscope.operators.price import payment_deviation, price_risk


def test_profile_looks_segments_up(spark):
    lines = spark.range(40).selectExpr("CAST(id % 4 AS STRING) AS ORIGINAL_PROVIDER_NPI", "'A' AS ORIGINAL_HCPCS_CD", "10D AS ORIGINAL_PMT_AMT")
    segments = spark.range(3).selectExpr("CAST(id AS STRING) AS ORIGINAL_PROVIDER_NPI", "CAST(id % 2 AS STRING) AS segment")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        profile = segment.segment_profile(lines, segments)
        assert "SortMergeJoin [ORIGINAL_PROVIDER_NPI" not in profile._jdf.queryExecution().executedPlan().toString()
        assert {r.segment: r.claim_line_count for r in profile.collect()} == {"0": 30, "1": 10}
    finally:
        spark.conf.set(threshold, before)


def test_seeds_are_fitted_side_by_side(spark, monkeypatch):
    both = Barrier(2, timeout=60)

    class Fit:
        def __init__(self, seed, **_):
            self.seed = seed

        def fit(self, _):
            both.wait()
            return SimpleNamespace(summary=SimpleNamespace(trainingCost=-self.seed), clusterCenters=lambda: [[float(self.seed)], [0.0]])

    monkeypatch.setattr(segment, "KMeans", Fit)
    features = spark.range(5).selectExpr("CAST(id AS DOUBLE) AS x")
    model, _, relabel = segment.fit_segments(features, k=2, seeds=(1, 2), columns=["x"])
    assert model.clusterCenters()[0] == [2.0] and relabel == {1: 0, 0: 1}


def test_risks_are_looked_up(spark):
    lines = spark.range(80).selectExpr(
        "CAST(id AS STRING) AS CLAIM_LINE_ID", "CAST(id AS STRING) AS SOURCE_CLAIM_LINE_ID", "'0' AS kmeans_cluster", "'A' AS HCPCS_CD_1",
        "CAST(id + 1 AS DOUBLE) AS ORIGINAL_PMT_AMT", "CAST(id + 1 AS DOUBLE) AS WORKING_PMT_AMT", "10D AS EXPECTED_PMT_FINAL",
        "'holdout' AS MODEL_PARTITION", "0 AS IS_ANOMALY_INJECTED", "0 AS SYNTHETIC_RECORD_CREATED", "'clean' AS SCENARIO_TYPE",
        "id / 80 AS STAGE5_IF_RAW_ANOMALY_SCORE", "'cluster_specific' AS STAGE5_MODEL_SOURCE",
    )
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        table = forest_risk(price_risk(payment_deviation(lines)))
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" not in plan and "SortMergeJoin" not in plan
        rows = {r.CLAIM_LINE_ID: r for r in table.collect()}
        assert len(rows) == 80 and rows["79"].STAGE4_RELATIVE_SURGE_PERCENTILE == 79 / 80 and rows["79"].STAGE5_IF_RISK_SCORE == 1.0
    finally:
        spark.conf.set(threshold, before)
