"""Results of whole stages and of reports that SQL does not state, worked out again by other means."""

import pytest
from payscope.plans import  scored_queries


def test_approximate_thresholds_keep_their_rank_error(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/scored_lines.parquet").toPandas()
    clean = (lines["SYNTHETIC_RECORD_CREATED"] == 0) & (lines["IS_ANOMALY_INJECTED"] == 0) & (lines["MODEL_PARTITION"] == "holdout")
    lines = lines[clean & (lines["WORKING_PMT_AMT"] > 0) & (lines["EXPECTED_PMT_FINAL"] > 0)]
    residual = lines["WORKING_PMT_AMT"] - lines["EXPECTED_PMT_FINAL"]
    values = {"surge": residual / lines["EXPECTED_PMT_FINAL"], "residual": residual.clip(lower=0)}
    rows = scored_queries.approx_price_thresholds(spark, sf001).collect()
    assert {r.STAGE4_CLUSTER_KEY for r in rows if r.threshold_source == "cluster_holdout"}
    for r in rows:
        own = lines["kmeans_cluster"].str.strip() == r.STAGE4_CLUSTER_KEY
        assert r.calibration_rows == own.sum() and (r.threshold_source == "cluster_holdout") == (own.sum() >= 30)
        for name, share in (("surge_p95", 0.95), ("surge_p99", 0.99), ("residual_p90", 0.90), ("residual_p95", 0.95)):
            compared = values[name.split("_")[0]]
            compared = compared[own] if own.sum() >= 30 else compared
            error = 0.001 + 1 / len(compared)
            assert (compared < r[name]).mean() - error <= share <= (compared <= r[name]).mean() + error
