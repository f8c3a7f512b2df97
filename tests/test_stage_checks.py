"""Stage checks fail on tables whose thresholds or scores come from other lines than clean holdout."""

import pytest
from pyspark.sql import functions as F

from payscope.operators.checks import StageCheckError, assert_score_bounds, percentile_violations
from payscope.operators.multivariate import calibration_violations, forest_risk
from payscope.operators.price import threshold_violations
from payscope.plans.audit import price_stage


def _violations(frame):
    return frame.first().violations


def test_percentile_of_other_lines_is_found(spark):
    lines = spark.range(101).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    assert _violations(percentile_violations(lines.withColumn("q", F.lit(95.0)), "g", "v", "q", 0.95)) == 0
    assert _violations(percentile_violations(lines.withColumn("q", F.lit(90.0)), "g", "v", "q", 0.95)) == 1


def test_price_thresholds_are_those_of_clean_holdout(spark, sf0001):
    table = price_stage(spark.read.parquet(f"{sf0001}/scored_lines.parquet"))
    assert _violations(threshold_violations(table)) == 0
    raised = table.withColumn("STAGE4_APPLIED_SURGE_P95", F.col("STAGE4_APPLIED_SURGE_P95") + 5)
    assert _violations(threshold_violations(raised)) > 0


def _forest_lines(spark, partition, n=60):
    return spark.range(n).selectExpr(
        "concat('L', id) AS CLAIM_LINE_ID", "concat('L', id) AS SOURCE_CLAIM_LINE_ID", f"'{partition}' AS MODEL_PARTITION",
        "'0' AS kmeans_cluster", "'A' AS HCPCS_CD_1", "id / 100D AS STAGE5_IF_RAW_ANOMALY_SCORE",
        "'cluster_specific' AS STAGE5_MODEL_SOURCE", "0 AS SYNTHETIC_RECORD_CREATED", "0 AS IS_ANOMALY_INJECTED",
    )


def test_forest_scores_are_ranks_among_clean_holdout(spark):
    table = forest_risk(_forest_lines(spark, "holdout"))
    assert _violations(calibration_violations(table)) == 0
    assert _violations(calibration_violations(table.withColumn("STAGE5_IF_RISK_SCORE", F.col("STAGE5_IF_RISK_SCORE") / 2))) == 1


def test_training_scores_stand_in_for_missing_holdout(spark):
    rows = forest_risk(_forest_lines(spark, "train")).orderBy("STAGE5_IF_RAW_ANOMALY_SCORE").collect()
    assert {r.STAGE5_SCORE_THRESHOLD_SOURCE for r in rows} == {"cluster_0_training"}
    assert rows[-1].STAGE5_IF_RISK_SCORE == 1.0 and rows[-1].STAGE5_IF_TIER == "extreme" and rows[0].STAGE5_IF_TIER == "standard"


def test_score_beyond_one_stops_the_stage(spark):
    with pytest.raises(StageCheckError, match="A_SCORE"):
        assert_score_bounds(spark.createDataFrame([(0.5,), (1.5,)], "A_SCORE double"))
