"""Score fusion and audit tiers.

``fuse_scores`` combines the price and multivariate risk scores (0.55 / 0.45,
one-sided when only one exists) into STAGE6_ENSEMBLE_RISK_SCORE and a 0-100
AUDIT_PRIORITY_SCORE, routing data-quality lines out of scoring.
``audit_tiers`` sets standard / elevated / extreme from the 95th and 99th
percentiles of clean holdout ensemble scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import clean_original
from payscope.operators.stats import group_percentiles

PRICE_WEIGHT, MULTIVARIATE_WEIGHT = 0.55, 0.45


def fuse_scores(df: DataFrame, data_quality_flag: str | None = None) -> DataFrame:
    """Needs STAGE4_PRICE_RISK_SCORE, STAGE5_IF_RISK_SCORE, STAGE5_MISSING_HCPCS_FLAG.

    ``data_quality_flag`` names an extra 0/1 column that also routes a line to
    data-quality review when present.
    """
    price, multi = F.col("STAGE4_PRICE_RISK_SCORE"), F.col("STAGE5_IF_RISK_SCORE")
    has_price, has_multi = price.isNotNull(), multi.isNotNull()
    routed = (F.coalesce(F.col("STAGE5_MISSING_HCPCS_FLAG"), F.lit(0)) == 1) | (~has_price & ~has_multi)
    if data_quality_flag and data_quality_flag in df.columns:
        routed = routed | (F.coalesce(F.col(data_quality_flag), F.lit(0)) == 1)
    score = (
        F.when(routed, F.lit(None).cast("double"))
        .when(has_price & has_multi, F.lit(PRICE_WEIGHT) * price + F.lit(MULTIVARIATE_WEIGHT) * multi)
        .when(has_price, price)
        .otherwise(multi)
    )
    source = (
        F.when(routed, "not_scored")
        .when(has_price & has_multi, "stage4_and_stage5")
        .when(has_price, "stage4_only")
        .otherwise("stage5_only")
    )
    return df.withColumns(
        {
            "STAGE6_STAGE4_AVAILABLE": has_price,
            "STAGE6_STAGE5_AVAILABLE": has_multi,
            "STAGE6_DATA_QUALITY_REVIEW": routed,
            "STAGE6_ENSEMBLE_RISK_SCORE": score,
            "STAGE6_FUSION_SOURCE": source,
        }
    ).withColumn("AUDIT_PRIORITY_SCORE", F.col("STAGE6_ENSEMBLE_RISK_SCORE") * F.lit(100.0))


def audit_thresholds(df: DataFrame, partition_col: str = "STAGE5_PARTITION") -> DataFrame:
    """One row: audit_p95, audit_p99 from clean holdout scores, else all clean scored rows."""
    score = F.col("STAGE6_ENSEMBLE_RISK_SCORE")
    base = df.where(clean_original() & score.isNotNull())
    primary = base.where((F.col(partition_col) == "holdout") & ~F.col("STAGE6_DATA_QUALITY_REVIEW"))
    stacked = primary.select(F.lit("a").alias("_set"), score.alias("_s")).unionByName(
        base.select(F.lit("b").alias("_set"), score.alias("_s"))
    )
    p = group_percentiles(stacked, ["_set"], "_s", {"p95": 0.95, "p99": 0.99}, count_col="_n")
    one = p.agg(
        F.max(F.when(F.col("_set") == "a", F.col("_n"))).alias("_na"),
        F.max(F.when(F.col("_set") == "a", F.col("p95"))).alias("_a95"),
        F.max(F.when(F.col("_set") == "a", F.col("p99"))).alias("_a99"),
        F.max(F.when(F.col("_set") == "b", F.col("p95"))).alias("_b95"),
        F.max(F.when(F.col("_set") == "b", F.col("p99"))).alias("_b99"),
    )
    use_a = F.coalesce(F.col("_na"), F.lit(0)) > 0
    return one.select(
        F.when(use_a, F.col("_a95")).otherwise(F.col("_b95")).alias("audit_p95"),
        F.when(use_a, F.col("_a99")).otherwise(F.col("_b99")).alias("audit_p99"),
    )


def audit_tiers(df: DataFrame, partition_col: str = "STAGE5_PARTITION", thresholds: DataFrame | None = None) -> DataFrame:
    """Tiers by ``thresholds``, a row from :func:`audit_thresholds`; by default that of ``df`` itself."""
    score = F.col("STAGE6_ENSEMBLE_RISK_SCORE")
    thr = audit_thresholds(df, partition_col) if thresholds is None else thresholds
    scored = score.isNotNull()
    tier = (
        F.when(~scored, "not_scored")
        .when(score >= F.col("audit_p99"), "extreme")
        .when(score >= F.col("audit_p95"), "elevated")
        .otherwise("standard")
    )
    return (
        df.crossJoin(F.broadcast(thr))
        .withColumns(
            {
                "STAGE6_THRESHOLD_SOURCE": F.when(scored, "clean_holdout_percentile").otherwise("not_scored"),
                "STAGE6_AUDIT_TIER": tier,
            }
        )
        .withColumn("STAGE6_AUDIT_FLAG", F.when(F.col("STAGE6_AUDIT_TIER").isin("elevated", "extreme"), 1).otherwise(0))
    )


FUSION_COLUMNS = [
    "CLAIM_LINE_ID",
    "STAGE6_STAGE4_AVAILABLE",
    "STAGE6_STAGE5_AVAILABLE",
    "STAGE6_DATA_QUALITY_REVIEW",
    "STAGE6_ENSEMBLE_RISK_SCORE",
    "STAGE6_FUSION_SOURCE",
    "AUDIT_PRIORITY_SCORE",
]

AUDIT_TIER_COLUMNS = [
    "CLAIM_LINE_ID",
    "STAGE6_THRESHOLD_SOURCE",
    "STAGE6_AUDIT_TIER",
    "STAGE6_AUDIT_FLAG",
    "audit_p95",
    "audit_p99",
]
