"""Multivariate risk: partition repair and calibration of raw outlier scores.

``repair_partition`` fills a missing MODEL_PARTITION from the line a synthetic
copy came from (a lookup that only carries the needed source lines, so the
join side stays as small as the number of gaps). ``forest_risk`` turns raw
isolation-forest scores into 0-1 risk percentiles against clean holdout scores
of the same segment model (when that pool has more than ``min_pool`` rows) or of
the whole pool, with elevated / extreme tiers and the missing-procedure route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import clean_original, missing_procedure, nan_to_null
from payscope.operators.ranking import empirical_rank_table
from payscope.session import lookup, stored_table

MIN_SEGMENT_POOL = 50
ELEVATED_CUT, EXTREME_CUT = 0.95, 0.99


def repair_partition(df: DataFrame, out: str = "STAGE5_PARTITION") -> DataFrame:
    """``out`` = MODEL_PARTITION, else the partition of the SOURCE_CLAIM_LINE_ID line, else 'holdout'."""
    gaps = df.where(F.col("MODEL_PARTITION").isNull()).select(F.col("SOURCE_CLAIM_LINE_ID").alias("_src")).distinct()
    sources = (
        df.select(F.col("CLAIM_LINE_ID").alias("_src"), F.col("MODEL_PARTITION").alias("_src_part"))
        .where(F.col("_src_part").isNotNull())
        .join(gaps, ["_src"], "left_semi")
        .groupBy("_src")
        .agg(F.min("_src_part").alias("_src_part"))
    )
    joined = df.join(lookup(stored_table(sources)), F.col("SOURCE_CLAIM_LINE_ID") == F.col("_src"), "left")
    return joined.withColumn(
        out, F.coalesce(F.col("MODEL_PARTITION"), F.col("_src_part"), F.lit("holdout"))
    ).drop("_src", "_src_part")


def with_forest_keys(df: DataFrame) -> DataFrame:
    """``df`` with STAGE5_CLUSTER_KEY, STAGE5_MISSING_HCPCS_FLAG and the raw outlier score without NaN (``_raw``)."""
    return df.withColumns(
        {
            "STAGE5_CLUSTER_KEY": F.trim(F.col("kmeans_cluster")),
            "STAGE5_MISSING_HCPCS_FLAG": F.when(missing_procedure("HCPCS_CD_1"), 1).otherwise(0),
            "_raw": nan_to_null("STAGE5_IF_RAW_ANOMALY_SCORE"),
        }
    )


def score_pools(df: DataFrame) -> tuple[DataFrame, str]:
    """(_rk, _raw) of the clean scores that risks are ranked against, and whether they are ``holdout`` or ``training`` lines.

    ``df`` carries the columns of :func:`with_forest_keys` and STAGE5_PARTITION. Without clean holdout lines all clean lines
    count. Every score is in the pool ``g``; scores of a segment's own forest are in that of the segment as well.
    """
    clean = df.where(clean_original() & (F.col("STAGE5_MISSING_HCPCS_FLAG") == 0) & F.col("_raw").isNotNull())
    pool, name = clean.where(F.col("STAGE5_PARTITION") == "holdout"), "holdout"
    if pool.isEmpty():
        pool, name = clean, "training"
    own = F.when(F.col("STAGE5_MODEL_SOURCE") == "cluster_specific", F.concat(F.lit("c:"), F.col("STAGE5_CLUSTER_KEY")))
    return pool.select(F.explode(F.array(own, F.lit("g"))).alias("_rk"), "_raw").where("_rk IS NOT NULL"), name


def forest_risk(df: DataFrame, min_pool: int = MIN_SEGMENT_POOL) -> DataFrame:
    """Add STAGE5_* calibration columns to a frame with STAGE5_IF_RAW_ANOMALY_SCORE.

    Needs HCPCS_CD_1, kmeans_cluster, STAGE5_MODEL_SOURCE, the labels and
    MODEL_PARTITION / SOURCE_CLAIM_LINE_ID for the partition repair.
    """
    x = with_forest_keys(repair_partition(df))
    return apply_score_pools(x, *score_pools(x), min_pool)


def apply_score_pools(df: DataFrame, pools: DataFrame, pool_name: str, min_pool: int = MIN_SEGMENT_POOL, weight: str | None = None) -> DataFrame:
    """Risk, tier and flag of lines with :func:`with_forest_keys` columns, from the pools of :func:`score_pools`.

    A score of ``pools`` counts as often as its ``weight`` column says, or once. Labels and partitions of the lines are not read.
    """
    key = F.col("STAGE5_CLUSTER_KEY")
    present = F.col("STAGE5_MISSING_HCPCS_FLAG") == 0
    own_source = F.coalesce(F.col("STAGE5_MODEL_SOURCE") == "cluster_specific", F.lit(False))
    big = (
        pools.where(F.col("_rk") != "g")
        .groupBy(F.col("_rk").alias("_own"))
        .agg(F.sum(F.col(weight) if weight else F.lit(1)).alias("_n"))
        .where(F.col("_n") > min_pool)
        .select("_own", F.lit(True).alias("_own_pool"))
    )
    x = df.join(F.broadcast(big), F.concat(F.lit("c:"), key) == F.col("_own"), "left").drop("_own")
    uses_own = own_source & F.coalesce(F.col("_own_pool"), F.lit(False))
    # Lines without a score have no rank to look up; keys of their own spread them.
    alone = F.when(F.col("_raw").isNull(), F.xxhash64("CLAIM_LINE_ID").cast("string"))
    x = x.withColumn("_rk", F.coalesce(alone, F.when(uses_own, F.concat(F.lit("c:"), key)).otherwise(F.lit("g"))))

    scorable = present & F.col("_raw").isNotNull()
    probes = x.where(scorable).select("_rk", "_raw")
    ranks = empirical_rank_table(probes, pools, "_rk", "_raw", "_risk", mode="mean", weight=weight)
    x = x.join(lookup(stored_table(ranks)), ["_rk", "_raw"], "left")

    risk = F.col("_risk")
    tier = (
        F.when(~present, "data_quality_review")
        .when(F.col("_raw").isNull(), "not_scored")
        .when(risk >= EXTREME_CUT, "extreme")
        .when(risk >= ELEVATED_CUT, "elevated")
        .otherwise("standard")
    )
    source = (
        F.when(~present, "not_applicable")
        .when(F.col("_raw").isNull(), "unassigned")
        .when(uses_own, F.concat(F.lit("cluster_"), key, F.lit(f"_{pool_name}")))
        .otherwise(f"global_{pool_name}_fallback")
    )
    out = x.withColumns(
        {
            "STAGE5_IF_RISK_SCORE": F.when(scorable, risk),
            "STAGE5_IF_TIER": tier,
            "STAGE5_SCORE_THRESHOLD_SOURCE": source,
        }
    ).withColumn("STAGE5_IF_FLAG", F.when(F.col("STAGE5_IF_TIER").isin("elevated", "extreme"), 1).otherwise(0))
    return out.drop("_rk", "_raw", "_risk", "_own_pool")


def calibration_violations(table: DataFrame) -> DataFrame:
    """One row: segments whose clean holdout lines, ranked among themselves, do not average the middle rank."""
    own = table.where(
        clean_original() & (F.col("STAGE5_PARTITION") == "holdout") & F.col("STAGE5_SCORE_THRESHOLD_SOURCE").rlike("^cluster_.*_holdout$")
    )
    middle = (F.col("_n") + 1) / (2 * F.col("_n"))
    return (
        own.groupBy("STAGE5_SCORE_THRESHOLD_SOURCE")
        .agg(F.count("STAGE5_IF_RISK_SCORE").alias("_n"), F.avg("STAGE5_IF_RISK_SCORE").alias("_mean"))
        .agg(F.count_if(F.abs(F.col("_mean") - middle) > 1e-6).alias("violations"))
    )


FOREST_CALIBRATION_COLUMNS = [
    "CLAIM_LINE_ID",
    "STAGE5_CLUSTER_KEY",
    "STAGE5_MISSING_HCPCS_FLAG",
    "STAGE5_IF_RISK_SCORE",
    "STAGE5_SCORE_THRESHOLD_SOURCE",
    "STAGE5_IF_TIER",
    "STAGE5_IF_FLAG",
]
