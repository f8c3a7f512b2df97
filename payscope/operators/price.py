"""Payment deviation against the final expectation, and the price-risk score.

``payment_deviation`` adds residual, surge ratio and ratio columns plus the
High / Medium / Standard / Not eligible tier from clean-holdout surge
percentiles. ``price_risk`` ranks each eligible line's surge ratio and positive
residual against clean holdout lines of its segment (or all of them when the
segment has fewer than ``min_calibration`` rows) and combines both ranks into a
0-1 score with elevated / extreme tiers.

All thresholds are exact, linearly interpolated percentiles computed by
``operators.stats``; ranks come from ``operators.ranking`` - no step sorts a
whole segment in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import clean_original
from payscope.operators.checks import percentile_violations
from payscope.operators.ranking import empirical_rank_table
from payscope.operators.stats import approx_group_percentiles, group_percentiles
from payscope.session import lookup, stored_table

PRICE_SCENARIOS = ["extreme_payment_deviation", "moderate_payment_deviation"]
SCENARIO_TYPES = ["extreme_payment_deviation", "moderate_payment_deviation", "duplicate_like_billing"]

# Score weights of the two price ranks and the per-segment calibration minimum.
SURGE_WEIGHT, RESIDUAL_WEIGHT = 0.70, 0.30
MIN_SEGMENT_CALIBRATION = 30

# Scope of the calibration values of all segments together; a segment's own scope is "c:" and its key.
EVERYONE = "g"
THRESHOLDS = ["surge_p95", "surge_p99", "residual_p90", "residual_p95"]


def _segment_scope() -> Column:
    return F.concat(F.lit("c:"), F.col("STAGE4_CLUSTER_KEY"))


def deviation_signals(df: DataFrame) -> DataFrame:
    """Residual, absolute residual, surge ratio, ratio and zero flag vs EXPECTED_PMT_FINAL."""
    W, E = F.col("WORKING_PMT_AMT"), F.col("EXPECTED_PMT_FINAL")
    eligible = F.coalesce((W > 0) & (E > 0), F.lit(False))
    return df.withColumns(
        {
            "PRICE_SIGNAL_ELIGIBLE": eligible,
            "PAYMENT_RESIDUAL_FINAL": W - E,
            "ABS_PAYMENT_RESIDUAL_FINAL": F.abs(W - E),
            "RELATIVE_SURGE_RATIO_FINAL": F.when(eligible, (W - E) / E),
            "PAYMENT_RATIO_TO_EXPECTED_FINAL": F.when(eligible, W / E),
            "EXPECTED_PMT_FINAL_ZERO_FLAG": F.when(E == 0, 1).otherwise(0),
        }
    )


def deviation_thresholds(signals: DataFrame) -> DataFrame:
    """One row: P95 and P99 of clean positive holdout surge (1.0 / 2.0 when empty)."""
    cal = signals.where(
        clean_original()
        & (F.col("MODEL_PARTITION") == "holdout")
        & (F.col("ORIGINAL_PMT_AMT") > 0)
        & F.col("PRICE_SIGNAL_ELIGIBLE")
    )
    p = group_percentiles(
        cal, [], "RELATIVE_SURGE_RATIO_FINAL", {"p95": 0.95, "p99": 0.99}, count_col="_n"
    )
    return p.select(
        F.when(F.col("_n") > 0, F.col("p95")).otherwise(F.lit(1.0)).alias("SURGE_P95_THRESHOLD"),
        F.when(F.col("_n") > 0, F.col("p99")).otherwise(F.lit(2.0)).alias("SURGE_P99_THRESHOLD"),
    )


def payment_deviation(df: DataFrame) -> DataFrame:
    """Deviation signals plus PAYMENT_DEVIATION_TIER and the two thresholds on every row."""
    signals = deviation_signals(df)
    thr = deviation_thresholds(signals)
    surge = F.col("RELATIVE_SURGE_RATIO_FINAL")
    tier = (
        F.when(~F.col("PRICE_SIGNAL_ELIGIBLE"), "Not eligible")
        .when(surge >= F.col("SURGE_P99_THRESHOLD"), "High")
        .when(surge >= F.col("SURGE_P95_THRESHOLD"), "Medium")
        .otherwise("Standard")
    )
    return signals.crossJoin(F.broadcast(thr)).withColumn("PAYMENT_DEVIATION_TIER", tier)


def calibration_rows(df: DataFrame) -> DataFrame:
    """Clean holdout lines with a price signal."""
    return df.where(
        F.col("PRICE_SIGNAL_ELIGIBLE") & clean_original() & (F.col("MODEL_PARTITION") == "holdout")
    )


def calibration_values(df: DataFrame) -> DataFrame:
    """(signal, scope, value): what thresholds and ranks compare with, from the clean holdout lines of ``df``.

    Signals are ``surge`` and ``residual``. Each value counts in the scope of its segment and in that of all lines.
    ``df`` carries the columns of :func:`with_price_keys`.
    """
    signals = {"surge": "RELATIVE_SURGE_RATIO_FINAL", "residual": "STAGE4_POSITIVE_PAYMENT_RESIDUAL"}
    entries = [
        F.struct(F.lit(signal).alias("signal"), scope.alias("scope"), F.col(column).alias("value"))
        for signal, column in signals.items()
        for scope in (_segment_scope(), F.lit(EVERYONE))
    ]
    return calibration_rows(df).select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").where("scope IS NOT NULL")


def scope_thresholds(values: DataFrame, approx: bool = False) -> DataFrame:
    """Per scope of ``values``: calibration size and the four thresholds.

    ``approx`` uses one-pass approximate percentiles (rank error 0.001) instead of exact ones.
    """
    percentiles = approx_group_percentiles if approx else group_percentiles
    each = percentiles(values, ["signal", "scope"], "value", {"q90": 0.90, "q95": 0.95, "q99": 0.99}, count_col="_n")

    def pick(signal: str, c: str):
        return F.max(F.when(F.col("signal") == signal, F.col(c)))

    return each.groupBy("scope").agg(
        pick("surge", "_n").cast("long").alias("calibration_rows"),
        pick("surge", "q95").alias("surge_p95"),
        pick("surge", "q99").alias("surge_p99"),
        pick("residual", "q90").alias("residual_p90"),
        pick("residual", "q95").alias("residual_p95"),
    )


def _with_thresholds(df: DataFrame, thresholds: DataFrame, min_calibration: int) -> DataFrame:
    """``df`` with the thresholds of its segment, or those of all lines where the segment has too few calibration rows."""
    own = F.coalesce(F.col("calibration_rows"), F.lit(0)) >= min_calibration
    segments = thresholds.where(F.col("scope") != EVERYONE).select(F.col("scope").alias("_scope"), "calibration_rows", *[F.col(c).alias(f"_own_{c}") for c in THRESHOLDS])
    # One row even without any calibration row, so that no line is lost.
    everyone = thresholds.where(F.col("scope") == EVERYONE).agg(*[F.max(c).alias(f"_all_{c}") for c in THRESHOLDS])
    return (
        df.join(F.broadcast(segments), _segment_scope() == F.col("_scope"), "left")
        .crossJoin(F.broadcast(everyone))
        .withColumns(
            {
                "calibration_rows": F.coalesce(F.col("calibration_rows"), F.lit(0)).cast("long"),
                "threshold_source": F.when(own, "cluster_holdout").otherwise("global_holdout_fallback"),
                **{c: F.when(own, F.col(f"_own_{c}")).otherwise(F.col(f"_all_{c}")) for c in THRESHOLDS},
            }
        )
        .drop("_scope", *[f"_{s}_{c}" for s in ("own", "all") for c in THRESHOLDS])
    )


def price_thresholds(
    df: DataFrame, min_calibration: int = MIN_SEGMENT_CALIBRATION, approx: bool = False
) -> DataFrame:
    """Per STAGE4_CLUSTER_KEY with an eligible row: calibration size, source, four thresholds.

    ``df`` carries the columns of :func:`with_price_keys`.
    """
    keys = df.where(F.col("PRICE_SIGNAL_ELIGIBLE")).select("STAGE4_CLUSTER_KEY").distinct()
    return _with_thresholds(keys, scope_thresholds(calibration_values(df), approx), min_calibration).select(
        "STAGE4_CLUSTER_KEY", "calibration_rows", "threshold_source", *THRESHOLDS
    )


def with_price_keys(df: DataFrame) -> DataFrame:
    eligible = F.col("PRICE_SIGNAL_ELIGIBLE")
    return df.withColumns(
        {
            "STAGE4_CLUSTER_KEY": F.trim(F.col("kmeans_cluster")),
            "STAGE4_POSITIVE_PAYMENT_RESIDUAL": F.when(
                eligible, F.greatest(F.col("PAYMENT_RESIDUAL_FINAL"), F.lit(0.0))
            ),
        }
    )


def price_risk(df: DataFrame, min_calibration: int = MIN_SEGMENT_CALIBRATION) -> DataFrame:
    """Add the STAGE4_* price-risk columns to a frame with deviation signals, calibrated on its own clean holdout lines."""
    x = with_price_keys(df)
    values = calibration_values(x)
    return apply_price_calibration(x, scope_thresholds(values), values, min_calibration).withColumn(
        "IS_STAGE4_PRICE_SCENARIO", F.when(F.col("SCENARIO_TYPE").isin(PRICE_SCENARIOS), 1).otherwise(0)
    )


def apply_price_calibration(
    df: DataFrame, thresholds: DataFrame, values: DataFrame, min_calibration: int = MIN_SEGMENT_CALIBRATION, weight: str | None = None
) -> DataFrame:
    """Price-risk columns of lines with :func:`with_price_keys` columns, from a calibration made before.

    ``thresholds`` come from :func:`scope_thresholds`, ``values`` from :func:`calibration_values`; each value
    counts as often as its ``weight`` column says, or once. Labels and partitions of the lines are not read.
    """
    x = _with_thresholds(df, thresholds, min_calibration)
    scope = F.when(F.col("threshold_source") == "cluster_holdout", _segment_scope()).otherwise(F.lit(EVERYONE))
    surge, pos = F.col("RELATIVE_SURGE_RATIO_FINAL"), F.col("STAGE4_POSITIVE_PAYMENT_RESIDUAL")
    # Lines without a surge ratio have no partner. Most have no positive residual either: nothing ranks below 0. Keys of their own spread them.
    alone = F.xxhash64("CLAIM_LINE_ID").cast("string")
    x = x.withColumns(
        {
            "_ks": F.when(surge.isNotNull(), F.concat(F.lit("surge|"), scope)).otherwise(alone),
            "_kp": F.when(pos > 0, F.concat(F.lit("residual|"), scope)).otherwise(alone),
        }
    )
    eligible_rows = x.where(F.col("PRICE_SIGNAL_ELIGIBLE"))
    probes = eligible_rows.select(F.col("_ks").alias("_k"), surge.alias("value")).unionByName(
        eligible_rows.where(pos > 0).select(F.col("_kp").alias("_k"), pos.alias("value"))
    )
    keyed = values.withColumn("_k", F.concat_ws("|", "signal", "scope"))
    ranks = stored_table(empirical_rank_table(probes, keyed, "_k", "value", "_pct", mode="left", weight=weight))
    of_surge = F.col("_k").startswith("surge|")
    rs = ranks.where(of_surge).select(
        F.col("_k").alias("_ks"), F.col("value").alias("RELATIVE_SURGE_RATIO_FINAL"), F.col("_pct").alias("_pct_s")
    )
    rp = ranks.where(~of_surge).select(
        F.col("_k").alias("_kp"), F.col("value").alias("STAGE4_POSITIVE_PAYMENT_RESIDUAL"), F.col("_pct").alias("_pct_p")
    )
    x = x.join(lookup(rs), ["_ks", "RELATIVE_SURGE_RATIO_FINAL"], "left").join(
        lookup(rp), ["_kp", "STAGE4_POSITIVE_PAYMENT_RESIDUAL"], "left"
    )
    x = x.withColumn("_pct_p", F.when((pos == 0) & F.col("residual_p90").isNotNull(), 0.0).otherwise(F.col("_pct_p")))

    eligible = F.col("PRICE_SIGNAL_ELIGIBLE")
    extreme = (surge >= F.col("surge_p99")) & (pos >= F.col("residual_p95"))
    elevated = (surge >= F.col("surge_p95")) & (pos >= F.col("residual_p90"))
    tier = (
        F.when(~eligible, "not_eligible")
        .when(F.coalesce(extreme, F.lit(False)), "extreme")
        .when(F.coalesce(elevated, F.lit(False)), "elevated")
        .otherwise("standard")
    )

    def only_eligible(c):
        return F.when(eligible, c)

    out = x.withColumns(
        {
            "STAGE4_RELATIVE_SURGE_PERCENTILE": only_eligible(F.col("_pct_s")),
            "STAGE4_POSITIVE_RESIDUAL_PERCENTILE": only_eligible(F.col("_pct_p")),
            "STAGE4_PRICE_RISK_SCORE": only_eligible(
                F.lit(SURGE_WEIGHT) * F.col("_pct_s") + F.lit(RESIDUAL_WEIGHT) * F.col("_pct_p")
            ),
            "STAGE4_PRICE_TIER": tier,
            "STAGE4_THRESHOLD_SOURCE": F.when(eligible, F.col("threshold_source")).otherwise("not_eligible"),
            "STAGE4_APPLIED_SURGE_P95": only_eligible(F.col("surge_p95")),
            "STAGE4_APPLIED_SURGE_P99": only_eligible(F.col("surge_p99")),
            "STAGE4_APPLIED_RESIDUAL_P90": only_eligible(F.col("residual_p90")),
            "STAGE4_APPLIED_RESIDUAL_P95": only_eligible(F.col("residual_p95")),
        }
    ).withColumn("STAGE4_PRICE_FLAG", F.when(F.col("STAGE4_PRICE_TIER").isin("elevated", "extreme"), 1).otherwise(0))
    return out.drop("_ks", "_kp", "_pct_s", "_pct_p", "calibration_rows", "threshold_source", *THRESHOLDS)


def threshold_violations(table: DataFrame) -> DataFrame:
    """One row: scopes whose applied surge P95 is not that of the clean holdout lines of the scope.

    A scope is a segment with thresholds of its own, or all lines for segments without.
    """
    cal = calibration_rows(table).select("STAGE4_CLUSTER_KEY", "STAGE4_THRESHOLD_SOURCE", "RELATIVE_SURGE_RATIO_FINAL", "STAGE4_APPLIED_SURGE_P95")
    own = cal.where(F.col("STAGE4_THRESHOLD_SOURCE") == "cluster_holdout").withColumn("_scope", F.concat(F.lit("c:"), F.col("STAGE4_CLUSTER_KEY")))
    shared = table.where(F.col("STAGE4_THRESHOLD_SOURCE") == "global_holdout_fallback").agg(F.max("STAGE4_APPLIED_SURGE_P95").alias("STAGE4_APPLIED_SURGE_P95"))
    everyone = (
        cal.drop("STAGE4_APPLIED_SURGE_P95")
        .crossJoin(F.broadcast(shared.where(F.col("STAGE4_APPLIED_SURGE_P95").isNotNull())))
        .withColumn("_scope", F.lit("g"))
    )
    return percentile_violations(own.unionByName(everyone), "_scope", "RELATIVE_SURGE_RATIO_FINAL", "STAGE4_APPLIED_SURGE_P95", 0.95)


PRICE_RISK_COLUMNS = [
    "CLAIM_LINE_ID",
    "STAGE4_CLUSTER_KEY",
    "STAGE4_POSITIVE_PAYMENT_RESIDUAL",
    "STAGE4_RELATIVE_SURGE_PERCENTILE",
    "STAGE4_POSITIVE_RESIDUAL_PERCENTILE",
    "STAGE4_PRICE_RISK_SCORE",
    "STAGE4_PRICE_TIER",
    "STAGE4_PRICE_FLAG",
    "STAGE4_THRESHOLD_SOURCE",
    "STAGE4_APPLIED_SURGE_P95",
    "STAGE4_APPLIED_SURGE_P99",
    "STAGE4_APPLIED_RESIDUAL_P90",
    "STAGE4_APPLIED_RESIDUAL_P95",
]

DEVIATION_COLUMNS = [
    "CLAIM_LINE_ID",
    "PRICE_SIGNAL_ELIGIBLE",
    "PAYMENT_RESIDUAL_FINAL",
    "ABS_PAYMENT_RESIDUAL_FINAL",
    "RELATIVE_SURGE_RATIO_FINAL",
    "PAYMENT_RATIO_TO_EXPECTED_FINAL",
    "EXPECTED_PMT_FINAL_ZERO_FLAG",
    "PAYMENT_DEVIATION_TIER",
]
