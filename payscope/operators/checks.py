"""Stage checks as tables of (rule, violations), computed in a few aggregate jobs.

``score_bounds`` reports, per score column, how many non-null values fall below
0 or above 1 (NaN reported apart). ``scored_line_invariants`` runs the hand-over
assertions of the scored-line table. ``assert_no_violations`` turns a check
table into a failing stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_SCENARIOS = ["clean", "extreme_payment_deviation", "moderate_payment_deviation", "duplicate_like_billing"]
PRICE_SCENARIOS = ["extreme_payment_deviation", "moderate_payment_deviation"]
KNOWN_PARTITIONS = ["train", "holdout", "unassigned"]


class StageCheckError(AssertionError):
    """A stage check found violations; the stage writes nothing."""


def score_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.endswith("SCORE")]


def score_bounds(df: DataFrame, columns: Sequence[str] | None = None, low: float = 0.0, high: float = 1.0) -> DataFrame:
    """One row per score column: rows_checked, below_zero, above_one, nan_values, passed."""
    columns = list(columns) if columns is not None else score_columns(df)
    if not columns:
        raise StageCheckError("no score column found (a column whose name ends in SCORE)")
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        real = v.isNotNull() & ~F.isnan(v)
        aggs += [
            F.count_if(real).alias(f"r{i}"),
            F.count_if(real & (v < low)).alias(f"b{i}"),
            F.count_if(real & (v > high)).alias(f"a{i}"),
            F.count_if(F.isnan(v)).alias(f"n{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("score_column"),
                F.col(f"r{i}").alias("rows_checked"),
                F.col(f"b{i}").alias("below_zero"),
                F.col(f"a{i}").alias("above_one"),
                F.col(f"n{i}").alias("nan_values"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return (
        one.select(F.explode(rows).alias("s"))
        .select("s.*")
        .withColumn("passed", (F.col("below_zero") + F.col("above_one")) == 0)
    )


def assert_score_bounds(df: DataFrame, columns: Sequence[str] | None = None, high: float = 1.0) -> None:
    bad = [r for r in score_bounds(df, columns, high=high).collect() if not r.passed]
    if bad:
        raise StageCheckError(
            "score bounds broken: "
            + ", ".join(f"{r.score_column} below={r.below_zero} above={r.above_one}" for r in bad)
        )


def _count(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias("violations"))


def rule_table(rules: dict[str, DataFrame]) -> DataFrame:
    """Union one-row frames of ``violations`` into (rule, violations)."""
    out = None
    for name, frame in rules.items():
        row = frame.select(F.lit(name).alias("rule"), F.col("violations").cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def scored_line_invariants(df: DataFrame) -> DataFrame:
    """Hand-over assertions of a scored claim-line table as (rule, violations)."""
    scenario = F.col("SCENARIO_TYPE")
    unique = df.agg((F.count(F.lit(1)) - F.count_distinct("CLAIM_LINE_ID")).alias("violations"))
    multi = (
        df.where(scenario != "clean")
        .groupBy("SOURCE_CLAIM_LINE_ID")
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    part = F.col("MODEL_PARTITION")
    two = (
        df.where(part.isin("train", "holdout"))
        .groupBy("CLM_ID")
        .agg(F.count_distinct(part).alias("_k"))
        .where(F.col("_k") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    ids = df.select(F.col("CLAIM_LINE_ID").alias("SOURCE_CLAIM_LINE_ID"))
    orphan = (
        df.where(F.col("SYNTHETIC_RECORD_CREATED") == 1)
        .join(ids, ["SOURCE_CLAIM_LINE_ID"], "left_anti")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    return rule_table(
        {
            "unique_line_id": unique,
            "known_scenario": _count(df, ~scenario.isin(KNOWN_SCENARIOS)),
            "zero_payment_in_price_scenario": _count(
                df, (F.col("ORIGINAL_PMT_AMT") <= 0) & scenario.isin(PRICE_SCENARIOS)
            ),
            "multi_scenario_source": multi,
            "claim_in_two_partitions": two,
            "synthetic_without_source": orphan,
            "negative_expected": _count(df, F.col("EXPECTED_PMT_FINAL") < 0),
            "known_partition": _count(df, part.isNotNull() & ~part.isin(KNOWN_PARTITIONS)),
        }
    )


def percentile_violations(lines: DataFrame, group: str, value: str, threshold: str, p: float) -> DataFrame:
    """One row: groups whose ``threshold`` (equal on all their lines) is not the ``p`` quantile of their values."""
    v, q = F.col(value), F.col(threshold)
    slack = F.greatest(F.abs(q), F.lit(1.0)) * 1e-9
    position = F.lit(p) * (F.col("_n") - 1)
    return (
        lines.where(v.isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(v < q - slack).alias("_below"),
            F.count_if(v <= q + slack).alias("_up_to"),
        )
        .agg(
            F.count_if((F.col("_below") > F.ceil(position)) | (F.col("_up_to") < F.floor(position) + 1)).alias("violations")
        )
    )


def assert_no_violations(rules: DataFrame, stage: str) -> None:
    bad = [(r.rule, r.violations) for r in rules.collect() if r.violations]
    if bad:
        raise StageCheckError(f"{stage}: " + ", ".join(f"{k}={v}" for k, v in bad))
