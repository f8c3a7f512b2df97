"""Exact ranks and running totals that never put an unbounded group in one task.

``running_total`` sums a weight over a total order of rows, optionally restarting
per group. Rows are range-partitioned on (group, order) and stored with a
reliable checkpoint (range bounds are sampled, so a recomputation could move
rows between partitions); an Arrow batch pass takes running sums per partition,
and a small (partition, group) table adds the totals of all earlier partitions.
A hot group is spread over many partitions.

``value_positions`` does the same for distinct values with counts: values fall into fixed slices of about a thousandth of their
size, a window sums within each (group, slice), and the totals of lower slices
are added from a table with one row per (group, slice).

``global_rank`` numbers rows 1..n, ``empirical_rank`` ranks values against a
calibration set of the same key (share strictly below, or the mean of the
below and at-or-below shares). Each has one plan, whatever the size of its input.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.session import lookup, reliable_checkpoint, shuffle_partitions, stored_table

_GRP, _PID, _LOCAL, _OFF, _W = "_rt_grp", "_rt_pid", "_rt_local", "_rt_off", "_rt_w"


# Slices per doubling of a value; exponents of doubles lie between these bounds.
SLICES_PER_OCTAVE = 1024
LOWEST_EXPONENT, HIGHEST_EXPONENT = -1075, 1024


def value_slice(value: Column) -> Column:
    """Number of the fixed slice that holds ``value``; never falls as the value grows (NaN counts as largest)."""
    v = value.cast("double")
    exponent = F.least(F.log2(F.abs(v)), F.lit(float(HIGHEST_EXPONENT)))
    size = F.floor((exponent - LOWEST_EXPONENT) * SLICES_PER_OCTAVE) + 1
    return F.when(v == 0, F.lit(0)).when(v < 0, -size).otherwise(size).cast("long")


def value_positions(counts: DataFrame, keys: Sequence[str], value: str, weight: str, below: str, total: str) -> DataFrame:
    """Add ``below`` (weight of smaller values of the group) and ``total`` (weight of the group).

    ``counts`` has one row per (keys, value) and no null values; null keys are groups like any other.
    """
    keys = list(keys)
    # Stored, because it is read twice below: chained ranks would otherwise double their input's plan each time.
    counts = stored_table(counts)
    sliced = counts.withColumn("_vp_slice", value_slice(F.col(value)))
    group = Window.partitionBy(*[f"_vp_{i}" for i in range(len(keys))])
    lower = group.orderBy("_vp_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(*[F.col(k).alias(f"_vp_{i}") for i, k in enumerate(keys)], F.col("_vp_slice").alias("_vp_s"))
        .agg(F.sum(weight).alias("_vp_w"))
        .withColumns({"_vp_lower": F.coalesce(F.sum("_vp_w").over(lower), F.lit(0)), total: F.sum("_vp_w").over(group)})
        .drop("_vp_w")
    )
    inside = Window.partitionBy(*keys, "_vp_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    summed = sliced.withColumn("_vp_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    same = F.col("_vp_slice") == F.col("_vp_s")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_vp_{i}"))
    # A group has some ten thousand slices at most, so looking them up leaves the values where they are.
    return summed.join(lookup(stored_table(offsets)), same, "inner").select(
        *counts.columns, (F.col("_vp_lower") + F.col("_vp_inside")).cast("long").alias(below), F.col(total).cast("long").alias(total)
    )


def _local_cumsum(pdf_iter, weight: str):
    """Running sum per group within one stored partition (rows arrive in stored order)."""
    carry_key, carry = None, 0
    for pdf in pdf_iter:
        if pdf.empty:
            yield pdf.assign(**{_LOCAL: pd.Series([], dtype="int64")})
            continue
        grp = pdf[_GRP]
        starts = grp.ne(grp.shift())
        run = starts.cumsum()
        local = pdf[weight].astype("int64").groupby(run).cumsum()
        if carry_key is not None and grp.iloc[0] == carry_key:
            local = local + (run == 1).astype("int64") * carry
        carry_key, carry = grp.iloc[-1], int(local.iloc[-1])
        yield pdf.assign(**{_LOCAL: local.astype("int64")})


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    partition_cols: Sequence[str] = (),
    weight: str | None = None,
    out: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``weight`` (1 per row if None).

    ``order`` must be a total order within each group for the result to be
    unique (ties are fine where tied rows carry interchangeable values).
    """
    partition_cols = list(partition_cols)
    if weight is None:
        df = df.withColumn(_W, F.lit(1).cast("long"))
        weight_col = _W
    else:
        weight_col = weight
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    grp = F.to_json(F.struct(*[F.col(c) for c in partition_cols])) if partition_cols else F.lit("")
    keyed = df.withColumn(_GRP, grp)
    sort_cols = [F.col(_GRP).asc()] + list(order)
    ranged = keyed.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    # The partition id is taken on the scan of the stored partitions itself: a
    # task's own id can differ when the result is later part of a union.
    stored = reliable_checkpoint(ranged).withColumn(_PID, F.spark_partition_id())

    totals = stored.groupBy(_PID, _GRP).agg(F.sum(F.col(weight_col).cast("long")).alias("_rt_t"))
    before = Window.partitionBy(_GRP).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, _GRP, F.coalesce(F.sum("_rt_t").over(before), F.lit(0)).alias(_OFF))

    schema = T.StructType(stored.schema.fields + [T.StructField(_LOCAL, T.LongType(), False)])
    local = stored.mapInPandas(lambda it: _local_cumsum(it, weight_col), schema)
    res = (
        local.join(offsets, [_PID, _GRP], "inner")
        .withColumn(out, (F.col(_OFF) + F.col(_LOCAL)).cast("long"))
        .drop(_PID, _GRP, _LOCAL, _OFF)
    )
    return res.drop(_W) if weight is None else res


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "rank",
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1..n in ``order`` (per group when ``partition_cols`` is given)."""
    return running_total(df, order, partition_cols=partition_cols, out=out)


def empirical_rank_table(
    probes: DataFrame,
    calibration: DataFrame,
    key: str,
    value: str,
    out: str,
    mode: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Rank of every distinct (key, value) of ``probes`` against ``calibration``.

    A calibration row counts once, or as often as its ``weight`` column says.

    mode ``left``: share of calibration values strictly below the value.
    mode ``mean``: (below + at_or_below + [at_or_below > below]) / (2 n), the
    usual percentile-of-score rule. Keys without calibration values get no row.

    Only distinct pairs are ranked, so repeated values cost nothing extra and a
    hot value cannot skew the running total.
    """
    if mode not in ("left", "mean"):
        raise ValueError(f"unknown rank mode {mode!r}")

    def pairs(df: DataFrame, times: Column, probe: int) -> DataFrame:
        known = df.where(F.col(value).isNotNull() & F.col(key).isNotNull())
        return known.select(key, value, times.cast("long").alias("_er_c"), F.lit(probe).alias("_er_probe"))

    counts = (
        pairs(calibration, F.col(weight) if weight else F.lit(1), 0)
        .unionByName(pairs(probes, F.lit(0), 1))
        .groupBy(key, value)
        .agg(F.sum("_er_c").alias("_er_eq"), F.max("_er_probe").alias("_er_probe"))
    )
    placed = value_positions(counts, [key], value, "_er_eq", below="_er_below", total="_er_n")
    n, below = F.col("_er_n").cast("double"), F.col("_er_below")
    if mode == "left":
        rank = below / n
    else:
        at_or_below = below + F.col("_er_eq")
        rank = (below + at_or_below + F.when(F.col("_er_eq") > 0, 1).otherwise(0)) / (F.lit(2.0) * n)
    return placed.where((F.col("_er_probe") == 1) & (F.col("_er_n") > 0)).select(key, value, rank.alias(out))


def empirical_rank(
    target: DataFrame,
    calibration: DataFrame,
    key: str,
    value: str,
    out: str,
    mode: str = "left",
) -> DataFrame:
    """``target`` with ``out`` = rank of its value among calibration values of its key.

    Null value, null key or a key without calibration values give null.
    """
    ranks = empirical_rank_table(target, calibration, key, value, out, mode)
    return target.join(ranks, [key, value], "left")
