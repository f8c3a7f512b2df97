"""Exact, linearly interpolated group percentiles at any group size.

Values are first counted in the fixed slices of ``ranking.value_slice``, each about a thousandth
of its values wide. The counts show in which slice a percentile lies, and often the least or largest value
of the slice is the one wanted. Only values of the slices that are still open are then put in order. So neither does
a task hold a whole big group, nor do all values move: a hot procedure or a global
calibration set is counted where its lines are.

Interpolation: position h = (n - 1) p, value = v[floor h] + (h - floor h) *
(v[ceil h] - v[floor h]).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.ranking import value_slice
from payscope.session import lookup, stored_table


def group_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], count_col: str = "n"
) -> DataFrame:
    """One row per group (one row overall when ``keys`` is empty, nulls if no values).

    Columns: keys, ``count_col`` (non-null, non-NaN values), one column per
    entry of ``probs`` (name -> probability). Null keys are groups like any other.
    ``df`` is read twice, so it should be cheap to compute.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    values = df.where(v.isNotNull() & ~F.isnan(v)).select(*keys, v.alias("_pv")).withColumn("_ps", value_slice(F.col("_pv")))
    slices = values.groupBy(*keys, "_ps").agg(F.count(F.lit(1)).alias("_pc"), F.min("_pv").alias("_least"), F.max("_pv").alias("_most"))
    group = Window.partitionBy(*keys)
    below = F.sum("_pc").over(group.orderBy("_ps").rowsBetween(Window.unboundedPreceding, -1))
    placed = slices.withColumns({"_pb": F.coalesce(below, F.lit(0)), "_pn": F.sum("_pc").over(group)})

    def spot(position: Column) -> Column:
        """The slice that holds ``position``, the place in it from 0, and the value there unless it is still open."""
        place = position - F.col("_pb")
        known = F.when(place == 0, F.col("_least")).when((place == F.col("_pc") - 1) | (F.col("_least") == F.col("_most")), F.col("_most"))
        return F.max(F.when((place >= 0) & (place < F.col("_pc")), F.struct("_ps", place.alias("_at"), known.alias("_pv"))))

    h = {name: (F.col("_pn") - 1).cast("double") * F.lit(float(p)) for name, p in probs.items()}
    spots = [spot(end(position)) for position in h.values() for end in (F.floor, F.ceil)]
    found = stored_table(
        placed.groupBy(*keys).agg(
            F.coalesce(F.max("_pn"), F.lit(0)).cast("long").alias("_pn"), F.array(*spots).alias("_spots")
        )
    )
    ends = F.transform("_spots", lambda s: s["_pv"])
    unknown = found.select(*keys, F.explode("_spots").alias("_s")).where(F.col("_s").isNotNull() & F.col("_s._pv").isNull())
    wanted = unknown.groupBy(*keys, F.col("_s._ps").alias("_ps")).agg(F.collect_set("_s._at").alias("_wanted"))
    if not unknown.isEmpty():
        found = _join_groups(found, _values_at(values, stored_table(wanted), keys), keys)
        ends = F.transform("_spots", lambda s: F.coalesce(s["_pv"], F.col("_values")[F.struct(s["_ps"].alias("_ps"), s["_at"].alias("_at"))]))
    results = []
    for i, (name, position) in enumerate(h.items()):
        low, high = F.col("_ends")[2 * i], F.col("_ends")[2 * i + 1]
        results.append((low + (position - F.floor(position)) * (high - low)).alias(name))
    return found.withColumn("_ends", ends).select(*keys, F.col("_pn").alias(count_col), *results)


def _values_at(values: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group, ``_values``: a map from slice and place in it to the value there, for the places that ``wanted`` lists."""
    near = _join_groups(values, lookup(wanted), [*keys, "_ps"], "inner").groupBy(*keys, "_ps", "_pv").agg(
        F.count(F.lit(1)).alias("_pc"), F.first("_wanted").alias("_wanted")
    )
    upto = F.sum("_pc").over(Window.partitionBy(*keys, "_ps").orderBy("_pv"))
    here = F.filter("_wanted", lambda at: (at < F.col("_upto")) & (at >= F.col("_upto") - F.col("_pc")))
    places = near.withColumn("_upto", upto).select(*keys, "_ps", "_pv", F.explode(here).alias("_at"))
    return places.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(F.struct("_ps", "_at"), "_pv"))).alias("_values"))


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys``, where null equals null."""
    renamed = right.withColumnsRenamed({k: f"_key_{i}" for i, k in enumerate(keys)})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)], F.lit(True))
    return left.join(renamed, same, how).drop(*[f"_key_{i}" for i in range(len(keys))])


def approx_group_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    count_col: str = "n",
    accuracy: int = 10_000,
) -> DataFrame:
    """Like :func:`group_percentiles` but each result is a value of the group whose
    rank is within ``1 / accuracy`` of the exact rank (one pass, bounded sketch per group).
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    names = list(probs)
    d = df.where(F.col(value).isNotNull() & ~F.isnan(v))
    arr = F.percentile_approx(v, [float(probs[k]) for k in names], accuracy)
    res = d.groupBy(*keys).agg(arr.alias("_parr"), F.count(F.lit(1)).cast("long").alias(count_col))
    res = res.select(*keys, count_col, *[F.col("_parr")[i].alias(k) for i, k in enumerate(names)])
    if keys:
        return res
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    res = one.join(res, F.lit(True), "left").drop("_one")
    return res.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long"))
