"""Stored monthly summaries with distinct-count sketches that merge over any months.

A summary holds a provider's number of lines and a HyperLogLog sketch of its patients in one landing
month. Merged sketches count a patient of several months once, so longer windows never read the
lines again. Storing a month replaces that month alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECISION = 12  # 4,096 registers: a relative standard error of 1.6%
MONTHS = 12


def distinct_sketch(text: str) -> Column:
    """Sketch of the distinct non-null values of a text column, the empty text among them."""
    # The sketch itself would skip empty texts.
    return F.hll_sketch_agg(F.concat(F.lit("="), F.col(text)), PRECISION)


def month_summaries(lines: DataFrame, key: str, month: str, member: str) -> DataFrame:
    """key, month, lines and a sketch of the distinct non-null ``member`` values."""
    return lines.groupBy(key, month).agg(F.count(F.lit(1)).alias("lines"), distinct_sketch(member).alias("members"))


def store_summaries(summaries: DataFrame, month: str, path: str) -> None:
    """Write summaries under ``path``, one folder per month; months that are not among them stay as they are."""
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(month).parquet(path)


def windows(summaries: DataFrame, key: str, month: str, out: str, months: int = MONTHS) -> DataFrame:
    """key, month, lines and ``out``, the estimated distinct members, of each month and the ``months`` - 1 before it.

    There is a row for every month in which the key has a summary.
    """
    first = F.to_date(F.concat(F.col(month).cast("string"), F.lit("-01")))
    ends = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.struct(F.add_months(first, i).alias("end"), (i == 0).alias("own")))
    spread = summaries.select(key, "lines", "members", F.explode(ends).alias("window"))
    merged = spread.groupBy(key, "window.end").agg(F.sum("lines").alias("lines"), F.hll_union_agg("members").alias("members"), F.max("window.own").alias("own"))
    return merged.where("own").select(key, F.date_format("end", "yyyy-MM").alias(month), "lines", F.hll_sketch_estimate("members").cast("double").alias(out))
