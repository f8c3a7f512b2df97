"""Working columns beside whatever columns a table brings along, and joins to small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_VALUES = 4_000_000
COPIES = 64


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from every column of ``table``."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def join_few(rows: DataFrame, few: DataFrame, key: str, values: int) -> DataFrame:
    """``rows`` joined to the one row per ``key`` of ``few``, which holds about ``values`` numbers in all.

    Up to ``BROADCAST_VALUES`` it is broadcast. A larger one is copied ``COPIES`` times instead and the rows
    are dealt to the copies, so that a frequent key is spread either way.
    """
    if values <= BROADCAST_VALUES:
        return rows.join(F.broadcast(few), key)
    copy = unused_name(rows, "copy")
    copied = few.withColumn(copy, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))))
    return rows.withColumn(copy, F.monotonically_increasing_id() % COPIES).join(copied, [key, copy]).drop(copy)
