"""Writers for stage outputs.

A stage output is written as Parquet and, for people and other tools, as CSV with
a header. Dates and timestamps are turned into text first so both files carry
the same values. Writing replaces an earlier output whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dates_as_text(df: DataFrame) -> DataFrame:
    """Every date column -> 'yyyy-MM-dd', every timestamp -> 'yyyy-MM-dd HH:mm:ss'.

    Nulls stay null; other columns keep type, value and position.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def export_table(df: DataFrame, parquet_path: str, csv_path: str | None = None) -> DataFrame:
    """Write ``df`` (dates as text) to Parquet and optionally CSV; return the written rows.

    The returned frame reads the Parquet output back, so callers see exactly what
    was stored.
    """
    out = dates_as_text(df)
    write_parquet(out, parquet_path)
    stored = df.sparkSession.read.parquet(parquet_path)
    if csv_path:
        write_csv(stored, csv_path)
    return stored
