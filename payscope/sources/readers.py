"""Readers for the claim tables.

Every table is read with its declared schema. A folder may hold the table as
Parquet (``<name>.parquet``, file or folder) or as CSV with a header
(``<name>.csv``); Parquet wins when both exist. Column pruning and filters reach
the Parquet scan because all later steps are declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.sources.schemas import TABLE_SCHEMAS

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]"


class MissingInputError(FileNotFoundError):
    """Raised when no readable source exists for a table."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _matches(spark: SparkSession, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return found is not None and len(found) > 0


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The columns that the files have, with the declared types where ``schema`` names them."""
    found = spark.read.parquet(path).schema
    if schema is None:
        return spark.read.parquet(path)
    declared = {f.name: f for f in schema}
    return spark.read.schema(T.StructType([declared.get(f.name, f) for f in found])).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns named in the header, in its order, with declared types; others are text."""
    header = spark.read.option("header", True).csv(path).columns
    declared = {f.name: f for f in schema}
    return (
        spark.read.schema(T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in header]))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", CSV_TIMESTAMP)
        .csv(path)
    )


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Parquet first, then CSV; raises :class:`MissingInputError` naming both paths.
    """
    schema = schema if schema is not None else TABLE_SCHEMAS.get(name)
    base = folder.rstrip("/")
    pq = f"{base}/{name}.parquet"
    if _exists(spark, pq):
        return read_parquet(spark, pq, schema)
    csv = f"{base}/{name}.csv"
    if _exists(spark, csv):
        if schema is None:
            raise MissingInputError(f"no declared schema for CSV table {name}")
        return read_csv(spark, csv, schema)
    raise MissingInputError(f"no input for table {name}: looked for {pq} and {csv}")


def landed_csv(spark: SparkSession, landing: str, kind: str, schema: T.StructType, file_column: str | None = None) -> DataFrame:
    """All CSV files of ``landing`` whose name contains ``kind`` and ends in ``.csv``, as one table.

    A file may be a folder of part files. Empty text is null. Quoted texts keep spaces, doubled
    quotes and line breaks, so a file is read by one task: land large tables as many files. All
    files need the same header. ``file_column`` adds the name of each row's file.
    """
    path = f"{landing.rstrip('/')}/*{kind}*.csv"
    if not _matches(spark, path):
        raise MissingInputError(f"no file of kind {kind!r} in the landing folder: looked for {path}")
    options = {"header": True, "escape": '"', "multiLine": True, "enforceSchema": False}
    declared = {f.name: f for f in schema}
    header = spark.read.options(**options).csv(path).columns
    table = (
        spark.read.schema(T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in header]))
        .options(**options, timestampFormat=CSV_TIMESTAMP)
        .csv(path)
    )
    if file_column is None:
        return table
    name = F.regexp_extract("_metadata.file_path", rf"^.*/([^/]*{kind}[^/]*\.csv)(/[^/]*)?$", 1)
    return table.select("*", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias(file_column))


def carrier_stream(spark: SparkSession, folder: str, files_per_trigger: int) -> DataFrame:
    """Stream of the carrier-line files of ``folder``; the table may be one Parquet file or a folder of them."""
    # Braces make the path a pattern: only patterns may name a single file in a stream.
    return (
        spark.readStream.schema(TABLE_SCHEMAS["carrier_lines"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{folder.rstrip('/')}/{{carrier_lines.parquet}}")
    )


def carrier_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "carrier_lines")


def beneficiaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "beneficiaries")


def scored_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_lines")


def review_memos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_memos")
