"""Session-level helpers: reliable checkpoints and shuffle width.

Lineage is cut with ``DataFrame.checkpoint`` into the folder the cluster names in
``spark.checkpoint.dir``. The library never invents a folder on a cluster; only a
local-mode session without that setting (tests, a laptop) gets a fresh temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A table of keys with up to so many rows goes to every executor whole when claim lines look values up in it.
LOOKUP_ROWS = 4_000_000

# Beneficiaries have many columns, so fewer of them than of other keys go to every executor.
BENEFICIARY_ROWS = 400_000

# Tables between steps are written once and read a few times, so size matters more than the time to compress.
STORED_COMPRESSION = "zstd"

# Folders and tables stored inside :func:`passing_tables`; None outside of it.
_PASSING: ContextVar[dict[str, DataFrame] | None] = ContextVar("passing_tables", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode.

    Order: the SparkContext's folder, then ``spark.checkpoint.dir``; a local-mode
    session with neither gets a new temporary folder. On a cluster without a
    shared folder configured this raises instead of writing to local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="payscope-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
    )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where a recomputation could change row placement (range partition bounds
    are sampled), so that later jobs read exactly the stored partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet into the shared checkpoint folder and read back.

    Takes a fraction of the disk of a checkpoint, later steps read only the columns they need, and Spark
    knows the size. Rows may come back in other partitions; where that matters, use :func:`reliable_checkpoint`.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    passing = _PASSING.get()
    if passing is not None:
        passing[path] = df
    with brief_shuffles(spark):
        df.write.option("compression", STORED_COMPRESSION).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    if passing is not None:
        passing[path] = table
    return table


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[dict[str, DataFrame]]:
    """Tables that :func:`stored_table` writes inside this context are removed when it ends.

    For a step that stores its own result elsewhere: nothing that reads the tables may be used afterwards.
    Gives the tables by folder.
    """
    paths: dict[str, DataFrame] = {}
    outer = _PASSING.set(paths)
    try:
        yield paths
    finally:
        _PASSING.reset(outer)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def lookup(table: DataFrame, rows: int = LOOKUP_ROWS) -> DataFrame:
    """``table`` (stored, distinct keys) as the smaller side of a join with many lines.

    Up to ``rows`` rows it is broadcast, so the lines stay where they are. Beyond that, both sides are
    dealt out by key and the table is hashed, so the lines are at least never sorted.
    """
    return F.broadcast(table) if table.count() <= rows else table.hint("shuffle_hash")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside this context, shuffle files go as soon as the query that wrote them has ended.

    For steps that each store their result and move about as much data as they read. Otherwise the
    files of all steps stay on disk until the driver happens to collect garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
