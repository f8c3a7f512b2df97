"""Where stage outputs live, and stored stage tables for restartable chains.

Outputs go under ``spark.payscope.outputDir`` when the session sets it, else under a
``payscope-output`` folder inside the session's checkpoint folder (the shared
folder the cluster names in ``spark.checkpoint.dir``).

``stored_stage`` writes a stage result once per input fingerprint (paths,
sizes and modification times of the input files) and reads it back on the next
run, so a chain restarts from its last finished stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from payscope import __version__
from payscope.session import STORED_COMPRESSION, brief_shuffles, ensure_checkpoint_dir, passing_tables


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.payscope.outputDir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/payscope-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    digest = hashlib.sha1(__version__.encode())
    for path in sorted(paths):
        if not path_exists(spark, path) and path.endswith(".parquet"):
            path = path.removesuffix(".parquet") + ".csv"  # what the readers turn to as well
        fs, hpath = _fs(spark, path)
        digest.update(path.encode())
        if not fs.exists(hpath):
            digest.update(b"missing")
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:16]


def stored_stage(
    spark: SparkSession,
    name: str,
    inputs: Sequence[str],
    build: Callable[[], DataFrame],
    root: str | None = None,
    reuse: bool = True,
) -> DataFrame:
    """Return stage ``name``: read it if already written for these inputs, else build and write it.

    Tables that ``build`` stores on the way are removed once the stage is written.
    """
    base = (root or output_path(spark, "stages")).rstrip("/")
    path = f"{base}/{name}-{input_fingerprint(spark, inputs)}"
    if reuse and path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    with passing_tables(spark) as tables, brief_shuffles(spark):
        stage = build()
        own = next((folder for folder, table in tables.items() if table is stage), None)
        if own is None or not _placed(spark, own, path):
            stage.write.mode("overwrite").option("compression", STORED_COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def _placed(spark: SparkSession, own: str, path: str) -> bool:
    """Whether the table just stored in ``own`` could be given its place ``path`` without a copy: a new one beside it."""
    if not path.startswith(ensure_checkpoint_dir(spark).rstrip("/") + "/") or path_exists(spark, path):
        return False
    fs, target = _fs(spark, path)
    fs.mkdirs(target.getParent())
    return bool(fs.rename(_fs(spark, own)[1], target))
