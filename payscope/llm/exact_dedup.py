"""Exact duplicate removal by a tree merge of digest runs.

Every input partition reduces its texts to a run: one entry per digest with the best
identifier and a count. Runs then meet in rounds: in each, ``FAN_IN`` neighbouring runs
exchange their entries by digest and merge, keeping the best identifier of equal texts.
After the last round one run is left, spread over the cluster by digest. A group of
copies costs one entry per run, however large it is.

Texts are equal when they are identical after lower-casing A-Z. Equality is judged by
SHA-256 together with the length in bytes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.columns import unused_name
from payscope.session import reliable_checkpoint

FAN_IN = 16
ROUNDS = 2


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and all else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def merge_runs(entries: DataFrame) -> DataFrame:
    """One row per (digest, n_bytes): ``best``, the largest (id, row) pair, and ``group_size``."""
    run = F.pmod(F.spark_partition_id(), F.lit(FAN_IN**ROUNDS))
    runs = entries.select(
        run.alias("run"), "digest", "n_bytes", F.struct("id", "row").alias("best"), F.lit(1).cast("long").alias("group_size")
    )
    for _ in range(ROUNDS):
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", "digest", "n_bytes")
            .agg(F.max("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    return runs.drop("run")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark the copies in ``docs``: one row per input row, whatever its nulls or repeats.

    Returns ``id_col``, ``keep_id`` (identifier of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). The largest identifier stays; of
    rows that share it, one. Null identifiers come below all others. Null texts are
    copies of the empty text.
    """
    text = normalised(F.col(text_col))
    entries = reliable_checkpoint(
        docs.select(F.col(id_col).alias("id"), text.alias("norm")).select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha2("norm", 256)).alias("digest"),
            F.octet_length("norm").alias("n_bytes"),
        )
    )
    return entries.join(merge_runs(entries), ["digest", "n_bytes"]).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, with all its columns."""
    digest, keep = unused_name(docs, "digest"), unused_name(docs, "keep")
    stays = exact_copies(docs, id_col, text_col).where("kept").select(F.col("text_sha256").alias(digest), F.col("keep_id").alias(keep))
    marked = docs.withColumns({digest: F.sha2(normalised(F.col(text_col)), 256), keep: F.col(id_col)})
    same = [marked[digest] == stays[digest], marked[keep].eqNullSafe(stays[keep])]
    return marked.join(stays, same, "left_semi").dropDuplicates([digest, keep]).drop(digest, keep)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, dropped rows included."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
