"""Corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is stored as Parquet and
read again as the documents of the next stage. ``folder`` holds the tables that stages consult.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.exact_dedup import drop_exact_copies
from payscope.llm.mixing import mix_documents
from payscope.llm.near_dedup import drop_near_copies
from payscope.llm.packing import pack
from payscope.llm.quality import held_out, keep_good
from payscope.session import ensure_checkpoint_dir


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id"), 3))
    return keep_good(docs, labels)


def exact_copies_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of every group of equal documents."""
    return drop_exact_copies(docs)


def near_copies_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of every group of near copies."""
    return drop_near_copies(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks, in shuffled shards."""
    return mix_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack(docs)


STAGES = [
    ("quality", quality_stage),
    ("exact copies", exact_copies_stage),
    ("near copies", near_copies_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; their results are stored beside the checkpoints."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
