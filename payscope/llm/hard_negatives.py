"""Hard negatives: for an anchor and a similar row of its label, the closest rows of other labels that are clearly less similar.

Similarity is the exact integer inner product of quantised vectors, found without
multiplying. A candidate is stored as bit planes: plane ``i`` holds bit ``i`` of all its
components, eight dimensions to a byte. For every group of eight dimensions an anchor has a
table with the sum of each subset of its eight components. A candidate's byte picks the sum
of the components whose bit is set, and the planes add up by shifting.

Anchors are broadcast in blocks of bounded size, and every block reads all candidates where
they are stored. A task keeps its best rows for each anchor and sends nothing else on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.top_rows import NONE, Best, best_of_all
from payscope.session import reliable_checkpoint, shuffle_partitions

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90
ANCHOR_BLOCK = 1 << 15  # anchors broadcast together
WIDTH = 256  # anchors scored together: their tables fit a core's cache
CHUNK = 4096

COLUMNS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def bit_planes(components: np.ndarray, bits: int) -> np.ndarray:
    """Bytes (row, plane, group of eight dimensions) of whole numbers in two's complement, highest plane first."""
    rows, dims = components.shape
    padded = np.zeros((rows, -(-dims // 8) * 8), np.int64)
    padded[:, :dims] = components
    planes = padded[:, None, :] >> np.arange(bits - 1, -1, -1)[:, None] & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The components that :func:`bit_planes` was given, with zeros up to a multiple of eight."""
    weights = 1 << np.arange(planes.shape[1] - 1, -1, -1, dtype=np.int64)
    weights[0] *= -1
    return np.einsum("rpd,p->rd", np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64), weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of every subset of each eight components: (group, subset, anchor)."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + groups[:, i, None]
    return sums


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Exact inner products (candidate, anchor) from bit planes and subset sums."""
    score = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    part = np.empty_like(score)
    for plane in range(planes.shape[1]):
        score <<= 1
        for group, table in enumerate(sums):
            np.take(table, planes[:, plane, group], axis=0, out=part, mode="clip")
            score += part
        if plane == 0:
            np.negative(score, out=score)  # the highest plane is the sign
    return score


class Anchors(NamedTuple):
    """A block of anchors; each looks for rows with scores between ``low`` and ``high``, for every column of these."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    low: np.ndarray
    high: np.ndarray


def search(batches: Iterator[pa.RecordBatch], anchors: Anchors, bits: int, same: bool, most: int) -> Best:
    """The ``most`` best candidates of the anchors' own label (``same``), or of all others, for every score range."""
    ranges = anchors.low.shape[1]
    best = Best(len(anchors.ids) * ranges, most)
    order = np.argsort(anchors.labels, kind="stable")
    # The widest sum is that of all dimensions at their lowest value.
    exact = np.int32 if 2 * (bits - 1) + anchors.components.shape[1].bit_length() < 31 else np.int64
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, labels = (batch[c].to_numpy() for c in ("id", "label"))
        planes = np.frombuffer(b"".join(batch["planes"].to_pylist()), np.uint8).reshape(len(ids), bits, -1)
        for at in range(0, len(order), WIDTH):
            own = order[at : at + WIDTH]
            sums = subset_sums(anchors.components[own].astype(exact))
            fit = np.flatnonzero(np.isin(labels, anchors.labels[own])) if same else np.arange(len(ids))
            for begin in range(0, len(fit), CHUNK):
                rows = fit[begin : begin + CHUNK]
                score = inner_products(planes[rows], sums).astype(np.int64)
                score[(labels[rows, None] == anchors.labels[own]) != same] = NONE
                score[ids[rows, None] == anchors.ids[own]] = NONE
                for r in range(ranges):
                    key = own * ranges + r
                    inside = np.where((score >= anchors.low[own, r]) & (score <= anchors.high[own, r]), score, NONE)
                    least = np.maximum(best.floor[key], NONE + 1)
                    if len(rows) > most:
                        least = np.maximum(least, np.partition(inside, len(rows) - most, axis=0)[len(rows) - most])
                    row, anchor = np.nonzero(inside >= least)
                    if len(row):
                        best.add(key[anchor], inside[row, anchor], ids[rows[row]])
    return best


def quantised(vectors: DataFrame) -> DataFrame:
    """id, label and components (floor of ``SCALE`` times each) of the rows of ``vectors`` (id, label, vector) that take part."""
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole).select(
        F.col("id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE)).alias("components"),
    )


def packed(rows: DataFrame, dims: int, bits: int) -> DataFrame:
    """id, label and bit planes of quantised rows; missing components at the end count as 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["components"].value_lengths().to_numpy()
            full = np.zeros((batch.num_rows, dims), np.int64)
            full[np.arange(dims) < lengths[:, None]] = batch["components"].flatten().to_numpy()
            planes = [x.tobytes() for x in bit_planes(full, bits)]
            yield pa.record_batch([batch["id"], batch["label"], pa.array(planes, pa.binary())], ["id", "label", "planes"])

    return rows.mapInArrow(run, "id long, label long, planes binary")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (id, label, vector) where ``anchor``, a condition on id, holds.

    An anchor's positives are the ``positives`` rows of its label with the highest scores. For each,
    the ``negatives`` highest-scoring rows of other labels follow whose score lies between ``LOW``
    and ``HIGH`` percent of the positive's. Equal scores come by smaller identifier. Anchors
    without a positive, and positives without a negative, have no row.

    Rows without identifier, label or vector, or with a null or non-finite component, take no part.
    Equal rows count once. Of different rows that share an identifier none is another's positive or
    negative. Shorter vectors count as if zeros followed. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = quantised(vectors)
    size = rows.agg(
        F.max(F.size("components")).alias("dims"),
        F.max(F.greatest(F.array_max("components"), -F.array_min("components"))).alias("largest"),
    ).first()
    if not size["dims"]:
        return spark.createDataFrame([], COLUMNS)
    dims, bits = size["dims"], int(size["largest"]).bit_length() + 1
    table = reliable_checkpoint(packed(rows, dims, bits).distinct())
    # Of equal vectors only those with the smallest identifiers can be among the first; one may be the anchor itself.
    copies = Window.partitionBy("label", "planes").orderBy("id")
    candidates = table.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives, negatives) + 1).drop("copy")
    # Rows are small and scoring them is not: spread them whatever their bytes.
    candidates = reliable_checkpoint(candidates.repartition(shuffle_partitions(spark)))
    chosen = reliable_checkpoint(table.where(anchor))
    blocks = max(1, -(-chosen.count() // ANCHOR_BLOCK))
    parts = [
        _block_negatives(candidates, chosen.where(F.pmod(F.xxhash64("id", "planes"), F.lit(blocks)) == block), bits, positives, negatives)
        for block in range(blocks)
    ]
    return reduce(DataFrame.unionByName, parts)


def _block_negatives(candidates: DataFrame, chosen: DataFrame, bits: int, positives: int, negatives: int) -> DataFrame:
    """Hard negatives of one block of anchors."""
    spark = candidates.sparkSession
    block = chosen.toArrow()
    if not block.num_rows:
        return spark.createDataFrame([], COLUMNS)
    planes = np.frombuffer(b"".join(block["planes"].to_pylist()), np.uint8).reshape(block.num_rows, bits, -1)
    every = np.zeros((block.num_rows, 1), np.int64)
    anchors = spark.sparkContext.broadcast(
        Anchors(block["id"].to_numpy(), block["label"].to_numpy(), from_planes(planes), every + NONE + 1, every + np.iinfo(np.int64).max)
    )

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = search(batches, anchors.value, bits, True, positives)
        yield pa.record_batch([pa.array(x) for x in (best.key, best.ids, best.score)], ["anchor", "found_id", "score"])

    found = best_of_all(candidates.mapInArrow(near, "anchor long, found_id long, score long"), "anchor", positives).toArrow()
    place = (found["anchor"].to_numpy(), found["rank"].to_numpy() - 1)
    positive, score = np.zeros((2, block.num_rows, positives), np.int64)
    positive[place], score[place] = found["found_id"].to_numpy(), found["score"].to_numpy()
    # Places without a positive keep a range that no score is in.
    low, high = np.full((2, block.num_rows, positives), NONE)
    low[place], high[place] = -(-LOW * score[place] // 100), HIGH * score[place] // 100
    ranges = spark.sparkContext.broadcast((positive, score, low, high))

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positive, score, low, high = ranges.value
        best = search(batches, anchors.value._replace(low=low, high=high), bits, False, negatives)
        columns = (best.key, anchors.value.ids[best.key // positives], positive.flat[best.key], score.flat[best.key], best.ids, best.score)
        yield pa.record_batch([pa.array(x) for x in columns], ["pair", "anchor_id", "positive_id", "positive_score", "found_id", "score"])

    schema = "pair long, anchor_id long, positive_id long, positive_score long, found_id long, score long"
    return best_of_all(candidates.mapInArrow(far, schema), "pair", negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector among all embeddings; the labels of every seventh are moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(vectors, F.col("id") % 100 == 0)
