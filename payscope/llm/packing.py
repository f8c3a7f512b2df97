"""Best-fit packing of documents into training sequences of fixed length.

Bins are ordered by the room they have left. A document goes to the fullest bin that still
takes it and that it does not conflict with: a bin holds one member of a duplicate cluster
and a limited number of pieces of a source: ``per_source``, or a quarter more than an even spread
of the source over all bins if that is more, so that a frequent source can fill them. Each bin
keeps both facts as bitmaps; when the tightest bin conflicts, the search moves on to the next
tightest, up to a new bin.

Documents are dealt at random to groups of about ``group_pieces`` pieces, and each group is
packed by one task. Only identifiers and lengths travel, never texts.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.exact_dedup import normalised
from payscope.llm.words import word_count
from payscope.session import reliable_checkpoint

CAPACITY = 4096
PER_SOURCE = 8
SPREAD = 1.25
GROUP_PIECES = 20_000
COPIES_AT_ONCE = 2**16


def pack_group(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> tuple[list[int], list[int]]:
    """Bin and offset of every piece, given in packing order.

    ``sources`` and ``clusters`` are numbered from 0, and have bit positions; cluster -1 never conflicts.
    """
    room: list[int] = []
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has room r
    bins, offsets = [], []
    least = -(-sum(sizes) // capacity)
    limits = [max(per_source, int(SPREAD * n / least)) for _, n in sorted(Counter(sources).items())]
    shifts = list(accumulate(limits, initial=0))
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        shift, full = shifts[source], (1 << limits[source]) - 1
        mark = 1 << cluster if cluster >= 0 else 0
        found, left = -1, rooms >> size
        at = size
        while left and found < 0:
            step = (left & -left).bit_length() - 1
            at += step
            for k in by_room[at]:
                if not cluster_bits[k] & mark and (source_bits[k] >> shift) & full != full:
                    found = k
                    break
            else:
                left >>= step + 1
                at += 1
        if found < 0:
            found = len(room)
            room.append(capacity)
            source_bits.append(0)
            cluster_bits.append(0)
        else:
            by_room[at].remove(found)
            if not by_room[at]:
                rooms ^= 1 << at
        bins.append(found)
        offsets.append(capacity - room[found])
        taken = (source_bits[found] >> shift) & full
        source_bits[found] |= (taken + 1 & ~taken) << shift
        cluster_bits[found] |= mark
        room[found] -= size
        by_room[room[found]].append(found)
        rooms |= 1 << room[found]
    return bins, offsets


def _pack(capacity: int, per_source: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "cluster"], ascending=[False, True, True, True], ignore_index=True)
        sources = pd.factorize(group["source"].fillna("\0"))[0]
        repeated = group["cluster"].duplicated(keep=False)
        clusters = pd.Series(-1, group.index)
        clusters[repeated] = pd.factorize(group["cluster"][repeated])[0]
        bins, offsets = pack_group(group["length"].tolist(), sources.tolist(), clusters.tolist(), capacity, per_source)
        # Packing starts with the longest pieces, so the bins are numbered anew at random.
        number = np.random.default_rng(len(bins)).permutation(max(bins) + 1)
        group["bin"] = group["shard"] * 2**32 + number[bins]
        group["offset"] = offsets
        return group[["bin", "offset", "doc_id", "piece", "start", "length"]]

    return run


def pack(
    docs: DataFrame,
    cluster: Column | None = None,
    capacity: int = CAPACITY,
    per_source: int = PER_SOURCE,
    group_pieces: int = GROUP_PIECES,
    length: Column | None = None,
) -> DataFrame:
    """Place every row of ``docs`` (doc_id, source, text) in a bin of ``capacity`` words.

    A document counts its words and one end mark, or ``length`` if given, such as its number of
    tokens, at least 1. Longer ones are cut into pieces of full
    length and a rest. Returns bin, offset in the bin, doc_id, piece, start (first word of the
    piece) and length. ``cluster`` names the duplicate cluster of a row; by default rows with
    equal texts form one. Null and empty texts take the end mark alone; repeated rows are packed
    each for itself; null sources are a source of their own.
    """
    cluster = F.xxhash64(normalised(F.col("text"))) if cluster is None else F.xxhash64(cluster)
    size = word_count(F.col("text")) + 1 if length is None else F.greatest(length.cast("long"), F.lit(1).cast("long"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), cluster.alias("cluster"))
    rows = reliable_checkpoint(rows.groupBy("doc_id", "source", "size", "cluster").agg(F.count("*").alias("copies")))
    pieces = F.ceil(F.col("size") / capacity)
    total = rows.agg(F.sum(pieces * F.col("copies"))).first()[0] or 0
    shards = max(1, round(total / group_pieces))
    start = F.col("piece") * capacity
    # Repeated rows conflict with each other; their numbers spread them over the groups, whatever the order of the table.
    zero = F.lit(0).cast("long")
    rows = rows.withColumn("from", F.explode(F.sequence(zero, F.col("copies") - 1, F.lit(COPIES_AT_ONCE).cast("long"))))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.col("from"), F.least(F.col("from") + COPIES_AT_ONCE, "copies") - 1)))
    cut = rows.withColumn("piece", F.explode(F.sequence(zero, pieces - 1))).select(
        F.pmod(F.xxhash64("doc_id", "source", "size", "cluster", "piece", "copy"), F.lit(shards)).alias("shard"),
        "doc_id",
        "source",
        # Pieces of one document have different text, so they may share a bin.
        F.when(F.col("size") <= capacity, F.col("cluster")).otherwise(F.xxhash64("cluster", "piece")).alias("cluster"),
        "piece",
        start.alias("start"),
        F.least(F.lit(capacity), F.col("size") - start).alias("length"),
    )
    return cut.groupBy("shard").applyInPandas(
        _pack(capacity, per_source), "bin long, offset long, doc_id long, piece long, start long, length long"
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in sequences of 4096 words."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text"))
