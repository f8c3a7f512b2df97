"""Near-duplicate detection by MinHash bands with sequential Bayesian verification.

Texts are sets of five-word shingles. Two texts are linked when their sets have a Jaccard
similarity of at least ``THRESHOLD``, and linked texts form components.

1. Texts with equal sets fall together into one class; only classes are compared.
2. MinHash signatures are cut into bands; classes that agree in a band share a bucket. At
   the threshold a pair shares none with a chance of about 5 in a million.
3. Each class is compared with the best connected member of its buckets. That joins a group
   of near copies without listing its pairs. What stays apart within a bucket is then
   compared in blocks of bounded size.
4. A comparison reads the signatures batch by batch and stops once the posterior chance that
   the similarity reaches the threshold drops below ``MISS``. Survivors are confirmed on the
   full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.columns import unused_name
from payscope.llm.words import mix, text_slices, word_hashes
from payscope.session import reliable_checkpoint

SHINGLE = 5
THRESHOLD = 0.75
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 32
MISS = 1e-6
BLOCK = 512

_STEPS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
_SEEDS = mix(np.arange(100, 100 + HASHES, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a slice, and how many each has.

    A text with fewer than five words is one shingle, one without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    sums = np.zeros(len(words), np.uint64)
    for i, step in enumerate(_STEPS):
        sums[: max(0, len(words) - i)] += words[i:] * step
    sums = mix(sums)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist(), strict=True):
        if count >= SHINGLE:
            sets.append(np.unique(sums[end - count : end - SHINGLE + 1]))
        elif count:
            sets.append(mix((words[end - count : end] * _STEPS[:count]).sum(keepdims=True) + np.uint64(count)))
        else:
            sets.append(np.empty(0, np.uint64))
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), np.array([len(s) for s in sets], np.int64)


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """MinHash values, one row of ``HASHES`` for every set with members."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    out = np.empty((HASHES, len(starts)), np.uint32)
    low = shingles.astype(np.uint32)
    for row, seed in zip(out, _SEEDS, strict=True):
        row[:] = np.minimum.reduceat((low ^ np.uint32(seed & np.uint64(0xFFFFFFFF))) * np.uint32(seed >> np.uint64(32) | np.uint64(1)), starts)
    return np.ascontiguousarray(out.T)


def _ragged(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.cumsum(sizes)
    return pa.array([values[end - size : end].tobytes() for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary())


def sketches(docs: DataFrame) -> DataFrame:
    """id, key, n_shingles, digest (of the set) and signature (null without shingles) of every row of id, key, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                shingles, sizes = shingle_sets(texts)
                full = sizes > 0
                digest, signature = np.full(len(texts), None, object), np.full(len(texts), None, object)
                if full.any():
                    starts = (np.cumsum(sizes) - sizes)[full]
                    sums = [np.add.reduceat(mix(shingles ^ np.uint64(k)), starts) for k in (1, 2)]
                    digest[full] = [row.tobytes() for row in np.column_stack(sums)]
                    signature[full] = [row.tobytes() for row in signatures(shingles, sizes)]
                yield pa.record_batch(
                    [batch["id"].slice(at, len(texts)), batch["key"].slice(at, len(texts)), pa.array(sizes), pa.array(digest, pa.binary()), pa.array(signature, pa.binary())],
                    ["id", "key", "n_shingles", "digest", "signature"],
                )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, key long, n_shingles long, digest binary, signature binary")


def fewest_matches(threshold: float, miss: float) -> dict[int, int]:
    """Matches that a pair needs after each batch of signature values to stay a candidate.

    With m of n values equal and a uniform prior, the similarity is at least t with the chance
    that n + 1 draws of probability t give at most m successes.
    """
    needed = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def likely(a: np.ndarray, b: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Which rows of two signature tables may belong to similar sets, judged batch by batch."""
    alive = np.arange(len(a))
    matches = np.zeros(len(a), np.int64)
    for n, least in needed.items():
        matches += (a[alive, n - BATCH : n] == b[alive, n - BATCH : n]).sum(1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
    out = np.zeros(len(a), bool)
    out[alive] = True
    return out


def _table(signature: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signature.to_pylist()), np.uint32).reshape(-1, HASHES)


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose shingle sets reach the threshold.

    ``sets`` holds node, signature and shingles of every node in a pair.
    """
    needed = fewest_matches(THRESHOLD, MISS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            similar = likely(_table(batch["signature"]), _table(batch["other_signature"]), needed)
            for i in np.flatnonzero(similar):
                a, b = (np.frombuffer(batch[name][i].as_py(), np.uint64) for name in ("shingles", "other_shingles"))
                common = len(a) + len(b) - len(np.union1d(a, b))
                similar[i] = 100 * common >= 100 * THRESHOLD * (len(a) + len(b) - common)
            yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(similar))

    others = sets.select(F.col("node").alias("b"), F.col("signature").alias("other_signature"), F.col("shingles").alias("other_shingles"))
    return pairs.join(sets.withColumnRenamed("node", "a"), "a").join(others, "b").mapInArrow(run, "a long, b long")


def shingle_table(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, signature and shingles of ``nodes`` (node, key, signature), from their texts in ``docs`` (key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                rows = [batch[c].slice(at, len(texts)) for c in ("node", "signature")]
                yield pa.record_batch([*rows, _ragged(*shingle_sets(texts))], ["node", "signature", "shingles"])

    texts = docs.select("key", "text").join(nodes, "key").dropDuplicates(["node"])
    return texts.select("node", "signature", "text").mapInArrow(run, "node long, signature binary, shingles binary")


def apart(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between nodes with different labels among ``members`` (hub, node, label).

    All nodes of a hub meet, in parts of about ``BLOCK`` rows: every two parts form one group, so
    a group never exceeds two parts. Of the links between two labels a group reports one.
    """
    needed = fewest_matches(THRESHOLD, MISS)

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        group, node, label, side = (rows[c].to_numpy() for c in ("group", "node", "label", "side"))
        signature = _table(rows["signature"])
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
        size = np.array([len(x) for x in sets])
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
        links = []
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            joined = label[begin:end].copy()
            for i in range(begin, end - 1):
                j = np.arange(i + 1, end)
                j = j[(joined[j - begin] != joined[i - begin]) & (np.minimum(size[j], size[i]) >= THRESHOLD * np.maximum(size[j], size[i]))]
                j = j[(side[j] != side[i]) | (side[i] == 2)]
                j = j[likely(np.broadcast_to(signature[i], (len(j), HASHES)), signature[j], needed)]
                if not len(j):
                    continue
                others, starts = np.concatenate([sets[k] for k in j]), np.cumsum(size[j]) - size[j]
                at = np.minimum(np.searchsorted(sets[i], others), size[i] - 1)
                common = np.add.reduceat((sets[i][at] == others).astype(np.int64), starts)
                for k in j[100 * common >= 100 * THRESHOLD * (size[j] + size[i] - common)]:
                    if joined[k - begin] != joined[i - begin]:
                        links.append((node[i], node[k]))
                        joined[joined == joined[k - begin]] = joined[i - begin]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            cuts = np.flatnonzero(np.diff(table["group"].to_numpy())) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield from compare(table.slice(0, last)) if last else ()
            rest = table.slice(last)
        yield from compare(rest) if rest is not None and len(rest) else ()

    sizes = members.groupBy("hub").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.ceil(F.count("node") / BLOCK).alias("parts"))
    mixed = members.join(sizes.where("low < high").select("hub", "parts"), "hub").join(sets, "node")
    own = F.pmod(F.xxhash64("node"), "parts")
    # side 2: the part meets itself; 0 and 1: it meets another part.
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.struct(
            F.xxhash64("hub", F.least(own, other), F.greatest(own, other)).alias("group"),
            F.when(own == other, 2).when(own < other, 0).otherwise(1).alias("side"),
        ),
    )
    rows = mixed.withColumn("meet", F.explode(meets)).select("meet.group", "meet.side", "node", "label", "signature", "shingles")
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and label, the smallest node reachable, for every node of ``edges`` (a, b).

    Each round takes the smallest label of all neighbours and then the label of that label, so
    paths shrink by half or more. Edges and labels stay distributed.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = reliable_checkpoint(both)
    labels = reliable_checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        best = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = reliable_checkpoint(best.join(jump, "label").select("node", "old", F.least("label", "next").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of every row of ``docs``: ``id_col``, n_shingles, component_id, kept and key, a hash of identifier and text.

    ``component_id`` is the smallest identifier reachable over links, and the row that bears it is
    kept; of rows that share it, one. Null identifiers come last. Null, empty and blank texts
    have no shingles, link with nothing and are kept.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    rows = reliable_checkpoint(sketches(docs)).withColumn("row", F.monotonically_increasing_id())
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    classes = (
        rows.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min(F.struct(place.alias("place"), "key")).alias("first"), F.any_value("signature").alias("signature"))
        .select("digest", "n_shingles", F.col("first.place.row").alias("node"), F.col("first.place").alias("place"), F.col("first.key").alias("key"), "signature")
    )
    classes = reliable_checkpoint(classes)
    width = 4 * ROWS
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.col("signature").substr(i * width + 1, F.lit(width))))
    banded = classes.select("node", F.explode(band).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("node").alias("company")).where("company > 1")
    members = reliable_checkpoint(banded.join(shared, "bucket"))
    # The text that others were copied from has the most company, and its copies all link to it.
    known = members.groupBy("node").agg(F.sum("company").alias("company"))
    hubs = members.select("bucket", "node").join(known, "node").groupBy("bucket").agg(F.max_by("node", F.struct("company", -F.col("node"))).alias("hub"))
    members = reliable_checkpoint(members.select("bucket", "node").join(hubs, "bucket").select("hub", "node").distinct())
    nodes = classes.join(members.select("node").distinct(), "node").select("node", "key", "signature")
    sets = reliable_checkpoint(shingle_table(docs, nodes))
    labels = components(linked(members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")), sets))

    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    late = reliable_checkpoint(apart(labelled, sets))
    if not late.isEmpty():
        labels = components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(late))

    named = classes.join(labels, "node", "left").select("digest", "n_shingles", "place", F.coalesce("label", "node").alias("label"))
    firsts = named.groupBy("label").agg(F.min("place").alias("keep"))
    named = named.join(firsts, "label").select("digest", "n_shingles", "keep")
    return rows.join(named, ["digest", "n_shingles"], "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("component_id"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "key",
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) with one row of every component, with all its columns.

    Rows that repeat both identifier and text count as one, also where the text is blank.
    """
    key = unused_name(docs, "key")
    stays = near_copies(docs).where("kept").select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(stays, key, "left_semi").dropDuplicates([key]).drop(key)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components among all documents."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("key")
