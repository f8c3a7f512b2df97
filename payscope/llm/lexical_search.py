"""Ranked search for short texts: the documents that share the most telling terms with each item.

Documents are vectors with one number per term: how much the term adds to the score of an
item that holds it, more for rare terms, repeated terms and short documents. An item's score
for a document is the sum over its terms. All numbers are whole, so results never depend on
the order of summing.

Most documents are never scored. Vectors are ordered by length and cut into buckets. By the
Cauchy-Schwarz inequality no vector of a bucket scores more than the bucket's longest vector
times the length of the item, so a bucket is skipped once an item has better documents. Inside
a bucket the largest number of each term bounds what that term can add. Only the terms that a
document must hold to get among the best are looked up, and only documents whose sum over
these terms plus a bound for the rest is high enough are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.top_rows import Best, best_of_all
from payscope.llm.words import mix, span_hashes, text_bytes, text_slices
from payscope.session import reliable_checkpoint

MOST = 10
ITEM_TERMS = 1 << 21  # terms of items that are broadcast together
BLOCK_BYTES = 8 << 20  # of text whose vectors are stored and searched together
BUCKET = 1024  # vectors of similar length
TOGETHER = 512  # items that search a bucket together
SAFE = 1 + 1e-9  # bounds are doubles, scores are whole


def _term_codes() -> np.ndarray:
    """A number for every byte of a term, the same for A-Z and a-z; 0 for ASCII bytes other than letters and digits."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    codes = mix(codes + np.uint64(1))
    kept = np.zeros(256, bool)
    for a, b in ((48, 58), (65, 91), (97, 123), (128, 256)):
        kept[a:b] = True
    return np.where(kept, codes, np.uint64(0))


_CODES = _term_codes()


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All term hashes of a slice of texts in reading order, and the number of terms of each text."""
    data, ends = text_bytes(texts)
    codes = _CODES[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = ends[:-1][np.diff(ends) > 0]
    begins[bounds] = inside[bounds]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, ends))
    return (span_hashes(codes[starts[0] :], starts - starts[0]) if len(starts) else np.empty(0, np.uint64)), counts


class Items(NamedTuple):
    """Items and their distinct terms: entry ``i`` says that item ``owner[i]`` holds term ``term[i]`` of ``terms``."""

    ids: list
    terms: np.ndarray  # sorted hashes
    owner: np.ndarray  # sorted
    term: np.ndarray


def item_terms(items: DataFrame) -> DataFrame:
    """item_id and packed term hashes of every row of ``items`` (item_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                hashes, counts = term_hashes(texts)
                own = [np.unique(x) for x in np.split(hashes, np.cumsum(counts)[:-1])]
                columns = [batch["item_id"].slice(at, len(texts)), pa.array([x.tobytes() for x in own], pa.binary()), pa.array([len(x) for x in own], pa.int64())]
                yield pa.record_batch(columns, ["item_id", "terms", "n"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, terms binary, n long")


def gathered(rows: pa.Table) -> Items:
    """Items from rows of :func:`item_terms`; rows of one identifier are one item."""
    every = rows["item_id"].to_pylist()
    ids = list(dict.fromkeys(every))
    place = {x: i for i, x in enumerate(ids)}
    hashes = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.uint64)
    terms, term = np.unique(hashes, return_inverse=True)
    owner = np.repeat([place[x] for x in every], rows["n"].to_numpy()).astype(np.int64)
    entries = np.unique(owner * max(len(terms), 1) + term)
    return Items(ids, terms, entries // max(len(terms), 1), entries % max(len(terms), 1))


def document_terms(docs: DataFrame, items: Broadcast) -> DataFrame:
    """How often the documents of ``docs`` (doc_id, text) hold the items' terms, one row per ``BLOCK_BYTES`` of text.

    Packed columns: ids, lengths (terms of any kind), held (distinct terms of the items), terms and
    counts of these; n_docs with a term, and n_terms of all.
    """
    names = ["ids", "lengths", "held", "terms", "counts"]

    def block(piles: list[list[np.ndarray]]) -> pa.RecordBatch:
        own = [np.concatenate(pile) for pile in piles]
        sums = [int((own[1] > 0).sum()), int(own[1].sum())]
        return pa.record_batch([*[pa.array([x.tobytes()], pa.binary()) for x in own], *[pa.array([x], pa.int64()) for x in sums]], [*names, "n_docs", "n_terms"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items.value.terms
        piles, size = [[] for _ in names], 0
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                hashes, lengths = term_hashes(texts)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                owner = np.repeat(np.arange(len(texts)), lengths)
                entries, counts = np.unique(owner[hit] * len(known) + place[hit], return_counts=True)
                held = np.bincount(entries // len(known), minlength=len(texts))
                ids = batch["doc_id"].slice(at, len(texts)).to_numpy()
                for pile, values in zip(piles, (ids, lengths, held, (entries % len(known)).astype(np.int32), counts.astype(np.int32)), strict=True):
                    pile.append(values)
                size += len(text_bytes(texts)[0])
                if size >= BLOCK_BYTES:
                    yield block(piles)
                    piles, size = [[] for _ in names], 0
        if piles[0]:
            yield block(piles)

    return docs.mapInArrow(run, "ids binary, lengths binary, held binary, terms binary, counts binary, n_docs long, n_terms long")


def document_frequencies(blocks: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each of the items' terms occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms in batch["terms"]:
                sums += np.bincount(np.frombuffer(terms.as_py(), np.int32), minlength=n_terms)
        seen = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(seen), pa.array(sums[seen])], ["term", "docs"])

    counted = blocks.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    out = np.zeros(n_terms, np.int64)
    out[counted["term"].to_numpy()] = counted["docs"].to_numpy()
    return out


class Corpus(NamedTuple):
    """Documents with a term, terms of all documents, and the weight of each of the items' terms."""

    n_docs: int
    n_terms: int
    weights: np.ndarray


def spread(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all runs that start at ``begins``, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)


class Bucket:
    """Vectors of similar length: impacts ordered by (term, vector)."""

    def __init__(self, keys: np.ndarray, impacts: np.ndarray, lengths: np.ndarray) -> None:
        self.keys, self.impacts, self.lengths = keys, impacts, lengths  # a key is term * BUCKET + vector
        self.starts = np.flatnonzero(np.diff(keys // BUCKET, prepend=-1))
        self.terms = keys[self.starts] // BUCKET
        self.sizes = np.diff(self.starts, append=len(keys))
        self.largest = np.maximum.reduceat(impacts, self.starts)

    def likely(self, items: Items, chosen: slice, first: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, vector) pairs that may score ``least`` of their item; ``chosen`` are the items' entries, ``first`` is the first item."""
        owner, term = items.owner[chosen] - first, items.term[chosen]
        place = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        size = np.bincount(owner, minlength=len(least))
        reach = np.sqrt(size) * self.lengths[0] * SAFE >= least
        here = (self.terms[place] == term) & reach[owner]
        owner, place = owner[here], place[here]
        most = self.largest[place]
        order = np.lexsort((most, owner))
        owner, place, most = owner[order], place[order], most[order]
        # What an entry and all smaller ones of its item add at most.
        sums = np.cumsum(most)
        before = np.concatenate([[0], sums])[np.searchsorted(owner, np.arange(len(least)))]
        needed = sums - before[owner] >= least[owner]
        rest = np.bincount(owner[~needed], most[~needed], len(least))
        others = np.sqrt(np.bincount(owner[~needed], minlength=len(least)))
        owner, place = owner[needed], place[needed]
        found = spread(self.starts[place], self.sizes[place])
        pair = np.repeat(owner, self.sizes[place]) * BUCKET + self.keys[found] % BUCKET
        part = np.bincount(pair, self.impacts[found], len(least) * BUCKET).reshape(-1, BUCKET)[:, : len(self.lengths)]
        bound = part + np.minimum(rest[:, None], others[:, None] * self.lengths)
        return np.nonzero((part > 0) & (bound * SAFE >= least[:, None]))

    def exact(self, term: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """What each term adds for its vector."""
        key = term * BUCKET + vector
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.impacts[place], 0)


def buckets(row: dict, corpus: Corpus) -> Iterator[tuple[np.ndarray, Bucket]]:
    """(identifiers, bucket) of the vectors of a block, longest first."""
    ids, lengths, held = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths", "held"))
    terms, counts = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("terms", "counts"))
    # Python's whole numbers: the product can exceed 64 bits.
    size = np.array([10 + 90 * n * corpus.n_docs // max(corpus.n_terms, 1) for n in lengths.tolist()], np.int64)
    owner = np.repeat(np.arange(len(ids)), held)
    impacts = corpus.weights[terms] * (10**9 * counts // (1000 * counts + 8 * size[owner]))
    norms = np.sqrt(np.bincount(owner, impacts.astype(float) ** 2, len(ids)))
    order = np.argsort(-norms, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    width = BUCKET * len(corpus.weights)
    keys = place[owner] // BUCKET * width + terms * BUCKET + place[owner] % BUCKET
    sort = np.argsort(keys)
    keys, impacts = keys[sort], impacts[sort]
    ends = np.searchsorted(keys, np.arange(-(-len(ids) // BUCKET) + 1) * width)
    for i, (begin, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
        if end > begin:
            own = order[i * BUCKET : (i + 1) * BUCKET]
            yield ids[own], Bucket(keys[begin:end] - i * width, impacts[begin:end], norms[own])


def search(rows: Iterator[dict], items: Items, corpus: Corpus, most: int) -> Best:
    """The ``most`` best documents of every item among blocks of documents."""
    best = Best(len(items.ids), most)
    bounds = np.searchsorted(items.owner, np.arange(len(items.ids) + 1))
    for row in rows:
        for ids, bucket in buckets(row, corpus):
            for first in range(0, len(items.ids), TOGETHER):
                last = min(first + TOGETHER, len(items.ids))
                item, vector = bucket.likely(items, slice(bounds[first], bounds[last]), first, np.maximum(best.floor[first:last], 1))
                if not len(item):
                    continue
                begin, size = bounds[first + item], np.diff(bounds)[first + item]
                added = bucket.exact(items.term[spread(begin, size)], np.repeat(vector, size))
                score = np.add.reduceat(added, np.cumsum(size) - size)
                fits = score >= np.maximum(best.floor[first + item], 1)
                best.add(first + item[fits], score[fits], ids[vector[fits]])
    return best


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = MOST) -> DataFrame:
    """The ``most`` highest-scoring rows of ``docs`` (doc_id, text) for each item of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Scores are above 0; equal ones come by smaller
    doc_id. Null and empty texts hold no terms. Items that share an identifier, or have none, are
    one item with the terms of all. Documents without identifier take no part; repeated ones are
    documents of their own. Without items or documents the result is empty.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    stored = reliable_checkpoint(item_terms(items).where("n > 0"))
    parts = -(-(stored.agg(F.sum("n")).first()[0] or 0) // ITEM_TERMS)
    own = F.pmod(F.xxhash64("item_id"), F.lit(max(parts, 1)))
    found = [_ranked(docs, stored.where(own == part), most) for part in range(parts)]
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found) if found else empty


def _ranked(docs: DataFrame, part: DataFrame, most: int) -> DataFrame:
    """Results of the items of one part."""
    spark = docs.sparkSession
    items = gathered(part.toArrow())
    if not items.ids:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    shared = spark.sparkContext.broadcast(items)
    blocks = reliable_checkpoint(document_terms(docs, shared))
    n_docs, n_terms = (x or 0 for x in blocks.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    df = document_frequencies(blocks, len(items.terms))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    corpus = spark.sparkContext.broadcast(Corpus(n_docs, n_terms, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        best = search(rows, shared.value, corpus.value, most)
        ids = pa.array([shared.value.ids[i] for i in best.key.tolist()], pa.int64())
        yield pa.record_batch([ids, pa.array(best.ids), pa.array(best.score)], ["item_id", "found_id", "score"])

    found = blocks.drop("n_docs", "n_terms").mapInArrow(run, "item_id long, found_id long, score long")
    return best_of_all(found, "item_id", most).select("item_id", "rank", F.col("found_id").alias("doc_id"), "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item, among all documents."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return ranked_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), items)
