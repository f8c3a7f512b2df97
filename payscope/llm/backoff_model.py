"""Katz backoff language model over words, and log probabilities of whole texts.

A word that followed its context, the ``order`` - 1 words before it, in training keeps its count,
discounted after Good and Turing; the mass set free goes to all other words in proportion to
their probability after the context without its first word, and so on down to single words,
which are discounted likewise and leave a share for words never seen. Every level sums to one.
The first words of a text have the start of the text and what follows it as their context.

Counts cover the whole corpus, so neither words nor n-grams fit one machine. Texts are stored
once as blocks of about ``BLOCK_WORDS`` words with a dictionary of their own. Each block sends
its distinct words, then its distinct pairs, triples and so on, to the partitions that count
them, and gets back the totals for exactly these entries. Each n-gram travels with the count of
its part without the first word. That is all it takes to know how much probability the shorter
n-grams give to the words that followed a context. Most contexts occur in one block only. The
answers tell which, and what follows these is counted in the block itself, with the same totals.
Entries travel packed, one row per block and partition, and every word is evaluated in its block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.words import mix, text_slices, word_hashes
from payscope.session import brief_shuffles, reliable_checkpoint

ORDER = 3
BLOCK_WORDS = 800_000
PART_ENTRIES = 900_000
DISCOUNTED = 5  # higher counts are trusted as they are
RARE = np.arange(1, DISCOUNTED + 1)
END, START = np.uint64(1), np.uint64(2)


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers; their high bytes, mostly zero, lie together."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 3)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def _pack_sorted(values: np.ndarray) -> bytes:
    """Compressed steps between sorted numbers."""
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "u8"), dtype=np.uint64)


def _unpack_all(rows: list[dict] | None, name: str, kind: str = "i8") -> np.ndarray:
    """The numbers of all answers to a block; a block that asked nothing has none."""
    return np.concatenate([np.empty(0, kind), *[_unpack(x[name], kind) for x in rows or []]])


def _statistics(totals: np.ndarray) -> np.ndarray:
    """How many entries occur 1 to ``DISCOUNTED`` + 1 times, all occurrences, and all entries that occur."""
    often = np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    return np.append(often, [totals.sum(), np.count_nonzero(totals)]).astype(np.int64)


def _discounted(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return discount[np.where(counts <= DISCOUNTED, counts, 0)] * counts


def good_turing(counts: np.ndarray) -> np.ndarray:
    """Discounts of the counts 0 to ``DISCOUNTED`` from ``counts``, how many entries occur 1, 2, ... times.

    Repeated texts and small corpora can make these numbers too uneven for a discount. Then a
    straight line through their logarithms takes their place, falling steeply enough that every
    count is discounted.
    """
    n = np.concatenate([[0.0], counts.astype(float)])
    r = np.arange(1, DISCOUNTED + 1)
    out = np.ones(DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        out[1:] = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
    if not (np.isfinite(out).all() and (out[1:] > 0).all() and (out[1:] < 1).all()):
        there = np.flatnonzero(n)
        slope = np.polyfit(np.log(there), np.log(n[there]), 1)[0] if len(there) > 1 else -2.0
        out[1:] = (1 + 1 / r) ** (min(slope, -1.5) + 1)
    return out


class WordLevel:
    """Probabilities of single words from their counts; count 0 stands for all unseen words together."""

    def __init__(self, counts: np.ndarray, total: int, distinct: int) -> None:
        self.total, self.distinct = total, distinct
        self.discount = good_turing(counts)
        r = RARE
        freed = ((1 - self.discount[1:]) * r * counts[:DISCOUNTED]).sum() / max(total, 1)
        self.scale = 1.0
        if freed <= 0:
            self.scale = total / (total + 1)
            freed = 1 / (total + 1)
        self.unseen = freed

    def __call__(self, count: np.ndarray) -> np.ndarray:
        share = _discounted(count, self.discount) * self.scale / max(self.total, 1)
        return np.where(count > 0, share, self.unseen)


def text_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of whole texts from ``docs`` (doc_id, text, learn): block, ids, sizes, learn, n_words, words, tokens."""

    def block(number: int, ids: list, learn: list, hashes: list, counts: list) -> pa.RecordBatch:
        sizes = np.concatenate(counts)
        text = np.insert(np.concatenate(hashes), np.cumsum(sizes), END)
        words, tokens = np.unique(np.append(text, START), return_inverse=True)
        columns = {
            "block": [number],
            "ids": [pa.concat_arrays(ids).to_pylist()],
            "sizes": [(sizes + 1).tolist()],
            "learn": [pa.concat_arrays(learn).to_pylist()],
            "n_words": [len(words)],
            "words": [_pack_sorted(words)],
            "tokens": [_pack(tokens[:-1].astype(np.int32))],
        }
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.int64(), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array(v, k) for v, k in zip(columns.values(), kinds, strict=True)], list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, ([], [], [], [])
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                own = (batch["doc_id"].slice(at, len(texts)), batch["learn"].slice(at, len(texts)), *word_hashes(texts))
                for pile, value in zip(held, own, strict=True):
                    pile.append(value)
                if sum(map(len, held[2])) >= BLOCK_WORDS:
                    yield block(number, *held)
                    number, held = number + 1, ([], [], [], [])
        if held[0]:
            yield block(number, *held)

    schema = "block long, ids array<long>, sizes array<long>, learn array<boolean>, n_words long, words binary, tokens binary"
    return docs.mapInArrow(run, schema)


def _segments(hashes: np.ndarray, n_parts: int) -> Iterator[tuple[int, int, int]]:
    """(partition, begin, end) of the runs of sorted hashes in each of ``n_parts`` equal ranges."""
    parts = ((hashes >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
    begins = np.flatnonzero(np.diff(parts, prepend=-1))
    yield from zip(parts[begins].tolist(), begins.tolist(), np.append(begins, len(parts))[1:].tolist(), strict=True)


class Contexts(NamedTuple):
    """Contexts of a block: those counted with other blocks, in the order of counting, and which are in this block alone."""

    occurs: np.ndarray  # how often each context occurs in training
    alone: np.ndarray  # whether no other block has it
    keys: np.ndarray  # hashes, sorted
    owners: np.ndarray  # place of the context among those of the block
    lengths: np.ndarray  # pairs of each
    pairs: np.ndarray  # places of these pairs in the block
    of_pair: np.ndarray  # context of every pair, in block order


class Block:
    """A block row as arrays: tokens as places in the sorted ``words``, and pairs of a context and a token.

    Contexts are single words at first; every call of :meth:`lengthen` puts one more word in front.
    """

    def __init__(self, row: dict) -> None:
        self.ids, self.words = row["ids"], _unpack_sorted(row["words"])
        self.tokens, sizes = _unpack(row["tokens"], "i4"), np.array(row["sizes"])
        self.starts = np.cumsum(sizes) - sizes
        self.sizes = sizes
        self.learn = np.repeat(np.array(row["learn"], bool), sizes)
        before = np.roll(self.tokens, 1)
        before[self.starts] = np.searchsorted(self.words, START)
        self.hashes = self.words  # of the contexts
        self._pair(np.arange(len(self.tokens), dtype=np.int32), before)

    def _pair(self, at: np.ndarray, before: np.ndarray) -> None:
        """Pairs of the tokens ``at`` these places with the contexts ``before`` them; ``first`` is a token of each pair."""
        self.at = at
        pairs = before.astype(np.int64) * len(self.words) + self.tokens[at]
        self.pairs, first, place = np.unique(pairs, return_index=True, return_inverse=True)
        self.first, self.place = at[first], place.astype(np.int32)

    def lengthen(self) -> None:
        """Make the pairs the contexts of the tokens after them; tokens too near the start of their text have no pair then."""
        width = len(self.words)
        ended = np.full(len(self.tokens), -1, np.int32)
        ended[self.at] = self.place
        before = np.roll(ended, 1)
        before[self.starts] = -1
        self.hashes = mix(self.hashes[self.pairs // width] + mix(self.words[self.pairs % width]))
        at = np.flatnonzero(before >= 0).astype(np.int32)
        self._pair(at, before[at])

    def counts(self) -> np.ndarray:
        """How often each pair occurs in the training texts of this block."""
        return np.bincount(self.place, self.learn[self.at], len(self.pairs)).astype(np.int64)

    def contexts(self, known: np.ndarray, alone: np.ndarray) -> Contexts:
        """Where the pairs are counted, given the training counts of the contexts and which no other block has.

        All pairs of a context meet in one place, unless it is so common that they would fill
        more than one partition. Then they are split by the word that follows; the block asks
        every split for its sums, which add up.
        """
        width = len(self.words)
        own, first = np.unique(self.pairs // width, return_index=True)
        occurs = known[own]
        if self.hashes is self.words:
            occurs[self.words[own] == START] = known[self.words == END].sum()
        split = np.ceil(np.log2(np.maximum(occurs / PART_ENTRIES, 1))).astype(np.int64)
        owner = np.repeat(np.arange(len(own)), 1 << split)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(1 << split) - (1 << split), 1 << split)
        # Words are sorted by hash, so a split holds a run of them.
        shift = np.where(split[owner] > 0, 64 - split[owner], 63).astype(np.uint64)
        lowest = np.searchsorted(self.words, part.astype(np.uint64) << shift)
        begins = np.where(part > 0, np.searchsorted(self.pairs, own[owner] * width + lowest), first[owner])
        key = np.where(split[owner] > 0, mix(self.hashes[own][owner] + part.astype(np.uint64)), self.hashes[own][owner])
        shared = np.flatnonzero(~alone[own][owner])
        order = shared[np.argsort(key[shared], kind="stable")]
        lengths = np.diff(begins, append=len(self.pairs))[order]
        pairs = np.arange(lengths.sum()) + np.repeat(begins[order] - np.cumsum(lengths) + lengths, lengths)
        of_pair = np.repeat(np.arange(len(own), dtype=np.int32), np.diff(first, append=len(self.pairs)))
        return Contexts(occurs, alone[own], key[order], owner[order], lengths, pairs, of_pair)


def _sent(blocks: DataFrame, send: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = list(send(batch.slice(i, 1).to_pylist()[0]))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return blocks.mapInArrow(run, schema)


def count_words(blocks: DataFrame, n_parts: int) -> DataFrame:
    """Training counts of the words of each block over all blocks.

    Rows of block, part, totals, ``alone`` (1 for words of one block only) and numbers (packed, in
    word order). A word's number is its own in the whole corpus, and small for frequent words. One
    row per part also has ``stats``, the statistics of its totals.
    """

    def send(row: dict) -> Iterator[dict]:
        words, sizes = _unpack_sorted(row["words"]), row["sizes"]
        tokens = _unpack(row["tokens"], "i4")[np.repeat(np.array(row["learn"], bool), sizes)]
        counts = np.bincount(tokens, minlength=len(words))
        for part, a, b in _segments(words, n_parts):
            yield {"block": row["block"], "part": part, "words": _pack_sorted(words[a:b]), "counts": _pack(counts[a:b])}

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        own = [_unpack_sorted(w) for w in group["words"]]
        words = np.concatenate(own)
        counts = np.concatenate([_unpack(c, "i8") for c in group["counts"]])
        _, place = np.unique(words, return_inverse=True)
        totals = np.bincount(place, counts).astype(np.int64)
        alone = (np.bincount(place) == 1).astype(np.uint8)
        ends = np.cumsum([len(w) for w in own])[:-1]
        numbers = np.empty(len(totals), np.int64)
        numbers[np.argsort(-totals, kind="stable")] = np.arange(len(totals)) * n_parts + group["part"].iloc[0]
        packed = {name: [_pack(x) for x in np.split(values[place], ends)] for name, values in (("totals", totals), ("alone", alone), ("numbers", numbers))}
        return group[["block", "part"]].assign(**packed, stats=[_statistics(totals).tolist()] + [None] * (len(group) - 1))

    rows = _sent(blocks.select("block", "words", "tokens", "sizes", "learn"), send, "block long, part long, words binary, counts binary")
    return rows.groupBy("part").applyInPandas(merge, "block long, part long, totals binary, alone binary, numbers binary, stats array<long>")


class Model(NamedTuple):
    """What is known of the whole corpus: single words, and the discounts of pairs, triples and so on as far as counted."""

    level: WordLevel
    discounts: list[np.ndarray]
    n_parts: int  # partitions that count n-grams


class Level(NamedTuple):
    """A block whose n-grams of some length have their training counts; single words lack what comes after ``of_token``."""

    block: Block
    known: np.ndarray
    alone: np.ndarray  # whether no other block has the n-gram
    of_token: np.ndarray  # count of the n-gram that ends with each token, 0 near the start of a text
    shorter: np.ndarray | None = None  # counts of the n-grams without their first words
    contexts: Contexts | None = None
    answers: list[dict] | None = None


def levels(row: dict, model: Model) -> Iterator[Level]:
    """A block with the counts of its single words, pairs, triples and so on, as far as ``model`` has them.

    The row has ``word_totals`` and, for every longer length, ``totals_2``, ``totals_3``, ...
    """
    block = Block(row)
    known = _unpack_all(row["word_totals"], "totals")
    alone = _unpack_all(row["word_totals"], "alone", "u1").astype(bool)
    of_token = known[block.tokens]
    yield Level(block, known, alone, of_token)
    for length in range(2, len(model.discounts) + 2):
        if length > 2:
            block.lengthen()
        contexts, answers, shorter = block.contexts(known, alone), row[f"totals_{length}"], of_token[block.first]
        known, alone = block.counts(), contexts.alone[contexts.of_pair]
        known[contexts.pairs] = _unpack_all(answers, "totals")
        alone[contexts.pairs] = _unpack_all(answers, "alone", "u1")
        of_token = np.zeros(len(block.tokens), np.int64)
        of_token[block.at] = known[block.place]
        yield Level(block, known, alone, of_token, shorter, contexts, answers)


def _context_sums(level: Level, discount: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every context of a block: the occurrences that discounts set free, and those that its words
    keep after the context without its first word."""
    contexts = level.contexts
    own = np.flatnonzero(contexts.alone[contexts.of_pair] & (level.known > 0))
    counts, of_own = level.known[own], contexts.of_pair[own]
    weights = counts - _discounted(counts, discount), _discounted(level.shorter[own], shorter)
    here = [np.bincount(of_own, x, len(contexts.alone)) for x in weights]
    free, kept = [np.empty(0)], [np.empty(0)]
    for answer in level.answers or []:
        often, often_shorter = _unpack(answer["rare"], "i4").reshape(2, DISCOUNTED, -1)
        kinds = _unpack(answer["kinds"], "i4")
        free.append(((1 - discount[1:]) * RARE @ often)[kinds])
        kept.append((shorter[1:] * RARE @ often_shorter)[kinds] + _unpack(answer["more"], "i8"))
    answered = (np.bincount(contexts.owners, np.concatenate(x), len(contexts.alone)) for x in (free, kept))
    return tuple(x + y for x, y in zip(here, answered, strict=True))


def token_chances(row: dict, model: Model) -> tuple[Block, np.ndarray]:
    """A block, and the probability of each of its tokens by the longest counted n-grams."""
    for length, level in enumerate(levels(row, model), 1):
        block = level.block
        if length == 1:
            chance = model.level(level.known)[block.tokens]
            # What the discounted count of a shorter n-gram is divided by, for each token.
            room = np.full(len(block.tokens), max(model.level.total, 1) / model.level.scale)
            shorter = model.level.discount
            continue
        discount = model.discounts[length - 2]
        of_pair, occurs = level.contexts.of_pair, level.contexts.occurs
        freed, kept = _context_sums(level, discount, shorter)
        first = np.flatnonzero(np.diff(of_pair, prepend=-1))
        covered = kept / room[block.first[first]]
        # Where every word followed too often to be discounted, one more occurrence makes room.
        full = (freed <= 0) & (occurs > 0)
        size = np.where(full, occurs + 1, np.maximum(occurs, 1))
        left = np.where(occurs > 0, np.where(full, 1, freed) / size, 1.0)
        back = left / np.maximum(1 - covered, 1e-12)
        kept = _discounted(level.known, discount) / size[of_pair]
        chance[block.at] = np.where(level.known > 0, kept, back[of_pair] * chance[block.first])[block.place]
        room[block.at] = size[of_pair][block.place]
        shorter = discount
    return block, chance


def count_pairs(blocks: DataFrame, model: Model) -> DataFrame:
    """Training counts, over all blocks, of each block's n-grams one word longer than those ``model`` has.

    Only n-grams whose context other blocks have too are sent; of the rest, each block sends the statistics.
    Rows of block, part and packed columns: totals and ``alone``, in n-gram order; ``kinds``, the column of
    ``rare`` for every context: how many words followed it 1 to 5 times, and how many of all that followed it have
    1 to 5 occurrences after the context without its first word; ``more``, the sum of these occurrences for all others. ``stats`` as for words.
    """
    single = not model.discounts

    def send(row: dict) -> Iterator[dict]:
        *_, level = levels(row, model)
        block = level.block
        if not single:
            block.lengthen()
        counts, contexts = block.counts(), block.contexts(level.known, level.alone)
        stats = _statistics(counts[contexts.alone[contexts.of_pair]]).tolist()
        ends = np.concatenate([[0], np.cumsum(contexts.lengths)])
        counts, following = counts[contexts.pairs], block.pairs[contexts.pairs] % len(block.words)
        shorter = level.of_token[block.first][contexts.pairs]
        numbers = _unpack_all(row["word_totals"], "numbers")
        by_number = np.argsort(numbers)
        place = np.argsort(by_number)

        def packed_shorter(own: slice) -> bytes:
            if not single:
                return _pack(shorter[own])
            # The counts of single words: once for each word, in the order of their numbers, in which they fall.
            there = np.zeros(len(numbers), bool)
            there[place[following[own]]] = True
            return _pack(level.known[by_number[there]])

        for part, a, b in list(_segments(contexts.keys, model.n_parts)) or [(0, 0, 0)]:
            own = slice(ends[a], ends[b])
            yield {
                "block": row["block"],
                "part": part,
                "contexts": _pack_sorted(contexts.keys[a:b]),
                "lengths": _pack(contexts.lengths[a:b].astype(np.int32)),
                "following": _pack(numbers[following[own]]),
                "counts": _pack(counts[own].astype(np.int32)),
                "shorter": packed_shorter(own),
                "stats": stats,
            }
            stats = None

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        lengths = [_unpack(x, "i4") for x in group["lengths"]]
        contexts = np.concatenate([_unpack_sorted(x) for x in group["contexts"]])
        _, context = np.unique(contexts, return_inverse=True)
        following = [_unpack(x, "u8") for x in group["following"]]
        shorter = [_unpack(x, "i8") for x in group["shorter"]]
        if single:
            shorter = [counts[np.unique(words, return_inverse=True)[1]] for counts, words in zip(shorter, following, strict=True)]
        following, shorter = np.concatenate(following), np.concatenate(shorter)
        owner = np.repeat(context, np.concatenate(lengths))
        _, first, place, blocks_with = np.unique(mix(following ^ mix(owner.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
        del following
        totals = np.bincount(place, np.concatenate([_unpack(x, "i4") for x in group["counts"]])).astype(np.int64)
        seen = np.flatnonzero(totals)
        owner, own = owner[first[seen]], totals[seen]
        shorter = shorter[first[seen]]
        n = int(context.max(initial=-1)) + 1
        more = np.bincount(owner, np.where(shorter > DISCOUNTED, shorter, 0), n).astype(np.int64)[context]
        rare = np.column_stack([np.bincount(owner[x == r], minlength=n) for x in (own, shorter) for r in RARE]).astype(np.int32)
        # Few kinds of contexts make up most of them.
        kind = rare.astype(np.uint64) @ mix(np.arange(1, 2 * DISCOUNTED + 1, dtype=np.uint64))

        def kinds(contexts: np.ndarray) -> tuple[bytes, bytes]:
            _, first, place, often = np.unique(kind[contexts], return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")
            return _pack(rare[contexts[first[order]]].T), _pack(np.argsort(order)[place].astype(np.int32))

        stats = sum(group["stats"].dropna(), _statistics(own)).tolist()
        pair_ends = np.cumsum([int(x.sum()) for x in lengths])[:-1]
        context_ends = np.cumsum([len(x) for x in lengths])[:-1]
        tables, places = zip(*[kinds(x) for x in np.split(context, context_ends)], strict=True)
        return group[["block", "part"]].assign(
            totals=[_pack(x) for x in np.split(totals[place], pair_ends)],
            alone=[_pack(x) for x in np.split((blocks_with == 1).astype(np.uint8)[place], pair_ends)],
            more=[_pack(x) for x in np.split(more, context_ends)],
            rare=tables,
            kinds=places,
            stats=[stats] + [None] * (len(group) - 1),
        )

    packed = "contexts binary, lengths binary, following binary, counts binary, shorter binary"
    rows = _sent(blocks, send, f"block long, part long, {packed}, stats array<long>")
    schema = "block long, part long, totals binary, alone binary, more binary, rare binary, kinds binary, stats array<long>"
    return rows.groupBy("part").applyInPandas(merge, schema)


class Tables:
    """Tables for the time of a ``with`` statement, in the session's warehouse."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.names = spark, []

    def __enter__(self) -> Tables:
        return self

    def __exit__(self, *error: object) -> None:
        while self.names:
            self.drop()

    def store(self, rows: DataFrame, by_block: bool = True) -> DataFrame:
        """``rows`` as a table. Those stored by block join each other without moving."""
        name = f"text_blocks_{uuid.uuid4().hex}"
        writer = rows.write.option("compression", "none")
        if by_block:
            writer = writer.bucketBy(int(self.spark.conf.get("spark.sql.shuffle.partitions")), "block")
        self.names.append(name)
        writer.saveAsTable(name)
        return self.spark.table(name)

    def drop(self) -> None:
        """Drop the newest table."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.names.pop()}")


def _answered(blocks: DataFrame, counted: DataFrame, name: str, columns: list[str], tables: Tables) -> tuple[DataFrame, np.ndarray]:
    """``blocks`` with their answers among ``counted`` as column ``name``, and the statistics of all.

    Counts are stored as they come and then by block, so that the n-grams sent for counting are gone from
    disk before the answers move.
    """
    rows = tables.store(counted, by_block=False)
    sums = rows.where("stats is not null").agg(*[F.sum(F.col("stats")[i]) for i in range(DISCOUNTED + 3)]).first()
    collected = rows.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", *columns))).alias(name))
    answers = tables.store(collected)
    tables.names[-2:] = reversed(tables.names[-2:])
    tables.drop()
    # Blocks of very short texts have no long n-grams.
    return blocks.join(answers, "block", "left"), np.array([x or 0 for x in sums], np.int64)


def evaluate(row: dict, model: Model) -> list[dict]:
    """Scores of the texts of a block that has all its totals."""
    block, chance = token_chances(row, model)
    level, known = model.level, _unpack_all(row["word_totals"], "totals")
    base = np.log10((known + 0.5) / (level.total + 0.5 * (level.distinct + 1)))[block.tokens]
    sums = [np.add.reduceat(x, block.starts).tolist() for x in (base, np.log10(chance), (known > 0)[block.tokens].astype(np.int64))]
    return [
        {"doc_id": i, "n_tokens": n, "n_known": k, "train_tokens": level.total, "base_score": b, "score": s}
        for i, n, b, s, k in zip(block.ids, block.sizes.tolist(), *sums, strict=True)
    ]


def text_scores(docs: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text) under a model of the texts where ``learn`` holds.

    The model looks at ``order`` - 1 words before each word, at least one.
    Returns doc_id, n_tokens (words and one end mark), n_known (tokens seen in training),
    train_tokens, base_score (smoothed single words) and score. Null texts count as empty and
    consist of the end mark alone; rows with null ``learn`` are not learned from.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    spark = docs.sparkSession
    rows = text_blocks(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn")))
    with brief_shuffles(spark), Tables(spark) as tables:
        blocks = tables.store(rows)
        size = blocks.agg(F.sum("n_words"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()
        n_parts = [max(1, -(-(n or 0) // PART_ENTRIES)) for n in size]

        blocks, (*counts, total, distinct) = _answered(blocks, count_words(blocks, n_parts[0]), "word_totals", ["totals", "alone", "numbers"], tables)
        model = Model(WordLevel(np.array(counts), int(total), int(distinct)), [], n_parts[1])
        for length in range(2, order + 1):
            blocks, stats = _answered(blocks, count_pairs(blocks, model), f"totals_{length}", ["totals", "alone", "more", "rare", "kinds"], tables)
            model = model._replace(discounts=[*model.discounts, good_turing(stats[:-2])])
        schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        return reliable_checkpoint(_sent(blocks, lambda row: evaluate(row, model), schema))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = text_scores(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
