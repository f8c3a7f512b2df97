"""Token-id files: one Parquet row per document with its ids as a list column.

Documents are written in ascending order of their identifier. Ids are dictionary-encoded,
row groups and pages are kept small and carry page indexes, so a reader can fetch the ids
of some documents, or only the lengths, without reading the rest.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payscope.llm.words import mix, span_hashes, text_bytes, text_slices
from payscope.session import ensure_checkpoint_dir

END_ID = 0
LAYOUT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
MOST_CHUNKS = 3_000_000
# The rules by which chunks are cut, as tokenizer files name them.
SPLITTING = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

# Classes of bytes: 0 part of a longer character, 1 letter, 2 digit, 3 sign, 4 space, 5 other white space.
_KIND = np.full(256, 3, np.uint8)
_KIND[128:] = 0
for _kind, _bytes in ((1, ascii_letters), (2, digits), (4, " "), (5, "\t\n\v\f\r")):
    _KIND[list(_bytes.encode())] = _kind
_WIDE_SPACE = re.compile(r"[^\S\x00-\x7f]")
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Marks bytes at which a byte-level BPE tokenizer surely starts a new piece.

    These are the first white space after other text, text after a single line break or tab,
    and changes between ASCII letters, digits and signs, but for the letter after an apostrophe.
    """
    kind = _KIND[data]
    white = kind >= 4
    cut = np.zeros(len(data), bool)
    before, here = kind[:-1], kind[1:]
    cut[1:] = white[1:] & ~white[:-1] | (before != here) & (before % 4 > 0) & (here % 4 > 0) & ~white[1:] & ~white[:-1] & (data[:-1] != 39)
    single = np.flatnonzero((before == 5) & ~white[1:])
    cut[single[cut[single]] + 1] = True
    return cut


class ChunkEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct chunk of text once.

    A text's ids are those of its chunks put together, see :func:`chunk_starts`. Texts with a
    special token or with white space beyond ASCII are one chunk, and so is every text if the
    tokenizer changes texts first or splits them by other rules than ``SPLITTING``. Chunks are known by their
    hash; the store starts anew at ``MOST_CHUNKS``.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        self.chunked = rules.get("normalizer") is None and SPLITTING.items() <= (rules.get("pre_tokenizer") or {}).items()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.places = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        for at in range(0, len(chunks), 20_000):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(chunks[at : at + 20_000], add_special_tokens=False)]
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in ids]))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts one after the other, and the number of ids of each text."""
        data, ends = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        cut = chunk_starts(data) if self.chunked else np.zeros(len(data), bool)
        whole = data.tobytes().decode()
        if _WIDE_SPACE.search(whole) or any(s in whole for s in self.special):
            for i, text in enumerate(texts.to_pylist()):
                if _WIDE_SPACE.search(text) or any(s in text for s in self.special):
                    cut[ends[i] : ends[i + 1]] = False
        cut[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.flatnonzero(cut)
        hashes, first, rows = np.unique(span_hashes(_CODES[data], starts), return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_CHUNKS:
            self.clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            raw, stops = data.tobytes(), np.append(starts[1:], len(data))
            self.places = np.insert(self.places, at[new], len(self.places) + np.arange(new.sum()))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self._learn([raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), stops[first[new]].tolist(), strict=True)])
        places = self.places[np.searchsorted(self.hashes, hashes)][rows]
        begin, sizes = self.ends[places], self.ends[places + 1] - self.ends[places]
        total = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], sizes)]
        return flat, np.diff(total[np.searchsorted(starts, ends)])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def token_rows(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, n_tokens and ids (with ``end_id`` last) of ``docs``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                flat, sizes = encoder.encode(texts)
                ids = np.insert(flat, np.cumsum(sizes), end_id).astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int32)
                yield pa.record_batch(
                    [batch["doc_id"].slice(at, len(texts)), pa.array(sizes + 1), pa.ListArray.from_arrays(ends, ids)], ["doc_id", "n_tokens", "ids"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to ``path`` in ascending order of doc_id, nulls first."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    token_rows(ordered, definition).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from the files at ``path``."""
    files = spark.read.parquet(path).select("doc_id", "ids", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        for batch in batches:
            ids, ends = batch["ids"].flatten().to_numpy().astype("<u4"), np.cumsum(batch["ids"].value_lengths().to_numpy())
            sums = [crc32(ids[a:b]) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True)] if len(ends) else []
            yield pa.record_batch(
                [batch["doc_id"], batch["file"], batch["row"], batch["ids"].value_lengths().cast(pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "file", "row", "n_tokens", "ids_crc32"],
            )

    rows = files.mapInArrow(run, f"doc_id {files.schema['doc_id'].dataType.simpleString()}, file string, row long, n_tokens long, ids_crc32 long")
    # Files hold disjoint ranges of identifiers; their names need not sort in that order.
    sizes = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.sum("n_tokens").alias("size"), F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(sizes.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + within - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents to a new folder beside the checkpoints and list what the files hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file)
    return read_token_files(spark, path)
