"""Words of whole texts as 64-bit hashes, computed over Arrow string buffers.

A word is a longest run of bytes other than space and the controls 9 to 13, with
A-Z lower-cased. Hashing works on the bytes of many texts at once, so its cost is a
few passes over the text whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    codes = mix((lower + np.uint64(1)) * _ODD)
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()
_POWERS = np.cumprod(np.full(256, 0xD6E8FEB86659FD93, np.uint64))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if n > len(_POWERS):
        _POWERS = np.cumprod(np.full(2 * n, 0xD6E8FEB86659FD93, np.uint64))
    return _POWERS


def word_count(text: Column) -> Column:
    """Number of words of a text column; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) of runs of whole texts with about ``most`` bytes each."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a slice from :func:`text_slices`, and where each text ends, from 0."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return np.empty(0, np.uint8), ends - ends[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def span_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of every span of ``codes``, each from its start to the next; a code of 0 adds nothing.

    Two different spans share a hash with a chance of about 2**-60.
    """
    spans = np.diff(starts, append=len(codes))
    codes *= _powers(int(spans.max()))[np.arange(len(codes)) - np.repeat(starts, spans)]
    return mix(np.add.reduceat(codes, starts))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes of a slice in reading order, and the number of words of each text."""
    data, ends = text_bytes(texts)
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    bounds = ends[:-1][np.diff(ends) > 0]
    begins[bounds] = ~space[bounds]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, ends))
    if not len(starts):
        return np.empty(0, np.uint64), counts
    return span_hashes(_CODES[data[starts[0] :]], starts - starts[0]), counts
