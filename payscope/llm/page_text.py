"""Main text of web pages, by a recurrent labeller of page blocks.

A page is read as the sequence of its text blocks. Every block is described by its path of
tags and the words of their class names, by its own words and by its length and links. A
bidirectional LSTM reads the whole sequence, so each block is judged in the context of the
page, and the blocks that it calls article text make up the result. Pages of more than
``STRETCH`` blocks are read in stretches that overlap.

The labeller learns from a bounded sample of the pages themselves, those of fewer than
``TRAINING_LENGTH`` characters: blocks inside markup whose meaning is plain, such as ``article`` or
``nav``, are the examples. Copies of these pages with other names for the same parts, or with names
that tell nothing, teach it pages without such markup.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.words import mix, text_slices, word_hashes

TRAINING_PAGES, TRAINING_LENGTH = 400, 200_000
PATH_BINS, WORD_BINS, HIDDEN = 96, 32, 16
FEATURES = PATH_BINS + WORD_BINS + 4
STEPS, BATCH_PAGES, LONGEST = 240, 24, 48
STRETCH, OVERLAP = 1024, 64

# Words in the names of tags and classes that tell what a part of a page is for.
ARTICLE = ("article", "main", "content", "post", "entry", "story", "text")
OTHER = (
    "nav", "menu", "navbar", "breadcrumb", "header", "masthead", "banner", "footer", "copyright", "aside", "sidebar", "widget", "related",
    "recommended", "ad", "ads", "advert", "advertisement", "sponsored", "promo", "form", "search", "newsletter", "subscribe", "login", "notice",
    "cookie", "consent", "alert", "popup", "comments", "comment", "replies", "share", "social", "tags", "pagination",
)  # fmt: off
# Words that often stand beside them and tell nothing.
PLAIN = ("area", "body", "box", "c", "inner", "left", "list", "wrap")
TAGS = {"article", "main", "nav", "header", "footer", "aside", "form"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|svg|iframe|textarea|select|button)\b"
    # Of these, only svg may close itself.
    r"""(?:(?<=svg)(?:"[^"]*"|'[^']*'|[^>"'])*/>|.*?(?:</\1\s*>|\Z))"""
    r"""|<[!?/a-z](?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+(?:>|\Z)|[^<]+|<""",
    re.S | re.I,
)
_TAG = re.compile(r"<(/?)([a-z][a-z0-9-]*)", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[^\W_A-Za-z]+")
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_WHOLE = {"html", "body"}  # their class names speak of the whole page
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def name_words(tag: str) -> tuple[str, ...]:
    """Words of the class names, id and role of a tag, split at signs and capital letters."""
    return tuple(word.lower() for names in _NAMES.findall(tag) for word in _WORD.findall(" ".join(names)))


def page_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, float]]:
    """(path, text, share of link text) of the blocks of a page, in page order.

    Markup, scripts, styles and form fields are gone, character references are decoded and white
    space is one space. Tags that never close end with the part around them.
    """
    path: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = anchor = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str, float]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield tuple(name for tag, names in path for name in (tag, *names)), text, min(1.0, linked / len(text))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        piece = token[0]
        if piece[0] != "<" or piece == "<":
            parts.append(piece)
            linked += anchor * len(piece)
            continue
        found = None if token[1] else _TAG.match(piece)
        if not found:
            continue
        closes, tag = found[1], found[2].lower()
        if tag in _INLINE:
            anchor = int(not closes) if tag == "a" else anchor
        elif tag == "br":
            parts.append(" ")
        elif closes:
            if any(tag == t for t, _ in path):
                yield from flush()
                while path.pop()[0] != tag:
                    pass
        else:
            yield from flush()
            anchor = 0
            if tag not in _VOID:
                if path and path[-1][0] in _CLOSED_BY_NEXT and (path[-1][0] == "p" or path[-1][0] == tag):
                    path.pop()
                path.append((tag, name_words(piece) if "=" in piece and tag not in _WHOLE else ()))
    yield from flush()


def _bin(name: str) -> int:
    return int(word_hashes(next(text_slices(pa.array([name])))[1])[0][:1].sum() % PATH_BINS)


@dataclass
class Paths:
    """Vectors of paths; each distinct path is worked out once."""

    known: dict[tuple[str, ...], np.ndarray] = field(default_factory=dict)
    bins: dict[str, int] = field(default_factory=dict)

    def vector(self, path: tuple[str, ...]) -> np.ndarray:
        if path not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
                self.bins.clear()
            row = np.zeros(PATH_BINS, np.float32)
            for name in path:
                if name not in self.bins:
                    self.bins[name] = _bin(name)
                row[self.bins[name]] = 1
            self.known[path] = row
        return self.known[path]


def block_features(blocks: list[tuple[tuple[str, ...], str, float]], paths: Paths) -> np.ndarray:
    """One row per block: path, hashed words, length, links and sentence signs."""
    out = np.zeros((len(blocks), FEATURES), np.float32)
    if not blocks:
        return out
    texts = pa.array([b[1] for b in blocks])
    for at, part in text_slices(texts):
        words, counts = word_hashes(part)
        cell = np.repeat(np.arange(len(part)), counts) * WORD_BINS + (mix(words) % np.uint64(WORD_BINS)).astype(np.int64)
        shares = np.bincount(cell, minlength=len(part) * WORD_BINS).reshape(-1, WORD_BINS) / np.maximum(counts, 1)[:, None]
        out[at : at + len(part), PATH_BINS : PATH_BINS + WORD_BINS] = shares
        out[at : at + len(part), -4] = np.log1p(counts) / 5
    out[:, :PATH_BINS] = [paths.vector(b[0]) for b in blocks]
    out[:, -3] = [b[2] for b in blocks]
    out[:, -2] = [b[1][-1] in ".!?" for b in blocks]
    out[:, -1] = 1
    return out


def plain_label(path: tuple[str, ...]) -> int | None:
    """1 for article text, 0 for other parts, None where the names on the path do not tell."""
    names = set(path)
    return 0 if names & set(OTHER) else 1 if names & set(ARTICLE) else None


def renamed(blocks: list[tuple[tuple[str, ...], str, float]], rng: np.random.Generator) -> list[tuple[tuple[str, ...], str, float]]:
    """A page with its parts under other names, and with some parts that it did not have."""

    def name(names: tuple[str, ...]) -> tuple[str, ...]:
        new = names[rng.integers(len(names))]
        beside = (PLAIN[rng.integers(len(PLAIN))],) if rng.random() < 0.5 else ()
        if rng.random() < (0.3 if names is ARTICLE else 0.05):
            return (("div", "section")[rng.integers(2)], *beside)
        return (new, *beside) if new in TAGS else (("div", "section", "ul")[rng.integers(3)], new, *beside)

    article, parts, out = name(ARTICLE), {}, []
    for path, text, links in blocks:
        label = plain_label(path)
        if label is None:
            continue
        if not label:
            path = ("html", "body", *parts.setdefault(path[:3], name(OTHER)), path[-1] if path[-1] not in OTHER else "p")
        else:
            path = ("html", "body", *article, path[-1] if path[-1] not in ARTICLE else "p")
        out.append((path, text, links))
        if rng.random() < 0.08:
            around = article if rng.random() < 0.5 else ()
            extra = blocks[rng.integers(len(blocks))]
            part = name(OTHER)
            out += [(("html", "body", *around, *part, "p"), extra[1], extra[2])] * int(rng.integers(1, 4))
    return out


class Labeller:
    """Bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {}
        for side in "fb":
            self.weights[f"{side}x"] = rng.normal(0, 0.1, (FEATURES, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{side}h"] = rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.1, (2 * HIDDEN + 1, 1)).astype(np.float32)

    def _walk(self, x: np.ndarray, side: str, learns: bool = True) -> tuple[np.ndarray, list]:
        """States of one direction over x (time, page, feature), with what the gradient needs if it ``learns``."""
        inputs, recurrent = x @ self.weights[f"{side}x"], self.weights[f"{side}h"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, tape = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = inputs[t] + h @ recurrent
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            take, keep, show = np.split(gates, 3, axis=1)
            new = np.tanh(z[:, 3 * HIDDEN :])
            before, last = c, h
            c = keep * before + take * new
            bent = np.tanh(c)
            h = show * bent
            states[t] = h
            if learns:
                tape.append((take, keep, show, new, before, bent, last))
        return states, tape

    def _learn(self, x: np.ndarray, side: str, tape: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of one direction from the slope of the loss in its states."""
        recurrent, steps = self.weights[f"{side}h"], np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        back = np.zeros_like(recurrent)
        for t in range(len(x) - 1, -1, -1):
            take, keep, show, new, before, bent, last = tape[t]
            dh = dh + slope[t]
            dc = dc + dh * show * (1 - bent**2)
            steps[t] = np.hstack([dc * new * take * (1 - take), dc * before * keep * (1 - keep), dh * bent * show * (1 - show), dc * take * (1 - new**2)])
            back += last.T @ steps[t]
            dh, dc = steps[t] @ recurrent.T, dc * keep
        return {f"{side}x": np.tensordot(x, steps, ([0, 1], [0, 1])), f"{side}h": back}

    @staticmethod
    def _table(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages as (time, page, feature), and the times in reverse order of each page."""
        sizes = np.array([len(p) for p in pages])
        x = np.zeros((sizes.max(), len(pages), FEATURES), np.float32)
        for i, p in enumerate(pages):
            x[: len(p), i] = p
        times = np.arange(len(x))[:, None]
        return x, np.where(times < sizes, sizes - 1 - times, times)

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Log-odds of article text for every block of the pages."""
        x, turned = self._table(pages)
        columns = np.arange(len(pages))
        forth, back = self._walk(x, "f", False)[0], self._walk(x[turned, columns], "b", False)[0][turned, columns]
        out = (forth @ self.weights["out"][:HIDDEN] + back @ self.weights["out"][HIDDEN:-1] + self.weights["out"][-1])[:, :, 0]
        return [out[: len(p), i] for i, p in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int, seed: int = 2) -> None:
        """Adam on cross-entropy over random stretches of random pages."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(pages), BATCH_PAGES)
            starts = [int(rng.integers(0, max(1, len(pages[i]) - LONGEST + 1))) for i in chosen]
            x, turned = self._table([pages[i][s : s + LONGEST] for i, s in zip(chosen, starts, strict=True)])
            wanted, counts = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
            for j, (i, s) in enumerate(zip(chosen, starts, strict=True)):
                own = labels[i][s : s + LONGEST]
                wanted[: len(own), j], counts[: len(own), j] = own, 1
            columns = np.arange(len(chosen))
            forth, tape = self._walk(x, "f")
            flipped = x[turned, columns]
            back, back_tape = self._walk(flipped, "b")
            states = np.concatenate([forth, back[turned, columns], np.ones((*x.shape[:2], 1), np.float32)], axis=2)
            odds = (states @ self.weights["out"])[:, :, 0]
            error = (1 / (1 + np.exp(-odds)) - wanted) * counts / counts.sum()
            slope = error[:, :, None] * self.weights["out"][:, 0]
            grads = {"out": np.tensordot(states, error, ([0, 1], [0, 1]))[:, None]}
            grads |= self._learn(x, "f", tape, slope[:, :, :HIDDEN])
            grads |= self._learn(flipped, "b", back_tape, slope[turned, columns][:, :, HIDDEN:-1])
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)


def fit_labeller(pages: DataFrame, most: int = TRAINING_PAGES) -> Labeller | None:
    """Train on at most ``most`` pages, chosen by a hash of page_id; None if no page tells its parts."""
    length = F.char_length("html")
    # Only identifiers are sorted; the broadcast side holds at most ``most`` of them.
    chosen = pages.where((length > 0) & (length < TRAINING_LENGTH)).select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(most)
    sample = pages.join(F.broadcast(chosen), "page_id").dropDuplicates(["page_id"]).orderBy("page_id").select("html").toPandas()["html"]
    rng, paths, inputs, labels = np.random.default_rng(3), Paths(), [], []
    for page in sample:
        blocks = list(page_blocks(page))
        for version in (blocks, renamed(blocks, rng), renamed(blocks, rng)):
            known = [b for b in version if plain_label(b[0]) is not None]
            if known:
                inputs.append(block_features(known, paths))
                labels.append(np.array([plain_label(b[0]) for b in known], np.float32))
    if not inputs or len({x for own in labels for x in own.tolist()}) < 2:
        return None
    labeller = Labeller()
    labeller.fit(inputs, labels, STEPS)
    return labeller


def main_texts(pages: DataFrame, labeller: Labeller | None) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``.

    Null and empty pages, and pages without article blocks, give an empty text. Repeated rows are read
    each for itself. Without a labeller every block counts as article text.
    """

    def texts(rows: list[str]) -> list[str]:
        paths = Paths()
        blocks = [list(page_blocks(page)) for page in rows]
        kept = [np.ones(len(b), bool) for b in blocks]
        # (page, first block, end) of stretches; those of like length go together, about 20,000 blocks at a time.
        stretches = [(i, at, min(at + STRETCH, len(b))) for i, b in enumerate(blocks) for at in range(0, len(b), STRETCH)] if labeller else []
        stretches.sort(key=lambda s: s[2] - s[1])
        while stretches:
            group = [stretches.pop()]
            while stretches and (len(group) + 1) * (group[0][2] - group[0][1]) <= 20_000:
                group.append(stretches.pop())
            scores = labeller.scores([block_features(blocks[i][max(0, a - OVERLAP) : b + OVERLAP], paths) for i, a, b in group])
            for (i, a, b), score in zip(group, scores, strict=True):
                kept[i][a:b] = score[min(a, OVERLAP) :][: b - a] > 0
        return [" ".join(b[1] for b, keep in zip(own, keeps, strict=True) if keep) for own, keeps in zip(blocks, kept, strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in text_slices(batch["html"], 4 << 20):
                found = texts(part.to_pylist())
                rows = [batch[c].slice(at, len(part)) for c in ("page_id", "url")]
                yield pa.record_batch([*rows, pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_texts(pages, fit_labeller(pages))
