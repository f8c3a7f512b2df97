"""Text quality by compression: the class whose dictionary compresses a text better wins.

Two zstandard dictionaries are built from good and from bad labelled text. A text is cut
into windows, and each is compressed with both; the difference of the two sizes over their
sum tells which class it resembles. A logistic calibration, fitted on labelled texts that
the dictionaries have not seen, turns the differences of all windows of a text into a
probability. Nothing but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.session import reliable_checkpoint

# Labelled texts used for fitting, at most this many of each class: half of them for the
# dictionaries (one window each), half for the calibration (whole texts).
SAMPLE_PER_CLASS = 3000
WINDOW_BYTES = 2048
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of both classes and the weights of the calibration."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    trained = zstandard.ZstdCompressionDict(dictionary)
    trained.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=trained, write_content_size=False, write_checksum=False, write_dict_id=False)


def compression_features(texts: Iterator[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: mean, least and greatest normalised difference, compressed share and log length."""
    by_good, by_bad = _compressor(good).compress, _compressor(bad).compress
    rows = []
    for text in texts:
        n = len(text)
        if not n:
            rows.append((0.0, 0.0, 0.0, 0.0, 0.0))
            continue
        cuts = range(0, n, -(-n // -(-n // WINDOW_BYTES)))
        width = cuts.step
        a = np.array([len(by_good(text[i : i + width])) for i in cuts], float)
        b = np.array([len(by_bad(text[i : i + width])) for i in cuts], float)
        gap = (b - a) / (a + b)
        rows.append(((b.sum() - a.sum()) / (a.sum() + b.sum()), gap.min(), gap.max(), np.minimum(a, b).sum() / n, np.log(n)))
    return np.array(rows, float).reshape(-1, 5)


def _terms(features: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((features - centre) / scale, -8, 8)
    pairs = [x[:, i] * x[:, j] for i in range(x.shape[1]) for j in range(i, x.shape[1])]
    return np.column_stack([np.ones(len(x)), x, *pairs])


def calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression with a small penalty, classes weighted as they occur."""
    centre, scale = features.mean(0), features.std(0) + 1e-9
    x = _terms(features, centre, scale)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (labels - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return centre, scale, w


def predict(features: np.ndarray, model: QualityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_terms(features, model.centre, model.scale) @ model.weights, -30, 30)))


def _utf8(texts: pa.Array) -> Iterator[bytes]:
    return (x.as_py() or b"" for x in texts.cast(pa.binary()))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel | None:
    """Fit on ``labels`` (doc_id, quality 1 or 0) and the texts of ``docs``.

    Uses at most ``per_class`` labelled rows of each class, chosen by a hash of doc_id.
    Returns None unless both classes have at least 20 texts.
    """
    pick = F.xxhash64("doc_id")
    classes = [labels.where(F.col("quality") == c).select("doc_id", "quality").dropDuplicates(["doc_id"]).orderBy(pick, "doc_id").limit(per_class) for c in (0, 1)]
    chosen = classes[0].unionByName(classes[1])
    # The broadcast side holds two numbers for at most twice per_class rows.
    texts = docs.where(F.octet_length("text") > 0).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = reliable_checkpoint(texts.withColumn("first", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0))
    start = F.pmod(F.xxhash64(F.lit("window"), "doc_id"), F.greatest(F.lit(1), F.char_length("text") - WINDOW_BYTES)) + 1
    windows = texts.where("first").select("quality", F.col("text").substr(start.cast("int"), F.lit(WINDOW_BYTES)).alias("text")).toPandas()
    samples = {c: sorted(t.encode() for t in windows.text[windows.quality == c]) for c in (0, 1)}
    if min(map(len, samples.values())) < 10:
        return None
    good, bad = (_dictionary(samples[c]) for c in (1, 0))
    rest = with_features(texts.where(~F.col("first")), good, bad).select("quality", "features").toPandas()
    if rest.quality.nunique() < 2:
        return None
    features = np.array(rest.features.tolist(), float)
    order = np.lexsort(features.T)
    return QualityModel(good, bad, *calibrate(features[order], rest.quality.to_numpy(float)[order]))


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text for a trained dictionary: the text itself serves as one
        return b"".join(samples)[-DICTIONARY_BYTES:]


def with_features(texts: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """``texts`` without its text column, with ``features``."""
    others = [f for f in texts.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = compression_features(_utf8(batch["text"]), good, bad)
            columns = [batch[f.name] for f in others]
            yield pa.record_batch([*columns, pa.array(list(features), pa.list_(pa.float64()))], [f.name for f in others] + ["features"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["features array<double>"])
    return texts.mapInArrow(run, schema)


def quality_scores(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and ``score`` (0 to 1, high for good text) of every row of ``docs``.

    Null, empty and blank texts score 0. Without a model all other texts score 0.5.
    """
    texts = docs.select("doc_id", "text")
    blank = F.coalesce(F.trim(F.regexp_replace("text", r"\s+", " ")) == "", F.lit(True))
    if model is None:
        return texts.select("doc_id", F.when(blank, 0.0).otherwise(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(_utf8(batch["text"]))
            score = predict(compression_features(iter(texts), model.good, model.bad), model)
            score[[not t.strip() for t in texts]] = 0.0
            yield pa.record_batch([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from fitting: crc32 of its identifier as text leaves 1."""
    return F.crc32(doc_id.cast("string")) % parts == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, fitted on the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id"), 3))
    scores = quality_scores(docs, fit_quality(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id"), 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    model = fit_quality(docs, labels)
    if model is None:
        return docs.where(F.length(F.trim("text")) > 0)
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = predict(compression_features(_utf8(batch["text"]), model.good, model.bad), model)
            score[[not t.strip() for t in _utf8(batch["text"])]] = 0.0
            yield batch.filter(pa.array(score >= threshold))

    return docs.mapInArrow(run, schema)
