"""Allow or block pages by their address: listed rules first, then rules mined from what these decide.

A listed rule names a host and the start of a path. Pages that one fits are examples for all
others: FP-growth finds combinations of address tokens that are common among them and almost
always come with the same verdict. An address that no listed rule fits gets the verdict of the
surest mined combination it holds in full, found through an index from tokens to combinations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.session import reliable_checkpoint

SAMPLE = 1_000_000  # examples that combinations are mined from, about
SUPPORT = 0.002  # share of the examples that hold a combination together with its verdict
LEAST = 10  # examples that hold it, whatever their share
CONFIDENCE = 0.9
TELLING = 10  # tokens of an example that may join combinations
ALLOW, BLOCK = "allow", "block"

LISTED = [("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW), ("net/es/", BLOCK), ("net/fr/", BLOCK)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of rule and verdict of the longest listed rule that fits, else null.

    A rule is a host with the start of a path, like ``example.com/en/``. It fits that host and all
    below it.
    """
    out = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda x: len(x[0])):
        name, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + name)) & F.startswith(path, F.lit(slash + start))
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def address_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of host and path, marked with where they stand; digits count as equal."""
    names = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_except(F.array_distinct(F.concat(names, steps)), F.array(F.lit("host:"), F.lit("path:")))


class Mined(NamedTuple):
    """Token combinations, the surest first."""

    combinations: list[tuple[str, ...]]
    verdicts: list[str]


def mine(examples: DataFrame) -> Mined:
    """Combinations of tokens that decide the verdict of ``examples`` (tokens, verdict).

    Only the ``TELLING`` tokens of an example whose own verdicts differ most from those of all examples
    may join, as the number of combinations doubles with each. A combination is left out if a
    part of it decides the same at least as surely.
    """
    total, blocked = examples.agg(F.count(F.lit(1)), F.avg((F.col("verdict") == BLOCK).cast("int"))).first()
    if total < LEAST:
        return Mined([], [])
    support = max(SUPPORT, LEAST / total)
    rows = reliable_checkpoint(examples.sample(min(1.0, SAMPLE / total), seed=1)).withColumn("row", F.monotonically_increasing_id())
    single = rows.select("row", "verdict", F.explode("tokens").alias("token"))
    # At most as many tokens reach the support as an example has on average, divided by the support.
    common = single.groupBy("token").agg(F.count("row").alias("n"), F.avg((F.col("verdict") == BLOCK).cast("int")).alias("share"))
    common = common.where(F.col("n") >= support * min(total, SAMPLE)).select("token", F.abs(F.col("share") - blocked).alias("telling"))
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("telling"), "token"))
    chosen = single.join(F.broadcast(common), "token").withColumn("place", place).where(F.col("place") <= TELLING)
    baskets = chosen.groupBy("row").agg(F.concat(F.collect_list("token"), F.array(F.first("verdict"))).alias("items"))
    model = FPGrowth(minSupport=support, minConfidence=CONFIDENCE).fit(reliable_checkpoint(baskets))
    verdict = F.col("consequent")[0]
    found = model.associationRules.where(verdict.isin(ALLOW, BLOCK)).select("antecedent", verdict.alias("verdict"), "confidence", "support").collect()
    kept: dict[frozenset, str] = {}
    for rule in sorted(found, key=lambda r: (-r.confidence, -r.support, len(r.antecedent), sorted(r.antecedent))):
        tokens = frozenset(rule.antecedent)
        if not any(kept.get(part) == rule.verdict for part in _parts(tokens)):
            kept[tokens] = rule.verdict
    return Mined([tuple(sorted(x)) for x in kept], list(kept.values()))


def _parts(tokens: frozenset) -> Iterator[frozenset]:
    """All subsets of a combination; it has at most ``TELLING`` tokens."""
    every = sorted(tokens)
    for bits in range(1, 1 << len(every)):
        yield frozenset(x for i, x in enumerate(every) if bits >> i & 1)


def surest(tokens: pa.ListArray, index: tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The first mined combination that each list of distinct tokens holds in full, -1 for none.

    ``index`` has the tokens in combinations, where each one's run of combinations begins (and the
    end of all), these runs, and how many tokens every combination has.
    """
    words, begins, combinations, sizes = index
    lengths = pc.fill_null(tokens.value_lengths(), 0).to_numpy()
    row = np.repeat(np.arange(len(tokens)), lengths)
    word = pc.fill_null(pc.index_in(tokens.flatten(), words), -1).to_numpy()
    row, word = row[word >= 0], word[word >= 0]
    run = begins[word + 1] - begins[word]
    at = np.arange(run.sum()) + np.repeat(begins[word] - np.cumsum(run) + run, run)
    pair, held = np.unique(np.repeat(row, run) * len(sizes) + combinations[at], return_counts=True)
    pair = pair[held == sizes[pair % len(sizes)]]
    out = np.full(len(tokens), -1)
    rows, first = np.unique(pair // len(sizes), return_index=True)
    out[rows] = pair[first] % len(sizes)
    return out


def token_index(mined: Mined) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The index of :func:`surest`."""
    sizes = np.array([len(x) for x in mined.combinations])
    words, word = np.unique([t for x in mined.combinations for t in x], return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(word, kind="stable")
    return pa.array(words.tolist(), pa.string()), np.searchsorted(word[order], np.arange(len(words) + 1)), owner[order], sizes


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict and combination.

    ``rules`` are (rule, verdict) pairs, a list short enough for one expression. ``rule`` is null where
    none fits; ``combination`` then has the mined tokens that decided. Addresses that neither
    decides are allowed, null and empty ones among them. Repeated rows are judged each.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", address_tokens(F.col("host"), F.col("path")))
    mined = mine(judged.where("fit is not null").select("tokens", "fit.verdict"))
    columns = ["page_id", "host", "path", F.col("fit.rule").alias("rule")]
    if not mined.verdicts:
        return judged.select(*columns, F.coalesce("fit.verdict", F.lit(ALLOW)).alias("verdict"), F.lit(None).cast("string").alias("combination"))
    shared = pages.sparkSession.sparkContext.broadcast((token_index(mined), pa.array(mined.verdicts), pa.array([" ".join(x) for x in mined.combinations])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, verdicts, names = shared.value
        for batch in batches:
            found = surest(batch["tokens"], index)
            place = pa.array(np.maximum(found, 0), mask=(found < 0) | batch["rule"].is_valid().to_numpy(zero_copy_only=False))
            verdict = pc.fill_null(pc.coalesce(batch["verdict"], verdicts.take(place)), ALLOW)
            yield pa.record_batch([*[batch[c] for c in ("page_id", "host", "path", "rule")], verdict, names.take(place)], [*kept, "verdict", "combination"])

    kept = ["page_id", "host", "path", "rule"]
    kind = pages.schema["page_id"].dataType.simpleString()
    rows = judged.select(*columns, "fit.verdict", "tokens")
    return rows.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string, combination string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_pages(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), LISTED)
