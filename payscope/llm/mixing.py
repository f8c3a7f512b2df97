"""Mixing of sources to target weights, with exact quotas for every output shard.

Each source's documents are put in a random order by a hash and cut into blocks. A
source takes whole passes over its blocks and then the first documents of one more pass, so
that the words taken meet its target; a document too long for what is missing is left out, and
later ones take its place. A splitting tree then deals these block quotas to
the output shards: every node halves its blocks, and the number that each source sends to
the left follows the multivariate hypergeometric distribution, as if the blocks had been
shuffled and cut. Shards take disjoint runs of blocks, and documents are shuffled inside
their shard only.

What is joined to the documents is one small row per source; no window or group holds the
rows of a source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.columns import join_few
from payscope.llm.words import word_count
from payscope.session import reliable_checkpoint

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHARD_WORDS = 4_000_000
BLOCKS_PER_SHARD = 64


def _key(source: Column) -> Column:
    """Sources as text without nulls; the null source has a key of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _order(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit(2**63 - 1))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``sizes`` (key, source_size) with ``rank`` and ``target``, the words that a source should give.

    Sources by code point, the null source last, get the weights in turn. A target stops at
    ``max_repeats`` times the source; the excess goes to the others by weight. Sources reach
    their limit in the order of limit per weight, so one running sum finds the final share.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("key") == "", "key")
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("rank") % len(weights) + 1)
    left = F.sum("source_size").over(everything) - F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) + F.col("limit")
    share = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("share", share)
        .withColumn("open", F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share")))
        .withColumn("share", F.first("open", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("key", "source_size", "rank", F.least("limit", F.coalesce(F.col("share") * F.col("weight"), "limit")).alias("target"))
    )


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 4, good to nine digits from n = 0."""
    x = n + F.lit(4.0)
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return series - F.log((n + 1) * (n + 2) * (n + 3))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` from ``total`` items are among the ``marked``, by inversion of ``uniform``.

    Values over eight deviations from the mean are left out: a double has no number for them.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    spread = 8 * F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1)))) + 8
    low = F.greatest(F.lit(0), drawn - (total - marked), F.floor(mean - spread)).cast("long")
    high = F.least(marked, drawn, F.ceil(mean + spread)).cast("long")

    def weight(k: Column) -> Column:
        return -(_log_factorial(k) + _log_factorial(marked - k) + _log_factorial(drawn - k) + _log_factorial(total - marked - drawn + k))

    def pick(weights: Column) -> Column:
        top = F.array_max(weights)
        return _with(F.transform(weights, lambda w: F.exp(w - top)), invert)

    def invert(chances: Column) -> Column:
        goal = uniform * F.aggregate(chances, F.lit(0.0), lambda a, c: a + c)
        step = F.aggregate(
            chances,
            F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("at")),
            lambda a, c: F.struct((a["sum"] + c).alias("sum"), (a["at"] + (a["sum"] + c < goal).cast("long")).alias("at")),
        )
        return F.least(low + step["at"], high)

    return _with(F.transform(F.sequence(low, high), weight), pick)


def shard_quotas(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal each source's ``draws`` (key, rank, draws) to 2**levels shards: (key, ends), running ends of the quotas."""
    node = draws.agg(F.array_sort(F.collect_list(F.struct("rank", F.col("draws").alias("n")))).alias("sources")).select(
        F.lit(1).cast("long").alias("node"), F.transform("sources", lambda s: s["n"]).alias("n")
    )
    total = F.aggregate("n", F.lit(0).cast("long"), lambda a, x: a + x)
    for _ in range(levels):
        start = F.struct(
            total.alias("rest"), F.floor(total / 2).alias("need"), F.lit(0).alias("at"), F.array().cast("array<bigint>").alias("out")
        )

        def deal(state: Column, own: Column) -> Column:
            uniform = (F.xxhash64(F.lit(seed), F.col("node"), state["at"]).bitwiseAND(F.lit(2**52 - 1)) + 0.5) / 2**52
            return _with(
                hypergeometric(state["rest"], own, state["need"], uniform),
                lambda k: F.struct(
                    (state["rest"] - own).alias("rest"),
                    (state["need"] - k).alias("need"),
                    (state["at"] + 1).alias("at"),
                    F.concat(state["out"], F.array(k)).alias("out"),
                ),
            )

        left = node.withColumn("left", F.aggregate("n", start, deal)["out"])
        halves = F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("n")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.zip_with("n", "left", lambda a, b: a - b).alias("n")),
        )
        node = left.select(F.explode(halves).alias("half")).select("half.*")
    ends = F.sum("n").over(Window.partitionBy("rank").orderBy("node"))
    quotas = node.select("node", F.posexplode("n").alias("rank", "n")).select("rank", "node", ends.alias("end"))
    quotas = quotas.groupBy("rank").agg(F.array_sort(F.collect_list("end")).alias("ends"))
    return draws.join(quotas, "rank").select("key", "ends")


def _running_cut(units: DataFrame, sources: DataFrame, block: Column) -> DataFrame:
    """The first documents from ``start`` on that together fit in ``short``, as (key, to, got).

    ``sources`` has key, start and short. Documents that are too long by themselves are passed
    over. Sums of blocks come first, so that only the block of the cut is summed row by row.
    """
    spare = units.join(sources.select("key", "start", "short"), "key").where((F.col("order") >= F.col("start")) & (F.col("longest") <= F.col("short")))
    blocks = spare.groupBy("key", block.alias("block")).agg(F.sum("size").alias("words"), F.max("order").alias("to"), F.first("short").alias("short"))
    blocks = blocks.withColumn("got", F.sum("words").over(Window.partitionBy("key").orderBy("block")))
    fits = F.col("got") <= F.col("short")
    edge = blocks.where(~fits & (F.col("got") - F.col("words") <= F.col("short"))).select("key", "block", (F.col("got") - F.col("words")).alias("before"))
    within = spare.withColumn("block", block).join(edge, ["key", "block"])
    within = within.withColumn("got", F.col("before") + F.sum("size").over(Window.partitionBy("key", "block").orderBy("order")))
    taken = blocks.where(fits).select("key", "to", "got").union(within.where(fits).select("key", F.col("order").alias("to"), "got"))
    return taken.groupBy("key").agg(F.max("to").alias("to"), F.max("got").alias("got"))


def _taken_again(size: str) -> Column:
    """Whether a row belongs to the last, partial pass over its source."""
    order = F.col("order")
    return F.exists("steps", lambda s: (order >= s["start"]) & (order <= s["to"]) & (F.col(size) <= s["most"])) | order.eqNullSafe(F.col("extra"))


def last_pass(units: DataFrame, rests: DataFrame, block: Column) -> DataFrame:
    """Documents that give each source the ``rest`` of its target, as (key, steps, extra).

    ``units`` has key, order, size and ``longest``; rows that share an order are taken together.
    Every step takes the documents from ``start`` to ``to`` with at most ``most`` words. Steps go on
    until nothing left fits; then one document (``extra``) may exceed the target if that is nearer.
    """
    steps = F.array().cast("array<struct<start:bigint,to:bigint,most:double>>")
    state = rests.select("key", F.col("rest").cast("double").alias("short"), F.lit(-1).cast("long").alias("cut"), steps.alias("steps"))
    while True:
        later = units.join(state.select("key", "short", "cut"), "key").where((F.col("order") > F.col("cut")) & (F.col("size") <= F.col("short")))
        state = reliable_checkpoint(state.join(later.groupBy("key").agg(F.min("order").alias("start")), "key", "left"))
        unfinished = state.where("start is not null")
        if unfinished.isEmpty():
            break
        step = F.struct("start", "to", F.col("short").alias("most"))
        state = reliable_checkpoint(
            state.join(_running_cut(units, unfinished, block), "key", "left").select(
                "key",
                (F.col("short") - F.coalesce("got", F.lit(0))).alias("short"),
                F.coalesce("to", "cut").alias("cut"),
                F.when(F.col("to").isNull(), F.col("steps")).otherwise(F.array_append("steps", step)).alias("steps"),
            )
        )
    nearer = units.join(state.select("key", "short", "steps", F.lit(None).cast("long").alias("extra")), "key")
    nearer = nearer.where((F.col("size") < 2 * F.col("short")) & ~_taken_again("longest"))
    extra = nearer.groupBy("key").agg(F.min(F.struct("size", "order"))["order"].alias("extra"))
    return state.select("key", "steps").join(extra, "key", "left")


def mix_plan(rows: DataFrame, weights: Sequence[float], max_repeats: int, shard_words: int, seed: int) -> DataFrame:
    """What each source gives, from ``rows`` (key, size, order).

    One row per source: key, source_size, target, ``passes`` over all its documents, ``steps`` and
    ``extra`` (what is taken once more, see :func:`last_pass`), ``edge`` (last block that this
    partial pass draws) and ``ends`` of its shard quotas.
    """
    words = rows.agg(F.sum("size")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, words / shard_words))))
    bits = levels + int(math.log2(BLOCKS_PER_SHARD))
    sources = source_targets(rows.groupBy("key").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = reliable_checkpoint(
        sources.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    units = rows.where("size > 0").groupBy("key", "order").agg(F.sum("size").alias("size"), F.max("size").alias("longest"))
    again = last_pass(reliable_checkpoint(units), sources, F.shiftright("order", 63 - bits))
    # The partial pass draws as many blocks as its share of the words.
    drawn = F.coalesce(F.ceil(F.try_divide(F.col("rest") * 2**bits, F.col("source_size"))), F.lit(0))
    plan = reliable_checkpoint(sources.join(again, "key").withColumn("edge", drawn.cast("long") - 1))
    draws = (F.col("passes") * 2**bits + F.col("edge") + 1).cast("long")
    quotas = shard_quotas(plan.select("key", "rank", draws.alias("draws")), levels, seed)
    return reliable_checkpoint(
        plan.join(quotas, "key").select("key", "source_size", "target", "passes", "steps", "extra", "edge", "ends", F.lit(bits).alias("bits"))
    )


def mixed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with key, order) joined to the plan, with ``shards``: the shard of every copy taken."""
    copies = (F.col("passes") + _taken_again("size").cast("int")).cast("int")
    block = F.expr("shiftright(order, 63 - bits)")
    # Documents from blocks after the edge are spread over the blocks drawn.
    drawn = F.when(block <= F.col("edge"), block).otherwise(F.pmod(F.xxhash64("order"), F.col("edge") + 1))

    def shard(copy: Column) -> Column:
        last = copy == F.col("passes")
        at = copy * F.expr("shiftleft(1L, bits)") + F.when(last, drawn).otherwise(block)
        return F.size(F.filter("ends", lambda end: end <= at))

    every = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), shard)).otherwise(F.array().cast("array<int>"))
    values = plan.agg(F.sum(F.size("ends") + 3 * F.size("steps") + 8)).first()[0] or 0
    return join_few(rows, plan, "key", values).withColumn("shards", every)


def mix_sizes(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shard_words: int = SHARD_WORDS,
    seed: int = 7,
) -> DataFrame:
    """How much of every document a mix takes; one row per input row.

    Returns doc_id, size (words; null and empty texts 0), source_size, target (of its
    source), taken (words taken, repeats counted) and shards (shard of each copy). Rows that
    repeat an identifier and text are taken alike. An empty table gives an empty mix.
    """
    rows = docs.select("doc_id", _key(F.col("source")).alias("key"), word_count(F.col("text")).alias("size"), _order(seed, "doc_id", "text").alias("order"))
    rows = reliable_checkpoint(rows)
    plan = mix_plan(rows, weights, max_repeats, shard_words, seed)
    taken = (F.col("size") * F.size("shards")).cast("long")
    return mixed(rows, plan).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "shards")


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shard_words: int = SHARD_WORDS,
    seed: int = 7,
) -> DataFrame:
    """The mix itself: ``docs`` with its columns, each row as often as taken, dealt to shards and shuffled in them."""
    columns = docs.columns
    row = F.struct(*columns)
    rows = docs.select(
        row.alias("row"), _key(F.col("source")).alias("key"), word_count(F.col("text")).alias("size"), _order(seed, "doc_id", "text").alias("order")
    )
    small = reliable_checkpoint(rows.select("key", "size", "order"))
    plan = mix_plan(small, weights, max_repeats, shard_words, seed)
    dealt = mixed(rows, plan).select("row", "order", F.posexplode("shards").alias("copy", "shard"))
    place = F.xxhash64(F.lit(seed + 1), "order", "copy")
    return dealt.repartition("shard").sortWithinPartitions("shard", place).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document, and the shards that its copies go to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sizes(docs)
