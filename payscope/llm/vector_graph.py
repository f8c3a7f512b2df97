"""Approximate nearest neighbours with a pruned neighbour graph per shard.

Vectors are dealt to shards at random. In each shard a directed graph grows from random
edges: a greedy search for every vector proposes neighbours, and pruning keeps a proposal
only while no kept neighbour is much closer to it, so edges point in different directions.
A query walks the graph of every shard with a beam, and the best of all shards are its
answer. Nearness is the cosine; scores are computed in double precision from the vectors
as given.

Equal vectors are one node that knows its smallest identifiers, so a vector that occurs very
often neither fills a shard nor hides other neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.session import reliable_checkpoint

SHARD = 4096
DEGREE = 24
BUILD_BEAM = 48
QUERY_BEAM = 96
RELAX = 1.2
ENTRIES = 16
QUERY_BLOCK = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)).astype(np.float32)


def beam_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Nodes near each query and their cosines, nearest first; -1 fills missing places.

    ``graph`` lists the neighbours of every node, -1 for none. All queries take their steps together.
    """
    n, m = len(vectors), len(queries)
    entries = np.random.default_rng(seed).permutation(n)[: min(ENTRIES, n)]
    every = np.arange(m)[:, None]
    seen = np.zeros((m, n + 1), bool)
    seen[:, entries] = seen[:, n] = True
    nodes = np.full((m, beam), -1)
    near = np.full((m, beam), -np.inf, np.float32)
    nodes[:, : len(entries)], near[:, : len(entries)] = entries, queries @ vectors[entries].T
    done = nodes < 0
    while True:
        open_near = np.where(done, -np.inf, near)
        step = open_near.argmax(1)
        active = np.flatnonzero(open_near[np.arange(m), step] > -np.inf)
        if not len(active):
            order = np.argsort(-near, axis=1, kind="stable")
            return np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        done[active, step[active]] = True
        found = graph[nodes[active, step[active]]]
        fresh = ~seen[active[:, None], found]
        seen[active[:, None], found] = True
        cosine = np.einsum("qd,qrd->qr", queries[active], vectors[found])
        cosine[~fresh] = -np.inf
        all_nodes, all_near = np.hstack([nodes[active], found]), np.hstack([near[active], cosine])
        all_done = np.hstack([done[active], ~fresh])
        best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        rows = every[: len(active)]
        nodes[active], near[active], done[active] = all_nodes[rows, best], all_near[rows, best], all_done[rows, best]


def prune(vectors: np.ndarray, own: np.ndarray, proposals: np.ndarray, relax: float) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours of the nodes ``own`` from their ``proposals`` (-1 for none)."""
    proposals = np.sort(proposals, axis=1)
    bad = (proposals < 0) | (proposals == own[:, None])
    bad[:, 1:] |= proposals[:, 1:] == proposals[:, :-1]
    points = vectors[proposals]
    away = np.where(bad, np.inf, 1 - np.einsum("qd,qrd->qr", vectors[own], points))
    between = 1 - np.einsum("qrd,qsd->qrs", points, points)
    kept = np.full((len(own), DEGREE), -1)
    rows = np.arange(len(own))
    for place in range(DEGREE):
        pick = away.argmin(1)
        good = np.isfinite(away[rows, pick])
        if not good.any():
            break
        kept[good, place] = proposals[rows, pick][good]
        # Squared distances of unit vectors are twice these, so the relaxation is squared as well.
        away[relax**2 * between[rows, pick] <= away] = np.inf
        away[rows, pick] = np.inf
    return kept


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of every one of the unit ``vectors``."""
    n = len(vectors)
    rng = np.random.default_rng(n)
    graph = rng.integers(0, n, (n, DEGREE))
    for relax in (1.0, RELAX):
        for own in np.array_split(rng.permutation(n), -(-n // 512)):
            found, _ = beam_search(vectors, graph, vectors[own], BUILD_BEAM)
            graph[own] = prune(vectors, own, np.hstack([found, graph[own]]), relax)
            source, target = np.repeat(own, DEGREE), graph[own].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            ends, starts = np.unique(target, return_index=True)
            place = np.arange(len(target)) - np.repeat(starts, np.diff(starts, append=len(target)))
            back = np.full((len(ends), DEGREE), -1)
            fits = place < DEGREE
            back[np.searchsorted(ends, target[fits]), place[fits]] = source[fits]
            graph[ends] = prune(vectors, ends, np.hstack([graph[ends], back]), relax)
    return graph.astype(np.int32)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """Graphs of all shards, from ``vectors`` (vec_id, embedding), to answer with ``k`` neighbours.

    One row per shard: dims, shard, points, graph and ids, the k + 1 smallest identifiers per point.
    """
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = vectors.withColumn("place", first).where(F.col("place") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = reliable_checkpoint(points)
    shards = max(1, -(-points.count() // SHARD))
    dealt = points.select(F.size("embedding").alias("dims"), F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).alias("shard"), "embedding", "ids")

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ids", key=lambda ids: ids.str[0])
        points = np.stack(group["embedding"].to_list()).astype(np.float64)
        ids = np.full((len(group), k + 1), np.iinfo(np.int64).min)
        for row, own in zip(ids, group["ids"], strict=True):
            row[: len(own)] = own
        graph = build_graph(unit(points))
        head = group.iloc[:1][["dims", "shard"]]
        return head.assign(points=points.tobytes(), graph=graph.tobytes(), ids=ids.tobytes())

    return reliable_checkpoint(dealt.groupBy("dims", "shard").applyInPandas(build, "dims int, shard long, points binary, graph binary, ids binary"))


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest found for every row of ``queries``: query_id, rank, vec_id, score.

    Queries meet every shard in blocks of about ``QUERY_BLOCK``.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    asked = queries.groupBy(F.size("embedding").alias("dims"), block.alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
    shards = index.groupBy("dims").agg(F.collect_list("shard").alias("shards"))
    meetings = asked.join(shards, "dims").withColumn("shard", F.explode("shards")).drop("shards").join(index, ["dims", "shard"])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[0]
        points = np.frombuffer(row["points"]).reshape(-1, row["dims"])
        graph = np.frombuffer(row["graph"], np.int32).reshape(len(points), -1)
        ids = np.frombuffer(row["ids"], np.int64).reshape(len(points), -1)
        own = np.array([q["vec_id"] for q in row["asked"]])
        vectors = np.array([q["embedding"] for q in row["asked"]], np.float64)
        nodes, _ = beam_search(unit(points), graph, unit(vectors), QUERY_BEAM)
        nodes = nodes[:, : 4 * (k + 1)]
        score = np.einsum("qd,qrd->qr", vectors, points[nodes])
        score /= np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(points, axis=1)[nodes]
        out = pd.DataFrame({"query_id": np.repeat(own, nodes.shape[1] * ids.shape[1]), "vec_id": ids[nodes].ravel(), "score": np.repeat(score.ravel(), ids.shape[1])})
        out = out[(np.repeat(nodes.ravel(), ids.shape[1]) >= 0) & (out["vec_id"] > np.iinfo(np.int64).min) & (out["vec_id"] != out["query_id"])]
        return out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    found = meetings.groupBy("dims", "shard", "block").applyInPandas(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five nearest neighbours of every vector whose identifier is divisible by 50.

    Vectors without a direction take no part, and repeated rows count once. Ties go to the smaller identifier.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").where(usable(F.col("embedding"))).distinct()
    return search(build_index(vectors, k), vectors.where(F.col("vec_id") % 50 == 0), k)
