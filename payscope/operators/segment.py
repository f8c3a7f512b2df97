"""Provider billing features and k-means provider segments.

Providers (not lines) are clustered, so the fit runs on one row per provider.
Features are standardised with population statistics, k-means runs from
several seeds and the lowest within-segment sum of squares wins; segments are
then numbered by ascending centre of log mean payment so ids are stable across
runs. The fitted model and the scaling statistics are saved so new providers
can be assigned later without refitting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import log1p_floor
from payscope.operators.stats import group_percentiles
from payscope.session import lookup, stored_table

SEGMENT_FEATURES = ["log_prov_mean_pmt", "log_prov_total_lines", "log_prov_hcpcs_diversity", "prov_high_pmt_share"]
SEGMENT_COUNT = 3
SEGMENT_SEEDS = tuple(range(42, 52))
PARALLEL_FITS = 5
SILHOUETTE_PARTNERS, SILHOUETTE_GROUPS = 512, 16


def provider_features(flags: DataFrame) -> DataFrame:
    """One row per provider from clean lines: median, mean, share above global P75, volume, diversity, logs."""
    # Stored, because these three columns are read several times below, and flagging a line takes longer than reading them.
    clean = stored_table(flags.where(F.col("CLEAN_ANALYSIS_ELIGIBLE")).select("ORIGINAL_PROVIDER_NPI", "ORIGINAL_HCPCS_CD", "ORIGINAL_PMT_AMT"))
    p75 = group_percentiles(clean, [], "ORIGINAL_PMT_AMT", {"_p75": 0.75}, count_col="_n").select("_p75")
    med = group_percentiles(
        clean, ["ORIGINAL_PROVIDER_NPI"], "ORIGINAL_PMT_AMT", {"prov_median_pmt": 0.5}, count_col="_nm"
    ).drop("_nm")
    pmt = F.col("ORIGINAL_PMT_AMT")
    agg = (
        clean.crossJoin(F.broadcast(p75))
        .groupBy("ORIGINAL_PROVIDER_NPI")
        .agg(
            F.avg(pmt).alias("prov_mean_pmt"),
            F.avg(F.when(pmt > F.col("_p75"), 1.0).otherwise(0.0)).alias("prov_high_pmt_share"),
            F.count(F.lit(1)).cast("long").alias("prov_total_lines"),
            F.count_distinct("ORIGINAL_HCPCS_CD").cast("long").alias("prov_hcpcs_diversity"),
        )
    )
    return agg.join(med, ["ORIGINAL_PROVIDER_NPI"], "left").select(
        "ORIGINAL_PROVIDER_NPI",
        "prov_median_pmt",
        "prov_mean_pmt",
        "prov_high_pmt_share",
        "prov_total_lines",
        "prov_hcpcs_diversity",
        log1p_floor("prov_mean_pmt").alias("log_prov_mean_pmt"),
        log1p_floor("prov_total_lines").alias("log_prov_total_lines"),
        log1p_floor("prov_hcpcs_diversity").alias("log_prov_hcpcs_diversity"),
    )


def scaling_stats(features: DataFrame, columns: Sequence[str] = SEGMENT_FEATURES) -> DataFrame:
    """One row: mean and population standard deviation of each feature (f_mean, f_std)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    return features.agg(*aggs)


def standardise(features: DataFrame, stats: DataFrame, columns: Sequence[str] = SEGMENT_FEATURES) -> DataFrame:
    """z = (x - mean) / std; a constant feature (std 0) and a missing value become 0."""
    x = features.crossJoin(F.broadcast(stats))
    out = {}
    for c in columns:
        mean, std = F.col(f"{c}_mean"), F.col(f"{c}_std")
        z = F.when(std > 0, (F.col(c) - mean) / std).otherwise(F.lit(0.0))
        out[f"z_{c}"] = F.coalesce(z, F.lit(0.0))
    return x.withColumns(out).drop(*[f"{c}_{s}" for c in columns for s in ("mean", "std")])


def _vectors(z: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=[f"z_{c}" for c in columns], outputCol="features").transform(z)


def fit_segments(
    features: DataFrame, k: int = SEGMENT_COUNT, seeds: Sequence[int] = SEGMENT_SEEDS, columns: Sequence[str] = SEGMENT_FEATURES
):
    """Fit k-means from each seed; keep the lowest within-segment sum of squares.

    Returns (model, stats, relabel) where relabel maps the model's cluster index to
    the segment number ordered by ascending centre of the first feature.
    """
    stats = scaling_stats(features, columns)
    # Not cached here: then each fit keeps its points ready for its own iterations.
    vec = _vectors(standardise(features, stats, columns), columns).select("features")

    def fit(seed: int) -> tuple[KMeansModel, float]:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, initMode="k-means||").fit(vec)
        return model, model.summary.trainingCost

    # A fit is many short jobs over one row per provider; side by side they keep the cores busy.
    with ThreadPool(PARALLEL_FITS) as pool:
        model, _ = min(pool.map(inheritable_thread_target(features.sparkSession)(fit), seeds), key=lambda fitted: fitted[1])
    centres = model.clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: (float(centres[i][0]), i))
    relabel = {idx: seg for seg, idx in enumerate(order)}
    return model, stats, relabel


def assign_segments(
    features: DataFrame, model: KMeansModel, stats: DataFrame, relabel: dict, columns: Sequence[str] = SEGMENT_FEATURES
) -> DataFrame:
    """ORIGINAL_PROVIDER_NPI, segment ('0'..), distance for every provider of ``features``."""
    pred = model.transform(_vectors(standardise(features, stats, columns), columns))
    mapping = F.create_map(*[x for idx, seg in sorted(relabel.items()) for x in (F.lit(idx), F.lit(str(seg)))])
    return pred.select("ORIGINAL_PROVIDER_NPI", F.element_at(mapping, F.col("prediction")).alias("segment"))


def centre_table(model: KMeansModel, relabel: dict, columns: Sequence[str] = SEGMENT_FEATURES) -> list[tuple]:
    """(segment, coordinates...) of the fitted centres, in segment order."""
    centres = model.clusterCenters()
    rows = [(str(relabel[i]), *[float(v) for v in c]) for i, c in enumerate(centres)]
    return sorted(rows)


def nearest_segment(
    features: DataFrame, centres: DataFrame, stats: DataFrame, columns: Sequence[str] = SEGMENT_FEATURES
) -> DataFrame:
    """Assign providers to the nearest stored centre (squared Euclidean, ties to the lower segment).

    ``centres``: segment plus one column per feature (standardised coordinates);
    ``stats``: one row of <feature>_mean / <feature>_std. Missing features take the mean.
    """
    z = standardise(features, stats, columns)
    cent = centres.select(
        F.struct(
            F.col("segment").alias("segment"), *[F.col(c).cast("double").alias(c) for c in columns]
        ).alias("c")
    ).agg(F.sort_array(F.collect_list("c")).alias("_centres"))
    x = z.crossJoin(F.broadcast(cent))

    def dist(c):
        terms = [F.pow(F.col(f"z_{f}") - c[f], 2) for f in columns]
        return sum(terms[1:], terms[0])

    scored = F.transform(F.col("_centres"), lambda c: F.struct(dist(c).alias("d"), c["segment"].alias("s")))
    best = F.array_min(scored)
    return x.select("ORIGINAL_PROVIDER_NPI", best["s"].alias("segment"), best["d"].alias("distance"))


def mean_silhouette(points: DataFrame, partners: int = SILHOUETTE_PARTNERS) -> tuple[float, float]:
    """Mean silhouette of ``points`` (id, cluster, features) by Euclidean distance, and a bound for its error.

    Every point is compared with up to ``partners`` points of each cluster, those with the lowest
    hashes of their id. If no cluster has more, the result is exact. Otherwise the partners are also
    dealt to ``SILHOUETTE_GROUPS`` groups that each give an estimate of their own: the bound is four
    standard errors of these, plus how far their mean lies from the result.
    """
    sizes = dict(points.groupBy("cluster").count().collect())
    if len(sizes) < 2:
        return 0.0, 0.0
    place = F.row_number().over(Window.partitionBy("cluster").orderBy(F.xxhash64("id"), "id"))
    chosen = points.withColumn("place", place).where(F.col("place") <= partners).orderBy("cluster", "place").toPandas()
    others = {c: (np.stack(own["features"].to_list()), own["id"].to_numpy(), np.arange(len(own)) % SILHOUETTE_GROUPS) for c, own in chosen.groupby("cluster")}
    clusters = sorted(others)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x, own = np.stack(batch["features"].to_list()), np.searchsorted(clusters, batch["cluster"])
            # Sums and numbers of distances: (cluster, group, point); the point itself does not count.
            sums, counts = np.zeros((2, len(clusters), SILHOUETTE_GROUPS, len(x)))
            for i, c in enumerate(clusters):
                features, ids, group = others[c]
                other = batch["id"].to_numpy()[:, None] != ids
                squares = (x**2).sum(1)[:, None] + (features**2).sum(1) - 2 * x @ features.T
                distance = np.sqrt(np.maximum(squares, 0)) * other
                for g in range(SILHOUETTE_GROUPS):
                    sums[i, g], counts[i, g] = distance[:, group == g].sum(1), other[:, group == g].sum(1)
            alone = np.array([sizes[c] for c in clusters])[own] < 2

            def total(mean: np.ndarray) -> float:
                inside = mean[own, np.arange(len(x))]
                outside = np.where(np.arange(len(clusters))[:, None] == own, np.inf, mean).min(0)
                return float(np.where(alone, 0, (outside - inside) / np.maximum(np.maximum(inside, outside), 1e-300)).sum())

            mean = sums.sum(1) / np.maximum(counts.sum(1), 1)
            # A group without partners from a cluster takes the mean of all.
            each = np.where(counts > 0, sums / np.maximum(counts, 1), mean[:, None])
            yield pd.DataFrame({"n": [len(x)], "all": [total(mean)], "groups": [[total(each[:, g]) for g in range(SILHOUETTE_GROUPS)]]})

    parts = points.mapInPandas(run, "n long, all double, groups array<double>")
    n, whole, *groups = parts.agg(F.sum("n"), F.sum("all"), *[F.sum(F.col("groups")[g]) for g in range(SILHOUETTE_GROUPS)]).first()
    result, each = whole / n, np.array(groups) / n
    if max(sizes.values()) <= partners:
        return result, 0.0
    return result, float(4 * each.std(ddof=1) / np.sqrt(SILHOUETTE_GROUPS) + abs(each.mean() - result))


def silhouette_by_k(features: DataFrame, ks: Sequence[int] = range(2, 7), seed: int = 42) -> DataFrame:
    """k, mean silhouette by Euclidean distance, a bound for its error, and within-segment sum of squares per k."""
    stats = scaling_stats(features)
    vec = _vectors(standardise(features, stats, SEGMENT_FEATURES), SEGMENT_FEATURES).select("ORIGINAL_PROVIDER_NPI", "features").cache()
    rows = []
    for k in ks:
        model = KMeans(k=k, seed=seed, maxIter=100, initMode="k-means||").fit(vec)
        points = model.transform(vec).select(
            F.col("ORIGINAL_PROVIDER_NPI").alias("id"), F.col("prediction").alias("cluster"), vector_to_array("features").alias("features")
        )
        rows.append((int(k), *mean_silhouette(points), float(model.summary.trainingCost)))
    vec.unpersist()
    return features.sparkSession.createDataFrame(rows, "k int, silhouette double, silhouette_error double, within_ss double")


def segment_profile(flags: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: providers, sparse providers, lines, payment centre, diversity, volume share.

    ``segments``: ORIGINAL_PROVIDER_NPI -> segment; providers absent get '0'.
    """
    x = flags.join(lookup(segments.select("ORIGINAL_PROVIDER_NPI", "segment")), ["ORIGINAL_PROVIDER_NPI"], "left").withColumn(
        "segment", F.coalesce(F.col("segment"), F.lit("0"))
    )
    prov = x.groupBy("segment", "ORIGINAL_PROVIDER_NPI").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_distinct("ORIGINAL_HCPCS_CD").alias("_div")
    )
    per_seg = prov.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("unique_provider_count"),
        F.count_if(F.col("_lines") < 3).cast("long").alias("sparse_provider_count"),
        F.avg("_div").alias("hcpcs_diversity_avg"),
    )
    lines = x.groupBy("segment").agg(F.count(F.lit(1)).cast("long").alias("claim_line_count"), F.avg("ORIGINAL_PMT_AMT").alias("mean_payment"))
    med = group_percentiles(x, ["segment"], "ORIGINAL_PMT_AMT", {"median_payment": 0.5}, count_col="_n").drop("_n")
    total = x.agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_seg.join(lines, ["segment"])
        .join(med, ["segment"], "left")
        .crossJoin(F.broadcast(total))
        .select(
            "segment",
            "unique_provider_count",
            "sparse_provider_count",
            F.when(F.col("unique_provider_count") > 0, F.col("sparse_provider_count") / F.col("unique_provider_count"))
            .otherwise(0.0)
            .alias("sparse_provider_share"),
            "claim_line_count",
            "median_payment",
            "mean_payment",
            "hcpcs_diversity_avg",
            (F.col("claim_line_count") / F.col("_total")).alias("volume_share"),
        )
    )
