"""Operators over histories against plain loops and dense solutions. All rows here are made up for the tests."""

import datetime as dt
import os
import random
import shutil

import numpy as np
import pytest

from payscope.operators import network, segment, summaries


def test_risk_matches_the_dense_solution(spark):
    rng = np.random.default_rng(4)
    # Two groups of providers that share no patient; the second has no flagged line.
    rows = [(f"p{p}", f"x{p // 12}-{rng.integers(0, 25)}", bool(p < 3 and rng.random() < 0.4)) for p in rng.integers(0, 24, 500)]
    got = network.network_risk(spark.createDataFrame(rows, "provider string, patient string, flagged boolean")).toPandas().set_index("provider").sort_index()
    providers, patients = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    n = np.zeros((len(providers), len(patients)))
    start = np.zeros(len(providers))
    for provider, patient, flagged_line in rows:
        n[providers.index(provider), patients.index(patient)] += 1
        start[providers.index(provider)] += flagged_line
    walk = (n / n.sum(1, keepdims=True)) @ (n / n.sum(0)).T
    want = np.linalg.solve(np.eye(len(providers)) - 0.85 * walk.T, 0.15 * start / start.sum())
    risk = got.network_risk[providers].to_numpy()
    assert np.allclose(risk, want, rtol=0.005, atol=0) and abs(risk.sum() - 1) < 0.002
    assert (risk == 0).any() and ((risk == 0) == (want < 1e-15)).all()
    none = spark.createDataFrame([(a, b, False) for a, b, _ in rows], "provider string, patient string, flagged boolean")
    assert network.network_risk(none).where("network_risk <> 0").count() == 0


def test_storing_months_again_or_later_changes_no_other(spark, tmp_path):
    def store(rows):
        table = spark.createDataFrame(rows, "p string, m string, x string")
        summaries.store_summaries(summaries.month_summaries(table, "p", "m", "x"), "m", str(tmp_path / "months"))
        return sorted(map(tuple, summaries.windows(spark.read.parquet(str(tmp_path / "months")), "p", "m", "x").collect()))

    old = [("a", "2009-01", "1"), ("a", "2009-01", "2"), ("a", "2009-03", "2"), ("b", "2009-03", None)]
    first = store(old)
    assert first == [("a", "2009-01", 2, 2.0), ("a", "2009-03", 3, 2.0), ("b", "2009-03", 1, 0.0)]
    assert store(old[2:]) == first
    assert store([("a", "2010-01", "3")]) == [*first[:2], ("a", "2010-01", 2, 2.0), first[2]]


def test_silhouette_lies_within_its_bound(spark):
    rng = np.random.default_rng(3)
    cluster = np.repeat([0, 1, 2, 3], [150, 100, 60, 1])
    x = rng.normal(size=(len(cluster), 4)) + 2 * cluster[:, None]
    distance = np.linalg.norm(x[:, None] - x, axis=2)
    scores = []
    for i, own in enumerate(cluster):
        means = [distance[i, cluster == c].sum() / max((cluster == c).sum() - (c == own), 1) for c in range(4)]
        inside, outside = means.pop(own), min(means)
        scores.append((outside - inside) / max(inside, outside) if (cluster == own).sum() > 1 else 0)
    points = spark.createDataFrame([(f"p{i}", int(c), v.tolist()) for i, (c, v) in enumerate(zip(cluster, x))], "id string, cluster int, features array<double>")
    assert segment.mean_silhouette(points) == (pytest.approx(np.mean(scores)), 0.0)
    result, error = segment.mean_silhouette(points, partners=48)
    assert 0 < error < 0.2 and abs(result - np.mean(scores)) <= error
