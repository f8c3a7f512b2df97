import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from payscope.operators import stats
from payscope.operators.ranking import empirical_rank, global_rank, running_total, value_slice
from payscope.operators.stats import group_percentiles
from payscope.session import stored_table


def _brute_left(cal, x):
    cal = np.asarray(cal, dtype=float)
    return (cal < x).sum() / len(cal)


def _brute_mean(cal, x):
    cal = np.asarray(cal, dtype=float)
    b, e = (cal < x).sum(), (cal <= x).sum()
    return (b + e + (1 if e > b else 0)) / (2 * len(cal))


def test_ties_left_and_mean_rank(spark):
    cal_vals = [0, 0, 1, 2, 2, 2, 5]
    probes = [0, 1, 2, 3, 9, -1]
    cal = spark.createDataFrame([("a", float(v)) for v in cal_vals], "k string, v double")
    tgt = spark.createDataFrame([(f"id{i}", "a", float(v)) for i, v in enumerate(probes)] + [("idz", "b", 1.0)],
                                "id string, k string, v double")
    left = {r.id: r.r for r in empirical_rank(tgt, cal, "k", "v", "r", "left").collect()}
    mean = {r.id: r.r for r in empirical_rank(tgt, cal, "k", "v", "r", "mean").collect()}
    for i, v in enumerate(probes):
        assert abs(left[f"id{i}"] - _brute_left(cal_vals, v)) < 1e-12
        assert abs(mean[f"id{i}"] - _brute_mean(cal_vals, v)) < 1e-12
    assert left["idz"] is None and mean["idz"] is None
    # left ranks from the fixture table: 0, 2, 3, 6, 7, 0 values below
    assert [round(_brute_left(cal_vals, v) * 7) for v in probes] == [0, 2, 3, 6, 7, 0]


def test_value_slices_follow_value_order_and_spread_a_group(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.normal(0, 100, 3000), rng.uniform(0.4, 0.6, 3000), 10.0 ** rng.uniform(-300, 300, 500)])
    odd = [0.0, -0.0, 5e-324, -5e-324, 1.7976931348623157e308, float("inf"), float("-inf")]
    values = np.sort(np.concatenate([values, odd]))
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v double")
    slices = [r.s for r in df.select("i", value_slice(F.col("v")).alias("s")).orderBy("i").collect()]
    assert slices == sorted(slices)
    narrow = df.where("v between 0.4 and 0.6").groupBy(value_slice(F.col("v")).alias("s")).count().toPandas()
    assert len(narrow) > 400 and narrow["count"].max() < 40


def test_running_total_restarts_per_group(spark):
    rng = np.random.default_rng(7)
    n = 3000
    pdf = pd.DataFrame({
        "g": rng.choice(["hot", "b", "c"], size=n, p=[0.8, 0.1, 0.1]),
        "v": rng.integers(0, 50, size=n).astype(float),
        "id": [f"r{i:05d}" for i in range(n)],
    })
    df = spark.createDataFrame(pdf).repartition(5)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = dict(running_total(df, order, ["g"], out="c", num_partitions=7).select("id", "c").collect())
    pdf = pdf.sort_values(["g", "v", "id"], ascending=[True, False, True])
    pdf["c"] = pdf.groupby("g").cumcount() + 1
    assert got == dict(zip(pdf["id"], pdf["c"]))


def test_global_rank_is_dense_and_partition_invariant(spark):
    rows = [(f"x{i:03d}", None if i % 7 == 0 else float(i % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, s double")
    order = [F.col("s").desc_nulls_last(), F.col("id").asc()]
    r1 = dict(global_rank(df.repartition(3), order, "q").select("id", "q").collect())
    r2 = dict(global_rank(df.repartition(1), order, "q").select("id", "q").collect())
    assert r1 == r2
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert r1 == {r[0]: i for i, r in enumerate(expected, 1)}


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["x", "y", None], size=999), "v": rng.integers(-20, 40, size=999) / 4.0})
    pdf.loc[5, "v"] = np.nan  # NaN is ignored like a null
    df = spark.createDataFrame(list(pdf.itertuples(index=False, name=None)), "g string, v double")
    probs = {"p50": 0.5, "p95": 0.95, "p25": 0.25}
    got = {r.g: r for r in group_percentiles(df, ["g"], "v", probs).collect()}
    assert set(got) == {"x", "y", None}  # a null key is a group like any other
    for g, sub in pdf.dropna(subset="v").groupby("g", dropna=False):
        row = got[g if isinstance(g, str) else None]
        for name, p in probs.items():
            assert abs(getattr(row, name) - np.percentile(sub.v, p * 100)) < 1e-9
        assert row.n == len(sub)
    one = group_percentiles(df.where("v < -100"), [], "v", {"p": 0.5}).collect()
    assert len(one) == 1 and one[0].p is None and one[0].n == 0


def test_ranks_survive_a_union(spark):
    a = spark.createDataFrame([(f"a{i}", float(i % 13)) for i in range(300)], "id string, v double").repartition(3)
    b = spark.createDataFrame([(f"b{i}", float(i % 7)) for i in range(200)], "id string, v double").repartition(4)
    order = [F.col("v").asc(), F.col("id").asc()]
    both = global_rank(a, order, "r").unionByName(global_rank(b, order, "r")).toPandas()
    assert len(both) == 500
    assert sorted(both[both.id.str.startswith("b")].r) == list(range(1, 201))


def test_percentiles_store_no_values(spark, monkeypatch):
    sizes = []

    def watched(df):
        table = stored_table(df)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(stats, "stored_table", watched)
    df = spark.range(5000).selectExpr("id % 2 AS g", "CAST(100 + id / 1000 AS DOUBLE) AS v")
    rows = {r.g: r for r in group_percentiles(df, ["g"], "v", {"low": 0.25, "half": 0.5}).collect()}
    assert max(sizes) <= 4
    for g in (0, 1):
        low, half = np.quantile(100 + np.arange(g, 5000, 2) / 1000, [0.25, 0.5])
        assert rows[g].n == 2500 and abs(rows[g].low - low) < 1e-9 and abs(rows[g].half - half) < 1e-9
