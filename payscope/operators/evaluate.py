"""Evaluation and report tables over scored lines.

Everything is one or two aggregate passes. Queue cuts ("top 5 % of the queue")
use exact global ranks from ``operators.ranking`` and a per-cohort size, so a
cut over millions of lines never sorts the queue in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.functions.columns import clean_original
from payscope.functions.stats import student_t_two_sided_p
from payscope.operators.ranking import global_rank
from payscope.operators.stats import group_percentiles

PRICE_SCENARIOS = ["extreme_payment_deviation", "moderate_payment_deviation"]
SCENARIO_TYPES = ["extreme_payment_deviation", "moderate_payment_deviation", "duplicate_like_billing"]
QUEUE_CUTOFFS = (0.05, 0.10)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when the denominator is 0 or null."""
    return F.when(F.coalesce(den, F.lit(0)) != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def price_evaluation_rows(df: DataFrame) -> DataFrame:
    scenario = F.col("SCENARIO_TYPE")
    return df.where(
        F.col("PRICE_SIGNAL_ELIGIBLE") & ((F.col("IS_ANOMALY_INJECTED") == 0) | scenario.isin(PRICE_SCENARIOS))
    )


def price_flag_evaluation(df: DataFrame) -> DataFrame:
    rows = price_evaluation_rows(df)
    pos = F.col("SCENARIO_TYPE").isin(PRICE_SCENARIOS)
    pred = F.col("STAGE4_PRICE_FLAG") == 1
    tier = F.col("STAGE4_PRICE_TIER")
    agg = rows.agg(
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(tier == "elevated").alias("elevated_count"),
        F.count_if(tier == "extreme").alias("extreme_count"),
        F.count_if(F.col("SCENARIO_TYPE") == "extreme_payment_deviation").alias("_ne"),
        F.count_if((F.col("SCENARIO_TYPE") == "extreme_payment_deviation") & pred).alias("_fe"),
        F.count_if(F.col("SCENARIO_TYPE") == "moderate_payment_deviation").alias("_nm"),
        F.count_if((F.col("SCENARIO_TYPE") == "moderate_payment_deviation") & pred).alias("_fm"),
    )
    p = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        p.alias("precision"),
        r.alias("recall"),
        ratio(2 * p * r, p + r).alias("f1"),
        ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("clean_fpr"),
        F.col("elevated_count").cast("long"),
        F.col("extreme_count").cast("long"),
        ratio(F.col("_fe"), F.col("_ne")).alias("extreme_recall"),
        ratio(F.col("_fm"), F.col("_nm")).alias("moderate_recall"),
    )


def duplicate_scenario_diagnostic(df: DataFrame) -> DataFrame:
    dup = df.where(F.col("SCENARIO_TYPE") == "duplicate_like_billing")
    med = group_percentiles(dup, [], "STAGE4_PRICE_RISK_SCORE", {"median_score": 0.5}, count_col="_ns")
    agg = dup.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("PRICE_SIGNAL_ELIGIBLE")).alias("_el"),
        F.count_if(F.col("STAGE4_PRICE_FLAG") == 1).alias("_fl"),
    )
    return agg.crossJoin(med).select(
        F.col("total_rows").cast("long"),
        ratio(F.col("_el"), F.col("total_rows")).alias("pct_eligible"),
        ratio(F.col("_fl"), F.col("total_rows")).alias("pct_flagged"),
        F.col("median_score"),
    )


def queue_cut_metrics(
    rows: DataFrame,
    score: str,
    label: Column,
    cohort: str | None = None,
    cutoffs: Sequence[float] = QUEUE_CUTOFFS,
    at_least_one: bool = False,
    clean: Column | None = None,
    id_col: str = "CLAIM_LINE_ID",
) -> DataFrame:
    """Top-k queue capture per (cohort, cutoff).

    Rows are ordered by ``score`` descending, nulls last, then ``id_col``;
    k = floor(n * cutoff) (at least 1, at most n when ``at_least_one``).
    Columns: cohort?, cutoff, queue_size, captured, clean_included, labelled,
    precision, recall.
    """
    parts = [cohort] if cohort else []
    x = rows.withColumns({"_lab": F.coalesce(label, F.lit(False)), "_cln": F.coalesce(clean, F.lit(False)) if clean is not None else F.lit(False)})
    ranked = global_rank(
        x.select(*parts, id_col, score, "_lab", "_cln"),
        order=[F.col(score).desc_nulls_last(), F.col(id_col).asc()],
        out="_qr",
        partition_cols=parts,
    )
    sizes = ranked.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_lab")).alias("_labelled"))
    out = None
    for cut in cutoffs:
        k = F.floor(F.col("_n") * F.lit(float(cut))).cast("long")
        if at_least_one:
            k = F.least(F.greatest(k, F.lit(1)), F.col("_n"))
        per = ranked.join(sizes, parts, "inner") if parts else ranked.crossJoin(sizes)
        agg = per.groupBy(*parts).agg(
            F.max(k).alias("queue_size"),
            F.count_if((F.col("_qr") <= k) & F.col("_lab")).alias("captured"),
            F.count_if((F.col("_qr") <= k) & F.col("_cln")).alias("clean_included"),
            F.max("_labelled").alias("labelled"),
        )
        agg = agg.withColumn("cutoff", F.lit(float(cut)))
        out = agg if out is None else out.unionByName(agg)
    if not parts:
        one = rows.sparkSession.createDataFrame([(float(c),) for c in cutoffs], "cutoff double")
        out = one.join(out, ["cutoff"], "left").fillna(0, ["queue_size", "captured", "clean_included", "labelled"])
    return out.withColumns(
        {
            "queue_size": F.col("queue_size").cast("long"),
            "captured": F.col("captured").cast("long"),
            "clean_included": F.col("clean_included").cast("long"),
            "precision": ratio(F.col("captured"), F.col("queue_size")),
            "recall": ratio(F.col("captured"), F.col("labelled")),
        }
    )


def price_queue_precision_recall(df: DataFrame) -> DataFrame:
    rows = price_evaluation_rows(df)
    q = queue_cut_metrics(
        rows,
        "STAGE4_PRICE_RISK_SCORE",
        F.col("SCENARIO_TYPE").isin(PRICE_SCENARIOS),
        clean=F.col("IS_ANOMALY_INJECTED") == 0,
    )
    return q.select(
        "cutoff", "queue_size", F.col("captured").alias("scenarios_captured"), "clean_included", "precision", "recall"
    )


def price_cluster_diagnostics(df: DataFrame) -> DataFrame:
    rows = price_evaluation_rows(df)
    clean = F.col("IS_ANOMALY_INJECTED") == 0
    scen = F.col("SCENARIO_TYPE").isin(PRICE_SCENARIOS)
    flag = F.col("STAGE4_PRICE_FLAG") == 1
    agg = rows.groupBy("STAGE4_CLUSTER_KEY").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(scen).alias("scenario_rows"),
        F.count_if(clean & flag).alias("_cf"),
        F.count_if(scen & flag).alias("_sf"),
        F.min("STAGE4_THRESHOLD_SOURCE").alias("threshold_source"),
    )
    return agg.select(
        "STAGE4_CLUSTER_KEY",
        F.col("rows").cast("long"),
        F.col("clean_rows").cast("long"),
        F.col("scenario_rows").cast("long"),
        ratio(F.col("_cf"), F.col("clean_rows")).alias("clean_flag_rate"),
        ratio(F.col("_sf"), F.col("scenario_rows")).alias("scenario_recall"),
        "threshold_source",
    )


# Cohort name -> scenario types of the multivariate queue evaluation.
FOREST_COHORTS = {
    "all_scenarios": SCENARIO_TYPES,
    "extreme": ["extreme_payment_deviation"],
    "moderate": ["moderate_payment_deviation"],
    "duplicates": ["duplicate_like_billing"],
}


def _forest_clean_holdout(partition_col: str) -> Column:
    return clean_original() & (F.col(partition_col) == "holdout")


def forest_scenario_queue_metrics(df: DataFrame, partition_col: str = "STAGE5_PARTITION") -> DataFrame:
    clean = _forest_clean_holdout(partition_col)
    base = df.select("CLAIM_LINE_ID", "STAGE5_IF_RISK_SCORE", "SCENARIO_TYPE", clean.alias("_clean"))
    parts = []
    for name, types in FOREST_COHORTS.items():
        member = F.col("_clean") | F.col("SCENARIO_TYPE").isin(types)
        parts.append(
            base.where(member).select(
                F.lit(name).alias("cohort"),
                "CLAIM_LINE_ID",
                "STAGE5_IF_RISK_SCORE",
                F.col("SCENARIO_TYPE").isin(types).alias("_scen"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    q = queue_cut_metrics(rows, "STAGE5_IF_RISK_SCORE", F.col("_scen"), cohort="cohort")
    cohorts = df.sparkSession.createDataFrame(
        [(c, float(k)) for c in FOREST_COHORTS for k in QUEUE_CUTOFFS], "cohort string, cutoff double"
    )
    q = cohorts.join(q, ["cohort", "cutoff"], "left").fillna(0, ["queue_size", "captured"]).fillna(0.0, ["precision", "recall"])
    return q.select("cohort", "cutoff", "queue_size", "captured", "precision", "recall")


# Group name -> scenario types of the Welch comparison against clean holdout scores.
WELCH_GROUPS = {
    "extreme_payment": ["extreme_payment_deviation"],
    "moderate_payment": ["moderate_payment_deviation"],
    "duplicate_billing": ["duplicate_like_billing"],
    "all_injected": SCENARIO_TYPES,
}


@F.pandas_udf(T.DoubleType())
def _t_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([student_t_two_sided_p(a, b) for a, b in zip(t, dof)], dtype="float64")


def welch_test(df: DataFrame, score: str = "STAGE5_IF_RISK_SCORE", partition_col: str = "STAGE5_PARTITION") -> DataFrame:
    """Welch's t, Welch-Satterthwaite dof, two-sided p and Cohen's d per scenario group."""
    s = F.col(score)
    scored = df.where(s.isNotNull())
    clean = scored.where(_forest_clean_holdout(partition_col)).agg(
        F.count(F.lit(1)).alias("n_clean"), F.avg(s).alias("mean_clean"), F.var_samp(s).alias("_vc")
    )
    groups = F.array(
        *[F.when(F.col("SCENARIO_TYPE").isin(t), F.lit(g)) for g, t in WELCH_GROUPS.items()]
    )
    exploded = scored.select(F.explode(F.filter(groups, lambda g: g.isNotNull())).alias("group"), s.alias("_s"))
    per = exploded.groupBy("group").agg(
        F.count(F.lit(1)).alias("n_group"), F.avg("_s").alias("mean_group"), F.var_samp("_s").alias("_vs")
    )
    x = per.crossJoin(clean)
    se2 = F.col("_vc") / F.col("n_clean") + F.col("_vs") / F.col("n_group")
    # Without any variance the statistic is undefined and stays null.
    t = F.try_divide(F.col("mean_clean") - F.col("mean_group"), F.sqrt(se2))
    dof = F.try_divide(
        se2 * se2,
        F.pow(F.col("_vc") / F.col("n_clean"), 2) / (F.col("n_clean") - 1)
        + F.pow(F.col("_vs") / F.col("n_group"), 2) / (F.col("n_group") - 1),
    )
    d = F.try_divide(F.col("mean_group") - F.col("mean_clean"), F.sqrt((F.col("_vc") + F.col("_vs")) / 2))
    res = x.select(
        "group",
        F.col("n_clean").cast("long"),
        F.col("n_group").cast("long"),
        "mean_clean",
        "mean_group",
        t.alias("t_stat"),
        dof.alias("dof"),
        d.alias("cohens_d"),
    )
    return res.withColumn("p_value", _t_p_value(F.col("t_stat"), F.col("dof"))).select(
        "group", "n_clean", "n_group", "mean_clean", "mean_group", "t_stat", "dof", "p_value", "cohens_d"
    )


def calibration_exceedance(df: DataFrame, partition_col: str = "STAGE5_PARTITION") -> DataFrame:
    rows = df.where(_forest_clean_holdout(partition_col) & (F.col("STAGE5_MISSING_HCPCS_FLAG") == 0))
    s = F.col("STAGE5_IF_RISK_SCORE")
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(s >= 0.95).alias("_a"),
        F.count_if(s >= 0.99).alias("_b"),
    )
    return agg.select(
        F.col("rows").cast("long"), ratio(F.col("_a"), F.col("rows")).alias("share_ge_095"),
        ratio(F.col("_b"), F.col("rows")).alias("share_ge_099"),
    )


def forest_tier_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("STAGE5_CLUSTER_KEY", "STAGE5_IF_TIER").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("STAGE5_IF_FLAG") == 1).cast("long").alias("flagged"),
        F.count_if(F.col("IS_ANOMALY_INJECTED") == 1).cast("long").alias("scenario_lines"),
        F.min("STAGE5_MODEL_SOURCE").alias("model_source"),
    )


def ensemble_evaluation(df: DataFrame) -> DataFrame:
    score = F.col("STAGE6_ENSEMBLE_RISK_SCORE")
    clean = (F.col("IS_ANOMALY_INJECTED") == 0) & score.isNotNull()
    price = F.col("SCENARIO_TYPE").isin(PRICE_SCENARIOS)
    flag = F.coalesce(F.col("STAGE6_AUDIT_FLAG") == 1, F.lit(False))

    def typ(t):
        return F.col("SCENARIO_TYPE") == t

    agg = df.agg(
        F.count_if(clean).alias("_nc"),
        F.count_if(clean & flag).alias("fp"),
        F.count_if(price & flag).alias("tp"),
        F.count_if(price & ~flag).alias("fn"),
        F.count_if(typ("extreme_payment_deviation")).alias("_ne"),
        F.count_if(typ("extreme_payment_deviation") & flag).alias("_fe"),
        F.count_if(typ("moderate_payment_deviation")).alias("_nm"),
        F.count_if(typ("moderate_payment_deviation") & flag).alias("_fm"),
        F.count_if(typ("duplicate_like_billing")).alias("_nd"),
        F.count_if(typ("duplicate_like_billing") & flag).alias("_fd"),
        F.count_if(F.col("SCENARIO_TYPE").isin(SCENARIO_TYPES)).alias("_na"),
        F.count_if(F.col("SCENARIO_TYPE").isin(SCENARIO_TYPES) & flag).alias("_fa"),
    )
    p = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        ratio(F.col("fp"), F.col("_nc")).alias("clean_fpr"),
        p.alias("precision"),
        r.alias("recall"),
        ratio(2 * p * r, p + r).alias("f1"),
        ratio(F.col("_fe"), F.col("_ne")).alias("extreme_recall"),
        ratio(F.col("_fm"), F.col("_nm")).alias("moderate_recall"),
        ratio(F.col("_fd"), F.col("_nd")).alias("duplicate_recall"),
        ratio(F.col("_fa"), F.col("_na")).alias("overall_recall"),
    )


# Cohort name -> label column of the audit queue evaluation.
ENSEMBLE_COHORTS = {
    "price_scenarios": "IS_STAGE6_PRICE_SCENARIO",
    "all_injected_scenarios": "IS_STAGE6_INJECTED_SCENARIO",
}


def ensemble_queue_table(df: DataFrame) -> DataFrame:
    score = F.col("STAGE6_ENSEMBLE_RISK_SCORE")
    clean = (F.col("IS_ANOMALY_INJECTED") == 0) & score.isNotNull()
    rows = None
    for name, label in ENSEMBLE_COHORTS.items():
        part = df.where(clean | (F.col(label) == 1)).select(
            F.lit(name).alias("cohort"), "CLAIM_LINE_ID", "STAGE6_ENSEMBLE_RISK_SCORE", (F.col(label) == 1).alias("_lab")
        )
        rows = part if rows is None else rows.unionByName(part)
    q = queue_cut_metrics(rows, "STAGE6_ENSEMBLE_RISK_SCORE", F.col("_lab"), cohort="cohort", at_least_one=True)
    cohorts = df.sparkSession.createDataFrame(
        [(c, float(k)) for c in ENSEMBLE_COHORTS for k in QUEUE_CUTOFFS], "cohort string, cutoff double"
    )
    q = cohorts.join(q, ["cohort", "cutoff"], "left").fillna(0, ["queue_size", "captured"]).fillna(0.0, ["precision", "recall"])
    return q.select(
        "cohort",
        "cutoff",
        F.col("queue_size").alias("claims_in_queue"),
        F.col("captured").alias("scenarios_captured"),
        (F.col("queue_size") - F.col("captured")).cast("long").alias("clean_included"),
        "precision",
        "recall",
    )


def scenario_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("SCENARIO_TYPE").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count("STAGE6_ENSEMBLE_RISK_SCORE").cast("long").alias("scored_lines"),
        F.avg("AUDIT_PRIORITY_SCORE").alias("mean_audit_priority"),
        ratio(F.count_if(F.col("STAGE6_AUDIT_FLAG") == 1), F.count(F.lit(1))).alias("flagged_share"),
    )


def ensemble_cluster_diagnostics(df: DataFrame) -> DataFrame:
    score = F.col("STAGE6_ENSEMBLE_RISK_SCORE")
    clean = (F.col("IS_ANOMALY_INJECTED") == 0) & score.isNotNull()
    scen = F.col("IS_STAGE6_INJECTED_SCENARIO") == 1
    flag = F.col("STAGE6_AUDIT_FLAG") == 1
    agg = df.groupBy("STAGE5_CLUSTER_KEY").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(clean).alias("_nc"),
        F.count_if(clean & flag).alias("_fc"),
        F.count_if(scen).alias("_ns"),
        F.count_if(scen & flag).alias("_fs"),
        F.avg(score).alias("mean_ensemble_score"),
    )
    return agg.select(
        "STAGE5_CLUSTER_KEY",
        "lines",
        ratio(F.col("_fc"), F.col("_nc")).alias("clean_flag_rate"),
        ratio(F.col("_fs"), F.col("_ns")).alias("scenario_recall"),
        "mean_ensemble_score",
    )


SUMMARY_SCORE_COLUMNS = ["STAGE4_PRICE_RISK_SCORE", "STAGE5_IF_RISK_SCORE", "STAGE6_ENSEMBLE_RISK_SCORE"]


def score_summary_stats(df: DataFrame, columns: Sequence[str] = SUMMARY_SCORE_COLUMNS) -> DataFrame:
    stacked = None
    for c in columns:
        part = df.select(F.lit(c).alias("score_column"), F.col(c).cast("double").alias("_v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    stacked = stacked.where(F.col("_v").isNotNull())
    q = group_percentiles(stacked, ["score_column"], "_v", {"p25": 0.25, "p75": 0.75}, count_col="n")
    basic = stacked.groupBy("score_column").agg(
        F.min("_v").alias("min_value"), F.avg("_v").alias("mean_value"), F.max("_v").alias("max_value")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "score_column string")
    return (
        names.join(q, ["score_column"], "left")
        .join(basic, ["score_column"], "left")
        .select(
            "score_column",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            "min_value",
            "p25",
            "mean_value",
            "p75",
            "max_value",
        )
    )


SHARE_COLUMNS = ["STAGE4_PRICE_TIER", "STAGE5_IF_TIER", "STAGE6_AUDIT_TIER", "STAGE6_FUSION_SOURCE", "SCENARIO_TYPE"]


def value_share_report(df: DataFrame, columns: Sequence[str] = SHARE_COLUMNS) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    stacked = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    return counts.crossJoin(F.broadcast(total)).select(
        "column_name", "value", "lines", (F.col("lines") * 100.0 / F.col("_total")).alias("percent")
    )
