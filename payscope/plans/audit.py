"""Audit-priority stage on handed-over scored lines.

scored lines -> payment deviation (tiers) -> price risk -> multivariate risk
calibration -> fusion -> audit tiers -> checks -> optional Parquet + CSV output.

The stage validates its input (a score column exists), checks that ineligible
and routed lines stay unscored and unflagged, that every score is within its
bounds and that thresholds are those of clean holdout lines, and writes nothing when a
check fails. The scored table is stored first, so the
checks and the writes read it once instead of recomputing every rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import clean_original
from payscope.operators import checks
from payscope.operators.fusion import audit_tiers, fuse_scores
from payscope.operators.multivariate import calibration_violations, forest_risk
from payscope.operators.price import PRICE_SCENARIOS, SCENARIO_TYPES, payment_deviation, price_risk, threshold_violations
from payscope.operators.quality import with_defaults
from payscope.session import stored_table
from payscope.sources.sinks import export_table

AUDIT_STAGE_COLUMNS = [
    "CLAIM_LINE_ID",
    "STAGE4_PRICE_RISK_SCORE",
    "STAGE5_IF_RISK_SCORE",
    "STAGE6_ENSEMBLE_RISK_SCORE",
    "AUDIT_PRIORITY_SCORE",
    "STAGE6_AUDIT_TIER",
    "STAGE6_AUDIT_FLAG",
    "STAGE6_FUSION_SOURCE",
    "IS_STAGE6_PRICE_SCENARIO",
    "IS_STAGE6_INJECTED_SCENARIO",
]


def price_stage(scored: DataFrame) -> DataFrame:
    """Deviation signals, deviation tiers and price-risk columns (stored at each step)."""
    return stored_table(price_risk(payment_deviation(scored)))


def multivariate_stage(scored: DataFrame) -> DataFrame:
    """Price stage plus calibrated multivariate risk columns (stored)."""
    return stored_table(forest_risk(price_stage(scored)))


def fused_stage(scored: DataFrame) -> DataFrame:
    """Multivariate stage plus fusion; an absent STAGE5_DATA_QUALITY_FLAG counts as 0."""
    staged = with_defaults(multivariate_stage(scored), {"STAGE5_DATA_QUALITY_FLAG": 0})
    checks.assert_score_bounds(staged, ["STAGE4_PRICE_RISK_SCORE", "STAGE5_IF_RISK_SCORE"])
    return fuse_scores(staged, data_quality_flag="STAGE5_DATA_QUALITY_FLAG").drop("STAGE5_DATA_QUALITY_FLAG")


def audit_priority(scored: DataFrame) -> DataFrame:
    """Audit-priority table: every scored line with all stage 4-6 columns.

    Each stage is stored before the next one reads
    it: every stage reads its input several times (thresholds, calibration,
    ranks, the join back), so an unstored chain would recompute - and re-plan -
    all earlier stages for each of those reads.
    """
    tiered = audit_tiers(fused_stage(scored))
    scenario = F.col("SCENARIO_TYPE")
    return tiered.withColumns(
        {
            "IS_STAGE6_PRICE_SCENARIO": F.when(scenario.isin(PRICE_SCENARIOS), 1).otherwise(0),
            "IS_STAGE6_INJECTED_SCENARIO": F.when(scenario.isin(SCENARIO_TYPES), 1).otherwise(0),
        }
    )


def _outside(c: str, high: float):
    return F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > high))


def audit_line_rules(df: DataFrame) -> DataFrame:
    """(rule, violations) checks of an audit-priority table that look at single lines."""
    score = F.col("STAGE6_ENSEMBLE_RISK_SCORE")
    routed = F.col("STAGE6_DATA_QUALITY_REVIEW")
    present = F.col("STAGE5_MISSING_HCPCS_FLAG") == 0
    cond = {
        "ensemble_score_out_of_bounds": _outside("STAGE6_ENSEMBLE_RISK_SCORE", 1.0),
        "priority_out_of_bounds": _outside("AUDIT_PRIORITY_SCORE", 100.0),
        "routed_line_scored": routed & (score.isNotNull() | (F.col("STAGE6_AUDIT_FLAG") != 0)),
        "routed_line_source": routed & (F.col("STAGE6_FUSION_SOURCE") != "not_scored"),
        "ineligible_price_scored": ~F.col("PRICE_SIGNAL_ELIGIBLE")
        & (F.col("STAGE4_PRICE_RISK_SCORE").isNotNull() | (F.col("STAGE4_PRICE_FLAG") != 0)),
        "missing_procedure_scored": ~present
        & (F.col("STAGE5_IF_RISK_SCORE").isNotNull() | (F.col("STAGE5_IF_FLAG") != 0)),
        "unscored_line_flagged": score.isNull() & (F.col("STAGE6_AUDIT_FLAG") != 0),
        "unknown_fusion_source": ~F.col("STAGE6_FUSION_SOURCE").isin(
            "stage4_and_stage5", "stage4_only", "stage5_only", "not_scored"
        ),
    }
    return _rules(df, cond)


def audit_stage_rules(df: DataFrame) -> DataFrame:
    """(rule, violations) checks of an audit-priority table that was calibrated on its own lines."""
    routed = F.col("STAGE6_DATA_QUALITY_REVIEW")
    calibrated = df.where(clean_original() & (F.col("STAGE5_PARTITION") == "holdout") & ~routed)
    thresholds = {
        "price_threshold_not_of_clean_holdout": threshold_violations(df),
        "forest_score_not_of_clean_holdout": calibration_violations(df),
        "audit_threshold_not_of_clean_holdout": checks.percentile_violations(
            calibrated, "STAGE6_THRESHOLD_SOURCE", "STAGE6_ENSEMBLE_RISK_SCORE", "audit_p95", 0.95
        ),
    }
    return audit_line_rules(df).unionByName(checks.rule_table(thresholds))


def audit_priority_stage(scored: DataFrame, parquet_path: str | None = None, csv_path: str | None = None) -> DataFrame:
    """Validate, score, check and (when paths are given) write the audit-priority table.

    Returns the stored table. Raises
    :class:`payscope.operators.checks.StageCheckError` before writing when any
    check fails.
    """
    if not checks.score_columns(scored):
        raise checks.StageCheckError("input has no score column (a column whose name ends in SCORE)")
    table = stored_table(audit_priority(scored))
    checks.assert_no_violations(audit_stage_rules(table), "audit_priority_stage")
    if parquet_path:
        export_table(table, parquet_path, csv_path)
    return table


def price_risk_stage(scored: DataFrame, parquet_path: str | None = None, csv_path: str | None = None) -> DataFrame:
    """Price-deviation stage with its checks; optionally written as Parquet and CSV."""
    table = price_stage(scored)
    rules = {
        "ineligible_scored": ~F.col("PRICE_SIGNAL_ELIGIBLE")
        & (
            F.col("STAGE4_PRICE_RISK_SCORE").isNotNull()
            | (F.col("STAGE4_PRICE_FLAG") != 0)
            | (F.col("STAGE4_PRICE_TIER") != "not_eligible")
        ),
        "score_out_of_bounds": _outside("STAGE4_PRICE_RISK_SCORE", 1.0),
        "eligible_without_thresholds": F.col("PRICE_SIGNAL_ELIGIBLE") & F.col("STAGE4_APPLIED_SURGE_P95").isNull(),
    }
    thresholds = checks.rule_table({"threshold_not_of_clean_holdout": threshold_violations(table)})
    checks.assert_no_violations(_rules(table, rules).unionByName(thresholds), "price_risk_stage")
    if parquet_path:
        export_table(table, parquet_path, csv_path)
    return table


# Candidate features of the multivariate model; labels and ids must never be among them.
FOREST_FEATURE_CANDIDATES = [
    "RELATIVE_SURGE_RATIO_FINAL",
    "STAGE4_POSITIVE_PAYMENT_RESIDUAL",
    "STAGE4_RELATIVE_SURGE_PERCENTILE",
    "STAGE4_POSITIVE_RESIDUAL_PERCENTILE",
    "LOG_WORKING_PAYMENT",
    "LOG_EXPECTED_PAYMENT",
    "LOG_PEER_GROUP_COUNT",
    "LOG_PROVIDER_CLAIM_VOLUME",
    "LOG_PROVIDER_HCPCS_COUNT",
    "STAGE5_PROVIDER_HCPCS_CONCENTRATION",
    "CHRONIC_CONDITION_COUNT",
    "PATIENT_AGE",
    "AGE_MISSING_FLAG",
]
FORBIDDEN_FEATURES = [
    "IS_ANOMALY_INJECTED",
    "SCENARIO_TYPE",
    "INJECTION_MULTIPLIER",
    "SYNTHETIC_RECORD_CREATED",
    "SOURCE_CLAIM_LINE_ID",
    "CLAIM_LINE_ID",
    "CLM_ID",
    "DESYNPUF_ID",
]


def check_feature_list(features: list[str]) -> None:
    leaked = sorted(set(features) & set(FORBIDDEN_FEATURES))
    if leaked:
        raise checks.StageCheckError(f"label or id columns among model features: {leaked}")


def forest_calibration_stage(scored: DataFrame, parquet_path: str | None = None, csv_path: str | None = None) -> DataFrame:
    """Multivariate calibration with its checks; optionally written as Parquet and CSV."""
    check_feature_list(FOREST_FEATURE_CANDIDATES)
    table = stored_table(forest_risk(scored))
    rules = {
        "score_out_of_bounds": _outside("STAGE5_IF_RISK_SCORE", 1.0),
        "missing_procedure_scored": (F.col("STAGE5_MISSING_HCPCS_FLAG") == 1)
        & (F.col("STAGE5_IF_RISK_SCORE").isNotNull() | (F.col("STAGE5_IF_FLAG") != 0)),
        "source_unfilled": F.col("STAGE5_SCORE_THRESHOLD_SOURCE").isNull(),
    }
    calibration = checks.rule_table({"score_not_of_clean_holdout": calibration_violations(table)})
    checks.assert_no_violations(_rules(table, rules).unionByName(calibration), "forest_calibration_stage")
    if parquet_path:
        export_table(table, parquet_path, csv_path)
    return table


def _rules(df: DataFrame, cond: dict) -> DataFrame:
    one = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).cast("long").alias(k) for k, c in cond.items()])
    rows = F.array(*[F.struct(F.lit(k).alias("rule"), F.col(k).alias("violations")) for k in cond])
    return one.select(F.explode(rows).alias("r")).select("r.*")
