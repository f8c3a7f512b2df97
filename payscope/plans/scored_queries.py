"""Report and stage queries over handed-over scored lines.

Each function takes a Spark session and the folder holding the input tables
(``scored_lines``, ``beneficiaries``, ``review_memos``) and returns a DataFrame.
Stage queries that must leave an output behind write it under the session's
output folder (see ``plans.store``) and return the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import checks, evaluate, memos, review
from payscope.operators.fusion import AUDIT_TIER_COLUMNS, FUSION_COLUMNS
from payscope.operators.multivariate import FOREST_CALIBRATION_COLUMNS, forest_risk
from payscope.operators.price import (
    DEVIATION_COLUMNS,
    PRICE_RISK_COLUMNS,
    deviation_signals,
    payment_deviation,
    price_thresholds,
    with_price_keys,
)
from payscope.operators.ranking import empirical_rank
from payscope.plans.audit import (
    AUDIT_STAGE_COLUMNS,
    audit_priority_stage,
    forest_calibration_stage,
    price_risk_stage,
    price_stage,
)
from payscope.plans.store import output_path, stored_stage
from payscope.sources import readers
from payscope.sources.sinks import export_table, write_parquet


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return readers.scored_lines(spark, folder)


def audit_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored audit-priority table of this folder's scored lines (built once per input fingerprint)."""
    path = f"{folder.rstrip('/')}/scored_lines.parquet"
    return stored_stage(spark, "audit_priority", [path], lambda: audit_priority_stage(_scored(spark, folder)))


# --- price deviation -------------------------------------------------------


def payment_deviation_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Residual, surge ratio and ratio vs the final expectation with deviation tiers."""
    return payment_deviation(_scored(spark, folder)).select(*DEVIATION_COLUMNS)


def price_risk_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Price-risk score and tier of every line; writes the price-scored table."""
    table = price_risk_stage(
        _scored(spark, folder),
        output_path(spark, "price_risk_scoring", "parquet"),
        output_path(spark, "price_risk_scoring", "csv"),
    )
    return table.select(*PRICE_RISK_COLUMNS)


def price_threshold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: clean holdout calibration size, threshold source and the four thresholds."""
    scored = _scored(spark, folder)
    return price_thresholds(with_price_keys(deviation_signals(scored)))


def approx_price_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Price thresholds from approximate percentiles (rank error 0.001) for very large calibration sets."""
    return price_thresholds(with_price_keys(deviation_signals(_scored(spark, folder))), approx=True)


def price_flag_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.price_flag_evaluation(_price(spark, folder))


def duplicate_scenario_diagnostic(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.duplicate_scenario_diagnostic(_price(spark, folder))


def price_queue_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.price_queue_precision_recall(_price(spark, folder))


def price_cluster_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.price_cluster_diagnostics(_price(spark, folder))


# --- multivariate calibration -------------------------------------------------


def forest_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated multivariate risk of every line; writes the multivariate-scored table."""
    table = forest_calibration_stage(
        _scored(spark, folder),
        output_path(spark, "forest_score_calibration", "parquet"),
        output_path(spark, "forest_score_calibration", "csv"),
    )
    return table.select(*FOREST_CALIBRATION_COLUMNS, F.col("STAGE5_PARTITION").alias("MODEL_PARTITION"))


def _forest(spark: SparkSession, folder: str) -> DataFrame:
    """The stored multivariate-calibration table (built once per input fingerprint)."""
    path = f"{folder.rstrip('/')}/scored_lines.parquet"

    def build():
        scored = _scored(spark, folder)
        return forest_risk(scored)

    return stored_stage(spark, "forest_calibration", [path], build)


def _price(spark: SparkSession, folder: str) -> DataFrame:
    """The stored price-risk table (built once per input fingerprint)."""
    path = f"{folder.rstrip('/')}/scored_lines.parquet"
    return stored_stage(spark, "price_risk", [path], lambda: price_stage(_scored(spark, folder)))


def forest_scenario_queue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.forest_scenario_queue_metrics(_forest(spark, folder))


def forest_welch_test(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.welch_test(_forest(spark, folder))


def calibration_exceedance_rates(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.calibration_exceedance(_forest(spark, folder))


def forest_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.forest_tier_summary(_forest(spark, folder))


# --- fusion and audit tiers ---------------------------------------------------


def signal_fusion(spark: SparkSession, folder: str) -> DataFrame:
    return audit_table(spark, folder).select(*FUSION_COLUMNS)


def audit_tier_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return audit_table(spark, folder).select(*AUDIT_TIER_COLUMNS)


def audit_priority_stage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Whole audit-priority stage; writes the audit-priority table as Parquet and CSV.

    The stage runs its checks before its table is stored, so nothing is written
    when a check fails; report queries then reuse the stored table.
    """
    table = audit_table(spark, folder)
    export_table(
        table,
        output_path(spark, "audit_priority_stage", "parquet"),
        output_path(spark, "audit_priority_stage", "csv"),
    )
    return table.select(*AUDIT_STAGE_COLUMNS)


def ensemble_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.ensemble_evaluation(audit_table(spark, folder))


def ensemble_queue_table(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.ensemble_queue_table(audit_table(spark, folder))


def scenario_summary(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.scenario_summary(audit_table(spark, folder))


def ensemble_cluster_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.ensemble_cluster_diagnostics(audit_table(spark, folder))


def score_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.score_summary_stats(audit_table(spark, folder))


def value_share_report(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.value_share_report(audit_table(spark, folder))


def global_queue_rank(spark: SparkSession, folder: str) -> DataFrame:
    audit = audit_table(spark, folder).select("CLAIM_LINE_ID", "AUDIT_PRIORITY_SCORE")
    ranked = review.global_rank(audit, review.priority_order(), out="queue_rank")
    return ranked.select("CLAIM_LINE_ID", "AUDIT_PRIORITY_SCORE", F.col("queue_rank").cast("long"))


# --- review ---------------------------------------------------------------------


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    return review.review_queue(audit_table(spark, folder))


def queue_headline_counts(spark: SparkSession, folder: str) -> DataFrame:
    return review.queue_headline_counts(audit_table(spark, folder))


def claim_detail_panels(spark: SparkSession, folder: str) -> DataFrame:
    return review.claim_detail_panels(audit_table(spark, folder))


def evidence_packets(spark: SparkSession, folder: str) -> DataFrame:
    return review.evidence_packets(audit_table(spark, folder))


def demo_claim_pick(spark: SparkSession, folder: str) -> DataFrame:
    return review.demo_claim_pick(audit_table(spark, folder))


def top_priority_preview(spark: SparkSession, folder: str) -> DataFrame:
    return review.top_priority_preview(audit_table(spark, folder))


# --- memos ------------------------------------------------------------------------


def memo_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every memo; unparsable memos are also written to a rejected-memo table with the reason."""
    parsed = memos.parse_memos(readers.review_memos(spark, folder))
    rejected = parsed.where(~F.col("parse_ok")).select("memo_id", "CLAIM_LINE_ID", "model_name", "generated_at", "parse_error", "memo_text")
    export_table(rejected, output_path(spark, "memo_parsing", "rejected"))
    return parsed.select(
        "memo_id", "CLAIM_LINE_ID", "model_name", "parse_ok", "parse_error", "review_recommendation", "evidence_count"
    )


def memo_validation(spark: SparkSession, folder: str) -> DataFrame:
    parsed = memos.parse_memos(readers.review_memos(spark, folder))
    packets = review.evidence_packets(audit_table(spark, folder))
    checked = memos.validate_memos(parsed, packets)
    return checked.select("memo_id", "CLAIM_LINE_ID", "model_name", "prohibited_terms", "error_count", "validation_passed")


def claim_review_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Review records for memos about queued lines; writes records and rejected memos."""
    audit = audit_table(spark, folder)
    queued = audit.where(F.col("STAGE6_AUDIT_TIER").isin(review.QUEUE_TIERS)).select("CLAIM_LINE_ID")
    packets = review.evidence_packets(audit).join(queued, ["CLAIM_LINE_ID"], "left_semi")
    parsed = memos.parse_memos(readers.review_memos(spark, folder)).join(queued, ["CLAIM_LINE_ID"], "left_semi")
    verdicts = memos.validate_memos(parsed, packets).select("memo_id", "CLAIM_LINE_ID", "error_count", "validation_passed")
    # memo_id repeats only for exact copies, so one verdict per (memo_id, line) is enough.
    verdicts = verdicts.dropDuplicates(["memo_id", "CLAIM_LINE_ID"])
    records = (
        parsed.join(review.packet_json(packets), ["CLAIM_LINE_ID"], "inner")
        .join(verdicts, ["memo_id", "CLAIM_LINE_ID"], "left")
        .select(
            "memo_id",
            "CLAIM_LINE_ID",
            "packet_json",
            "parse_ok",
            F.coalesce(F.col("validation_passed"), F.lit(False)).alias("validation_passed"),
            F.when(F.col("parse_ok"), F.col("error_count")).cast("int").alias("error_count"),
            "model_name",
            "generated_at",
            "parse_error",
        )
    )
    path = output_path(spark, "claim_review_batch", "records")
    write_parquet(records, path)
    stored = spark.read.parquet(path)
    write_parquet(stored.where(~F.col("parse_ok")), output_path(spark, "claim_review_batch", "rejected"))
    return stored.select(
        "memo_id", "CLAIM_LINE_ID", "packet_json", "parse_ok", "validation_passed", "error_count", "model_name",
        "generated_at",
    )


# --- checks and ranks ----------------------------------------------------------------


def score_bounds_validation(spark: SparkSession, folder: str) -> DataFrame:
    return checks.score_bounds(_scored(spark, folder))


def invariant_checks(spark: SparkSession, folder: str) -> DataFrame:
    return checks.scored_line_invariants(_scored(spark, folder))


def _rank_inputs(spark: SparkSession, folder: str):
    s = _scored(spark, folder).withColumn("_key", F.trim(F.col("kmeans_cluster")))
    cal = s.where(
        (F.col("SYNTHETIC_RECORD_CREATED") == 0)
        & (F.col("IS_ANOMALY_INJECTED") == 0)
        & (F.col("MODEL_PARTITION") == "holdout")
    ).select("_key", "WORKING_PMT_AMT")
    return s.select("CLAIM_LINE_ID", "_key", "WORKING_PMT_AMT"), cal


def empirical_left_rank(spark: SparkSession, folder: str) -> DataFrame:
    target, cal = _rank_inputs(spark, folder)
    ranked = empirical_rank(target, cal, "_key", "WORKING_PMT_AMT", "left_rank", "left")
    return ranked.select("CLAIM_LINE_ID", "left_rank")


def empirical_mean_rank(spark: SparkSession, folder: str) -> DataFrame:
    target, cal = _rank_inputs(spark, folder)
    ranked = empirical_rank(target, cal, "_key", "WORKING_PMT_AMT", "mean_rank", "mean")
    return ranked.select("CLAIM_LINE_ID", "mean_rank")


def export_scored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write scored lines as Parquet and CSV with dates as text; return the written rows."""
    stored = export_table(
        _scored(spark, folder),
        output_path(spark, "export_scored_tables", "parquet"),
        output_path(spark, "export_scored_tables", "csv"),
    )
    return stored.select("CLAIM_LINE_ID", "WORKING_FROM_DT", "WORKING_PMT_AMT")
