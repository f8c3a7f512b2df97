"""Streaming watch of candidate duplicate billing groups.

Lines sharing (beneficiary, provider, procedure) are candidate duplicate
billing. Every micro-batch writes its own sums per (group key, claim) - line
count, first and last load time and service date - into its ``batch=<id>``
folder; a replayed batch overwrites its own folder, so restarts never double
count. The sums of all batches add up to the current groups, so the stream
itself keeps no state, however long it runs, and late lines update their group
whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import parse_yyyymmdd
from payscope.sources.readers import carrier_stream
from payscope.streaming.intake import FILES_PER_TRIGGER

KEY = ["DESYNPUF_ID", "provider", "procedure"]


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Lines with a full (beneficiary, trimmed provider, trimmed procedure) key."""
    x = lines.withColumns({"provider": F.trim(F.col("PRF_PHYSN_NPI_1")), "procedure": F.trim(F.col("HCPCS_CD_1"))})
    full = F.lit(True)
    for c in KEY:
        full = full & F.col(c).isNotNull() & (F.col(c) != "")
    service = F.when(parse_yyyymmdd("CLM_FROM_DT").isNotNull(), F.col("CLM_FROM_DT"))
    return x.where(full).withColumn("_service", service)


def claim_aggregate(lines: DataFrame) -> DataFrame:
    return keyed_lines(lines).groupBy(*KEY, "CLM_ID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("LOAD_TS").alias("first_load_ts"),
        F.max("LOAD_TS").alias("last_load_ts"),
        F.min("_service").alias("first_service"),
        F.max("_service").alias("last_service"),
    )


def roll_up(sums: DataFrame) -> DataFrame:
    """Candidate groups (at least two lines) from sums per (key, claim), of any number of batches."""
    return (
        sums.groupBy(*KEY)
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.count_distinct("CLM_ID").cast("long").alias("distinct_claims"),
            F.min("first_load_ts").alias("first_load_ts"),
            F.max("last_load_ts").alias("last_load_ts"),
            F.min("first_service").alias("first_service"),
            F.max("last_service").alias("last_service"),
        )
        .where(F.col("lines") >= 2)
    )


def start_watch(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER):
    """Start the watch over the carrier lines in ``folder``; returns the StreamingQuery, which ends when all is read."""

    def write(batch: DataFrame, batch_id: int) -> None:
        claim_aggregate(batch).write.mode("overwrite").parquet(f"{out_dir}/sums/batch={batch_id}")

    return (
        carrier_stream(spark, folder, files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    return roll_up(spark.read.parquet(f"{out_dir}/sums"))
