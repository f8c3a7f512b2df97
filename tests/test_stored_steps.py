"""Steps between stages are stored once, take little disk and leave wide lines unsorted."""

from pathlib import Path

from payscope.operators import multivariate, price
from payscope.operators.multivariate import forest_risk
from payscope.operators.price import payment_deviation, price_risk
from payscope.plans.store import stored_stage
from payscope.session import ensure_checkpoint_dir, lookup, stored_table


def _tables(spark):
    return set(Path(ensure_checkpoint_dir(spark).removeprefix("file:"), "tables").glob("*"))


def test_tables_of_a_stage_go_when_it_is_written(spark, tmp_path):
    kept = stored_table(spark.range(5))
    before = _tables(spark)
    stage = stored_stage(spark, "twice", [str(tmp_path)], lambda: stored_table(kept.selectExpr("id * 2 AS id")), root=str(tmp_path / "stages"))
    assert sorted(r.id for r in stage.collect()) == [0, 2, 4, 6, 8]
    assert _tables(spark) == before and kept.count() == 5


def test_a_stored_result_is_not_copied(spark, tmp_path):
    files = []

    def build():
        table = stored_table(spark.range(5))
        files.extend(Path(file).name for file in table.inputFiles())
        return table

    root = f"{ensure_checkpoint_dir(spark)}/{tmp_path.name}"
    stage = stored_stage(spark, "once", [str(tmp_path)], build, root=root)
    assert sorted(Path(file).name for file in stage.inputFiles()) == sorted(files) and stage.count() == 5


def _scored(spark):
    """Scored lines made up for these tests."""
    return spark.range(600).selectExpr(
        "CAST(id AS STRING) AS CLAIM_LINE_ID", "CAST(id AS STRING) AS SOURCE_CLAIM_LINE_ID", "CAST(id % 3 AS STRING) AS kmeans_cluster",
        "'A1' AS HCPCS_CD_1", "CAST(id % 40 + 1 AS DOUBLE) AS WORKING_PMT_AMT", "CAST(id % 40 + 1 AS DOUBLE) AS ORIGINAL_PMT_AMT",
        "20D AS EXPECTED_PMT_FINAL", "IF(id % 2 = 0, 'holdout', 'train') AS MODEL_PARTITION", "0 AS IS_ANOMALY_INJECTED", "'clean' AS SCENARIO_TYPE",
        "0 AS SYNTHETIC_RECORD_CREATED", "id / 600 AS STAGE5_IF_RAW_ANOMALY_SCORE", "'cluster_specific' AS STAGE5_MODEL_SOURCE",
    )


def test_ranks_are_looked_up_without_sorting_lines(spark, monkeypatch):
    for module in (price, multivariate):  # as with more ranks than are sent to the lines
        monkeypatch.setattr(module, "lookup", lambda table: lookup(table, 0))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        priced = price_risk(payment_deviation(_scored(spark)))
        for table in (priced, forest_risk(stored_table(priced))):
            plan = table._jdf.queryExecution().executedPlan().toString()
            top = plan[: plan.index("ShuffledHashJoin")]
            assert "SortMergeJoin" not in top and "Sort [" not in top
            assert table.count() == 600
        assert priced._jdf.queryExecution().executedPlan().toString().count("ShuffledHashJoin") == 2
    finally:
        spark.conf.set(threshold, before)
