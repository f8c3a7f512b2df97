"""Streams over a table of several files, stopped half-way and started again."""

import pytest
from pyspark.errors import StreamingQueryException
from payscope.sources import readers
from payscope.streaming import duplicate_watch


@pytest.fixture
def landed(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/carrier_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/carrier_lines.parquet")
    spark.read.parquet(f"{sf0001}/beneficiaries.parquet").write.parquet(f"{tmp_path}/beneficiaries.parquet")
    return str(tmp_path)


def _run(start):
    query = start()
    query.awaitTermination()


def _fail_on_second_call(monkeypatch, module, name):
    real, calls = getattr(module, name), []

    def failing(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(module, name, failing)


def test_duplicate_watch_stopped_half_way(spark, landed, monkeypatch):
    out = f"{landed}/out"

    def start():
        return duplicate_watch.start_watch(spark, landed, out, f"{out}/progress", files_per_trigger=1)

    with monkeypatch.context() as m:
        _fail_on_second_call(m, duplicate_watch, "claim_aggregate")
        with pytest.raises(StreamingQueryException):
            _run(start)
    _run(start)
    got = duplicate_watch.current_groups(spark, out)
    lines = duplicate_watch.keyed_lines(readers.carrier_lines(spark, landed))
    lines.createOrReplaceTempView("keyed_lines")
    want = spark.sql(
        """SELECT DESYNPUF_ID, provider, procedure, count(*) AS lines, count(DISTINCT CLM_ID) AS distinct_claims,
                  min(LOAD_TS) AS first_load_ts, max(LOAD_TS) AS last_load_ts, min(_service) AS first_service, max(_service) AS last_service
           FROM keyed_lines GROUP BY ALL HAVING count(*) > 1"""
    )
    assert want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
