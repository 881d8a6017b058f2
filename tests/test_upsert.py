"""Stops in the middle of ingestion, on small deliveries made up for these tests."""

from __future__ import annotations

import pytest

from pyrocast.session import work_path
from pyrocast.streaming import upsert

SCHEMA = "id long, at long, value string"
DELIVERIES = [
    [(1, 10, "first"), (2, 10, "stays"), (None, 1, "no key")],
    [(1, 30, "latest"), (3, 10, "new"), (3, 10, "new")],
    [(1, 20, "late arrival"), (4, 10, None)],
]
EXPECTED = {(1, 30, "latest"), (2, 10, "stays"), (3, 10, "new"), (4, 10, None), (None, 1, "no key")}


def _ingest(spark, landing, table):
    schema = spark.createDataFrame([], SCHEMA).schema
    upsert.run_upsert_stream(spark, f"{landing}/*", schema, lambda batch: batch, table, ["id"], "at")


def _rows(spark, table):
    rows = [tuple(r) for r in upsert.current_rows(spark, table, ["id"], "at").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture
def landing(spark):
    path = work_path(spark, "deliveries")
    for n, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{path}/{n}")
    return path


@pytest.mark.parametrize("stop", ["before the mark", "after the write"])
def test_stop_in_a_batch_loses_and_doubles_nothing(spark, landing, monkeypatch, stop):
    table = work_path(spark, "table")
    append = upsert.append_batch

    def stopped(rows, batch_id, table, keys, order):
        if batch_id == 1 and stop == "before the mark":
            unmarked = rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            unmarked.parquet(f"{table}/batch-1-partial")
        else:
            append(rows, batch_id, table, keys, order)
        if batch_id == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "append_batch", stopped)
    with pytest.raises(Exception, match="stopped"):
        _ingest(spark, landing, table)
    assert (2, 10, "stays") in _rows(spark, table)
    monkeypatch.setattr(upsert, "append_batch", append)
    upsert.compact(spark, table, ["id"], "at", ["value"])
    _ingest(spark, landing, table)
    assert _rows(spark, table) == EXPECTED


def test_snapshot_equals_merged_batches(spark, landing):
    table = work_path(spark, "table")
    _ingest(spark, landing, table)
    assert _rows(spark, table) == EXPECTED
    upsert.compact(spark, table, ["id"], "at", ["value"])
    assert _rows(spark, table) == EXPECTED


def test_empty_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        upsert.current_rows(spark, work_path(spark, "nothing"), ["id"], "at")
