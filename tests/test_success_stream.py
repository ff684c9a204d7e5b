"""Success figures kept up to date by a stream: equal to a full rebuild after every batch, restart and stop."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pledgeflow.operators import outcomes
from pledgeflow.operators import updates as ops
from pledgeflow.sources import tables
from pledgeflow.streaming import success
from pledgeflow.streaming.sources import stream_folder
from tests.support import same_multiset, spark_rows
from tests.test_streaming import _stage, _write_pieces


def _rebuilt(campaigns, updates):
    return ops.merge_updates(campaigns, updates).withColumnRenamed("state", "project_state")


def _check(spark, state, rows):
    for got, expected in ((success.success_ratio_feed(spark, state), outcomes.success_ratio(rows)), (success.success_pct_feed(spark, state), outcomes.overall_success_pct(rows))):
        ok, diff = same_multiset(spark_rows(got), spark_rows(expected))
        assert ok, diff


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feeds_equal_a_rebuild_after_every_batch(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    campaigns = tables.campaigns(spark, data_dir)
    # Shuffled pieces bring late rows and repeats; the last piece repeats the first.
    paths = _write_pieces(pq.read_table(os.path.join(data_dir, "campaign_updates.parquet")), str(tmp_path / "pieces"), 3, seed=5)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    for done in range(3):
        _stage(paths, source, range(done, done + 1))
        success.run_success_stream(campaigns, stream_folder(spark, source, "campaign_updates"), state)
        _check(spark, state, _rebuilt(campaigns, spark.read.schema(tables.TABLE_SCHEMAS["campaign_updates"]).parquet(*paths[: done + 1])))


def test_a_stop_between_totals_and_rows_counts_nothing_twice(spark, tmp_path, monkeypatch):
    # Made-up campaigns: one succeeds after it had failed, one moves to another category, one is new.
    row = lambda i, state, category="Games", batch=None: (batch, None, i, "x", category, "Dice", "Peru", None, None, 5000.0, 1.0, 1, state)
    versions = lambda rows: spark.createDataFrame(rows, tables.TABLE_SCHEMAS["campaign_updates"]).withColumns(
        {"launched": F.lit("2015-05-05 00:00:00").cast("timestamp_ntz"), "exported_at": F.when(F.col("batch_id") > 0, F.lit("2018-01-05 00:00:00")).cast("timestamp_ntz")})
    totals = success.SuccessTotals(str(tmp_path))
    totals.apply(versions([row(1, "failed"), row(2, "Successful"), row(3, "failed "), row(None, "failed")]), -1)
    change = versions([row(1, "successful", batch=1), row(3, "failed", "Film", 1), row(4, "successful", batch=1), row(4, "live", batch=0), row(None, "live", batch=1)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(type(totals.current), "__call__", stop)
        with pytest.raises(RuntimeError):
            totals.apply(change, 0)
    for _ in range(2):
        success.SuccessTotals(str(tmp_path)).apply(change, 0)
    expected = {("Games", 3, 0), ("Film", 0, 1)}
    assert {(r.category, r.n_successful, r.n_failed) for r in totals.newest(spark).collect()} == expected
    totals.apply(versions([]), 1)
    assert {(r.category, r.n_successful, r.n_failed) for r in totals.newest(spark).collect()} == expected
