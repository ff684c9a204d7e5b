"""Streaming jobs: same results as the batch jobs, in any arrival order, across restarts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pledgeflow.operators import updates as ops
from pledgeflow.plans import exports
from pledgeflow.sources import tables
from pledgeflow.streaming import jobs
from pledgeflow.streaming.sources import stream_folder
from tests.support import duck_rows, same_multiset, spark_rows


def _write_pieces(table: pa.Table, folder: str, n: int, seed: int) -> list[str]:
    """Split a table into ``n`` shuffled pieces written as separate Parquet files."""
    import numpy as np
    os.makedirs(folder, exist_ok=True)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    shuffled = table.take(pa.array(order))
    paths = []
    step = -(-table.num_rows // n)
    for i in range(n):
        piece = shuffled.slice(i * step, step)
        path = os.path.join(folder, f"piece-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(piece, path)
    return paths


def _stage(paths: list[str], folder: str, which: range) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in which:
        os.link(paths[i], os.path.join(folder, os.path.basename(paths[i])))


def test_stream_current_state_restart_matches_sql(spark, sf_small, duck_small, tmp_path):
    updates = pq.read_table(os.path.join(sf_small, "campaign_updates.parquet"))
    paths = _write_pieces(updates, str(tmp_path / "pieces"), 5, seed=2)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    _stage(paths, source, range(0, 2))
    jobs.run_current_state_stream(stream_folder(spark, source, "campaign_updates", 1), state)
    _stage(paths, source, range(2, 5))
    got = jobs.run_current_state_stream(stream_folder(spark, source, "campaign_updates", 1), state)
    sql = exports.MERGE_CAMPAIGN_UPDATES_SQL.replace(
        "FROM campaigns\n  UNION ALL", "FROM campaigns WHERE FALSE\n  UNION ALL")
    cols, expected = duck_rows(duck_small, sql)
    assert got.columns == cols
    ok, diff = same_multiset(spark_rows(got), expected)
    assert ok, diff


def test_stream_gate_restart_counts_once(spark, sf_small, duck_small, tmp_path):
    updates = pq.read_table(os.path.join(sf_small, "campaign_updates.parquet"))
    # Drop the violating rows of one batch so that it is accepted.
    frame = updates.to_pandas()
    first = frame.batch_id.min()
    bad = ((frame.goal <= 0) | (frame.pledged < 0) | (frame.backers < 0) | (frame.deadline < frame.launched))
    frame = frame[~((frame.batch_id == first) & bad.fillna(False))]
    table = pa.Table.from_pandas(frame, schema=updates.schema, preserve_index=False)
    paths = _write_pieces(table, str(tmp_path / "pieces"), 6, seed=3)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    _stage(paths, source, range(0, 4))
    jobs.run_gate_stream(stream_folder(spark, source, "campaign_updates", 2), state)
    _stage(paths, source, range(4, 6))
    report = jobs.run_gate_stream(stream_folder(spark, source, "campaign_updates", 1), state)
    whole = str(tmp_path / "whole.parquet")
    pq.write_table(table, whole)
    expected = ops.batch_gate(spark.read.schema(tables.TABLE_SCHEMAS["campaign_updates"]).parquet(whole))
    ok, diff = same_multiset(spark_rows(report), spark_rows(expected))
    assert ok, diff
    accepted = {r.batch_id for r in report.filter("accepted").collect()}
    assert accepted == {int(first)}
    hist = jobs.history(spark, state)
    assert hist.count() == int((frame.batch_id == first).sum())
    # Releasing again appends nothing.
    jobs.release_accepted(spark, state)
    assert jobs.history(spark, state).count() == hist.count()
