"""Export-batch operators outside the registered jobs: the one-shot merge, the gate
history across restarts, and NULL-preserving deletes."""

import os

import pytest
from pyspark.sql import functions as F

from pledgeflow.operators import cleaning
from pledgeflow.operators import updates as ops
from pledgeflow.plans import exports
from pledgeflow.sources import tables
from tests.support import duck_connection, duck_rows, same_multiset, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_shot_merge_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    merged = ops.merge_updates(tables.campaigns(spark, data_dir), tables.campaign_updates(spark, data_dir))
    cols, expected = duck_rows(duck_connection(data_dir), exports.MERGE_CAMPAIGN_UPDATES_SQL)
    assert merged.columns == cols
    ok, diff = same_multiset(spark_rows(merged), expected)
    assert ok, diff


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gate_history_holds_each_accepted_batch_once_across_restarts(spark, data_root, folder, tmp_path):
    updates = tables.campaign_updates(spark, os.path.join(data_root, folder))
    ids = sorted(r["batch_id"] for r in updates.select("batch_id").distinct().collect() if r["batch_id"] is not None)
    state = str(tmp_path / "state")
    exports.run_gate(updates.filter(F.col("batch_id").isin(ids[: len(ids) // 2])), state)
    report = exports.run_gate(updates, state)
    exports.run_gate(updates, state)
    accepted = report.filter("accepted").select("batch_id")
    expected = updates.join(accepted, "batch_id", "left_semi")
    got = exports.gate_history(spark, state)
    ok, diff = same_multiset(spark_rows(got), spark_rows(expected.select(*got.columns)))
    assert ok, diff


def test_delete_where_keeps_rows_whose_predicate_is_null(spark):
    rows = [(1, 0.0), (2, None), (3, 5.0), (4, 0.0), (5, -1.0)]
    df = spark.createDataFrame(rows, "id long, goal double")
    got = sorted(r["id"] for r in cleaning.delete_where(df, F.col("goal") == 0).collect())
    assert got == sorted(i for i, g in rows if not (g is not None and g == 0))
