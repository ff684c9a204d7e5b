"""Backups that write only what changed: every snapshot restores exactly."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from pledgeflow.sources import snapshots, tables
from tests.support import same_multiset, spark_rows


def _written(snapshot: str, name: str) -> set[str]:
    return {p.rsplit("=", 1)[1] for p in glob.glob(f"{snapshot}/rows/{name}/_bucket=*")}


def test_later_snapshots_write_changed_buckets_only(spark, odd_dir, tmp_path):
    first = tables.campaigns(spark, odd_dir)
    none = first.limit(0)
    # The same rows in another order, one of them twice as often and one changed.
    one = first.where("name is not null and pledged > 0").orderBy("id").limit(1)
    second = first.repartition(7).unionByName(one).unionByName(one.withColumn("pledged", F.col("pledged") + 1))
    states = [{"campaigns": first, "none": none}, {"campaigns": first.orderBy("name"), "none": none}, {"campaigns": second, "none": first}, {"campaigns": first.drop("name")}]
    taken = [snapshots.take_snapshot(state, str(tmp_path)) for state in states]
    for snapshot, state in zip(taken, states):
        for name, df in state.items():
            got = snapshots.restore_table(spark, snapshot, name)
            ok, diff = same_multiset(spark_rows(got), spark_rows(df))
            assert got.schema == df.schema and ok, diff
    assert len(_written(taken[0], "campaigns")) == 16 and not _written(taken[1], "campaigns")
    assert 1 <= len(_written(taken[2], "campaigns")) <= 2 and len(_written(taken[3], "campaigns")) == 16
    with pytest.raises(KeyError):
        snapshots.restore_table(spark, taken[3], "none")


def test_a_null_that_moves_to_another_column_is_a_change(spark, tmp_path):
    a, b = (spark.createDataFrame([row], "x int, y int") for row in ((None, 5), (5, None)))
    snapshots.take_snapshot({"t": a}, str(tmp_path))
    assert snapshots.restore_table(spark, snapshots.take_snapshot({"t": b}, str(tmp_path)), "t").collect() == b.collect()
