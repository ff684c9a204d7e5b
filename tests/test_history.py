"""Campaign histories that are built batch by batch, and comparables at the edges of the goal range."""

from __future__ import annotations

import datetime as dt

from pledgeflow.functions.schema import CAMPAIGN_SCHEMA, UPDATE_SCHEMA
from pledgeflow.operators.comparables import live_comparables
from pledgeflow.plans import exports
from tests.support import same_multiset, spark_rows


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2018, 1, day, hour)


def _campaign(pledged, state: str, goal: float = 100.0, subcategory: str | None = "Oil") -> tuple:
    return 1, "c", "Art", subcategory, "US", None, None, goal, pledged, 1, state


def test_history_is_the_same_in_any_order_of_arrival(spark, tmp_path):
    sheet = spark.createDataFrame([_campaign(5.0, "Live"), _campaign(4.0, "Live")], CAMPAIGN_SCHEMA)
    first = [(1, _at(3, 1), *_campaign(5.0, "live ")), (1, _at(3, 2), *_campaign(9.0, "Live")), (1, _at(7), *_campaign(9.0, "Live"))]
    # A late row splits the standing of the third; the same time in a later batch replaces a row.
    second = [(2, _at(5), *_campaign(None, "Live")), (2, _at(7), *_campaign(9.0, "Successful"))]
    rows = {name: spark.createDataFrame(data, UPDATE_SCHEMA) for name, data in (("first", first), ("second", second), ("both", first + second))}
    expected = [(1, None, _at(3, 2), 5.0, 1, "live"), (1, _at(3, 2), _at(5), 9.0, 1, "live"),
                (1, _at(5), _at(7), None, 1, "live"), (1, _at(7), None, 9.0, 1, "successful")]
    for order in (["both"], ["first", "second"], ["second", "first"], ["first", "first", "both", "both"]):
        state = str(tmp_path / "-".join(order))
        for name in order:
            got = exports.run_history(sheet, rows[name], state)
        ok, diff = same_multiset(spark_rows(got), expected)
        assert ok, (order, diff)


def test_comparables_include_both_ends_of_the_goal_range(spark):
    past = [_campaign(1.0, state, goal) for state, goal in
            [("Successful", 50.0), ("FAILED", 200.0), ("failed ", 100.0), ("Failed", 49.99), ("Successful", 200.01), ("Canceled", 100.0), ("Failed", 0.0)]]
    live = [_campaign(25.0, "Live"), _campaign(25.0, "live"), _campaign(None, "Live", 1e9), _campaign(1.0, "Live", subcategory=None), _campaign(1.0, "Live", 0.0)]
    got = live_comparables(spark.createDataFrame(past + live, CAMPAIGN_SCHEMA))
    ok, diff = same_multiset(spark_rows(got.drop("id", "category")),
                             [("Oil", 100.0, 0.25, 1, 2, 0.333333333)] * 2 + [("Oil", 1e9, None, 0, 0, None), (None, 100.0, 0.01, 0, 0, None)])
    assert ok, diff
