"""Reports and write jobs on small made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgeflow.functions import stats
from pledgeflow.functions.schema import BATCH_SCHEMA, CAMPAIGN_SCHEMA, EXPORT_LINE_SCHEMA, UPDATE_SCHEMA
from pledgeflow.functions.stats import exact_percentiles
from pledgeflow.operators import classifier as learned
from pledgeflow.operators import cleaning, outcomes
from pledgeflow.plans import audit, classifier, exports
from pledgeflow.sources import tables
from pledgeflow.streaming import jobs
from pledgeflow.streaming.sources import stream_folder

FIRST_ID = 1


def campaigns(spark, *rows: dict):
    """Campaigns of 2015, 10 days long, unless a row says otherwise."""
    launched = dt.datetime(2015, 3, 1, 12)
    plain = {"name": "c", "category": "Art", "subcategory": "Oil", "country": "US", "launched": launched,
             "deadline": dt.datetime(2015, 3, 11), "goal": 2000.0, "pledged": 3000.0, "backers": 4, "state": "Successful"}
    data = [{"id": FIRST_ID + i, **plain, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f.name] for f in CAMPAIGN_SCHEMA) for r in data], CAMPAIGN_SCHEMA)


def working(spark, *rows: dict):
    return cleaning.clean_campaigns(campaigns(spark, *rows))


def values(df, *columns: str) -> list[tuple]:
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.mark.parametrize("group_rows", [50_000, 3_000, 20])
def test_percentiles_of_tiny_tied_and_large_groups(spark, monkeypatch, group_rows):
    """Large groups are aggregated whole, by one bracket, or by brackets that are narrowed."""
    monkeypatch.setattr(stats, "GROUP_ROWS", group_rows)
    small = [("one", 7.0), ("two", 1.0), ("two", 2.0), ("ties", 5.0), ("ties", 5.0), ("ties", 5.0), ("ties", 9.0),
             (None, 3.0), (None, None), ("none", None)]
    large = spark.range(50_001).select(F.lit("large").alias("k"), (F.col("id") * 7919 % 50_001).cast("double").alias("v"))
    hot = spark.range(40_000).select(F.lit("hot").alias("k"), F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(-1).cast("double"))
    rows = spark.createDataFrame(small, "k string, v double").union(large).union(hot)
    got = {r._group.k: list(r.p) for r in exact_percentiles(rows, ["k"], {"p": F.col("v")}, [0.25, 0.5, 0.8]).collect()}
    hot_80 = sorted([-1.0] * 30_000 + [float(i) for i in range(0, 40_000, 4)])
    at = 0.8 * 39_999
    expected = {"one": [7, 7, 7], "two": [1.25, 1.5, 1.8], "ties": [5, 5, 6.6], None: [3, 3, 3], "large": [12_500, 25_000, 40_000],
                "hot": [-1, -1, hot_80[int(at)] + (at - int(at)) * 4]}
    assert set(got) == set(expected)
    for key, wanted in expected.items():
        assert got[key] == pytest.approx(wanted), key


def test_durations_compare_outcomes_in_the_subcategory_of_all_countries(spark):
    day = lambda n: {"deadline": dt.datetime(2015, 3, 1) + dt.timedelta(days=n)}
    rows = working(spark, day(10), {**day(15), "country": "UK"}, {**day(20), "state": "failed "}, {**day(31), "state": "Canceled", "country": "UK"}, {"country": "DE"})
    assert values(outcomes.duration_by_outcome(rows), "country", "avg_days_successful", "avg_days_unsuccessful") == [("UK", 11, 25), ("US", 11, 25)]
    assert values(outcomes.duration_by_outcome(rows, per_country=True), "country", "avg_days_successful", "avg_days_unsuccessful") == [("UK", 15, 31), ("US", 10, 20)]


def test_yearly_profile_mixes_two_grains(spark):
    later = {"launched": dt.datetime(2016, 3, 1), "deadline": dt.datetime(2016, 3, 21)}
    rows = working(spark, {"goal": 1000.0, "pledged": 1500.0}, {"goal": 2000.0, "pledged": 4000.0, "subcategory": "Ink"},
                   {"goal": 1000.0, "pledged": 3500.0, **later}, {"state": "Live"})
    got = values(outcomes.outcome_profile_by_year(rows), "year", "avg_days", "median_goal", "median_pledged", "median_surplus", "median_completion_pct")
    assert got == [(2015, 10, 1500, 2750, 1500, 250), (2015, 10, 1500, 2750, 2000, 200), (2016, 20, 1000, 3500, 1500, 250)]


def test_scorecard_ranks_before_it_drops_segments(spark):
    rows = working(spark, {"pledged": 2000.0}, {"state": "Failed"}, {"country": "UK", "pledged": 9000.0}, {"country": "UK", "pledged": 9000.0},
                   {"country": "DE", "pledged": 4000.0}, {"country": "DE", "state": "Failed"}, {"country": "DE", "state": "Canceled"})
    columns = ("country", "n_successful", "n_unsuccessful", "successful_rank", "success_ratio_rank", "avg_pledged", "avg_pledged_rank")
    assert values(outcomes.segment_scorecard(rows), *columns) == [("DE", 1, 2, 2, 2, 4000, 2), ("US", 1, 1, 2, 1, 2000, 3)]


def write_folder(root, **frames) -> str:
    for name, df in frames.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return str(root)


def test_extra_columns_survive_cleaning_and_restore(spark, tmp_path):
    folder = write_folder(tmp_path, campaigns=campaigns(spark, {}, {"goal": 0.0}).withColumn("currency", F.lit("EUR")))
    assert values(audit.clean_campaigns(spark, folder), "id", "currency") == [(1, "EUR")]
    assert audit.snapshot_campaigns(spark, folder).columns == [*CAMPAIGN_SCHEMA.names, "currency"]


def test_working_table_is_written_only_once_and_only_if_valid(spark, tmp_path):
    good = audit.build_working_table(campaigns(spark, {}, {}), str(tmp_path / "good"))
    assert good.written and good.table.count() == 2
    with pytest.raises(Exception, match="exist"):
        audit.build_working_table(campaigns(spark, {}), str(tmp_path / "good"))
    bad = audit.build_working_table(campaigns(spark, {}, {"pledged": -1.0}), str(tmp_path / "bad"))
    assert not bad.written and not (tmp_path / "bad").exists() and bad.table.count() == 2


def test_classifier_without_history_gives_even_chances(spark, tmp_path):
    new = {"launched": dt.datetime(2017, 5, 1), "deadline": dt.datetime(2017, 6, 1)}
    assert values(classifier.train_and_score(working(spark, new, {**new, "state": "Live"}), str(tmp_path / "a")), "id", "p_success") == [(1, 0.5)]
    assert classifier.train_and_score(working(spark, new).limit(0), str(tmp_path / "b")).count() == 0


def updates(spark, *rows: tuple):
    """(batch, id, pledged) observed at noon of the batch's day."""
    base = campaigns(spark, {}).drop("id", "pledged")
    facts = spark.createDataFrame([(b, dt.datetime(2018, 1, b, 12), i, p) for b, i, p in rows], "batch_id bigint, exported_at timestamp_ntz, id bigint, pledged double")
    return facts.crossJoin(base).select(*UPDATE_SCHEMA.names)


def test_gate_keeps_the_rows_of_rejected_batches_once(spark, tmp_path):
    rows = updates(spark, (1, 1, 5.0), (2, 1, 6.0), (2, 2, -1.0))
    for _ in range(2):
        exports.run_gate(rows, str(tmp_path))
    assert sorted(values(exports.rejected_rows(spark, str(tmp_path)), "batch_id", "id")) == [(2, 1), (2, 2)]
    assert values(exports.gate_history(spark, str(tmp_path)), "batch_id", "id") == [(1, 1)]


def test_merge_restarts_and_reports_read_its_table(spark, tmp_path):
    state = str(tmp_path)
    exports.run_merge(campaigns(spark, {}, {}), updates(spark, (1, 1, 5.0)), state)
    again = exports.run_merge(campaigns(spark, {}, {}), updates(spark, (1, 1, 5.0), (2, 1, 9.0), (2, 7, 1.0)), state)
    assert sorted(values(again, "id", "pledged")) == [(1, 9.0), (2, 3000.0), (7, 1.0)]
    count = lambda folder: exports.current_outcomes(campaigns(spark, {}), updates(spark, (1, 1, 5.0)), folder).agg(F.sum("n")).first()[0]
    assert count(state) == 3 and count(str(tmp_path / "new")) == 1


def test_first_runs_join_no_log(spark, tmp_path):
    rows = updates(spark, (1, 1, 5.0))
    log = exports.CommitLog(spark, str(tmp_path / "log"))
    assert log.unapplied(rows) is rows
    log.append(rows, "run")
    assert log.unapplied(rows).count() == 0


def test_stream_history_hides_a_batch_rejected_by_a_later_piece(spark, tmp_path):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    updates(spark, (1, 1, 5.0), (2, 3, 5.0)).coalesce(1).write.parquet(source)
    jobs.run_gate_stream(stream_folder(spark, source, "campaign_updates", 1), state)
    assert sorted(values(jobs.history(spark, state), "batch_id", "id")) == [(1, 1), (2, 3)]
    updates(spark, (1, 2, -5.0)).coalesce(1).write.mode("append").parquet(source)
    jobs.run_gate_stream(stream_folder(spark, source, "campaign_updates", 1), state)
    assert values(jobs.history(spark, state), "batch_id", "id") == [(2, 3)]


def test_stream_rows_get_the_export_time_of_a_batch_listed_later(spark, tmp_path):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    header, row = "ID,name", "7,a,Art,Oil,US,2015-03-01 12:00:00,2015-03-11 00:00:00,10,5,1,Live"
    spark.createDataFrame([(1, 1, header), (1, 2, row)], EXPORT_LINE_SCHEMA).coalesce(1).write.parquet(source)
    manifest = lambda *rows: spark.createDataFrame([(b, "f", "csv", dt.datetime(2018, 1, b), 1) for b in rows], BATCH_SCHEMA)
    stream = lambda: stream_folder(spark, source, "export_lines", 1)
    assert values(jobs.run_ingest_stream(stream(), manifest(), state), "id", "exported_at") == [(7, None)]
    assert values(jobs.run_ingest_stream(stream(), manifest(1), state), "id", "exported_at") == [(7, dt.datetime(2018, 1, 1))]


def test_stream_updates_its_tables_in_place(spark, tmp_path):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    stream = lambda: stream_folder(spark, source, "campaign_updates", 1)
    # Goals are 2000: campaign 1 is funded on day 3, campaign 2 from the start.
    updates(spark, (3, 1, 2500.0), (3, 2, 2000.0)).coalesce(1).write.parquet(source)
    assert jobs.run_newly_funded_stream(stream(), state).count() == 0
    jobs.run_current_state_stream(stream(), state)
    for late in ((2, 1, 100.0), (1, 2, 2100.0), (2, 1, 100.0), (4, 1, 2600.0)):
        updates(spark, late).coalesce(1).write.mode("append").parquet(source)
    alerts = jobs.run_newly_funded_stream(stream(), state)
    assert values(alerts, "id", "first_short_at", "first_funded_at") == [(1, dt.datetime(2018, 1, 2, 12), dt.datetime(2018, 1, 3, 12))]
    assert sorted(values(jobs.run_current_state_stream(stream(), state), "id", "pledged")) == [(1, 2600.0), (2, 2000.0)]
    # An earlier funded row withdraws the alert.
    updates(spark, (1, 1, 2000.0)).coalesce(1).write.mode("append").parquet(source)
    assert jobs.run_newly_funded_stream(stream(), state).count() == 0
    copies = [p for p in (tmp_path / "state" / "current").glob("attempt=*/bucket=*")]
    assert len(copies) <= 2 * 2 + 2


def test_analysis_table_is_built_from_all_sources_once(spark, tmp_path):
    lines = spark.createDataFrame([(9, 1, "header"), (9, 2, "5,#NAME?,Art,Oil,US,2015-03-01 12:00:00,2015-03-11 00:00:00,10,5,1,Live"), (9, 3, "x")], EXPORT_LINE_SCHEMA)
    batches = spark.createDataFrame([(9, "f", "csv", dt.datetime(2018, 1, 9), 2)], BATCH_SCHEMA)
    rows = updates(spark, (1, 1, 5.0), (2, 1, -6.0))
    for _ in range(2):
        got = exports.build_current(campaigns(spark, {}, {"goal": 0.0}, {"name": "N/A (canceled)"}), rows, lines, batches, str(tmp_path))
        assert sorted(values(got, "id", "name", "pledged", "last_batch_id")) == [(1, "c", 5.0, 1), (3, "canceled", 3000.0, None), (5, "Unknown", 5.0, 9)]
        assert sorted(values(exports.broken_observations(spark, str(tmp_path)), "id", "broken")) == [(1, ["pledged"]), (2, ["goal"])]
        assert values(exports.quarantined_lines(spark, str(tmp_path)), "line_no") == [(3,)]


def test_classifier_accuracy_per_category_without_history(spark):
    new = {"launched": dt.datetime(2017, 5, 1), "deadline": dt.datetime(2017, 6, 1)}
    rows = working(spark, new, new, {**new, "state": "Failed"}, {**new, "category": None, "state": "Failed"})
    got = learned.accuracy_by_segment(learned.fit(rows), learned.scoring_rows(rows))
    assert values(got, "category", "n", "n_successful", "n_correct", "majority_share") == [(None, 1, 0, 0, 1.0), ("Art", 3, 2, 2, 2 / 3)]


def test_success_factors_minimise_the_penalised_loss(spark):
    draw = np.random.default_rng(1)
    data = [{"category": c, "country": k, "goal": float(g), "state": "Successful" if s else "failed"} for c, k, g, s in zip(
        draw.choice(["Art", "art ", "Film", "Games"], 300), draw.choice(["US", "UK"], 300), draw.integers(10, 9000, 300), draw.random(300) < 0.4)]
    got = {(r.factor, r.level): (r.n, r.odds_ratio) for r in learned.success_factors(working(spark, *data)).collect()}
    x = np.array([[d["category"] == "Film", d["category"] == "Games", d["country"] == "US", np.log10(d["goal"]), 1 / 3] for d in data], float)
    common = max(("US", "UK"), key=lambda k: sum(d["country"] == k for d in data))
    x[:, 2] = [d["country"] != common for d in data]
    x, y, w = np.c_[x, np.ones(300)], np.array([d["state"] == "Successful" for d in data], float), np.zeros(6)
    penalty = np.diag([1.0] * 5 + [0.0])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    other = "UK" if common == "US" else "us"
    names = [("category", "film"), ("category", "games"), ("country", other.lower()), ("goal", None), ("duration", None)]
    assert [got[n][1] for n in names] == pytest.approx(np.exp(w[:5]), rel=1e-4)
    assert got["category", "art"][1] == got["country", common.lower()][1] == 1.0 and got["goal", None][0] == 300
    assert learned.success_factors(working(spark, {})).count() == 0


def test_filters_reach_the_parquet_scan(spark, tmp_path):
    folder = write_folder(tmp_path, campaigns=campaigns(spark, {}))
    for job in (audit.delete_zero_goals, audit.out_of_range_rows):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [Or(" in plan
    assert tables.campaigns(spark, folder).columns == CAMPAIGN_SCHEMA.names
