"""CSV export ingest: a brute-force parser in Python, quarantine, and restarts."""

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from pledgeflow.functions.schema import CAMPAIGN_COLUMNS
from pledgeflow.plans import exports
from pledgeflow.sources import tables
from tests.support import _norm, same_multiset, spark_rows

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _ts(v):
    if not TS.fullmatch(v):
        raise ValueError(v)
    return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")


def _int(v):
    if not INT.fullmatch(v):
        raise ValueError(v)
    n = int(v)
    if not -(2 ** 63) <= n < 2 ** 63:
        raise ValueError(v)
    return n


def _dec(v):
    if not DEC.fullmatch(v):
        raise ValueError(v)
    return float(v)


CONVERT = {"id": _int, "launched": _ts, "deadline": _ts, "goal": _dec, "pledged": _dec, "backers": _int}


def brute_force(lines, manifest):
    good = []
    for batch_id, line_no, line in lines:
        if line_no == 1:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            continue
        if len(fields) != 11:
            continue
        row = {}
        try:
            for name, value in zip(CAMPAIGN_COLUMNS, fields):
                if value == "":
                    if name == "id":
                        raise ValueError("empty id")
                    row[name] = None
                else:
                    row[name] = CONVERT.get(name, str)(value)
        except ValueError:
            continue
        good.append((batch_id, line_no, manifest.get(batch_id)) + tuple(row[c] for c in CAMPAIGN_COLUMNS))
    return good


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lines = pq.read_table(os.path.join(data_dir, "export_lines.parquet")).to_pylist()
    manifest = {r["batch_id"]: r["exported_at"]
                for r in pq.read_table(os.path.join(data_dir, "export_batches.parquet")).to_pylist()}
    expected = brute_force([(r["batch_id"], r["line_no"], r["line"]) for r in lines], manifest)
    got = exports.ingest_export_lines(spark, data_dir)
    ok, diff = same_multiset(spark_rows(got), [tuple(_norm(x) for x in row) for row in expected])
    assert ok, diff


def test_restart_ingests_each_file_once(spark, sf_small, tmp_path):
    lines = tables.export_lines(spark, sf_small)
    batches = tables.export_batches(spark, sf_small)
    ids = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    state = str(tmp_path / "state")
    first = exports.run_ingest(lines.filter(lines.batch_id == ids[0]), batches, state)
    n_first = first.count()
    again = exports.run_ingest(lines.filter(lines.batch_id == ids[0]), batches, state)
    assert again.count() == n_first
    everything = exports.run_ingest(lines, batches, state)
    full = exports.ingest_export_lines(spark, sf_small)
    ok, diff = same_multiset(spark_rows(everything), spark_rows(full))
    assert ok, diff
    bad = exports.quarantined_lines(spark, state)
    good_keys = {(r[0], r[1]) for r in everything.select("batch_id", "line_no").collect()}
    bad_keys = {(r[0], r[1]) for r in bad.select("batch_id", "line_no").collect()}
    assert not good_keys & bad_keys
    assert bad.count() == len(bad_keys)
