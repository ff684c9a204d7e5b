"""Catalog tables that keep their constraints: names of all lengths, refused appends and the working table."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import types as T
from pledgeflow.sources import sinks, tables

RULES = {"goal": "goal > 0", "name": "name != 'bad'"}


@pytest.fixture
def database(spark, tmp_path):
    """A database of its own, whose files go to the test's folder."""
    name = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


@pytest.mark.parametrize("form", ["{}.copy", "spark_catalog.{}.copy", "`spark_catalog`.`{}`.`copy`"])
def test_copies_go_to_catalog_names_of_up_to_three_parts(spark, database, form):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    target = form.format(database)
    sinks.write_new_table(rows, target)
    assert sorted(sinks.read_table_or_path(spark, target).collect()) == sorted(rows.collect())
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        sinks.write_new_table(rows, target)


def test_names_of_other_forms_are_refused():
    assert sinks.quoted_name("t") == ("", "`t`")
    for name in ("a.b.c.d", "", "a..b", "a`b", ".a"):
        with pytest.raises(ValueError):
            sinks.quoted_name(name)


def test_appends_are_checked_by_the_table(spark, database):
    target = f"{database}.kept"
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("goal", T.DoubleType()), T.StructField("part", T.StringType())])
    sinks.create_constrained_table(spark, target, schema, RULES)
    assert sinks.table_constraints(spark, target) == RULES
    rows = lambda *values: spark.createDataFrame(values, schema)
    # Missing values break nothing. Columns may come in another order and with others.
    assert sinks.append_rows(rows(("a", 1.0, None), (None, None, None)).selectExpr("1 as other", "part", "goal", "name"), target).count() == 0
    refused = sinks.append_rows(rows(("b", 1.0, None), ("bad", -1.0, None), ("c", 0.0, None)), target)
    assert {(r.append, r.constraint, r.n) for r in refused.collect()} == {(None, "goal", 2), (None, "name", 1)}
    parts = rows(("d", 1.0, "x"), ("d", 1.0, "x"), ("e", 2.0, "y"), ("f", 0.0, "y"), ("g", 3.0, None))
    assert [(r.append, r.constraint, r.n) for r in sinks.append_rows(parts, target, each="part").collect()] == [("y", "goal", 1)]
    assert sorted(r.name or "" for r in spark.table(target).collect()) == ["", "a", "d", "d", "g"]
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        sinks.create_constrained_table(spark, target, schema, {})


WORKING_TABLE_SQL = """
WITH clean AS (
  SELECT id, CASE WHEN lower(name) = '#name?' THEN 'Unknown'
                  WHEN lower(name) IN ('n/a (canceled)', 'cancelled (canceled)', 'canceled (canceled)') THEN 'canceled' ELSE name END AS name,
         category, subcategory, country, launched, deadline, goal, pledged, backers, state AS project_state, NULL::BIGINT AS file_id
  FROM campaigns),
offered AS (SELECT id, name, category, subcategory, country, launched, deadline, goal, pledged, backers, state AS project_state, file_id FROM sheet_rows),
bad AS (SELECT DISTINCT file_id FROM offered WHERE goal <= 0 OR pledged < 0 OR backers < 0 OR deadline < launched)
SELECT * FROM clean WHERE NOT coalesce(goal <= 0, false) AND NOT coalesce(pledged < 0, false)
  AND NOT coalesce(backers < 0, false) AND NOT coalesce(deadline < launched, false)
UNION ALL
SELECT * FROM offered WHERE file_id NOT IN (SELECT file_id FROM bad)
"""
