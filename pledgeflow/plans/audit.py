"""Load, clean, audit and constrain the campaign spreadsheet.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds the campaign
tables, and returns a DataFrame. Jobs that write (the working table, the audit
report, the snapshot) write into a fresh run folder under the job workspace and
return what they read back.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pledgeflow.functions.terms import clean_rows
from pledgeflow.operators import cleaning, profiling, quality
from pledgeflow.plans.workspace import job_dir, new_run_dir
from pledgeflow.sources import sinks, snapshots, tables


@dataclass
class WorkingTable:
    """Outcome of building the working table."""

    table: DataFrame
    violations: dict[str, int]
    written: bool
    target: str


def build_working_table(raw: DataFrame, target: str) -> WorkingTable:
    """Repair, rename, delete zero goals, check the four constraints, then write.

    The violation counts come from one aggregate pass. The write goes to a new
    table (a path or ``namespace.table``) and fails if it exists; it is refused,
    and the returned table is the unwritten clean DataFrame, when any constraint is
    violated.
    """
    clean = cleaning.clean_campaigns(raw)
    try:
        counts = quality.enforce_constraints(clean)
    except quality.ConstraintViolation as refused:
        return WorkingTable(clean, refused.counts, False, target)
    sinks.write_new_table(clean, target)
    return WorkingTable(sinks.read_table_or_path(raw.sparkSession, target), counts, True, target)


def clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working table built from the spreadsheet (see ``build_working_table``)."""
    run = new_run_dir(spark, "clean_campaigns")
    result = build_working_table(tables.campaigns(spark, data_dir), os.path.join(run, "campaigns"))
    violations = spark.createDataFrame(
        [(k, int(v)) for k, v in result.violations.items()], "constraint string, violations bigint")
    violations.write.mode("errorifexists").parquet(os.path.join(run, "violations"))
    return result.table


def snapshot_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the campaign table and restore it. Later runs write only what changed since the last one."""
    snapshot = snapshots.take_snapshot({"campaigns": tables.campaigns(spark, data_dir)}, job_dir(spark, "snapshot_campaigns"))
    return snapshots.restore_table(spark, snapshot, "campaigns")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_rows(tables.campaigns(spark, data_dir))


def replace_name_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.replace_placeholder(tables.campaigns(spark, data_dir))


def merge_cancel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.merge_labels(tables.campaigns(spark, data_dir))


def rename_state_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rename_column(tables.campaigns(spark, data_dir), "state", "project_state")


def delete_zero_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.delete_zero_goals(tables.campaigns(spark, data_dir))


def repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_values(tables.campaigns(spark, data_dir), "name")


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spreadsheet with a single spelling for each category, subcategory, country and state."""
    return cleaning.standardize_labels(tables.campaigns(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_audit(tables.campaigns(spark, data_dir))


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_range_rows(tables.campaigns(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(tables.campaigns(spark, data_dir))


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_pairs(_clean(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_countries(_clean(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(_clean(spark, data_dir), "id")


def check_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_goal(_clean(spark, data_dir))


def check_pledged(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_pledged(_clean(spark, data_dir))


def check_backers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_backers(_clean(spark, data_dir))


def check_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_deadline(_clean(spark, data_dir))


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All audits as one report, written as a table and read back."""
    path = os.path.join(new_run_dir(spark, "quality_audit"), "report")
    sinks.write_new_table(quality.quality_audit(tables.campaigns(spark, data_dir)).coalesce(1), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) over a view named ``campaigns``, stating what each
# job returns; tests compare the jobs with it.

CLEAN_CAMPAIGNS_SQL = """
SELECT id,
       CASE WHEN lower(name) = '#name?' THEN 'Unknown'
            WHEN lower(name) IN ('n/a (canceled)', 'cancelled (canceled)', 'canceled (canceled)') THEN 'canceled'
            ELSE name END AS name,
       category, subcategory, country, launched, deadline, goal, pledged, backers, state AS project_state
FROM campaigns
WHERE goal <> 0 OR goal IS NULL
"""

SNAPSHOT_CAMPAIGNS_SQL = "SELECT * FROM campaigns"

PREVIEW_ROWS_SQL = "SELECT * FROM campaigns ORDER BY id LIMIT 5"

REPLACE_NAME_PLACEHOLDER_SQL = """
SELECT id, CASE WHEN lower(name) = '#name?' THEN 'Unknown' ELSE name END AS name,
       category, subcategory, country, launched, deadline, goal, pledged, backers, state
FROM campaigns
"""

MERGE_CANCEL_LABELS_SQL = """
SELECT id,
       CASE WHEN lower(name) IN ('n/a (canceled)', 'cancelled (canceled)', 'canceled (canceled)')
            THEN 'canceled' ELSE name END AS name,
       category, subcategory, country, launched, deadline, goal, pledged, backers, state
FROM campaigns
"""

RENAME_STATE_COLUMN_SQL = """
SELECT id, name, category, subcategory, country, launched, deadline, goal, pledged, backers,
       state AS project_state
FROM campaigns
"""

DELETE_ZERO_GOALS_SQL = "SELECT * FROM campaigns WHERE goal <> 0 OR goal IS NULL"

REPEATED_NAMES_SQL = """
SELECT min(name) AS name, count(*) AS n
FROM campaigns
GROUP BY lower(rtrim(name))
HAVING count(*) > 1
ORDER BY n DESC
"""

NULL_AUDIT_SQL = """
SELECT
  count(*) FILTER (WHERE name IS NULL AND category IS NULL AND subcategory IS NULL AND country IS NULL
                   AND launched IS NULL AND deadline IS NULL AND pledged IS NULL AND backers IS NULL
                   AND state IS NULL) AS all_null_rows,
  count(*) FILTER (WHERE name IS NULL OR category IS NULL OR subcategory IS NULL OR country IS NULL
                   OR launched IS NULL OR deadline IS NULL OR pledged IS NULL OR backers IS NULL
                   OR state IS NULL) AS any_null_rows,
  count(*) FILTER (WHERE id IS NULL) AS nulls_id,
  count(*) FILTER (WHERE name IS NULL) AS nulls_name,
  count(*) FILTER (WHERE category IS NULL) AS nulls_category,
  count(*) FILTER (WHERE subcategory IS NULL) AS nulls_subcategory,
  count(*) FILTER (WHERE country IS NULL) AS nulls_country,
  count(*) FILTER (WHERE launched IS NULL) AS nulls_launched,
  count(*) FILTER (WHERE deadline IS NULL) AS nulls_deadline,
  count(*) FILTER (WHERE goal IS NULL) AS nulls_goal,
  count(*) FILTER (WHERE pledged IS NULL) AS nulls_pledged,
  count(*) FILTER (WHERE backers IS NULL) AS nulls_backers,
  count(*) FILTER (WHERE state IS NULL) AS nulls_state
FROM campaigns
"""

OUT_OF_RANGE_ROWS_SQL = "SELECT * FROM campaigns WHERE goal <= 0 OR pledged < 0 OR backers < 0"

CATEGORY_PAIRS_SQL = """
SELECT DISTINCT category, subcategory FROM campaigns WHERE goal <> 0 OR goal IS NULL
ORDER BY category NULLS FIRST, subcategory NULLS FIRST
"""

DISTINCT_COUNTRIES_SQL = """
SELECT DISTINCT country FROM campaigns WHERE goal <> 0 OR goal IS NULL ORDER BY country NULLS FIRST
"""

DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS n FROM campaigns
WHERE (goal <> 0 OR goal IS NULL) AND id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""

CHECK_GOAL_SQL = """
SELECT count(*) FILTER (WHERE goal <= 0) AS violations, count(*) FILTER (WHERE goal <= 0) = 0 AS passed
FROM campaigns WHERE goal <> 0 OR goal IS NULL
"""

CHECK_PLEDGED_SQL = """
SELECT count(*) FILTER (WHERE pledged < 0) AS violations, count(*) FILTER (WHERE pledged < 0) = 0 AS passed
FROM campaigns WHERE goal <> 0 OR goal IS NULL
"""

CHECK_BACKERS_SQL = """
SELECT count(*) FILTER (WHERE backers < 0) AS violations, count(*) FILTER (WHERE backers < 0) = 0 AS passed
FROM campaigns WHERE goal <> 0 OR goal IS NULL
"""

CHECK_DEADLINE_SQL = """
SELECT count(*) FILTER (WHERE deadline < launched) AS violations,
       count(*) FILTER (WHERE deadline < launched) = 0 AS passed
FROM campaigns WHERE goal <> 0 OR goal IS NULL
"""

QUALITY_AUDIT_SQL = """
WITH clean AS (SELECT * FROM campaigns WHERE goal <> 0 OR goal IS NULL)
SELECT 'repeated_names' AS "check",
       (SELECT count(*) FROM (SELECT lower(rtrim(name)) FROM campaigns GROUP BY 1 HAVING count(*) > 1)) AS n
UNION ALL SELECT 'all_null_rows', count(*) FROM campaigns
  WHERE name IS NULL AND category IS NULL AND subcategory IS NULL AND country IS NULL AND launched IS NULL
    AND deadline IS NULL AND pledged IS NULL AND backers IS NULL AND state IS NULL
UNION ALL SELECT 'out_of_range_rows', count(*) FROM campaigns WHERE goal <= 0 OR pledged < 0 OR backers < 0
UNION ALL SELECT 'zero_goal_rows', count(*) FROM campaigns WHERE goal = 0
UNION ALL SELECT 'duplicate_ids', count(*) FROM (SELECT id FROM clean WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'goal_violations', count(*) FROM clean WHERE goal <= 0
UNION ALL SELECT 'pledged_violations', count(*) FROM clean WHERE pledged < 0
UNION ALL SELECT 'backers_violations', count(*) FROM clean WHERE backers < 0
UNION ALL SELECT 'deadline_violations', count(*) FROM clean WHERE deadline < launched
"""


def _spelling_sql(column: str) -> str:
    return f"""(SELECT lower(trim({column})) AS k, arg_min(trim({column}), (-n, trim({column}))) AS v
  FROM (SELECT trim({column}) AS {column}, count(*) AS n FROM campaigns WHERE {column} IS NOT NULL GROUP BY 1) GROUP BY 1)"""


STANDARDIZE_LABELS_SQL = f"""
SELECT id, name, a.v AS category, b.v AS subcategory, c.v AS country, launched, deadline, goal, pledged, backers, d.v AS state
FROM campaigns
LEFT JOIN {_spelling_sql("category")} a ON lower(trim(category)) = a.k
LEFT JOIN {_spelling_sql("subcategory")} b ON lower(trim(subcategory)) = b.k
LEFT JOIN {_spelling_sql("country")} c ON lower(trim(country)) = c.k
LEFT JOIN {_spelling_sql("state")} d ON lower(trim(state)) = d.k"""
