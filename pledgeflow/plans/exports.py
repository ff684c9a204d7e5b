"""Jobs over the export batches: ingest, reconcile, gate, merge and batch audits.

Restartable jobs keep their state in a folder (``state_dir``): a commit log of the
batches they applied and their outputs tagged by run. Running a job again with the
same state folder applies only batches it has not applied yet, so a batch is never
ingested, appended or merged twice. The ``(spark, data_dir)`` entry points start
from a fresh state folder, so they always return the result of applying every batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pledgeflow.functions.schema import INGESTED_SCHEMA, PARSED_LINE_SCHEMA, UPDATE_SCHEMA
from pledgeflow.operators import cleaning, history
from pledgeflow.operators import updates as ops
from pledgeflow.operators.quality import ROW_CONSTRAINTS, violation
from pledgeflow.plans.workspace import new_run_dir
from pledgeflow.sources import csv_export, sinks, tables
from pledgeflow.sources.commit_log import CommitLog, path_exists, read_committed


def _run_id() -> str:
    return uuid.uuid4().hex


# ---------------------------------------------------------------- batch audits

def repeated_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.repeated_rows(tables.campaign_updates(spark, data_dir))


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.conflicting_versions(tables.campaign_updates(spark, data_dir))


def late_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_rows(tables.campaign_updates(spark, data_dir), tables.export_batches(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.label_variants(tables.campaigns(spark, data_dir))


def campaign_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.campaign_progress(tables.campaign_updates(spark, data_dir))


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reconcile_batches(tables.export_batches(spark, data_dir),
                                 tables.campaign_updates(spark, data_dir),
                                 tables.export_lines(spark, data_dir))


# ---------------------------------------------------------------- ingest

def run_ingest(lines: DataFrame, batches: DataFrame, state_dir: str) -> DataFrame:
    """Ingest the export files not yet ingested into ``state_dir``; return all typed rows.

    Parsed lines go to ``state_dir/lines``, partitioned by run and by ``ok``: the
    typed rows under ``ok=true`` and the bad lines, with their reason, under
    ``ok=false``. The lines are parsed and written in one pass. The run is committed
    by appending its batch ids to ``state_dir/_ingested``.
    """
    spark = lines.sparkSession
    log = CommitLog(spark, os.path.join(state_dir, "_ingested"))
    pending = log.unapplied(lines)
    run = _run_id()
    (csv_export.ingest(pending, batches).write.mode("errorifexists").partitionBy("ok")
     .parquet(os.path.join(state_dir, "lines", f"run_id={run}")))
    log.append(pending.select("batch_id"), run)
    return ingested_rows(spark, state_dir)


def _committed_lines(spark: SparkSession, state_dir: str, ok: bool) -> DataFrame:
    log = CommitLog(spark, os.path.join(state_dir, "_ingested"))
    rows = read_committed(spark, os.path.join(state_dir, "lines"), PARSED_LINE_SCHEMA, log)
    return rows.filter(F.col("ok") == ok)


def ingested_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    return _committed_lines(spark, state_dir, True).select(*INGESTED_SCHEMA.names)


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return _committed_lines(spark, state_dir, False).select("batch_id", "line_no", "reason")


def ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed campaign rows parsed from the raw CSV export files."""
    return run_ingest(tables.export_lines(spark, data_dir), tables.export_batches(spark, data_dir),
                      new_run_dir(spark, "ingest_export_lines"))


# ---------------------------------------------------------------- gate

def run_gate(updates: DataFrame, state_dir: str) -> DataFrame:
    """Check every batch against the row constraints; append accepted ones to the history.

    Returns the gate report (one row per batch). Accepted batches not yet in the
    history are appended to ``state_dir/history``. The rows of rejected batches go to
    ``state_dir/rejected_rows`` and their counts to ``state_dir/rejected``, once per batch.
    """
    spark = updates.sparkSession
    log = CommitLog(spark, os.path.join(state_dir, "_appended"))
    run = _run_id()
    report_path = os.path.join(state_dir, "reports", f"run_id={run}")
    ops.batch_gate(updates).write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    new_ok = log.unapplied(report.filter("accepted").select("batch_id"))
    (updates.join(new_ok, "batch_id", "left_semi")
     .write.mode("errorifexists").parquet(os.path.join(state_dir, "history", f"run_id={run}")))
    refused = CommitLog(spark, os.path.join(state_dir, "_rejected"))
    new_bad = refused.unapplied(report.filter(~F.col("accepted")))
    (updates.join(new_bad.select("batch_id"), "batch_id", "left_semi")
     .write.mode("errorifexists").parquet(os.path.join(state_dir, "rejected_rows", f"run_id={run}")))
    new_bad.write.mode("errorifexists").parquet(os.path.join(state_dir, "rejected", f"run_id={run}"))
    log.append(new_ok, run)
    refused.append(new_bad.select("batch_id"), run)
    return report


def rejected_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quarantined rows of all rejected batches, each batch once."""
    log = CommitLog(spark, os.path.join(state_dir, "_rejected"))
    return read_committed(spark, os.path.join(state_dir, "rejected_rows"), UPDATE_SCHEMA, log)


def gate_history(spark: SparkSession, state_dir: str) -> DataFrame:
    log = CommitLog(spark, os.path.join(state_dir, "_appended"))
    return read_committed(spark, os.path.join(state_dir, "history"), UPDATE_SCHEMA, log)


def gate_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export batch: rows, constraint violations and whether it was accepted."""
    return run_gate(tables.campaign_updates(spark, data_dir), new_run_dir(spark, "gate_update_batches"))


# ---------------------------------------------------------------- merge

def current_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    folder = os.path.join(state_dir, "current")
    if not sinks.list_complete_versions(spark, folder):
        return None
    return sinks.read_latest_version(spark, folder)


def run_merge(campaigns: DataFrame, updates: DataFrame, state_dir: str) -> DataFrame:
    """Upsert the batches not yet applied into the current-state table.

    The first run starts from the spreadsheet; later runs start from the newest
    current-state version. Each run writes a new version (readers never see a half
    written one) and then records the batches it applied.
    """
    spark = campaigns.sparkSession
    log = CommitLog(spark, os.path.join(state_dir, "_applied"))
    new_rows = log.unapplied(updates)
    previous = current_state(spark, state_dir)
    base = ops.as_versions(campaigns) if previous is None else ops.current_state_as_versions(previous)
    merged = ops.latest_versions(base.unionByName(new_rows.select(*ops.UPDATE_COLUMNS)))
    path = sinks.publish_version(merged, os.path.join(state_dir, "current"))
    log.append(new_rows.select("batch_id"), os.path.basename(path))
    return spark.read.parquet(path)


def merge_campaign_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every campaign's latest values after applying all export batches to the spreadsheet."""
    return run_merge(tables.campaigns(spark, data_dir), tables.campaign_updates(spark, data_dir),
                     new_run_dir(spark, "merge_campaign_updates"))


def current_outcomes(campaigns: DataFrame, updates: DataFrame, state_dir: str) -> DataFrame:
    """Outcome counts per category on the current-state table, building it if absent."""
    current = current_state(campaigns.sparkSession, state_dir)
    if current is None:
        current = run_merge(campaigns, updates, state_dir)
    return ops.outcomes_by_category(current)


def current_outcomes_by_category(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Outcome counts per category, from the current-state table in ``state_dir`` if there is one."""
    return current_outcomes(tables.campaigns(spark, data_dir), tables.campaign_updates(spark, data_dir),
                            state_dir or new_run_dir(spark, "current_outcomes_by_category"))


# ---------------------------------------------------------------- history

def run_history(campaigns: DataFrame, updates: DataFrame, state_dir: str) -> DataFrame:
    """Each campaign's standings with validity periods, after the batches not yet applied.

    ``state_dir`` keeps the observations that count and the history as versioned tables. Late rows
    split or extend the periods they fall into, and a batch applied twice changes nothing.
    """
    spark = campaigns.sparkSession
    log = CommitLog(spark, os.path.join(state_dir, "_observed"))
    new_rows = log.unapplied(updates)
    folder = os.path.join(state_dir, "observations")
    if sinks.list_complete_versions(spark, folder):
        known = sinks.read_latest_version(spark, folder)
    else:
        known = history.observations(ops.as_versions(campaigns))
    settled = history.settle(known.unionByName(history.observations(new_rows)))
    settled = spark.read.schema(settled.schema).parquet(sinks.publish_version(settled, folder))
    periods = history.validity_periods(settled)
    path = sinks.publish_version(periods, os.path.join(state_dir, "history"))
    log.append(new_rows.select("batch_id"), os.path.basename(path))
    return spark.read.schema(periods.schema).parquet(path)


def campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pledges, backers and outcome of every campaign over time, to look up its standing on any date."""
    return run_history(tables.campaigns(spark, data_dir), tables.campaign_updates(spark, data_dir), new_run_dir(spark, "campaign_history"))


# ---------------------------------------------------------------- analysis table

_BROKEN_SCHEMA = T.StructType([*UPDATE_SCHEMA.fields, T.StructField("broken", T.ArrayType(T.StringType()))])


def build_current(campaigns: DataFrame, updates: DataFrame, lines: DataFrame, batches: DataFrame, state_dir: str) -> DataFrame:
    """One current, valid and repaired row per campaign from all sources.

    CSV lines that do not parse are kept by ``quarantined_lines(spark, state_dir)``, and observations that break a row
    constraint by ``broken_observations``. A rerun with the same folder applies only batches it has not seen.
    """
    spark = campaigns.sparkSession
    typed = run_ingest(lines, batches, state_dir)
    exported = updates.select(*ops.UPDATE_COLUMNS).unionByName(typed.select(*ops.UPDATE_COLUMNS))
    log, run = CommitLog(spark, os.path.join(state_dir, "_checked")), _run_id()
    fresh = log.unapplied(exported)
    if not path_exists(spark, log.path):
        fresh = ops.as_versions(campaigns).unionByName(fresh)
    broken = F.filter(F.array(*(F.when(violation(rule), F.lit(name)) for name, rule in ROW_CONSTRAINTS.items())), lambda c: c.isNotNull())
    (fresh.withColumn("broken", broken).where(F.size("broken") > 0)
     .write.mode("errorifexists").parquet(os.path.join(state_dir, "broken", f"run_id={run}")))
    valid = F.size(broken) == 0
    current = run_merge(campaigns.where(valid), exported.where(valid), state_dir)
    log.append(fresh.select("batch_id"), run)
    repaired = cleaning.rename_column(cleaning.repair_names(current))
    return spark.read.schema(repaired.schema).parquet(sinks.publish_version(repaired, os.path.join(state_dir, "analysis")))


def broken_observations(spark: SparkSession, state_dir: str) -> DataFrame:
    """Observations left out of the analysis table, with the names of the constraints they break."""
    return read_committed(spark, os.path.join(state_dir, "broken"), _BROKEN_SCHEMA, CommitLog(spark, os.path.join(state_dir, "_checked")))


def build_current_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table, rebuilt from the spreadsheet, the typed export batches and the CSV export files."""
    return build_current(tables.campaigns(spark, data_dir), tables.campaign_updates(spark, data_dir), tables.export_lines(spark, data_dir),
                         tables.export_batches(spark, data_dir), new_run_dir(spark, "build_current_campaigns"))


# Reference SQL (DuckDB dialect) over views named after the tables, stating what
# each job returns; tests compare the jobs with it.

_ALL = "batch_id, exported_at, id, name, category, subcategory, country, launched, deadline, goal, pledged, backers, state"

REPEATED_UPDATE_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS n FROM campaign_updates GROUP BY ALL HAVING count(*) > 1"""

CONFLICTING_VERSIONS_SQL = f"""
SELECT batch_id, exported_at, id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT {_ALL}, count(*) AS n FROM campaign_updates GROUP BY ALL)
GROUP BY batch_id, exported_at, id HAVING count(*) > 1"""

LATE_UPDATE_ROWS_SQL = """
SELECT u.batch_id, u.id, u.exported_at, b.exported_at AS batch_exported_at,
       CAST(floor(epoch(b.exported_at) - epoch(u.exported_at)) AS BIGINT) AS lag_seconds
FROM campaign_updates u JOIN export_batches b ON u.batch_id = b.batch_id
WHERE u.exported_at < b.exported_at"""

LABEL_VARIANTS_SQL = """
WITH long AS (
  SELECT 'category' AS "column", category AS value FROM campaigns
  UNION ALL SELECT 'subcategory', subcategory FROM campaigns
  UNION ALL SELECT 'country', country FROM campaigns
  UNION ALL SELECT 'state', state FROM campaigns)
SELECT "column", lower(trim(value)) AS normalized, count(DISTINCT value) AS spellings, count(*) AS n
FROM long WHERE value IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT value) > 1"""

CAMPAIGN_PROGRESS_SQL = """
WITH b AS (SELECT id, count(*) AS n_rows, min(exported_at) AS first_exported_at,
                  max(exported_at) AS last_exported_at
           FROM campaign_updates GROUP BY id),
f AS (SELECT u.id, min(u.pledged) AS first_pledged FROM campaign_updates u JOIN b
      ON u.id = b.id AND u.exported_at = b.first_exported_at GROUP BY u.id),
l AS (SELECT u.id, max(u.pledged) AS last_pledged FROM campaign_updates u JOIN b
      ON u.id = b.id AND u.exported_at = b.last_exported_at GROUP BY u.id)
SELECT b.id, n_rows, first_exported_at, last_exported_at, first_pledged, last_pledged,
       last_pledged - first_pledged AS pledged_change
FROM b JOIN f ON b.id = f.id JOIN l ON b.id = l.id"""

RECONCILE_BATCHES_SQL = """
WITH r AS (SELECT batch_id, count(*) AS c FROM campaign_updates GROUP BY 1),
l AS (SELECT batch_id, count(*) AS c FROM export_lines GROUP BY 1)
SELECT m.batch_id, m.kind, m.file_name, m.declared_rows,
       CAST(CASE WHEN m.kind = 'csv' THEN greatest(coalesce(l.c, 0) - 1, 0) ELSE coalesce(r.c, 0) END AS BIGINT)
         AS arrived_rows,
       CASE WHEN r.c IS NULL AND l.c IS NULL THEN 'missing'
            WHEN m.declared_rows IS NULL THEN 'unknown'
            WHEN m.declared_rows = (CASE WHEN m.kind = 'csv' THEN greatest(coalesce(l.c, 0) - 1, 0)
                                         ELSE coalesce(r.c, 0) END) THEN 'match'
            ELSE 'mismatch' END AS status
FROM export_batches m LEFT JOIN r ON m.batch_id = r.batch_id LEFT JOIN l ON m.batch_id = l.batch_id"""

GATE_UPDATE_BATCHES_SQL = """
SELECT batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE goal <= 0) AS goal_violations,
       count(*) FILTER (WHERE pledged < 0) AS pledged_violations,
       count(*) FILTER (WHERE backers < 0) AS backers_violations,
       count(*) FILTER (WHERE deadline < launched) AS deadline_violations,
       count(*) FILTER (WHERE goal <= 0 OR pledged < 0 OR backers < 0 OR deadline < launched) = 0 AS accepted
FROM campaign_updates GROUP BY batch_id"""

_LATEST = """
WITH v AS (
  SELECT CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS TIMESTAMP) AS exported_at,
         id, name, category, subcategory, country, launched, deadline, goal, pledged, backers, state
  FROM campaigns
  UNION ALL
  SELECT batch_id, exported_at, id, name, category, subcategory, country, launched, deadline, goal,
         pledged, backers, state
  FROM campaign_updates),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
      exported_at DESC NULLS LAST, batch_id DESC NULLS LAST, pledged DESC NULLS LAST,
      backers DESC NULLS LAST, state DESC NULLS LAST, name DESC NULLS LAST,
      category DESC NULLS LAST, subcategory DESC NULLS LAST, country DESC NULLS LAST,
      launched DESC NULLS LAST, deadline DESC NULLS LAST, goal DESC NULLS LAST) AS rn
  FROM v),
current AS (
  SELECT id, name, category, subcategory, country, launched, deadline, goal, pledged, backers, state,
         exported_at AS last_exported_at, batch_id AS last_batch_id
  FROM ranked WHERE rn = 1)"""

MERGE_CAMPAIGN_UPDATES_SQL = _LATEST + "\nSELECT * FROM current"

CURRENT_OUTCOMES_BY_CATEGORY_SQL = _LATEST + """
SELECT category, lower(trim(state)) AS outcome, count(*) AS n, sum(pledged) AS pledged_total
FROM current WHERE goal <> 0 OR goal IS NULL
GROUP BY 1, 2"""

NEWLY_FUNDED_SQL = """
WITH seen AS (
  SELECT id, min(exported_at) FILTER (WHERE pledged < goal) AS first_short_at,
         min(exported_at) FILTER (WHERE pledged >= goal) AS first_funded_at
  FROM campaign_updates WHERE goal > 0 GROUP BY id)
SELECT * FROM seen WHERE first_short_at < first_funded_at"""

CAMPAIGN_HISTORY_SQL = """
WITH observed AS (
  SELECT id, CAST(NULL AS TIMESTAMP) AS exported_at, CAST(NULL AS BIGINT) AS batch_id, pledged, backers, lower(trim(state)) AS outcome
  FROM campaigns
  UNION ALL SELECT id, exported_at, batch_id, pledged, backers, lower(trim(state)) FROM campaign_updates),
settled AS (
  SELECT * FROM observed QUALIFY row_number() OVER (PARTITION BY id, exported_at ORDER BY
    batch_id DESC NULLS LAST, pledged DESC NULLS LAST, backers DESC NULLS LAST, outcome DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM settled
  QUALIFY lag({'p': pledged, 'b': backers, 'o': outcome}) OVER (PARTITION BY id ORDER BY exported_at NULLS FIRST)
    IS DISTINCT FROM {'p': pledged, 'b': backers, 'o': outcome})
SELECT id, exported_at AS valid_from, lead(exported_at) OVER (PARTITION BY id ORDER BY exported_at NULLS FIRST) AS valid_to,
       pledged, backers, outcome
FROM changes"""
