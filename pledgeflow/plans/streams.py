"""Streaming jobs run to completion over a data folder.

Each function starts the stream with a fresh state folder, drains every file
available, and returns the resulting table. To run continuously, use
``pledgeflow.streaming.jobs`` with ``trigger_once=False`` and a stable state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgeflow.plans.workspace import new_run_dir
from pledgeflow.sources import tables
from pledgeflow.streaming import jobs, success
from pledgeflow.streaming.sources import stream_table


def stream_ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the export files, ingested as a stream."""
    return jobs.run_ingest_stream(stream_table(spark, data_dir, "export_lines"),
                                  tables.export_batches(spark, data_dir),
                                  new_run_dir(spark, "stream_ingest_export_lines"))


def stream_campaign_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every re-listed campaign's latest values, maintained from the export rows as a stream."""
    return jobs.run_current_state_stream(stream_table(spark, data_dir, "campaign_updates"),
                                         new_run_dir(spark, "stream_campaign_updates"))


def stream_gate_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint gate of the export batches, applied as they stream in."""
    return jobs.run_gate_stream(stream_table(spark, data_dir, "campaign_updates"),
                                new_run_dir(spark, "stream_gate_update_batches"))


def stream_newly_funded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns that went from short of their goal to funded, found as export rows stream in."""
    return jobs.run_newly_funded_stream(stream_table(spark, data_dir, "campaign_updates"),
                                        new_run_dir(spark, "stream_newly_funded"))


def stream_success_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success ratio of each segment by its campaigns' current rows, kept up to date as export rows stream in."""
    return success.run_success_stream(tables.campaigns(spark, data_dir), stream_table(spark, data_dir, "campaign_updates"),
                                      new_run_dir(spark, "stream_success_feeds"))


# Success ratios rebuilt from all campaigns and export rows at once.
SUCCESS_FEEDS_SQL = """
WITH versions AS (
  SELECT NULL AS batch_id, NULL AS exported_at, * FROM campaigns
  UNION ALL BY NAME SELECT * FROM campaign_updates),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, batch_id DESC NULLS LAST, pledged DESC NULLS LAST,
      backers DESC NULLS LAST, state DESC NULLS LAST, name DESC NULLS LAST, category DESC NULLS LAST, subcategory DESC NULLS LAST,
      country DESC NULLS LAST, launched DESC NULLS LAST, deadline DESC NULLS LAST, goal DESC NULLS LAST) AS place
  FROM versions),
counted AS (
  SELECT category, subcategory, country, year(launched)::BIGINT AS year,
         count(*) FILTER (lower(trim(state)) = 'successful') AS n_successful, count(*) FILTER (lower(trim(state)) = 'failed') AS n_failed
  FROM ranked
  WHERE place = 1 AND goal > 1000 AND year(launched) NOT IN (2009, 2018) AND category IS NOT NULL AND subcategory IS NOT NULL AND country IS NOT NULL
  GROUP BY ALL)
SELECT *, n_successful / (n_successful + n_failed) AS success_ratio FROM counted WHERE n_successful > 0 AND n_failed > 0
"""
