"""Readers for the campaign tables.

A data folder holds one Parquet dataset per table (``campaigns.parquet``,
``campaign_updates.parquet``, ``export_lines.parquet``, ``export_batches.parquet``).
Readers give the declared columns their declared types and keep all others, so nothing
that a source adds is lost in copies and backups. Spark prunes unused columns and
pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pledgeflow.functions.schema import (
    BATCH_SCHEMA,
    CAMPAIGN_SCHEMA,
    EXPORT_LINE_SCHEMA,
    UPDATE_SCHEMA,
)
from pledgeflow.sources.spreadsheets import load_sheets

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "campaigns": CAMPAIGN_SCHEMA,
    "campaign_updates": UPDATE_SCHEMA,
    "export_lines": EXPORT_LINE_SCHEMA,
    "export_batches": BATCH_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder: its declared columns first, then any others it has."""
    rows = spark.read.parquet(table_path(data_dir, name))
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return rows
    there = {f.name: f.dataType for f in rows.schema}
    known = [F.col(f.name) if there.get(f.name) == f.dataType
             else (F.col(f.name) if f.name in there else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared]
    return rows.select(*known, *(c for c in there if c not in declared.names))


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaigns")


def campaign_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_updates")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_batches")


def ingest_table(spark: SparkSession, path: str, schema: T.StructType = CAMPAIGN_SCHEMA,
                 fmt: str = "csv") -> DataFrame:
    """Bulk-load campaign spreadsheets (CSV files with a header, or another format) into typed rows.

    CSV columns are found by their header names, so files may order them differently; absent ones give NULL
    and others are left out. A file or record that does not parse stops the load; use
    ``spreadsheets.import_sheets`` for files that must be loaded with a quarantine.
    """
    if fmt == "csv":
        return load_sheets(spark, path)
    return spark.read.schema(schema).format(fmt).load(path)
