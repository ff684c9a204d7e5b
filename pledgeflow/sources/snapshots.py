"""Backups of tables that write only what changed since the last one.

The rows of a table are dealt over buckets by their content. A snapshot keeps a manifest: for every bucket, a
checksum that does not depend on the order of the rows, and the folder that holds the rows. The next snapshot
computes the checksums again in one pass and writes only buckets whose checksum differs; the others stay
where an earlier snapshot wrote them. So any snapshot restores exactly, as long as the folders of the earlier ones are kept.
"""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pledgeflow.sources.sinks import list_complete_versions, new_version

_MANIFEST_SCHEMA = "name string, columns string, buckets int, bucket int, n bigint, first decimal(38,0), second decimal(38,0), folder string"
#: A table's first snapshot has a bucket for about this many rows; later ones keep the number.
ROWS_PER_BUCKET = 1_000_000
_FEWEST_BUCKETS = 16


def _row_hash(df: DataFrame, seed: int) -> Column:
    """A hash of all columns in which NULLs count, wherever they are."""
    return F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in df.columns), *(F.col(f"`{c}`").isNull() for c in df.columns))


def _bucket(df: DataFrame, buckets: int) -> Column:
    return F.pmod(_row_hash(df, 0), F.lit(buckets)).cast("int")


def _checksums(df: DataFrame, buckets: int) -> DataFrame:
    whole = lambda seed: F.sum(_row_hash(df, seed).cast("decimal(20,0)")).cast("decimal(38,0)")
    return (df.groupBy(_bucket(df, buckets).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"), whole(1).alias("first"), whole(2).alias("second")))


def _manifest(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(os.path.join(snapshot, "manifest")).where(F.col("name") == name)


def _back_up(df: DataFrame, name: str, snapshot: str, earlier: str | None) -> DataFrame:
    """Write the changed buckets of one table; returns its part of the manifest, led by a row without a bucket."""
    spark, columns, rows = df.sparkSession, df.schema.json(), os.path.join(snapshot, "rows", name)
    last = _manifest(spark, earlier, name).where(F.col("columns") == columns) if earlier else spark.createDataFrame([], _MANIFEST_SCHEMA)
    known = last.select("buckets").first()
    buckets = known.buckets if known else max(_FEWEST_BUCKETS, -(-df.count() // ROWS_PER_BUCKET))
    kept = last.where("bucket is not null").select("bucket", "n", "first", "second", "folder")
    here = F.concat(F.lit(f"{rows}/_bucket="), F.col("bucket"))
    now = (_checksums(df, buckets).join(kept, ["bucket", "n", "first", "second"], "left")
           .select(F.lit(name).alias("name"), F.lit(columns).alias("columns"), F.lit(buckets).alias("buckets"), "bucket", "n", "first", "second",
                   F.coalesce("folder", here).alias("folder")))
    head = spark.createDataFrame([(name, columns, buckets, None, None, None, None, None)], _MANIFEST_SCHEMA)
    path = os.path.join(snapshot, "checksums", name)
    now.unionByName(head).write.parquet(path)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(path)
    changed = manifest.where(F.col("folder") == here).select(F.col("bucket").alias("_bucket"))
    (df.withColumn("_bucket", _bucket(df, buckets)).join(changed, "_bucket", "left_semi").hint("rebalance", F.col("_bucket"))
     .write.partitionBy("_bucket").parquet(rows))
    return manifest


def take_snapshot(tables: dict[str, DataFrame], root: str) -> str:
    """Back up the tables below ``root`` and return the snapshot's folder.

    Only buckets that differ from the newest complete snapshot are written. A table that is new, or whose columns
    changed, is written whole.
    """
    spark, snapshot = next(iter(tables.values())).sparkSession, new_version(root)
    # The manifest is written last, so a snapshot that was stopped is never built upon.
    earlier = list_complete_versions(spark, root, "manifest/_SUCCESS")
    parts = [_back_up(df, name, snapshot, earlier[-1] if earlier else None) for name, df in tables.items()]
    reduce(DataFrame.unionByName, parts).coalesce(1).write.parquet(os.path.join(snapshot, "manifest"))
    return snapshot


def restore_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """One table as it was when the snapshot was taken."""
    parts = _manifest(spark, snapshot, name).select("columns", "folder").collect()
    if not parts:
        raise KeyError(f"no table {name} in {snapshot}")
    columns = T.StructType.fromJson(json.loads(parts[0]["columns"]))
    folders = sorted(p.folder for p in parts if p.folder)
    return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)
