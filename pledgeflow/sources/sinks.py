"""Writers: new tables, tables that keep constraints, and versioned feeds.

Plain Parquet folders cannot be updated in place, so every writer here creates a
new folder and never writes to a path that is being read. A folder is complete
once Spark's job commit has written its ``_SUCCESS`` marker; readers of versioned
outputs pick the newest complete version, so a feed is replaced whole or not at all.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pledgeflow.operators.quality import violation
from pledgeflow.plans.workspace import new_run_dir

# CSV options that round-trip values exactly: a header row, quotes escaped by
# doubling, and blanks around values kept.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def quoted_name(target: str) -> tuple[str, str]:
    """(namespace, table) of a catalog name of one to three parts, quoted for SQL; the namespace may be empty.

    Parts may be quoted with backticks themselves.
    """
    if not re.fullmatch(r"(?:`(?:[^`]|``)+`|[^.`]+)(?:\.(?:`(?:[^`]|``)+`|[^.`]+)){0,2}", target):
        raise ValueError(f"not a table name of one to three parts: {target}")
    parts = [p if p[0] == "`" else f"`{p}`" for p in re.findall(r"`(?:[^`]|``)+`|[^.`]+", target)]
    return ".".join(parts[:-1]), ".".join(parts)


def _create_database(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}" + (f" LOCATION '{location}'" if location else ""))


def write_new_table(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Write a table that must not exist yet: a folder path, or a catalog name of one to three parts."""
    if _is_path(target):
        df.write.mode("errorifexists").format(fmt).save(target)
        return
    namespace, name = quoted_name(target)
    _create_database(df.sparkSession, namespace)
    df.write.mode("errorifexists").format(fmt).saveAsTable(name)


# Table properties whose names start so hold the constraints of a table.
_CONSTRAINT = "constraint."


def create_constrained_table(spark: SparkSession, target: str, schema: T.StructType, rules: Mapping[str, str],
                             location: str | None = None) -> None:
    """Create an empty catalog table that keeps its row constraints; fails if it exists.

    ``rules`` maps names to SQL predicates. ``location`` is where the database goes if it is new.
    """
    namespace, name = quoted_name(target)
    _create_database(spark, namespace, location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    text = lambda value: value.replace("\\", "\\\\").replace("'", "\\'")
    kept = ", ".join(f"'{_CONSTRAINT}{text(rule)}' = '{text(predicate)}'" for rule, predicate in rules.items())
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet" + (f" TBLPROPERTIES ({kept})" if kept else ""))


def table_constraints(spark: SparkSession, target: str) -> dict[str, str]:
    """The row constraints that a catalog table keeps, by name."""
    found = spark.sql(f"SHOW TBLPROPERTIES {quoted_name(target)[1]}").collect()
    return {r.key.removeprefix(_CONSTRAINT): r.value for r in found if r.key.startswith(_CONSTRAINT)}


def _kept(df: DataFrame) -> DataFrame:
    """The rows written once, so that the table they were counted in may change."""
    path = new_run_dir(df.sparkSession, "refused_appends")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, target: str, each: str | None = None) -> DataFrame:
    """Append rows to a catalog table unless they break its constraints; returns what was refused.

    Without ``each``, all rows are one append. With it, the rows of each value of that column are an append of
    their own, and all of them take one pass. The result has one row per refused append and broken constraint:
    ``append`` (the value of the column, as text), ``constraint`` and ``n``, the rows that break it.
    """
    spark, name = df.sparkSession, quoted_name(target)[1]
    rules = table_constraints(spark, target)
    group = (F.col(each).cast("string") if each else F.lit(None).cast("string")).alias("append")
    broken = F.array(*(F.struct(F.lit(rule).alias("constraint"), violation(p).alias("is_broken")) for rule, p in rules.items()))
    if rules:
        counts = df.select(group, F.inline(broken)).where("is_broken").groupBy("append", "constraint").agg(F.count("*").alias("n"))
        refused = _kept(counts)
    else:
        refused = spark.createDataFrame([], "append string, constraint string, n bigint")
    good = df.withColumn("_append", group).alias("new").join(refused.select("append").distinct().alias("bad"), F.expr("_append <=> append"), "left_anti")
    good.select(*spark.table(name).columns).write.mode("append").format("parquet").saveAsTable(name)
    return refused


def read_table_or_path(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    if _is_path(target):
        return spark.read.format(fmt).load(target)
    return spark.table(quoted_name(target)[1])


def new_version(folder: str) -> str:
    """The path of a new version in a folder; paths sort by time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(folder, f"v-{stamp}-{uuid.uuid4().hex[:8]}")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_complete_versions(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[str]:
    """Version folders under ``folder`` whose write committed, so that they hold the marker, oldest first."""
    fs, jpath = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                out.append(status.getPath().toString())
    return sorted(out)


def publish_version(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of a feed folder; returns the version path.

    CSV versions carry a header row.
    """
    path = new_version(folder)
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)
    return path


def read_latest_version(spark: SparkSession, folder: str, schema=None, fmt: str = "parquet") -> DataFrame:
    versions = list_complete_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no complete version under {folder}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(versions[-1])
