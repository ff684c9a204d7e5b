"""An append-only log of units of work (export batches) that a job has applied.

The log is a Parquet folder. Appending is one Spark write job, which becomes
visible only at job commit, so a crash before the append leaves the work
unrecorded and a rerun redoes it; outputs written before the append are tagged
with a run id and ignored by readers until the log names that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


class CommitLog:
    """Which batches have been applied, and by which run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def applied_batches(self) -> DataFrame:
        return self.entries().select("batch_id").distinct()

    def unapplied(self, rows: DataFrame) -> DataFrame:
        """Rows of batches not in the log. Without a log that is all of them, and nothing is joined or shuffled."""
        if not path_exists(self.spark, self.path):
            return rows
        return rows.join(self.applied_batches(), "batch_id", "left_anti")

    def committed_runs(self) -> DataFrame:
        return self.entries().select("run_id").distinct()

    def append(self, batch_ids: DataFrame, run_id: str) -> None:
        (batch_ids.select(F.col("batch_id").cast("bigint"))
         .distinct()
         .select("batch_id", F.lit(run_id).alias("run_id"),
                 F.localtimestamp().cast("timestamp_ntz").alias("committed_at"))
         .coalesce(1)
         .write.mode("append").parquet(self.path))


def read_committed(spark: SparkSession, folder: str, schema: T.StructType, log: CommitLog) -> DataFrame:
    """Rows of ``folder`` (partitioned by run_id) written by runs the log has committed."""
    full = T.StructType(list(schema.fields) + [T.StructField("run_id", T.StringType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).parquet(folder)
    return rows.join(log.committed_runs(), "run_id", "left_semi").select(*schema.names)
