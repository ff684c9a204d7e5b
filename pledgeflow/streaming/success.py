"""Keep the success figures up to date as export batches stream in.

Every micro-batch changes some campaigns. What they counted for before is subtracted from the totals of
their segments and what they count for now is added, so no campaign outside the touched parts of the
stored table is read again, and totals are as if they had been rebuilt from all campaigns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pledgeflow.functions.terms import MIN_GOAL, full_years, is_failed, is_successful, launch_year, truncated_mean
from pledgeflow.operators import updates as ops
from pledgeflow.streaming.jobs import EpochSink, current_table, finish, start

SEGMENT = ["category", "subcategory", "country", "year"]
_TOTALS_SCHEMA = T.StructType([*(T.StructField(c, T.StringType()) for c in SEGMENT[:3]),
                               *(T.StructField(c, T.LongType()) for c in ["year", "n_successful", "n_failed"])])
# The micro-batches of a stream are numbered from 0; the spreadsheet comes before them.
_SPREADSHEET = -1


def _counted(current: DataFrame, sign: int) -> DataFrame:
    """What campaigns count for in their segments, or, with a negative sign, no longer do."""
    return (current.where((F.col("goal") > MIN_GOAL) & full_years() & (is_successful("state") | is_failed("state")))
            .select("category", "subcategory", "country", launch_year().alias("year"),
                    F.when(is_successful("state"), sign).otherwise(0).cast("bigint").alias("n_successful"),
                    F.when(is_failed("state"), sign).otherwise(0).cast("bigint").alias("n_failed")))


class SuccessTotals:
    """Successful and failed campaigns by segment, kept in a folder together with each campaign's current row."""

    def __init__(self, state_dir: str):
        self.current = current_table(state_dir)
        self.totals = EpochSink(os.path.join(state_dir, "success_totals"))

    def apply(self, versions: DataFrame, epoch_id: int) -> None:
        """Take in campaign versions, old or new. A micro-batch that is applied again changes nothing.

        The totals are recorded before the campaigns' rows: after a stop in between, the totals are skipped and the
        rows merged once more.
        """
        spark = versions.sparkSession
        new = ops.latest_versions(versions).persist()
        try:
            old = self.current.touched(new)
            merged = ops.latest_versions(ops.current_state_as_versions(old.unionByName(new)))
            changed = self.newest(spark).unionByName(_counted(merged, 1)).unionByName(_counted(old, -1))
            totals = changed.groupBy(*SEGMENT).agg(F.sum("n_successful").alias("n_successful"), F.sum("n_failed").alias("n_failed"))
            self.totals(totals.where("n_successful != 0 or n_failed != 0"), epoch_id)
            self.current(new, epoch_id)
        finally:
            new.unpersist()

    def started(self, spark: SparkSession) -> bool:
        return self.totals.last_epoch(spark) is not None and self.current.exists(spark)

    def newest(self, spark: SparkSession) -> DataFrame:
        """The totals as of the last micro-batch, one row per segment that has any."""
        return self.totals.read_epoch(spark, _TOTALS_SCHEMA, self.totals.last_epoch(spark))


def start_success_totals(campaigns: DataFrame, updates: DataFrame, state_dir: str, trigger_once: bool = True) -> StreamingQuery:
    """Count the spreadsheet's campaigns once, then follow the stream of export rows."""
    totals = SuccessTotals(state_dir)
    if not totals.started(campaigns.sparkSession):
        totals.apply(ops.as_versions(campaigns), _SPREADSHEET)
    return start(updates.writeStream.option("checkpointLocation", os.path.join(state_dir, "_checkpoints", "success"))
                 .foreachBatch(totals.apply), trigger_once)


def success_ratio_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts and success ratio of the segments that have both outcomes and no NULL key."""
    known = " and ".join(f"{c} is not null" for c in SEGMENT)
    return (SuccessTotals(state_dir).newest(spark).where(f"n_successful > 0 and n_failed > 0 and {known}")
            .withColumn("success_ratio", F.col("n_successful") / (F.col("n_successful") + F.col("n_failed"))))


def success_pct_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row: the percentage of successful campaigns among all that are counted, truncated; NULL without any."""
    s, f = F.coalesce(F.sum("n_successful"), F.lit(0)), F.coalesce(F.sum("n_failed"), F.lit(0))
    return SuccessTotals(state_dir).newest(spark).agg(s.alias("s"), f.alias("f")).select(truncated_mean(F.col("s") * 100, F.col("s") + F.col("f")).alias("success_pct"))


def run_success_stream(campaigns: DataFrame, updates: DataFrame, state_dir: str) -> DataFrame:
    """Drain the stream and return the success ratios."""
    finish([start_success_totals(campaigns, updates, state_dir)], True)
    return success_ratio_feed(campaigns.sparkSession, state_dir)
