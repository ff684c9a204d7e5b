"""Streaming versions of the export ingest, the constraint gate and the merge.

Every query checkpoints its progress (source offsets, and for the gate's counts the
state store) under ``state_dir``. Sinks are exactly-once: file sinks commit through
their metadata log, and ``foreachBatch`` sinks either skip micro-batches they have
recorded or merge rows so that merging them twice changes nothing.

``trigger_once=True`` drains what is available and stops (``availableNow``), which
is how the jobs are run on a schedule and in tests; otherwise the query keeps
running and the caller owns the returned handle.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pledgeflow.functions.schema import INGESTED_SCHEMA, PARSED_LINE_SCHEMA, UPDATE_SCHEMA
from pledgeflow.operators import updates as ops
from pledgeflow.operators.quality import ROW_CONSTRAINTS
from pledgeflow.sources import csv_export
from pledgeflow.sources.commit_log import delete_folder, path_exists

EPOCH_LOG_SCHEMA = T.StructType([
    T.StructField("epoch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


def start(writer, trigger_once: bool) -> StreamingQuery:
    """Start a query that drains what is available, or one that keeps running."""
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(queries: list[StreamingQuery], trigger_once: bool) -> None:
    """Wait for queries that drain what is available; raise what stopped them."""
    if trigger_once:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()


class EpochSink:
    """An exactly-once ``foreachBatch`` sink into a folder of per-epoch outputs.

    Each micro-batch is written to ``<folder>/epoch_id=<n>/attempt=<uuid>`` and then
    recorded in ``<folder>/_epochs``; a micro-batch already recorded is skipped.
    Readers only see recorded attempts.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.log = os.path.join(folder, "_epochs")

    def _logged(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.log):
            return spark.createDataFrame([], EPOCH_LOG_SCHEMA)
        return spark.read.schema(EPOCH_LOG_SCHEMA).parquet(self.log)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if self._logged(spark).filter(F.col("epoch_id") == int(epoch_id)).limit(1).count():
            return
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(
            os.path.join(self.folder, f"epoch_id={int(epoch_id)}", f"attempt={attempt}"))
        (spark.createDataFrame([(int(epoch_id), attempt)], EPOCH_LOG_SCHEMA)
         .write.mode("append").parquet(self.log))

    def last_epoch(self, spark: SparkSession) -> int | None:
        """The newest recorded micro-batch."""
        return self._logged(spark).agg(F.max("epoch_id")).first()[0]

    def read_epoch(self, spark: SparkSession, schema: T.StructType, epoch_id: int | None) -> DataFrame:
        """Committed rows of one epoch, from its own folder; no rows for None."""
        if epoch_id is None:
            return spark.createDataFrame([], schema)
        attempt = self._logged(spark).where(F.col("epoch_id") == epoch_id).first().attempt
        return spark.read.schema(schema).parquet(os.path.join(self.folder, f"epoch_id={epoch_id}", f"attempt={attempt}"))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Committed rows of every epoch, with their ``epoch_id``."""
        full = T.StructType(list(schema.fields) + list(EPOCH_LOG_SCHEMA.fields))
        if not path_exists(spark, self.log):
            return spark.createDataFrame([], T.StructType(list(schema.fields) + [EPOCH_LOG_SCHEMA.fields[0]]))
        rows = spark.read.schema(full).option("basePath", self.folder).parquet(
            os.path.join(self.folder, "epoch_id=*"))
        return rows.join(self._logged(spark), ["epoch_id", "attempt"], "left_semi").drop("attempt")


class KeyedTable:
    """A ``foreachBatch`` sink that keeps one row per id in a stored table.

    Ids are dealt over a fixed number of buckets. A micro-batch rewrites only the buckets it
    touches: their old rows and the new ones go through ``merge``, which must give the same
    result when rows are merged twice, so that a replayed micro-batch does no harm. A log names
    the newest copy of each bucket, and readers see only copies that it names. Of the copies
    written since the sink was made, the two newest of each bucket stay on disk.
    """

    def __init__(self, folder: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.folder, self.schema, self.merge, self.buckets = folder, schema, merge, buckets
        self.log = os.path.join(folder, "_copies")
        self.own_copies: dict[int, list[str]] = {}

    def _copies(self, spark: SparkSession) -> dict[int, str]:
        """Folder of each bucket's newest copy, at most one entry per bucket."""
        if not path_exists(spark, self.log):
            return {}
        log = spark.read.schema(_COPY_SCHEMA).parquet(self.log)
        newest = log.groupBy("bucket").agg(F.max(F.struct("epoch_id", "written_at", "attempt")).alias("c")).collect()
        return {r.bucket: self._path(r.c.attempt, r.bucket) for r in newest}

    def _path(self, attempt: str, bucket: int) -> str:
        return os.path.join(self.folder, f"attempt={attempt}", f"bucket={bucket}")

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.log)

    def touched(self, batch: DataFrame) -> DataFrame:
        """The stored rows of all buckets that hold an id of the batch."""
        copies = self._copies(batch.sparkSession)
        numbers = batch.select(self._bucket().alias("bucket")).distinct().collect()
        return self._read(batch.sparkSession, sorted(copies[r.bucket] for r in numbers if r.bucket in copies))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        bucket = self._bucket()
        changed = batch.select(*self.schema.names).persist()
        try:
            touched = sorted(r.bucket for r in changed.select(bucket.alias("bucket")).distinct().collect())
            if not touched:
                return
            copies, attempt = self._copies(spark), uuid.uuid4().hex
            old = self._read(spark, [copies[b] for b in touched if b in copies])
            # Adaptive execution splits a large bucket among several tasks and gives small ones to one.
            (self.merge(old.unionByName(changed)).withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
             .write.mode("errorifexists").partitionBy("bucket").parquet(os.path.join(self.folder, f"attempt={attempt}")))
        finally:
            changed.unpersist()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (spark.createDataFrame([(int(epoch_id), now, b, attempt) for b in touched], _COPY_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.log))
        for b in touched:
            mine = self.own_copies.setdefault(b, [])
            mine.append(self._path(attempt, b))
            if len(mine) > 2:
                delete_folder(spark, mine.pop(0))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last complete micro-batch."""
        return self._read(spark, sorted(self._copies(spark).values()))


_COPY_SCHEMA = T.StructType([
    T.StructField("epoch_id", T.LongType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("attempt", T.StringType()),
])


# ---------------------------------------------------------------- ingest

_STREAMED_LINE_SCHEMA = T.StructType([f for f in PARSED_LINE_SCHEMA.fields if f.name != "exported_at"])


def start_ingest(lines: DataFrame, state_dir: str, trigger_once: bool = True) -> list[StreamingQuery]:
    """Parse streamed export lines once and append them to ``state_dir/lines``.

    The output is partitioned by ``ok``: typed rows under ``ok=true`` and bad lines,
    with their reason, under ``ok=false``. One query means one parse per line; the
    file sink's metadata log makes each micro-batch visible exactly once.
    """
    query = start(csv_export.parse_export_lines(lines).writeStream.format("parquet").outputMode("append")
                   .partitionBy("ok")
                   .option("path", os.path.join(state_dir, "lines"))
                   .option("checkpointLocation", os.path.join(state_dir, "_checkpoints", "lines")), trigger_once)
    return [query]


def run_ingest_stream(lines: DataFrame, batches: DataFrame, state_dir: str) -> DataFrame:
    """Drain the line stream into the typed table and return all typed rows so far."""
    finish(start_ingest(lines, state_dir, True), True)
    return ingested(batches, state_dir)


def _ingested_lines(spark: SparkSession, state_dir: str, ok: bool) -> DataFrame:
    path = os.path.join(state_dir, "lines")
    if not path_exists(spark, path):
        return spark.createDataFrame([], _STREAMED_LINE_SCHEMA)
    return spark.read.schema(_STREAMED_LINE_SCHEMA).parquet(path).filter(F.col("ok") == ok)


def ingested(batches: DataFrame, state_dir: str) -> DataFrame:
    """Typed rows appended by the ingest stream so far, with their batch's export time.

    The time is looked up here, not while streaming, so a batch may enter the manifest
    ``batches`` after its lines have arrived.
    """
    rows = _ingested_lines(batches.sparkSession, state_dir, True)
    return rows.join(batches.select("batch_id", "exported_at"), "batch_id", "left").select(*INGESTED_SCHEMA.names)


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    """Bad lines, with their reason, appended by the ingest stream so far."""
    return _ingested_lines(spark, state_dir, False).select("batch_id", "line_no", "reason")


# ---------------------------------------------------------------- current state

_CURRENT_SCHEMA = T.StructType(
    [f for f in UPDATE_SCHEMA.fields if f.name not in ("batch_id", "exported_at")]
    + [T.StructField("last_exported_at", T.TimestampNTZType()), T.StructField("last_batch_id", T.LongType())])


def current_table(state_dir: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(os.path.join(state_dir, "current"), _CURRENT_SCHEMA,
                      lambda rows: ops.latest_versions(ops.current_state_as_versions(rows)), buckets)


def start_current_state(updates: DataFrame, state_dir: str, trigger_once: bool = True, buckets: int = 64) -> StreamingQuery:
    """Keep every campaign's latest version in a stored table, updated per micro-batch.

    ``buckets`` is the number of parts the table is written in; it must stay the same across restarts.

    The table itself is the memory of earlier rows, so the query needs no state store and no
    watermark: a late row wins whenever it is the latest by the winner order.
    """
    table = current_table(state_dir, buckets)
    writer = (updates.writeStream
              .option("checkpointLocation", os.path.join(state_dir, "_checkpoints", "current"))
              .foreachBatch(lambda batch, epoch: table(ops.latest_versions(batch), epoch)))
    return start(writer, trigger_once)


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current-state table: every campaign's latest version so far."""
    return current_table(state_dir).read(spark)


def run_current_state_stream(updates: DataFrame, state_dir: str) -> DataFrame:
    spark = updates.sparkSession
    finish([start_current_state(updates, state_dir, True)], True)
    return current_state(spark, state_dir)


# ---------------------------------------------------------------- funding alerts

_FUNDING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_short_at", T.TimestampNTZType()),
    T.StructField("first_funded_at", T.TimestampNTZType()),
])


def _funding_table(state_dir: str) -> KeyedTable:
    return KeyedTable(os.path.join(state_dir, "funding"), _FUNDING_SCHEMA, ops.earliest_funding)


def start_newly_funded(updates: DataFrame, state_dir: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep when each campaign was first seen short of its goal and first seen funded."""
    table = _funding_table(state_dir)
    writer = (updates.writeStream
              .option("checkpointLocation", os.path.join(state_dir, "_checkpoints", "funding"))
              .foreachBatch(lambda batch, epoch: table(ops.earliest_funding(ops.funding_times(batch)), epoch)))
    return start(writer, trigger_once)


def newly_funded(spark: SparkSession, state_dir: str) -> DataFrame:
    """Campaigns seen short of their goal before they were seen funded, as far as is known now.

    Late rows count by their own export time, so an alert can be corrected or withdrawn.
    """
    return _funding_table(state_dir).read(spark).where("first_short_at < first_funded_at")


def run_newly_funded_stream(updates: DataFrame, state_dir: str) -> DataFrame:
    spark = updates.sparkSession
    finish([start_newly_funded(updates, state_dir, True)], True)
    return newly_funded(spark, state_dir)


# ---------------------------------------------------------------- gate

_GATE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("n_rows", T.LongType())]
    + [T.StructField(f"{name}_violations", T.LongType()) for name in ROW_CONSTRAINTS]
    + [T.StructField("accepted", T.BooleanType())])


def start_gate(updates: DataFrame, state_dir: str, trigger_once: bool = True) -> list[StreamingQuery]:
    """Running violation counts per batch (state store) and the rows staged per batch."""
    counts = ops.batch_gate(updates)
    q1 = start(counts.writeStream.outputMode("update")
                .option("checkpointLocation", os.path.join(state_dir, "_checkpoints", "gate"))
                .foreachBatch(EpochSink(os.path.join(state_dir, "gate_counts"))), trigger_once)
    q2 = start(updates.writeStream.format("parquet").outputMode("append")
                .option("path", os.path.join(state_dir, "staged"))
                .option("checkpointLocation", os.path.join(state_dir, "_checkpoints", "staged")), trigger_once)
    return [q1, q2]


def gate_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per batch, the counts of the newest micro-batch that updated it (the running totals)."""
    counts = EpochSink(os.path.join(state_dir, "gate_counts")).read(spark, _GATE_SCHEMA)
    newest = counts.groupBy("batch_id").agg(
        F.max(F.struct("epoch_id", *[c for c in _GATE_SCHEMA.names if c != "batch_id"])).alias("_r"))
    return newest.select("batch_id", *[F.col(f"_r.{c}").alias(c) for c in _GATE_SCHEMA.names if c != "batch_id"])


_RELEASE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("run_id", T.StringType()),
])


def _released(spark: SparkSession, state_dir: str) -> DataFrame:
    path = os.path.join(state_dir, "_released")
    if not path_exists(spark, path):
        return spark.createDataFrame([], _RELEASE_SCHEMA)
    return spark.read.schema(_RELEASE_SCHEMA).parquet(path)


def release_accepted(spark: SparkSession, state_dir: str) -> DataFrame:
    """Append staged rows of currently accepted batches to the history table, once each.

    Staged files are immutable, so the release log records (batch, staged file)
    pairs; rows of a batch that arrive after an earlier release are appended by a
    later one, and no staged file is released twice. A batch rejected by a later
    piece keeps its remaining rows staged. Returns the gate report.
    """
    report = gate_report(spark, state_dir)
    ok = report.filter("accepted").select("batch_id")
    staged = (spark.read.schema(UPDATE_SCHEMA).parquet(os.path.join(state_dir, "staged"))
              .withColumn("_file", F.input_file_name()))
    fresh = staged.join(ok, "batch_id", "left_semi")
    if path_exists(spark, os.path.join(state_dir, "_released")):
        done = _released(spark, state_dir).select("batch_id", F.col("file").alias("_file"))
        fresh = fresh.join(done, ["batch_id", "_file"], "left_anti")
    run = uuid.uuid4().hex
    out = os.path.join(state_dir, "history", f"run_id={run}")
    fresh.drop("_file").write.mode("errorifexists").parquet(out)
    # Staged files never change, so the same plan names exactly the files just released.
    (fresh.select("batch_id", F.col("_file").alias("file")).distinct()
     .withColumn("run_id", F.lit(run))
     .write.mode("append").parquet(os.path.join(state_dir, "_released")))
    return report


def history(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows released to the history table, of batches that the gate accepts as of now.

    A batch whose later piece brings a violation is rejected whole: the rows released before no longer show.
    """
    path = os.path.join(state_dir, "history")
    if not path_exists(spark, path):
        return spark.createDataFrame([], UPDATE_SCHEMA)
    full = T.StructType(list(UPDATE_SCHEMA.fields) + [T.StructField("run_id", T.StringType())])
    runs = _released(spark, state_dir).select("run_id").distinct()
    return (spark.read.schema(full).parquet(path)
            .join(runs, "run_id", "left_semi")
            .join(gate_report(spark, state_dir).filter("accepted"), "batch_id", "left_semi").select(*UPDATE_SCHEMA.names))


def run_gate_stream(updates: DataFrame, state_dir: str) -> DataFrame:
    spark = updates.sparkSession
    finish(start_gate(updates, state_dir, True), True)
    return release_accepted(spark, state_dir)
