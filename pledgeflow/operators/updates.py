"""Export batches that re-list campaigns after the spreadsheet.

The batches are the largest input and the most skewed: one campaign is re-listed
in a large share of all rows. Every per-campaign operator here is therefore an
algebraic aggregate (count, min, max of a struct) that Spark combines map-side
before the shuffle, so the hot campaign contributes one partial row per task
rather than all its rows to one task. No operator collects a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.functions.schema import CAMPAIGN_COLUMNS
from pledgeflow.functions.terms import not_zero_goal
from pledgeflow.operators.quality import ROW_CONSTRAINTS, violation

UPDATE_COLUMNS = ["batch_id", "exported_at"] + CAMPAIGN_COLUMNS
# Order in which competing versions of a campaign are compared; later wins. Each
# field compares with NULL lowest and strings by code point.
WINNER_ORDER = ("exported_at", "batch_id", "pledged", "backers", "state", "name")
LABEL_COLUMNS = ("category", "subcategory", "country", "state")


def repeated_rows(df: DataFrame, columns: Sequence[str] = tuple(UPDATE_COLUMNS)) -> DataFrame:
    """Rows identical in every column (NULL equal to NULL) that occur more than once."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def conflicting_versions(df: DataFrame, key: Sequence[str] = ("batch_id", "exported_at", "id"),
                         columns: Sequence[str] = tuple(UPDATE_COLUMNS)) -> DataFrame:
    """Keys reported with more than one distinct row: number of versions and of rows."""
    distinct_rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("bigint").alias("n"))
            .filter(F.col("versions") > 1))


def late_rows(updates: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows observed before their batch's export time, with the lag in whole seconds.

    The manifest has one row per export file, so after the join it is the small side;
    adaptive execution broadcasts it once its size is measured.
    """
    b = batches.select("batch_id", F.col("exported_at").alias("batch_exported_at"))
    return (updates.select("batch_id", "id", "exported_at")
            .join(b, "batch_id")
            .filter(F.col("exported_at") < F.col("batch_exported_at"))
            .select("batch_id", "id", "exported_at", "batch_exported_at",
                    F.expr("timestampdiff(SECOND, exported_at, batch_exported_at)")
                    .cast("bigint").alias("lag_seconds")))


def label_variants(df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Labels spelled several ways that differ only in case or surrounding blanks.

    The label columns are unpivoted into (column, value) in the scan, counted per
    stored value, then grouped by the normalized form.
    """
    long = (df.select(*columns)
            .unpivot([], list(columns), "column", "value")
            .filter(F.col("value").isNotNull()))
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy("column", F.lower(F.trim(F.col("value"))).alias("normalized"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("n"))
            .filter(F.col("spellings") > 1))


def campaign_progress(updates: DataFrame) -> DataFrame:
    """Per re-listed campaign: rows, first and last observation, and the pledge change.

    first_pledged is the smallest non-NULL pledge at the first observation time and
    last_pledged the largest at the last, each found as the min or max of a struct
    whose second field ranks non-NULL pledges ahead of NULL ones.
    """
    p = F.col("pledged")
    first = F.min(F.struct(F.col("exported_at"), p.isNull().alias("_missing"), p.alias("v")))
    last = F.max(F.struct(F.col("exported_at"), p.isNotNull().alias("_present"), p.alias("v")))
    return (updates.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"), first.alias("_first"), last.alias("_last"))
            .select("id", "n_rows",
                    F.col("_first.exported_at").alias("first_exported_at"),
                    F.col("_last.exported_at").alias("last_exported_at"),
                    F.col("_first.v").alias("first_pledged"),
                    F.col("_last.v").alias("last_pledged"))
            .withColumn("pledged_change", F.col("last_pledged") - F.col("first_pledged")))


def reconcile_batches(batches: DataFrame, updates: DataFrame, lines: DataFrame) -> DataFrame:
    """Each manifest entry against what arrived: 'missing', 'unknown', 'match' or 'mismatch'."""
    rows_in = updates.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    lines_in = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_lines"))
    j = batches.join(rows_in, "batch_id", "left").join(lines_in, "batch_id", "left")
    arrived = (F.when(F.col("kind") == "csv", F.greatest(F.coalesce(F.col("_lines"), F.lit(0)) - 1, F.lit(0)))
               .otherwise(F.coalesce(F.col("_rows"), F.lit(0))).cast("bigint"))
    nothing = F.col("_rows").isNull() & F.col("_lines").isNull()
    status = (F.when(nothing, F.lit("missing"))
              .when(F.col("declared_rows").isNull(), F.lit("unknown"))
              .when(F.col("declared_rows") == F.col("arrived_rows"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return (j.withColumn("arrived_rows", arrived)
            .select("batch_id", "kind", "file_name", "declared_rows", "arrived_rows", status.alias("status")))


def batch_gate(updates: DataFrame, rules: dict[str, str] = ROW_CONSTRAINTS) -> DataFrame:
    """Per batch: row count, violations of each row constraint, and whether it is accepted."""
    counts = updates.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(violation(rule)).alias(f"{name}_violations") for name, rule in rules.items()])
    accepted = F.lit(True)
    for name in rules:
        accepted = accepted & (F.col(f"{name}_violations") == 0)
    return counts.withColumn("accepted", accepted)


def _winner_struct(df: DataFrame) -> Column:
    rest = [c for c in df.columns if c not in WINNER_ORDER]
    return F.struct(*[F.col(c) for c in WINNER_ORDER], *[F.col(c) for c in rest])


def as_versions(campaigns: DataFrame) -> DataFrame:
    """Spreadsheet rows as campaign versions older than any export (no batch, no time)."""
    return campaigns.select(
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("timestamp_ntz").alias("exported_at"),
        *CAMPAIGN_COLUMNS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per campaign id: its latest version by ``WINNER_ORDER``.

    A max over a struct keyed by the ordering fields, so applying the same rows twice
    or in any order gives the same winner, and the hot campaign is reduced map-side.
    """
    v = versions.select(*UPDATE_COLUMNS)
    best = v.groupBy("id").agg(F.max(_winner_struct(v.drop("id"))).alias("_w"))
    return best.select(
        "id", *[F.col(f"_w.{c}").alias(c) for c in CAMPAIGN_COLUMNS if c != "id"],
        F.col("_w.exported_at").alias("last_exported_at"),
        F.col("_w.batch_id").alias("last_batch_id"))


def current_state_as_versions(current: DataFrame) -> DataFrame:
    """A current-state table turned back into versions, to merge further batches into it."""
    return current.select(
        F.col("last_batch_id").alias("batch_id"), F.col("last_exported_at").alias("exported_at"),
        *CAMPAIGN_COLUMNS)


def merge_updates(campaigns: DataFrame, updates: DataFrame) -> DataFrame:
    """Current state of every campaign after applying the export batches to the spreadsheet."""
    return latest_versions(as_versions(campaigns).unionByName(updates.select(*UPDATE_COLUMNS)))


def funding_times(updates: DataFrame) -> DataFrame:
    """Each row's export time as ``first_short_at`` or ``first_funded_at``, by whether it meets its goal.

    Rows without a pledge or a goal above zero say neither and are left out.
    """
    at, funded = F.col("exported_at"), F.col("pledged") >= F.col("goal")
    return (updates.where("goal > 0 and pledged is not null")
            .select("id", F.when(~funded, at).alias("first_short_at"), F.when(funded, at).alias("first_funded_at")))


def earliest_funding(times: DataFrame) -> DataFrame:
    """One row per campaign: the earliest of its times."""
    return times.groupBy("id").agg(F.min("first_short_at").alias("first_short_at"), F.min("first_funded_at").alias("first_funded_at"))


def outcomes_by_category(current: DataFrame) -> DataFrame:
    """Outcome counts and pledge totals per category on current campaign states."""
    return (current.filter(not_zero_goal())
            .groupBy("category", F.lower(F.trim(F.col("state"))).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("pledged").alias("pledged_total")))
