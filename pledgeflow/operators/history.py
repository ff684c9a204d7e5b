"""Campaign histories with validity periods.

One campaign can hold a large share of all observations, so no window spans all rows of a
campaign. Rows are compared with their neighbours within an hour; what crosses an hour's
edge comes from a table with one row per campaign and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pledgeflow.functions.terms import outcome

STANDING = ["pledged", "backers", "outcome"]


def observations(versions: DataFrame) -> DataFrame:
    """(id, exported_at, batch_id, pledged, backers, outcome) of spreadsheet or export rows."""
    return versions.select("id", "exported_at", "batch_id", "pledged", "backers", outcome("state").alias("outcome"))


def settle(observed: DataFrame) -> DataFrame:
    """One observation per campaign and export time: that of the latest batch, then with the largest values.

    Applying the same rows again changes nothing.
    """
    best = observed.groupBy("id", "exported_at").agg(F.max(F.struct("batch_id", *STANDING)).alias("_best"))
    return best.select("id", "exported_at", "_best.*")


def _with_neighbour(rows: DataFrame, value: Column, name: str, later: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the campaign's row before this one in time, or after it; NULL if there is none.

    ``value`` must not be NULL itself. Rows have an ``_hour``, and one row for each export time.
    """
    order, edge = (F.desc, F.min) if later else (F.asc, F.max)
    within = W.partitionBy("id", "_hour").orderBy(order("exported_at"))
    across = W.partitionBy("id").orderBy(order("_hour"))
    edges = (rows.groupBy("id", "_hour").agg(edge(F.struct("exported_at", value.alias("value"))).alias("_edge"))
             .select("id", "_hour", F.lag("_edge.value").over(across).alias("_carried")))
    return (rows.withColumn("_beside", F.lag(value).over(within)).join(edges, ["id", "_hour"])
            .withColumn(name, F.coalesce("_beside", "_carried")).drop("_beside", "_carried"))


def validity_periods(settled: DataFrame) -> DataFrame:
    """(id, valid_from, valid_to, pledged, backers, outcome): one row for each change of a campaign's standing.

    The spreadsheet's observations have no time and come first; their ``valid_from`` is NULL, as is
    the ``valid_to`` of the standing that still holds.
    """
    hour = F.coalesce(F.expr("timestampdiff(HOUR, timestamp_ntz'1970-01-01 00:00:00', exported_at)"), F.lit(-(1 << 40)))
    standing = F.struct(*STANDING)
    seen = _with_neighbour(settled.withColumn("_hour", hour), standing, "_before")
    changes = seen.where(F.col("_before").isNull() | (F.col("_before") != standing)).drop("_before")
    # Only the spreadsheet's time is NULL, and it is never the later neighbour.
    return (_with_neighbour(changes, F.struct("exported_at"), "_next", later=True)
            .select("id", F.col("exported_at").alias("valid_from"), F.col("_next.exported_at").alias("valid_to"), *STANDING))
