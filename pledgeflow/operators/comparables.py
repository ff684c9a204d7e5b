"""How past campaigns like those still open have ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pledgeflow.functions.terms import FAILED, SUCCESSFUL, completion, outcome

LIVE = "live"
_SEGMENT = ["_category", "_subcategory"]
_COUNTS = ["n_successful", "n_failed"]


def _band(goal: Column) -> Column:
    """Goals within about 2% of each other share a band; larger goals never have a smaller one."""
    return F.floor(F.log(goal) * 50)


def _running_counts(marks: DataFrame) -> DataFrame:
    """Turn the counts of each mark into those of all marks up to it in its segment, by goal and then ``_turn``.

    Sums run within a band and start from the total of the bands before it, so a large segment is spread over many tasks.
    """
    order = W.partitionBy(*_SEGMENT, "_band").orderBy("_at", "_turn").rowsBetween(W.unboundedPreceding, 0)
    before = W.partitionBy(*_SEGMENT).orderBy("_band").rowsBetween(W.unboundedPreceding, -1)
    bands = (marks.groupBy(*_SEGMENT, "_band").agg(*(F.sum(c).alias(c) for c in _COUNTS))
             .select(*_SEGMENT, "_band", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in _COUNTS)))
    summed = marks.select(*_SEGMENT, "_band", "_turn", "goal", *(F.sum(c).over(order).alias(c) for c in _COUNTS))
    return (summed.where("_turn != 1").join(bands, [*_SEGMENT, "_band"])
            .select(*_SEGMENT, "_turn", "goal", *((F.col(c) + F.col(f"_{c}")).alias(c) for c in _COUNTS)))


def live_comparables(campaigns: DataFrame, factor: float = 2.0) -> DataFrame:
    """Every live campaign with the outcomes of decided ones in its subcategory with a similar goal.

    Similar goals lie between goal / ``factor`` and goal * ``factor``. Labels are compared without case and surrounding
    blanks. The counts are differences of two running counts over the sorted goals, so campaigns are never paired.
    """
    rows = campaigns.select("id", "category", "subcategory", "goal", "pledged", outcome("state").alias("_outcome"),
                            outcome("category").alias("_category"), outcome("subcategory").alias("_subcategory")).where("goal > 0")
    live = rows.where(F.col("_outcome") == LIVE)
    decided = (rows.where(F.col("_outcome").isin(SUCCESSFUL, FAILED) & F.col("_category").isNotNull() & F.col("_subcategory").isNotNull())
               .groupBy(*_SEGMENT, "goal")
               .agg(F.count_if(F.col("_outcome") == SUCCESSFUL).alias("n_successful"), F.count_if(F.col("_outcome") == FAILED).alias("n_failed")))
    wanted = live.select(*_SEGMENT, "goal").dropna().distinct()
    # At equal goals the lower limit is read before the decided campaigns are counted, the upper one after.
    limits = F.array(F.struct((F.col("goal") / factor).alias("_at"), F.lit(0).alias("_turn")),
                     F.struct((F.col("goal") * factor).alias("_at"), F.lit(2).alias("_turn")))
    none = [F.lit(0).cast("bigint").alias(c) for c in _COUNTS]
    marks = (wanted.select(*_SEGMENT, "goal", F.inline(limits)).select("*", *none)
             .unionByName(decided.select("*", F.col("goal").alias("_at"), F.lit(1).alias("_turn")))
             .withColumn("_band", _band(F.col("_at"))))
    signed = lambda c: F.sum(F.when(F.col("_turn") == 2, F.col(c)).otherwise(-F.col(c))).alias(c)
    found = _running_counts(marks).groupBy(*_SEGMENT, "goal").agg(*map(signed, _COUNTS))
    counted = live.join(found, [*_SEGMENT, "goal"], "left").fillna(0, _COUNTS)
    return counted.select("id", "category", "subcategory", "goal", completion().alias("completion"), *_COUNTS,
                          F.try_divide("n_successful", F.col("n_successful") + F.col("n_failed")).alias("success_ratio"))
