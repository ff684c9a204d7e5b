"""Grouped statistics used by the distribution reports.

Exact percentiles follow the continuous definition: over the group's non-NULL
values v1 <= ... <= vm the p-th percentile sits at position 1 + p(m - 1),
interpolated linearly between neighbours, and is NULL when m = 0.

Spark's own exact aggregate keeps all distinct values of a group in one task, so it only
gets groups of a bounded size. In larger ones, sketches draw a bracket around each wanted
rank until few values lie inside it, and one more pass counts the rows below it and, by
value, those inside.

Approximate quantiles use ``percentile_approx`` (a Greenwald-Khanna sketch with
bounded memory per group) and are opt-in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pledgeflow.plans.workspace import new_run_dir

# Relative rank error 1/accuracy of percentile_approx; 10,000 keeps the rank
# within 0.0001 m of the requested position.
APPROX_ACCURACY = 10_000


# Groups of up to this many rows are aggregated as a whole, and brackets in larger ones shrink to this many.
GROUP_ROWS = 50_000

# A first bracket reaches this many sketch errors to either side of the wanted rank.
_BRACKET_ACCURACY = 5_000
# Later brackets lie between two of this many evenly spaced quantiles.
_STEPS = 1_000


def exact_percentiles(df: DataFrame, keys: Sequence[str], measures: dict[str, Column], probs: Sequence[float]) -> DataFrame:
    """One row per group: the struct ``_group`` of its keys and, per measure, an array of exact percentiles.

    Groups without any value of any measure have no row.
    """
    rows = df.select(_group(keys).alias("_group"), *(v.cast("double").alias(m) for m, v in measures.items()))
    rows = rows.where(F.coalesce(*measures).isNotNull())
    sizes = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_rows"))
    whole = lambda some: some.groupBy("_group").agg(*(F.percentile(m, [float(p) for p in probs]).alias(m) for m in measures))
    if (sizes.agg(F.max("_rows")).first()[0] or 0) <= GROUP_ROWS:
        return whole(rows)
    large = stored_summary(sizes.where(F.col("_rows") > GROUP_ROWS).select("_group"))
    found = _select_percentiles(rows.join(large, "_group", "left_semi"), list(measures), probs)
    return stored_summary(whole(rows.join(large, "_group", "left_anti")).unionByName(found))


def _select_percentiles(rows: DataFrame, measures: list[str], probs: Sequence[float]) -> DataFrame:
    """The percentiles of large groups, each from the few values around its rank."""
    rows = rows.unpivot("_group", measures, "_m", "_v").where("_v is not null")
    width = 2.0 / _BRACKET_ACCURACY
    sketch = rows.groupBy("_group", "_m").agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", [max(0.0, p - width) for p in probs], _BRACKET_ACCURACY).alias("_lo"),
        F.percentile_approx("_v", [min(1.0, p + width) for p in probs], _BRACKET_ACCURACY).alias("_hi"))
    wanted = F.inline(F.array(*(F.struct(F.lit(i).alias("_i"), (F.lit(float(p)) * (F.col("_n") - 1)).alias("_place"), F.col("_lo")[i].alias("_from"),
                                         F.col("_hi")[i].alias("_to"), (F.col("_n") * 4 * width).alias("_between")) for i, p in enumerate(probs))))
    brackets = stored_summary(sketch.select("_group", "_m", wanted))
    while (brackets.agg(F.max("_between")).first()[0] or 0) > GROUP_ROWS:
        brackets = stored_summary(_narrower(rows, brackets))
    counted = (rows.join(brackets, ["_group", "_m"]).where("_v <= _to")
               # All rows below a bracket are counted under one NULL.
               .select("_group", "_m", "_i", "_place", F.when(F.col("_v") >= F.col("_from"), F.col("_v")).alias("_v"))
               .groupBy("_group", "_m", "_i", "_place", "_v").agg(F.count(F.lit(1)).alias("_rows")))
    upto = F.sum("_rows").over(W.partitionBy("_group", "_m", "_i").orderBy(F.asc_nulls_first("_v")))
    found = (counted.withColumn("_upto", upto).groupBy("_group", "_m", "_i", "_place")
             .agg(F.min(F.when(F.col("_upto") > F.floor("_place"), F.col("_v"))).alias("_a"),
                  F.min(F.when(F.col("_upto") > F.ceil("_place"), F.col("_v"))).alias("_b")))
    part = F.col("_place") - F.floor("_place")
    value = F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(F.col("_a") * (1 - part) + F.col("_b") * part)
    at = lambda m, i: F.max(F.when((F.col("_m") == m) & (F.col("_i") == i), F.col("_p")))
    return (found.select("_group", "_m", "_i", value.alias("_p")).groupBy("_group")
            .agg(*(F.array(*(at(m, i) for i in range(len(probs)))).alias(m) for m in measures)))


def _narrower(rows: DataFrame, brackets: DataFrame) -> DataFrame:
    """The same brackets, drawn closer around their ranks by the quantiles of the values inside.

    Only values between the two ends count, however often the ends themselves occur, so every bracket shrinks.
    """
    between = F.when((F.col("_v") > F.col("_from")) & (F.col("_v") < F.col("_to")), F.col("_v"))
    seen = (rows.join(brackets, ["_group", "_m"]).where("_v < _to or _v <= _from").groupBy("_group", "_m", "_i", "_place", "_from", "_to")
            .agg(F.count_if(F.col("_v") <= F.col("_from")).alias("_below"), F.count(between).alias("_n"),
                 F.percentile_approx(between, [k / _STEPS for k in range(_STEPS + 1)], 10 * _STEPS).alias("_q")))
    step = F.try_divide(F.col("_place") - F.col("_below"), "_n") * _STEPS
    # The wanted value and the one after it are the next two beyond this share of the values.
    low, high = F.floor(step) - 2, F.ceil(step + F.try_divide(F.lit(2 * _STEPS), "_n")) + 2
    start = F.when((F.col("_n") > 0) & (low > 0), F.get("_q", F.least(low, F.lit(_STEPS)).cast("int"))).otherwise(F.col("_from"))
    end = F.when((F.col("_n") > 0) & (high < _STEPS), F.get("_q", F.greatest(high, F.lit(0)).cast("int"))).otherwise(F.col("_to"))
    return seen.select("_group", "_m", "_i", "_place", start.alias("_from"), end.alias("_to"), (F.col("_n") * 6.0 / _STEPS + 3).alias("_between"))


def with_percentiles(summary: DataFrame, df: DataFrame, keys: Sequence[str], measures: dict[str, Column],
                     probs: Sequence[float]) -> DataFrame:
    """Add the exact percentiles of ``df`` to a summary that has one row per group of it."""
    found = exact_percentiles(df, keys, measures, probs)
    return summary.withColumn("_group", _group(keys)).join(found, "_group", "left").drop("_group")


def _group(keys: Sequence[str]) -> Column:
    """The keys as one value, in which NULLs are equal."""
    return F.struct(F.lit(0).alias("_"), *keys)


def stored_summary(df: DataFrame) -> DataFrame:
    """Write one row per group and read it back, so that Spark knows its size when it joins it."""
    path = new_run_dir(df.sparkSession, "percentiles")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def approx_percentiles(c: str | Column, probs: Sequence[float], accuracy: int = APPROX_ACCURACY) -> Column:
    """Array of approximate percentiles, each an actual value of the group."""
    return F.percentile_approx(c if isinstance(c, Column) else F.col(c), [float(p) for p in probs], accuracy)
