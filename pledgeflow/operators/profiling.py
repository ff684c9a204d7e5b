"""Coverage and volume profiles of the working table.

All of these are grouped counts or global min/max aggregates: a partial aggregate
runs before the shuffle, so even a key holding a large share of the rows (most
campaigns are from one country) sends only one partial row per task.
Inputs are analysis rows: zero goals removed and the outcome column named
``project_state``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.functions.terms import (
    FAILED,
    SUCCESSFUL,
    in_year,
    is_decided,
    launch_hour,
    launch_year,
    outcome,
)

# The home market singled out by the launch-hour and USA-versus-rest profiles.
HOME_COUNTRY = "united states"
# A country counts as the home market when its name ends like this (case ignored).
HOME_COUNTRY_SUFFIX = "states"


def preview_rows(df: DataFrame, order_by: str = "id", offset: int = 0, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` after skipping ``offset``; all columns."""
    ordered = df.orderBy(F.asc_nulls_last(order_by))
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(n)


def distinct_states(df: DataFrame) -> DataFrame:
    """Distinct outcome labels, compared exactly."""
    return df.select("project_state").distinct().orderBy(F.asc_nulls_first("project_state"))


def date_ranges(df: DataFrame) -> DataFrame:
    """Earliest and latest launch and deadline, in one row."""
    return df.agg(
        F.min("launched").alias("min_launched"), F.max("launched").alias("max_launched"),
        F.min("deadline").alias("min_deadline"), F.max("deadline").alias("max_deadline"),
    )


def count_by_year(df: DataFrame) -> DataFrame:
    """Campaigns per launch year (NULL launches form one group)."""
    return df.groupBy(launch_year().alias("year")).agg(F.count(F.lit(1)).alias("n"))


def last_launch_in_year(df: DataFrame, year: int = 2018) -> DataFrame:
    """Latest launch within a calendar year; no row if the year is empty."""
    return (df.filter(in_year(year))
            .agg(F.max("launched").alias("max_launched"))
            .filter(F.col("max_launched").isNotNull()))


def launch_range_in_year(df: DataFrame, year: int = 2009) -> DataFrame:
    """First and last launch within a calendar year; no row if the year is empty."""
    return (df.filter(in_year(year))
            .agg(F.min("launched").alias("min_launched"), F.max("launched").alias("max_launched"))
            .filter(F.col("min_launched").isNotNull()))


def launch_hours_by_country(df: DataFrame) -> DataFrame:
    """Campaigns per country and launch hour, as stored (no time-zone conversion)."""
    return (df.groupBy("country", launch_hour().alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.asc_nulls_first("country"), F.desc("n"), F.asc_nulls_first("hour")))


def count_by_country_category(df: DataFrame) -> DataFrame:
    """Campaigns per exact (country, category)."""
    return (df.groupBy("country", "category").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.asc_nulls_first("country"), F.asc_nulls_first("category")))


def usa_vs_rest(df: DataFrame, rest: DataFrame | None = None,
                suffix: str = HOME_COUNTRY_SUFFIX) -> DataFrame:
    """Two counts: home-market campaigns ('USA') and all other non-NULL countries.

    Both counts describe ``df`` unless ``rest`` gives another table for the second.
    """
    home = F.lower(F.rtrim(F.col("country"))).endswith(suffix.lower())
    other = F.col("country").isNotNull() & ~home
    if rest is None:
        counts = df.agg(F.count_if(home).alias("USA"), F.count_if(other).alias("Not USA"))
    else:
        return (df.agg(F.count_if(home).cast("bigint").alias("n"), F.lit("USA").alias("usa_or_not"))
                .unionByName(rest.agg(F.count_if(other).cast("bigint").alias("n"),
                                      F.lit("Not USA").alias("usa_or_not"))))
    return (counts.unpivot([], ["USA", "Not USA"], "usa_or_not", "n")
            .select(F.col("n").cast("bigint").alias("n"), "usa_or_not"))


def outcomes_by_hour(df: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Successful and failed campaigns of one country per launch hour."""
    return (df.filter((F.lower(F.trim(F.col("country"))) == F.lit(country.lower())) & is_decided())
            .groupBy(launch_hour().alias("hour"), outcome().alias("project_state"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(country.lower()).alias("country"), "hour", "project_state", "n")
            .orderBy(F.asc_nulls_first("hour"), "project_state"))


__all__ = [
    "SUCCESSFUL", "FAILED", "preview_rows", "distinct_states", "date_ranges", "count_by_year",
    "last_launch_in_year", "launch_range_in_year", "launch_hours_by_country",
    "count_by_country_category", "usa_vs_rest", "outcomes_by_hour",
]
