"""Comparisons of successful and unsuccessful campaigns.

The comparisons are written as one conditional aggregate per grain rather than as
two filtered summaries joined back together: the table is scanned once, grouped
once, and groups that lack either outcome are dropped by a filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgeflow.functions.stats import with_percentiles
from pledgeflow.functions.terms import (
    MIN_GOAL,
    SKIP_YEARS,
    completion,
    duration_days,
    full_years,
    is_decided,
    is_failed,
    is_successful,
    is_unsuccessful,
    launch_year,
    outcome,
    round_2,
    round_whole,
    surplus,
    truncated_mean,
)
from pledgeflow.operators.funding import goal_level

SEGMENT = ("category", "subcategory", "country", "year")


def _no_null(cols: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def duration_by_outcome(df: DataFrame, per_country: bool = False) -> DataFrame:
    """Truncated mean campaign length of successful versus all other campaigns.

    Listed per (country, category, subcategory) with both outcomes. By default the
    means pool every country of the (category, subcategory) pair, NULL countries
    included, so all countries of a pair show the same means; ``per_country=True``
    averages within each country instead.
    """
    d = duration_days()
    keys = ["country", "category", "subcategory"]
    g = df.groupBy(*keys).agg(
        F.sum(F.when(is_successful(), d)).alias("_s_sum"),
        F.count(F.when(is_successful(), d)).alias("_s_cnt"),
        F.sum(F.when(is_unsuccessful(), d)).alias("_u_sum"),
        F.count(F.when(is_unsuccessful(), d)).alias("_u_cnt"),
        F.count_if(is_successful()).alias("_s_rows"),
        F.count_if(is_unsuccessful()).alias("_u_rows"),
    )
    if not per_country:
        pair = Window.partitionBy("category", "subcategory")
        g = g.select(*keys, "_s_rows", "_u_rows",
                     *[F.sum(c).over(pair).alias(c) for c in ("_s_sum", "_s_cnt", "_u_sum", "_u_cnt")])
    return (g.filter(_no_null(keys) & (F.col("_s_rows") > 0) & (F.col("_u_rows") > 0))
            .select(*keys,
                    truncated_mean(F.col("_s_sum"), F.col("_s_cnt")).alias("avg_days_successful"),
                    truncated_mean(F.col("_u_sum"), F.col("_u_cnt")).alias("avg_days_unsuccessful"))
            .orderBy(*keys))


def success_ratio(df: DataFrame, skip_years: Iterable[int] = SKIP_YEARS,
                  min_goal: float = MIN_GOAL) -> DataFrame:
    """Successful and failed counts and their ratio per segment, big goals, full years.

    Only segments with no NULL key and at least one of each outcome are kept.
    """
    return (df.filter((F.col("goal") > F.lit(float(min_goal))) & full_years(skip_years))
            .groupBy("category", "subcategory", "country", launch_year().alias("year"))
            .agg(F.count_if(is_successful()).alias("n_successful"),
                 F.count_if(is_failed()).alias("n_failed"))
            .filter(_no_null(SEGMENT) & (F.col("n_successful") > 0) & (F.col("n_failed") > 0))
            .withColumn("success_ratio",
                        F.col("n_successful") / (F.col("n_successful") + F.col("n_failed")))
            .orderBy(*SEGMENT))


def overall_success_pct(df: DataFrame, skip_years: Iterable[int] = SKIP_YEARS,
                        min_goal: float = MIN_GOAL) -> DataFrame:
    """One row: 100 * successful / (successful + failed), truncated; NULL with no decided rows."""
    s, f = F.col("_s"), F.col("_f")
    return (df.filter((F.col("goal") > F.lit(float(min_goal))) & full_years(skip_years))
            .agg(F.count_if(is_successful()).alias("_s"), F.count_if(is_failed()).alias("_f"))
            .select(truncated_mean(s * 100, s + f).alias("success_pct")))



def _with_medians(summary: DataFrame, rows: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    found = with_percentiles(summary, rows, keys, measures, [0.5])
    return found.withColumns({m: F.get(m, F.lit(0)) for m in measures})


def outcome_profile(df: DataFrame, keys: Sequence[str], completion_scale: float,
                    completion_name: str) -> DataFrame:
    """Outcome profile of decided campaigns per ``keys`` and outcome.

    Truncated mean length; medians of goal, pledged, surplus (rounded whole) and of
    completion x ``completion_scale`` (two places); mean backers (rounded whole).
    """
    rows = df.filter(is_decided()).withColumn("project_state", outcome())
    g = rows.groupBy(*keys, "project_state").agg(
        F.sum(duration_days()).alias("_d_sum"),
        F.count(duration_days()).alias("_d_cnt"),
        F.avg("backers").alias("_avg_backers"),
    )
    g = _with_medians(g, rows, [*keys, "project_state"], {
        "_m_goal": F.col("goal"), "_m_pledged": F.col("pledged"), "_m_surplus": surplus(),
        "_m_completion": completion() * F.lit(float(completion_scale))})
    return (g.select(
        *keys, "project_state",
        truncated_mean(F.col("_d_sum"), F.col("_d_cnt")).alias("avg_days"),
        round_whole(F.col("_m_goal")).alias("median_goal"),
        round_whole(F.col("_m_pledged")).alias("median_pledged"),
        round_whole(F.col("_m_surplus")).alias("median_surplus"),
        round_2(F.col("_m_completion")).alias(completion_name),
        round_whole(F.col("_avg_backers")).alias("avg_backers"),
    ).orderBy(*[F.asc_nulls_first(k) for k in keys], "project_state"))


def outcome_profile_by_subcategory(df: DataFrame) -> DataFrame:
    """Outcome profile per category and subcategory; completion as a percentage."""
    return outcome_profile(df, ["category", "subcategory"], 100.0, "median_completion_pct")


def outcome_profile_by_country(df: DataFrame) -> DataFrame:
    """Outcome profile per country and category; completion as a plain ratio."""
    return outcome_profile(df, ["country", "category"], 1.0, "median_completion")


def outcome_profile_by_year(df: DataFrame) -> DataFrame:
    """Outcome profile per year, category and outcome, at two grains.

    Length, goal, pledge and backers are per (year, category, outcome); surplus and
    completion percentage are per (category, subcategory, outcome) over all years.
    One row per distinct combination of the first grain with the second grain's
    values over the subcategories present in it.
    """
    rows = (df.filter(is_decided())
            .select(launch_year().alias("year"), "category", "subcategory",
                    outcome().alias("project_state"), "goal", "pledged", "backers",
                    duration_days().alias("_d")))
    by_year = rows.groupBy("year", "category", "project_state").agg(
        F.sum("_d").alias("_d_sum"), F.count("_d").alias("_d_cnt"),
        F.avg("backers").alias("_avg_backers"),
    )
    by_year = _with_medians(by_year, rows, ["year", "category", "project_state"],
                            {"_m_goal": F.col("goal"), "_m_pledged": F.col("pledged")})
    by_sub = _with_medians(rows.select("category", "subcategory", "project_state").distinct(), rows,
                           ["category", "subcategory", "project_state"],
                           {"_m_surplus": surplus(), "_m_completion": completion() * F.lit(100.0)})
    combos = rows.select("year", "category", "subcategory", "project_state").distinct().alias("k")
    y = by_year.alias("y")
    s = by_sub.alias("s")
    joined = (combos
              .join(y, F.col("k.year").eqNullSafe(F.col("y.year"))
                    & F.col("k.category").eqNullSafe(F.col("y.category"))
                    & (F.col("k.project_state") == F.col("y.project_state")))
              .join(s, F.col("k.category").eqNullSafe(F.col("s.category"))
                    & F.col("k.subcategory").eqNullSafe(F.col("s.subcategory"))
                    & (F.col("k.project_state") == F.col("s.project_state"))))
    return (joined.select(
        F.col("k.year").alias("year"), F.col("k.category").alias("category"),
        F.col("k.project_state").alias("project_state"),
        truncated_mean(F.col("_d_sum"), F.col("_d_cnt")).alias("avg_days"),
        round_whole(F.col("_m_goal")).alias("median_goal"),
        round_whole(F.col("_m_pledged")).alias("median_pledged"),
        round_whole(F.col("_m_surplus")).alias("median_surplus"),
        round_whole(F.col("_m_completion")).alias("median_completion_pct"),
        round_whole(F.col("_avg_backers")).alias("avg_backers"),
    ).distinct()
     .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("category"), "project_state",
              "median_surplus", "median_completion_pct"))


def segment_scorecard(df: DataFrame, skip_years: Iterable[int] = SKIP_YEARS) -> DataFrame:
    """Per segment (category, subcategory, country, year) in full years: successes,
    other outcomes, success ratio, and mean pledge and completion of the successes,
    each with a descending rank.

    Successful count and the two means are ranked among all segments with a success
    (NULL keys included) before segments without another outcome are dropped; the
    ratio is ranked among the rows kept. Ranks are over one row per segment, so the
    global ordering window sees only the aggregated segments.
    """
    ok = is_successful()
    seg = (df.filter(full_years(skip_years))
           .groupBy("category", "subcategory", "country", launch_year().alias("year"))
           .agg(F.count_if(ok).alias("n_successful"),
                F.count_if(is_unsuccessful()).alias("n_unsuccessful"),
                F.avg(F.when(ok, F.col("pledged"))).alias("_avg_pledged"),
                F.avg(F.when(ok, completion())).alias("_avg_completion"))
           .filter(F.col("n_successful") > 0))
    seg = seg.select(
        "*",
        F.rank().over(Window.orderBy(F.desc_nulls_last("n_successful"))).alias("successful_rank"),
        F.rank().over(Window.orderBy(F.desc_nulls_last("_avg_pledged"))).alias("avg_pledged_rank"),
        F.rank().over(Window.orderBy(F.desc_nulls_last("_avg_completion"))).alias("avg_completion_rank"),
    )
    kept = (seg.filter(_no_null(SEGMENT) & (F.col("n_unsuccessful") > 0))
            .withColumn("success_ratio",
                        F.col("n_successful") / (F.col("n_successful") + F.col("n_unsuccessful"))))
    kept = kept.withColumn(
        "success_ratio_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("success_ratio"))))
    return (kept.select(
        *SEGMENT, "n_successful", "n_unsuccessful", "success_ratio",
        F.col("successful_rank").cast("bigint"), F.col("success_ratio_rank").cast("bigint"),
        round_whole(F.col("_avg_pledged")).alias("avg_pledged"),
        F.col("avg_pledged_rank").cast("bigint"),
        round_whole(F.col("_avg_completion")).alias("avg_completion"),
        F.col("avg_completion_rank").cast("bigint"),
    ).orderBy(*SEGMENT))


def outcomes_by_weekday(df: DataFrame) -> DataFrame:
    """Decided campaigns per launch weekday (1 is Monday) and outcome, with their share of the weekday."""
    counts = (df.filter(is_decided())
              .groupBy((F.weekday("launched") + 1).cast("bigint").alias("weekday"), outcome().alias("project_state"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("weekday")))
            .orderBy(F.asc_nulls_first("weekday"), "project_state"))


def backers_per_outcome(df: DataFrame) -> DataFrame:
    """Backers, and pledge per backer, of successful and failed campaigns per category.

    Pledge per backer is taken per campaign, so that every campaign weighs the same.
    """
    keys = ["category", "project_state"]
    rows = df.filter(is_decided()).select(
        "category", outcome().alias("project_state"), "backers",
        F.when(F.col("backers") > 0, F.col("pledged") / F.col("backers")).alias("_each"))
    summary = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("backers").alias("_avg_backers"),
                                      F.avg("_each").alias("avg_pledge_per_backer"))
    found = _with_medians(summary, rows, keys, {"_m_backers": F.col("backers"), "_m_each": F.col("_each")})
    return found.select(
        *keys, "n", round_whole(F.col("_m_backers")).alias("median_backers"), round_whole(F.col("_avg_backers")).alias("avg_backers"),
        F.col("_m_each").alias("median_pledge_per_backer"), "avg_pledge_per_backer",
    ).orderBy(F.asc_nulls_first("category"), "project_state")


def goal_level_success(df: DataFrame, skip_years: Iterable[int] = SKIP_YEARS) -> DataFrame:
    """Success ratio per goal level, where levels are the goal quintiles of a year, category and subcategory."""
    rows = df.filter(full_years(skip_years)).select(launch_year().alias("year"), "category", "subcategory", "goal", "project_state")
    cut = with_percentiles(rows, rows, ["year", "category", "subcategory"], {"_cuts": F.col("goal")}, [0.2, 0.4, 0.6, 0.8])
    return (cut.filter(is_decided()).groupBy(goal_level(F.col("goal"), F.col("_cuts")).alias("goal_level"))
            .agg(F.count_if(is_successful()).alias("n_successful"), F.count_if(is_failed()).alias("n_failed"))
            .withColumn("success_ratio", F.col("n_successful") / (F.col("n_successful") + F.col("n_failed")))
            .orderBy("goal_level"))
