"""Column expressions for the shared terms of the campaign analyses.

Every analysis works on the clean table: campaigns minus the rows whose goal is
exactly zero. A NULL goal is not zero, so those rows stay. Outcomes are matched
ignoring case and surrounding blanks, because the raw labels carry case and
trailing-blank variants ('successful', 'FAILED', 'Failed ').
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Launch years that are only partly covered by the data (it starts in April 2009
# and ends in January 2018), so trend analyses leave them out.
SKIP_YEARS = (2009, 2018)
# Analyses of goal completion only look at campaigns with a goal above this.
MIN_GOAL = 1000.0

SUCCESSFUL = "successful"
FAILED = "failed"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_zero_goal(goal: str = "goal") -> Column:
    """True unless the goal is exactly zero; NULL goals are kept."""
    return (F.col(goal) != F.lit(0.0)) | F.col(goal).isNull()


def clean_rows(df: DataFrame, goal: str = "goal") -> DataFrame:
    """The rows every analysis reads: all but zero-goal campaigns."""
    return df.filter(not_zero_goal(goal))


def launch_year(c: str = "launched") -> Column:
    return F.year(F.col(c)).cast("bigint")


def launch_month(c: str = "launched") -> Column:
    return F.month(F.col(c)).cast("bigint")


def launch_hour(c: str = "launched") -> Column:
    return F.hour(F.col(c)).cast("bigint")


def _ts(year: int) -> Column:
    return F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz")


def in_year(year: int, c: str = "launched") -> Column:
    """Launched within one calendar year, as a half-open range the scan can push down."""
    return (F.col(c) >= _ts(year)) & (F.col(c) < _ts(year + 1))


def full_years(skip_years: Iterable[int] = SKIP_YEARS, c: str = "launched") -> Column:
    """Launch year not in ``skip_years``; NULL launches are excluded.

    Written as a disjunction of half-open timestamp ranges rather than
    ``year(launched) NOT IN (...)`` so that Parquet row-group statistics and
    partition pruning can use it.
    """
    years = sorted(set(int(y) for y in skip_years))
    ts = F.col(c)
    if not years:
        return ts.isNotNull()
    cond = ts < _ts(years[0])
    for lo, hi in zip(years, years[1:]):
        if hi > lo + 1:
            cond = cond | ((ts >= _ts(lo + 1)) & (ts < _ts(hi)))
    return cond | (ts >= _ts(years[-1] + 1))


def outcome(c: str = "project_state") -> Column:
    """Outcome label in lower case without surrounding blanks."""
    return F.lower(F.trim(F.col(c)))


def is_successful(c: str = "project_state") -> Column:
    return outcome(c) == F.lit(SUCCESSFUL)


def is_failed(c: str = "project_state") -> Column:
    return outcome(c) == F.lit(FAILED)


def is_unsuccessful(c: str = "project_state") -> Column:
    """Any known outcome other than successful (NULL states are neither)."""
    return F.col(c).isNotNull() & (outcome(c) != F.lit(SUCCESSFUL))


def is_decided(c: str = "project_state") -> Column:
    return outcome(c).isin(SUCCESSFUL, FAILED)


def duration_days(launched: str = "launched", deadline: str = "deadline") -> Column:
    """Calendar days from the launch date to the deadline date (midnights crossed)."""
    return F.datediff(F.to_date(F.col(deadline)), F.to_date(F.col(launched))).cast("bigint")


def completion(pledged: str = "pledged", goal: str = "goal") -> Column:
    """pledged / goal; NULL where either is NULL or the goal is zero."""
    return F.try_divide(F.col(pledged), F.col(goal))


def surplus(pledged: str = "pledged", goal: str = "goal") -> Column:
    return F.col(pledged) - F.col(goal)


def round_whole(c: Column) -> Column:
    """Round half away from zero to a whole number, as a bigint."""
    return F.round(c, 0).cast("bigint")


def round_2(c: Column) -> Column:
    """Two decimal places computed as round(100 x) / 100.

    Rounding the scaled double avoids the decimal re-parse that makes round(x, 2)
    turn the double 0.285 into 0.29, so results agree with other SQL engines.
    """
    return F.round(c * F.lit(100.0), 0) / F.lit(100.0)


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero: total div count, NULL when count is 0."""
    t = total.cast("bigint")
    n = count.cast("bigint")
    return F.when(n > 0, (t - t % n) / n).cast("bigint")
