"""Data-quality audits and row constraints of the campaign table.

Audits return small report DataFrames. Constraints are named SQL predicates; a
row violates one only when the predicate is false (a comparison with NULL
passes). All violation counts are computed in one aggregate pass, and a write is
refused if any count is above zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.functions.terms import not_zero_goal

# The four row constraints of the working table, by name.
ROW_CONSTRAINTS: dict[str, str] = {
    "goal": "goal > 0",
    "pledged": "pledged >= 0",
    "backers": "backers >= 0",
    "deadline": "deadline >= launched",
}

# Columns audited for emptiness: all but the id and the goal.
AUDITED_COLUMNS = ("name", "category", "subcategory", "country", "launched",
                   "deadline", "pledged", "backers", "state")


class ConstraintViolation(Exception):
    """Raised when a write is refused because rows break a row constraint."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        bad = ", ".join(f"{k}: {v}" for k, v in self.counts.items() if v)
        super().__init__(f"row constraints violated ({bad})")


def violation(rule: str) -> Column:
    """True exactly where the rule is false; NULL comparisons are not violations."""
    return F.coalesce(~F.expr(rule), F.lit(False))


def violation_counts(df: DataFrame, rules: Mapping[str, str] = ROW_CONSTRAINTS) -> DataFrame:
    """One row with a ``<name>_violations`` count per rule, in one pass."""
    return df.agg(*[F.count_if(violation(r)).alias(f"{name}_violations") for name, r in rules.items()])


def check_constraint(df: DataFrame, rule: str) -> DataFrame:
    """One row: violations of one rule and whether it passed."""
    return (df.agg(F.count_if(violation(rule)).alias("violations"))
            .withColumn("passed", F.col("violations") == 0))


def check_goal(df: DataFrame) -> DataFrame:
    return check_constraint(df, ROW_CONSTRAINTS["goal"])


def check_pledged(df: DataFrame) -> DataFrame:
    return check_constraint(df, ROW_CONSTRAINTS["pledged"])


def check_backers(df: DataFrame) -> DataFrame:
    return check_constraint(df, ROW_CONSTRAINTS["backers"])


def check_deadline(df: DataFrame) -> DataFrame:
    return check_constraint(df, ROW_CONSTRAINTS["deadline"])


def enforce_constraints(df: DataFrame, rules: Mapping[str, str] = ROW_CONSTRAINTS) -> dict[str, int]:
    """Count violations of every rule in one job; raise if any is above zero.

    Only the single row of counts reaches the driver.
    """
    row = violation_counts(df, rules).first()
    counts = {name: int(row[f"{name}_violations"]) for name in rules}
    if any(counts.values()):
        raise ConstraintViolation(counts)
    return counts


def repeated_values(df: DataFrame, col: str = "name") -> DataFrame:
    """Values occurring more than once, ignoring case and trailing blanks.

    NULL forms one group. Each group shows its smallest original value (by code
    point) and its row count, most frequent first.
    """
    key = F.lower(F.rtrim(F.col(col)))
    return (df.groupBy(key.alias("_key"))
            .agg(F.min(col).alias(col), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .select(col, "n")
            .orderBy(F.desc("n"), F.asc_nulls_first(col)))


def null_audit(df: DataFrame, audited: Sequence[str] = AUDITED_COLUMNS,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Rows empty in all audited columns, rows with any of them NULL, and NULLs per column."""
    columns = list(columns or df.columns)
    nulls = [F.col(c).isNull() for c in audited]
    all_null = nulls[0]
    any_null = nulls[0]
    for n in nulls[1:]:
        all_null = all_null & n
        any_null = any_null | n
    return df.agg(
        F.count_if(all_null).alias("all_null_rows"),
        F.count_if(any_null).alias("any_null_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns],
    )


def out_of_range_condition() -> Column:
    """True for a row out of range; false or NULL for others, so it suits filters and reaches the scan."""
    return (F.col("goal") <= 0) | (F.col("pledged") < 0) | (F.col("backers") < 0)


def out_of_range_rows(df: DataFrame) -> DataFrame:
    """Whole rows with goal <= 0, pledged < 0 or backers < 0."""
    return df.filter(out_of_range_condition())


def category_pairs(df: DataFrame) -> DataFrame:
    """Distinct (category, subcategory) pairs, compared exactly, sorted."""
    return (df.select("category", "subcategory").distinct()
            .orderBy(F.asc_nulls_first("category"), F.asc_nulls_first("subcategory")))


def distinct_countries(df: DataFrame) -> DataFrame:
    """Distinct country values, compared exactly, sorted."""
    return df.select("country").distinct().orderBy(F.asc_nulls_first("country"))


def duplicate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys occurring in more than one row, with their row count; NULL keys never qualify."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def quality_audit(df: DataFrame) -> DataFrame:
    """Every audit of the raw table as one report: (check, n).

    The scalar checks share one aggregate pass; the two group checks
    (repeated names, duplicate ids) each need one shuffle of a single key column.
    """
    keep = not_zero_goal()
    audited = [F.col(c).isNull() for c in AUDITED_COLUMNS]
    all_null = audited[0]
    for n in audited[1:]:
        all_null = all_null & n
    scalar = df.agg(
        F.count_if(all_null).alias("all_null_rows"),
        F.count_if(out_of_range_condition()).alias("out_of_range_rows"),
        F.count_if(F.col("goal") == 0).alias("zero_goal_rows"),
        *[F.count_if(keep & violation(rule)).alias(f"{name}_violations")
          for name, rule in ROW_CONSTRAINTS.items()],
    )
    names = [c for c in scalar.columns]
    scalar_rows = scalar.unpivot([], names, "check", "n")
    repeated = (df.groupBy(F.lower(F.rtrim(F.col("name"))).alias("_key")).count()
                .agg(F.count_if(F.col("count") > 1).alias("n"))
                .select(F.lit("repeated_names").alias("check"), "n"))
    dup_ids = (duplicate_keys(df.filter(keep).select("id"))
               .agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("duplicate_ids").alias("check"), "n"))
    return (scalar_rows.unionByName(repeated).unionByName(dup_ids)
            .select("check", F.col("n").cast("bigint").alias("n")))
