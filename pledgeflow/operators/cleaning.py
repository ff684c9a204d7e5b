"""Repairs that turn the raw campaign spreadsheet into the working table.

Each repair is a lazy projection or filter, so the whole cleaning chain runs inside
the scan stage with no shuffle; only standardizing labels first counts them. Unknown extra columns pass through untouched and
keep their position.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.functions.stats import stored_summary
from pledgeflow.functions.terms import not_zero_goal

# The spreadsheet error token that stands in for a name the import could not read.
NAME_PLACEHOLDER = "#NAME?"
NAME_PLACEHOLDER_REPLACEMENT = "Unknown"

# Three spellings of the placeholder name of a cancelled campaign, merged into one label.
CANCEL_PLACEHOLDERS = ("N/A (Canceled)", "cancelled (Canceled)", "canceled (Canceled)")
CANCEL_LABEL = "canceled"


def _whole_value_in(c: Column, values: Iterable[str]) -> Column:
    """True where the whole value equals one of ``values``, ignoring case."""
    return F.lower(c).isin([v.lower() for v in values])


def replace_placeholder(df: DataFrame, col: str = "name", old: str = NAME_PLACEHOLDER,
                        new: str = NAME_PLACEHOLDER_REPLACEMENT) -> DataFrame:
    """Replace a placeholder token where it is the whole value (any case)."""
    c = F.col(col)
    return df.withColumn(col, F.when(_whole_value_in(c, [old]), F.lit(new)).otherwise(c))


def merge_labels(df: DataFrame, col: str = "name", variants: Iterable[str] = CANCEL_PLACEHOLDERS,
                 label: str = CANCEL_LABEL) -> DataFrame:
    """Turn several whole-value spellings (any case) into one label."""
    c = F.col(col)
    return df.withColumn(col, F.when(_whole_value_in(c, variants), F.lit(label)).otherwise(c))


def repair_names(df: DataFrame, col: str = "name") -> DataFrame:
    """Both name repairs: the error token and the cancel placeholders."""
    return merge_labels(replace_placeholder(df, col), col)


def rename_column(df: DataFrame, old: str = "state", new: str = "project_state") -> DataFrame:
    """Rename a column in place; unlike withColumnRenamed, a missing column is an error."""
    if old not in df.columns:
        raise ValueError(f"column {old!r} not found among {df.columns}")
    return df.withColumnRenamed(old, new)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def delete_zero_goals(df: DataFrame, goal: str = "goal") -> DataFrame:
    """Remove campaigns whose goal is exactly zero; NULL and negative goals stay."""
    return df.filter(not_zero_goal(goal))


def clean_campaigns(df: DataFrame) -> DataFrame:
    """Working table: repaired names, state renamed to project_state, zero goals removed."""
    return delete_zero_goals(rename_column(repair_names(df), "state", "project_state"))


def analysis_rows(df: DataFrame) -> DataFrame:
    """Rows the analyses read: zero goals removed and the outcome column named project_state.

    Names are left as they are; analyses that show names repair them themselves.
    """
    if "state" in df.columns and "project_state" not in df.columns:
        df = df.withColumnRenamed("state", "project_state")
    return delete_zero_goals(df)


def standardize_labels(df: DataFrame, columns: Sequence[str] = ("category", "subcategory", "country", "state")) -> DataFrame:
    """Give labels that differ only in case or surrounding blanks their commonest spelling.

    Every column is treated on its own. Blanks around a label never stay; of equally common
    spellings the smallest wins. NULL stays NULL.
    """
    spelling, key = F.trim("value"), F.lower(F.trim("value"))
    counts = (df.select(*columns).unpivot([], list(columns), "column", "value").where("value is not null")
              .groupBy("column", key.alias("key"), spelling.alias("spelling")).agg(F.count(F.lit(1)).alias("n")))
    best = stored_summary(counts.groupBy("column", "key").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("best"))
                          .select("column", "key", "best.spelling"))
    out = df
    for c in columns:
        found = best.where(F.col("column") == c).select(F.col("key").alias("_key"), F.col("spelling").alias("_spelling"))
        out = (out.join(found, F.lower(F.trim(F.col(c))) == F.col("_key"), "left")
               .withColumn(c, F.col("_spelling")).drop("_key", "_spelling"))
    return out
