"""Audit how text filters interact: what each removes in every order, and what is lost with it.

Each document passes or fails every filter, so a part of the corpus is described by its counts in a
table with one axis of two cells (pass, fail) per filter. Spark counts the cells; everything asked of
them afterwards is a sum over pass, fail or both along each axis, for all orders and steps at once.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Which cells of an axis are added up.
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """Filters on a text alone, each true where it fails. Words are separated by ASCII blanks and case counts."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_cells(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """(part, cell, n, good, toxic): documents by part and by the filters that they fail, as bits from the first on.

    The last filter fails documents whose text a smaller doc_id has too. Copies are counted together before
    they are shuffled by their text, so a text that many documents share is no burden.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(text_filters(F.col("text")).values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                         F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = (docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("text"))
            .select("doc_id", "part", bits.alias("bits"), F.unhex(F.sha2("text", 256)).alias("hash")))
    keys = ["part", "bits", "hash", "good", "toxic"]
    known = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    same = (known.groupBy("doc_id", *keys).agg(F.count("*").alias("n")).groupBy(*keys)
            .agg(F.sum("n").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
                 F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless")))
    # By now a text has at most one row for each part and label.
    smallest = F.min("first.doc_id").over(W.partitionBy("hash"))
    passing = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    last = 1 << len(text_filters(F.col("text")))
    cells = F.array(F.struct(F.col("bits").alias("cell"), passing.alias("n")), F.struct((F.col("bits") + last).alias("cell"), (F.col("n") - passing).alias("n")))
    return (same.withColumn("smallest", smallest).select("part", "good", "toxic", F.inline(cells)).groupBy("part", "cell")
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))


def audit_part(counts: np.ndarray, names: str) -> pd.DataFrame:
    """One row per order of the filters and step, from counts (3, 2, 2, ...): all, good and toxic documents by pass and fail."""
    axes = len(names)
    orders = list(permutations(range(axes)))
    place = np.array([np.argsort(order) for order in orders])[:, None, :]  # when each filter is applied
    step = np.arange(axes)[None, :, None]

    def total(before: tuple[int, int], at: tuple[int, int], after: tuple[int, int]) -> np.ndarray:
        """Documents (order, step, all/good/toxic) by what they do at filters before, at and after the step."""
        chosen = np.where((place < step)[..., None], before, np.where((place == step)[..., None], at, after))
        letters = "abcdefgh"[:axes]
        return np.einsum(f"z{letters},{','.join('xy' + c for c in letters)}->xyz", counts, *np.moveaxis(chosen, 2, 0), optimize=True)

    removed, failing = total(_PASS, _FAIL, _ALL), total(_ALL, _FAIL, _ALL)
    filters = np.array(orders)
    by_filter = np.array([removed[filters == f][:, 0].sum() for f in range(axes)])
    columns = {"kept": total(_PASS, _PASS, _ALL)[..., 0], "removed": removed[..., 0], "redundant": (failing - removed)[..., 0],
               "unique_fails": total(_PASS, _FAIL, _PASS)[..., 0], "good_lost": removed[..., 1], "toxic_lost": removed[..., 2], "shapley": by_filter[filters]}
    return pd.DataFrame({"filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], axes), "step": np.tile(np.arange(1, axes + 1), len(orders)),
                         **{name: c.ravel() for name, c in columns.items()}})


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes at every step of every order, for each value of ``part``.

    The filters fail texts of under 100 words (A), with under 80% distinct words (B), with over 10% capitals (C),
    with any of ``#$%&*|`` (D), and copies of a smaller doc_id's text (E). ``shapley`` adds up what a filter
    removes over all orders.

    Missing texts are empty, and a missing part is the empty string. Rows without doc_id are never copies and have no labels.
    Repeated rows are counted as often as they occur; labels that repeat a doc_id count once. An empty table gives no rows.
    """
    names = "".join([*text_filters(F.lit("")), "E"])

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((3, 2 ** len(names)), np.int64)
        counts[:, cells["cell"]] = cells[["n", "good", "toxic"]].to_numpy().T
        # The lowest bit belongs to the first filter, so its axis comes last before the axes are turned.
        table = counts.reshape(3, *(2,) * len(names)).transpose(0, *range(len(names), 0, -1))
        return audit_part(table, names).assign(part=cells["part"].iloc[0])

    schema = f"part string, filter_order string, step int, {', '.join(f'{c} bigint' for c in COUNTS)}"
    return count_cells(docs, labels, part).groupBy("part").applyInPandas(run, schema)
