"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.llm.common import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge; root is the component's smallest node.

    ``edges`` has two columns of one orderable type. Each turn ties all neighbours of a node to
    the smallest of them, first the larger neighbours, then the smaller ones, until only stars
    around the roots are left. That takes about log(n) turns, whatever the components' shapes.
    Rows with NULL are ignored; an empty graph gives no rows.
    """
    a, b = edges.columns
    now = cut_lineage(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct())
    seen = _fingerprint(now)
    while seen[0]:
        both = now.union(now.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = (both.join(lowest, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        now = cut_lineage(small.select("e.u", "e.v").where("u > v").distinct())
        before, seen = seen, _fingerprint(now)
        if before == seen:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        now.select("v", "v").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    digest = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(digest), F.sum(F.shiftright(digest, 32))).first())
