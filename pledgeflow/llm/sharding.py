"""Assign documents to shards by jump consistent hashing.

A key walks through shard numbers in ever longer jumps; the last number below the
shard count is its shard. The jumps depend only on the key and the shard it stands on,
so one more shard changes the place of just those keys that jump into the new one, and
no table of ring positions is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Jumps a key can make. A walk over n shards takes about ln(n) jumps; 64 are never used up.
_JUMPS = 64


def jump_shard(key: Column | str, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key. NULL keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    column = F.col(key) if isinstance(key, str) else key

    def jump(at: Column, _: Column) -> Column:
        # Uniform in (0, 1]: the chance to jump past shard s from `at` is (at + 1) / (s + 1).
        draw = (F.pmod(F.xxhash64(column, at), F.lit(1 << 53)) + 1) / F.lit(float(1 << 53))
        landing = (at + 1) / draw
        return F.when(landing < shards, F.floor(landing)).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_JUMPS)), F.lit(0).cast("bigint"), jump).cast("int")


def with_slots(rows: DataFrame, shard: str, order: list[str], rows_per_slice: int = 1_000_000) -> DataFrame:
    """Add ``slot``: the row's number within its shard, from 0 without gaps.

    A shard is cut into slices of about ``rows_per_slice`` rows by a hash of the order
    columns; each slice is numbered by itself and starts where the one before it ends, so no
    task holds a whole shard.
    """
    total = rows.count()
    shards = max(1, rows.select(shard).distinct().count())
    slices = max(1, math.ceil(total / shards / rows_per_slice))
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = W.partitionBy(shard).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    starts = (sliced.groupBy(shard, "_slice").count()
              .withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
              .drop("count"))
    within = F.row_number().over(W.partitionBy(shard, "_slice").orderBy(*order))
    return (sliced.withColumn("_row", within)
            .join(starts, [shard, "_slice"])
            .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("bigint"))
            .drop("_slice", "_start", "_row"))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard, slot and digest of every document, and its shard if there were one more.

    ``size`` is the text's UTF-8 length (0 for NULL) plus 16 bytes of overhead. Rows with equal
    ids fall into one shard; documents without an id share a shard. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(id_col, shards).alias("shard"),
        jump_shard(id_col, shards + 1).alias("grown_shard"),
    )
    return (with_slots(rows, "shard", ["doc_id", "size", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
