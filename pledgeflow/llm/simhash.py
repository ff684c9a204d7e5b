"""Near-duplicate documents by SimHash fingerprints.

Every bit of a 64-bit fingerprint is the majority vote of the document's shingle hashes,
so similar texts get fingerprints that differ in few bits. Fingerprints are cut into
blocks; two that differ in few bits must agree on some of the blocks, so only fingerprints
that share blocks with another one are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.llm.common import cut_lineage, raw_texts
from pledgeflow.llm.components import connected_components

#: Most bits in which linked fingerprints may differ. The join below finds pairs up to this distance.
MAX_BITS = 2
_BLOCKS = 4
_PIECE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the ASCII-lower-cased words of a text; 0 without words.

    A bit is set if it is set in more than half of the shingles' 64-bit XXH64 hashes (seed 42).
    Shingles repeat as often as they occur; a shorter text is one shingle.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
        total = len(words) - shingle_words + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    votes = np.zeros(64, np.int64)
    while (piece := np.fromiter(islice(hashes, _PIECE), np.uint64)).size:
        bits = np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text",
                 carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fp): each document's fingerprint as a signed 64-bit integer, with the bigint columns named in ``carried``."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), *carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in raw_texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64)), *map(batch.column, carried)],
                                                  ["doc_id", "fp", *carried])

    return rows.mapInArrow(run, ", ".join(f"{name} bigint" for name in ("doc_id", "fp", *carried)))


def _block_keys(fp: Column) -> Column:
    """One key for each pair of the four 16-bit blocks: fingerprints 2 bits apart agree on a pair at least."""
    keys = []
    for i, pair in enumerate(combinations(range(_BLOCKS), 2)):
        mask = sum(0xFFFF << (16 * b) for b in pair)
        keys.append(F.struct(F.lit(i).alias("blocks"), fp.bitwiseAND(F.lit(_signed(mask))).alias("bits")))
    return F.array(*keys)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(fps: DataFrame) -> DataFrame:
    """Pairs (a, b) that link all fingerprints at most ``MAX_BITS`` (2) bits apart, directly or through others.

    ``fps`` has distinct fingerprints ``fp`` and a representative ``first_doc`` for each; a and b
    are representatives. Fingerprints that share a pair of blocks with another one are
    candidates. Two of them are at most two bits apart exactly if changing one bit at most in
    each makes them equal, so candidates meet at those values, and each is tied to the smallest
    one it meets. A group of m similar fingerprints thus costs 65 m rows, not m * m pairs.
    """
    keyed = fps.select("fp", "first_doc", F.explode(_block_keys(F.col("fp"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high").select("key")
    near = keyed.join(shared, "key").select("fp", "first_doc").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(_signed(1 << i)) for i in range(64)))
    met = near.select("fp", "first_doc", F.explode(F.transform(flips, lambda bit: F.col("fp").bitwiseXOR(bit))).alias("meeting"))
    lowest = (met.groupBy("meeting").agg(F.min(F.struct("first_doc", "fp")).alias("low"), F.count("*").alias("n"))
              .where("n > 1").select("meeting", "low"))
    return (met.join(lowest, "meeting")
            .where((F.col("first_doc") > F.col("low.first_doc"))
                   & (F.bit_count(F.col("fp").bitwiseXOR(F.col("low.fp"))) <= MAX_BITS))
            .select(F.col("first_doc").alias("a"), F.col("low.first_doc").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most two bits are linked; component_id is the
    smallest doc_id reachable over links. NULL and blank texts have fingerprint zero and are
    linked like others. A document without an id joins its component by its fingerprint and
    never names one, so it has a NULL component if no document with an id is in it.
    """
    every = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = cut_lineage(every.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(links(distinct))
    groups = (distinct.join(roots, distinct.first_doc == roots.node, "left")
              .select("fp", F.coalesce("root", "first_doc").alias("component_id")))
    return (every.join(groups, "fp", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Rows are told apart by id and text, so ids may repeat or be missing. A row without an id stays only if no row of its
    group has one.
    """
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    rows = cut_lineage(fingerprints(hashed, shingle_words, carried=("_text_hash",))
                       .groupBy("doc_id", "_text_hash", "fp").agg(F.count("*").alias("copies")))
    distinct = cut_lineage(rows.select("fp").distinct().withColumn("first_doc", F.col("fp")))
    roots = connected_components(links(distinct))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_text_hash", "copies"))
    kept = cut_lineage(rows.join(roots, rows.fp == roots.node, "left").groupBy(F.coalesce("root", "fp")).agg(first.alias("row"))
                       .select(F.col("row.doc_id").alias("_kept_id"), F.col("row._text_hash").alias("_kept_hash"), "row.copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_hash") == F.col("_kept_hash"))
    single = hashed.join(kept.where("copies = 1"), same, "left_semi")
    repeated = hashed.join(kept.where("copies > 1"), same, "left_semi").dropDuplicates(["doc_id", "_text_hash"])
    return single.union(repeated).drop("_text_hash")
