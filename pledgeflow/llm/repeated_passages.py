"""Remove passages that also occur in an earlier document.

A passage counts as repeated when a window of ``window`` consecutive words also starts in a
document with a smaller id. Shuffling every window of the corpus would move several times
its size, so windows grow level by level: half-length windows first, and only those that
repeat are extended to the full length.

At the first level a document offers only anchors: of the half-length windows inside each full
window, the one with the smallest hash. Equal full windows choose equal anchors, so none
is missed, and about one word in fourteen starts an anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.llm.common import cut_lineage, raw_texts, stored

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring spans from the hashes of each."""
    x = (a ^ (a >> np.uint64(29))) * _MIX + b
    return (x ^ (x >> np.uint64(32))) * _MIX


def window_hashes(words: list[bytes], length: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``length`` consecutive words, built by doubling the span hashed so far."""
    import xxhash

    if len(words) < length:
        return np.empty(0, np.uint64)
    span = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words))
    starts = len(words) - length + 1
    done, total, size = 0, None, 1
    while True:
        if length & size:
            part = span[done : done + starts]
            total = part if total is None else _mix(total, part)
            done += size
        if done == length:
            return total
        span = _mix(span[:-size], span[size:])
        size *= 2


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``width`` neighbours.

    In a run of equal hashes (one word repeated) only every ``width // 2``-th position and the last are kept,
    so that each ``width`` neighbours still hold one.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    lowest = _sliding(hashes, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(padded, width, np.maximum) == hashes)
    same = np.zeros(len(chosen) + 1, bool)
    same[1:-1] = (np.diff(chosen) == 1) & (hashes[chosen[1:]] == hashes[chosen[:-1]])
    order = np.arange(len(chosen))
    since = order - np.maximum.accumulate(np.where(same[:-1], 0, order))
    return chosen[(since % max(1, width // 2) == 0) | ~same[1:]]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _offers(docs: DataFrame, window: int) -> DataFrame:
    """(key, more, doc_id, text_key, at): the anchors of each text, and at -1 the whole text by a hash of 128 bits."""
    half = (window + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            keys, more, places, rows = [], [], [], []
            for i, text in enumerate(raw_texts(batch)):
                words = text.split()
                if len(words) < window:
                    continue
                hashes = window_hashes(words, half)
                at = anchors(hashes, window - half + 1)
                whole = np.frombuffer(xxhash.xxh128_digest(b" ".join(words)), np.uint64)
                keys += [whole[:1], hashes[at]]
                more += [whole[1:], np.zeros(len(at), np.uint64)]
                places += [np.array([-1]), at]
                rows.append(np.full(len(at) + 1, i))
            if rows:
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [_signed(np.concatenate(keys)), _signed(np.concatenate(more)), batch.column("doc_id").take(row), batch.column("text_key").take(row),
                     pa.array(np.concatenate(places).astype(np.int32))], ["key", "more", "doc_id", "text_key", "at"])

    return docs.mapInArrow(run, "key bigint, more bigint, doc_id bigint, text_key bigint, at int")


def _windows(candidates: DataFrame, window: int) -> DataFrame:
    """(key, more, doc_id, text_key, starts): the full windows around each document's repeated anchors.

    ``key`` and ``more`` are independent hashes, 96 bits together. ``starts`` lists where the window
    starts in the document.
    """
    half = (window + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(raw_texts(batch)):
                words = text.split()
                last = len(words) - window
                at = np.asarray(batch.column("at")[i].values)
                near = np.zeros(last + 2, np.int64)
                np.add.at(near, np.maximum(at - (window - half), 0), 1)
                np.add.at(near, np.minimum(at, last) + 1, -1)
                starts = np.flatnonzero(np.cumsum(near[:-1]) > 0)
                key = window_hashes(words, window)[starts]
                more = (window_hashes(words, window, seed=7)[starts] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                order = np.lexsort((more, key))
                key, more, starts = key[order], more[order], starts[order]
                first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (more[1:] != more[:-1])])
                same = pa.ListArray.from_arrays(pa.array(np.r_[first, len(starts)].astype(np.int32)), pa.array(starts.astype(np.int32)))
                row = pa.array(np.full(len(first), i))
                yield pa.RecordBatch.from_arrays(
                    [_signed(key[first]), pa.array(more[first]), batch.column("doc_id").take(row),
                     batch.column("text_key").take(row), same], ["key", "more", "doc_id", "text_key", "starts"])

    return candidates.select("doc_id", "text_key", "text", "at").mapInArrow(
        run, "key bigint, more int, doc_id bigint, text_key bigint, starts array<int>")


def _digests(docs: DataFrame, window: int) -> DataFrame:
    """Word counts and the hash of the kept words; ``starts`` holds the first words of windows to remove."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, gone, hashes = [], [], []
            for i, text in enumerate(raw_texts(batch)):
                words = text.split()
                removed = 0
                if (starts := batch.column("starts")[i]).is_valid:
                    cover = np.zeros(len(words) + 1, np.int64)
                    at = np.asarray(starts.values)
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + window, -1)
                    keep = np.cumsum(cover[:-1]) == 0
                    removed = len(words) - int(keep.sum())
                    words = [words[k] for k in np.flatnonzero(keep)]
                totals.append(len(words) + removed)
                gone.append(removed)
                hashes.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(hashes, pa.string())], ["doc_id", "text_key", "n_words", "n_removed", "kept_sha256"])

    return docs.mapInArrow(run, "doc_id bigint, text_key bigint, n_words bigint, n_removed bigint, kept_sha256 string")


def repeated_offers(offers: DataFrame) -> DataFrame:
    """The offers that several documents make, with the ``first`` of these. Whole texts are only compared with whole texts."""
    offers = offers.withColumn("whole", F.col("at") < 0)
    keys = ["key", "more", "whole"]
    # Written first, so that the join below shuffles both sides and Spark can split a passage found everywhere.
    repeats = cut_lineage(offers.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                          .where("first < last").select(*keys, "first"))
    return offers.join(repeats, keys)


def repeated_windows(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Candidate documents with text, the window starts to remove from them, and exact copies.

    ``docs`` has doc_id, text_key (a hash of the text) and text.
    """
    again = repeated_offers(stored(_offers(docs.where("doc_id is not null"), window), "repeated_passages"))
    # A copy of an earlier text goes as a whole, and all its windows also start in the earlier one.
    copies = again.where("at = -1 and first < doc_id").select("doc_id", "text_key").distinct()
    survivors = (again.where("at >= 0").join(copies, ["doc_id", "text_key"], "left_anti")
                 .groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("at")))
    candidates = stored(docs.join(survivors, ["doc_id", "text_key"])
                        .select("doc_id", "text_key", "text", "at"), "repeated_passages")
    found = _windows(candidates, window)
    first = cut_lineage(found.groupBy("key", "more").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .where("first < last").select("key", "more", "first"))
    starts = (found.join(first, ["key", "more"]).where("first < doc_id")
              .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("starts")).alias("starts")))
    return candidates, starts, copies


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256): what is left of each text without repeated passages.

    Words are separated by ASCII white space and compared unchanged. Every word covered by a
    window that also starts in a document with a smaller id is removed; windows are judged on
    the texts as given. Texts shorter than a window, NULL texts and rows without an id keep all
    words. Rows that share an id are judged together and never against each other.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_key"))
    candidates, starts, copies = repeated_windows(rows, window)
    cut = _digests(candidates.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", "text")
                   .join(starts, ["doc_id", "text_key"]), window)
    whole = _digests(rows.select("doc_id", "text_key", "text", F.lit(None).cast("array<int>").alias("starts")), window)
    empty = hashlib.sha256(b"").hexdigest()
    changed = (cut.select("doc_id", "text_key", F.col("n_removed").alias("gone"), F.col("kept_sha256").alias("left"))
               .union(copies.select("doc_id", "text_key", F.lit(None).cast("bigint"), F.lit(empty))))
    return (whole.join(changed, ["doc_id", "text_key"], "left")
            .select("doc_id", "n_words",
                    F.when(F.col("left").isNull(), F.lit(0)).otherwise(F.coalesce("gone", "n_words")).cast("bigint").alias("n_removed"),
                    F.coalesce("left", "kept_sha256").alias("kept_sha256")))
