"""Find documents that contain passages of evaluation benchmarks.

Both sides are fingerprinted by winnowing: of the ``GRAM``-word grams inside each window of
``WINDOW`` words, the smallest hash is kept. Equal windows keep equal hashes, so every
shared passage of a whole window is found by joining the fingerprints. Hits are then
extended to the windows they stand for, which are compared word by word.

All work is done with column expressions; no Python runs on the executors.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a compared window and in the grams that are hashed.
WINDOW = 10
GRAM = 5
_SPREAD = WINDOW - GRAM + 1

#: ASCII characters that separate words: all but letters and digits.
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_SPLIT = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _trimmed(text: Column | str) -> Column:
    """The text without separators at its ends; empty if it has no word."""
    return F.btrim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(_SEPARATORS))


def words(text: Column | str) -> Column:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters; none for NULL."""
    return F.when(F.length(_trimmed(text)) > 0, F.split(_trimmed(text), _SPLIT)).otherwise(F.array().cast("array<string>"))


def _lower(text: Column) -> Column:
    """Lower-case A to Z alone."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _span(tokens: str, start: Column, length: Column) -> Column:
    return _lower(F.array_join(F.slice(F.col(tokens), start + 1, length), " "))


def _hash_of(start: Column, length: int) -> Column:
    return F.xxhash64(*(F.get("hashes", start + k) for k in range(length)))


def _fingerprint(start: Column) -> Column:
    """Smallest gram hash of the window that starts here."""
    return F.least(*(F.get("grams", start + k) for k in range(_SPREAD)))


def _hashed(rows: DataFrame, text: str) -> DataFrame:
    """Add the words, their hashes and the hash of the gram that starts at each word.

    ``lower`` also folds non-ASCII letters: the hashes only nominate.
    """
    split = rows.withColumn("tokens", words(text)).drop(text)
    hashed = split.withColumn("hashes", F.transform("tokens", lambda w: F.xxhash64(F.lower(w))))
    return hashed.withColumn("grams", F.transform("hashes", lambda _, i: _hash_of(i, GRAM)))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """(length, window, hash, items): distinct windows of the benchmark and the items that hold them."""
    hashed = _hashed(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"), "text").where("size(tokens) > 0")
    length = F.least(F.size("tokens"), F.lit(WINDOW))
    starts = hashed.withColumn("length", length).withColumn("start", F.explode(F.sequence(F.lit(0), F.size("tokens") - F.col("length"))))
    short = F.coalesce(*(F.when(F.col("length") == n, _hash_of(F.col("start"), n)) for n in range(1, WINDOW)))
    return (starts.select("item_id", "length", _span("tokens", F.col("start"), F.col("length")).alias("window"),
                          F.when(F.col("length") == WINDOW, _fingerprint(F.col("start"))).otherwise(short).alias("hash"))
            .groupBy("length", "window", "hash").agg(F.collect_set("item_id").alias("items")))


def _nominated(docs: DataFrame, windows: DataFrame, short_lengths: list[int]) -> DataFrame:
    """(doc_id, text_key, length, start, window): document windows that may occur in the benchmark.

    Only numbers and hashes are joined with the benchmark; the words come back for documents with hits.
    """
    start, size = F.col("start"), F.size("hashes")
    places = _hashed(docs, "text").withColumn("start", F.explode(F.sequence(F.lit(0), F.size("tokens") - 1))).drop("tokens")
    # A fingerprint is kept where it changes and at every sixth window, so it stands for the next few windows only.
    kept = (places.where(start <= size - WINDOW)
            .select("doc_id", "text_key", "start", F.least(start + _SPREAD - 1, size - WINDOW).alias("last"),
                    _fingerprint(start).alias("hash"), _fingerprint(start - 1).alias("before"))
            .where((start % _SPREAD == 0) | (F.col("hash") != F.col("before"))).drop("before"))
    known = windows.where(F.col("length") == WINDOW).select("hash").distinct()
    spots = (kept.join(known, "hash", "left_semi")
             .select("doc_id", "text_key", F.lit(WINDOW).alias("length"), F.explode(F.sequence(start, F.col("last"))).alias("start")))
    for n in short_lengths:
        known = windows.where(F.col("length") == n).select("hash").distinct()
        found = places.where(start <= size - n).select("doc_id", "text_key", F.lit(n).alias("length"), "start", _hash_of(start, n).alias("hash"))
        spots = spots.union(found.join(known, "hash", "left_semi").drop("hash"))
    by_text = spots.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(F.collect_set(F.struct("length", "start")).alias("spots"))
    return (docs.join(by_text, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")))
            .select("doc_id", "text_key", words("text").alias("tokens"), "spots")
            .select("doc_id", "text_key", "tokens", F.inline("spots"))
            .select("doc_id", "text_key", "length", "start", _span("tokens", start, F.col("length")).alias("window")))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, n_hit, item_ids) of the documents that contain benchmark passages.

    A word is hit if it lies in an occurrence of a window: ``WINDOW`` consecutive words of an
    item, or all words of a shorter one. ``item_ids`` lists the items with such windows, sorted as
    strings. Items and documents without words take no part; items without an id count for hits
    but are not listed. ``text_key`` is a hash of the text and tells rows with equal ids apart.
    """
    windows = _item_windows(benchmark.select("item_id", "text"))
    short = [r.length for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    nominated = _nominated(_keyed(docs, id_col, text_col).where(F.length(_trimmed("text")) > 0), windows, short)
    # Sum of the words that each span adds beyond the end of those before it.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct((a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.upto))).alias("n"),
                              F.greatest(a.upto, s.end).alias("upto")),
        lambda a: a.n)
    return (nominated.join(windows.select("length", "window", "items"), ["length", "window"])
            .groupBy("doc_id", "text_key")
            .agg(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
            .select("doc_id", "text_key", covered.cast("bigint").alias("n_hit"), "item_ids"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    hits = benchmark_hits(docs, benchmark).select(F.col("doc_id").alias("_hit_doc"), F.col("text_key").alias("_hit_key"))
    return docs.join(hits, docs["doc_id"].eqNullSafe(F.col("_hit_doc")) & (F.xxhash64(docs["text"]) == F.col("_hit_key")), "left_anti")


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its words, those hit, and a digest of the items found in it."""
    hits = benchmark_hits(docs, benchmark, id_col, text_col).withColumnsRenamed({"doc_id": "_hit_doc", "text_key": "_hit_key"})
    counted = _keyed(docs, id_col, text_col).select("doc_id", "text_key", F.size(words("text")).cast("bigint").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("_hit_doc")) & (F.col("text_key") == F.col("_hit_key")), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                    F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")))
