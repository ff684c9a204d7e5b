"""Write a corpus as token ids in Arrow stream files and read documents back from them.

Documents are laid end to end in ascending id order and cut into sequences of equal length.
A file holds record batches with two fixed-size-list columns, ``ids`` and ``mask``; the mask
is false only in the padding of a file's last sequence. As every batch but the last has the same
number of sequences, a token's place follows from its number alone, and a memory-mapped
reader takes any sequence without copying or decoding the file.

Files are named by attempt and listed in an index that Spark writes when a task succeeds, so
a repeated or lost task leaves at worst a file that no index row names.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pledgeflow.llm.common import stored, texts
from pledgeflow.plans.workspace import new_run_dir

SEQUENCE_TOKENS = 2048
#: Sequences in a record batch; also the unit in which a writer holds tokens.
BATCH_SEQUENCES = 64
#: Words that an encoder remembers in each Python worker, about 150 MB. Frequent words come early and so are among them.
_CACHED_WORDS = 700_000


class WordEncoder:
    """Token ids of each word as little-endian bytes, kept once encoded while there is room.

    Right for tokenizers that never join characters across a space or line feed, nor letters with
    the mark after them, and that fold case, such as lower-case BPE with word ends.
    """

    #: Latin letters whose lower case is one letter, and perhaps a mark.
    _PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")

    def __init__(self, tokenizer, dtype: np.dtype):
        self.tokenizer, self.dtype = tokenizer, dtype
        self.known: dict[str, bytes] = {}
        suffix, vocabulary = getattr(tokenizer.model, "end_of_word_suffix", None), tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # tokens that end a word
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.marks = {mark: self._whole(mark) for mark in ("", *".,;:!?")}

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()

    def _stems(self, stems: list[str]) -> list[bytes]:
        """Ids of words of letters, which the tokenizer gets as one text because each call has its cost."""
        if not stems:
            return []
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, self.dtype)
        ends = np.flatnonzero(self.closing[ids]) + 1
        if len(ends) != len(stems):
            return [self._whole(stem) for stem in stems]
        packed, ends = ids.tobytes(), (ends * self.dtype.itemsize).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that are not kept yet, and of those that they are made from."""
        found, plain = {}, []
        for word in words:
            if match := self._PLAIN.fullmatch(word):
                plain.append((word, match[1].lower(), match[2]))
            else:
                found[word] = self._whole(word)
        stems = list({stem for _, stem, _ in plain}.difference(self.known))
        found.update(zip(stems, self._stems(stems)))
        for word, stem, mark in plain:
            found[word] = (found[stem] if stem in found else self.known[stem]) + self.marks[mark]
        return found

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        found = self._learn(new) if (new := set(words).difference(self.known)) else {}
        self.known.update(found)
        ids = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > _CACHED_WORDS:
            for word in found:
                del self.known[word]
        return ids


class SequenceWriter:
    """Cuts a run of token ids into sequences and writes them to one Arrow stream file."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        from pyarrow import fs

        self.length, self.dtype = length, dtype
        self.width = length * BATCH_SEQUENCES
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        store, inner = fs.FileSystem.from_uri(path)
        self.sink = store.open_output_stream(inner)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0

    def add(self, ids: np.ndarray) -> int:
        """Append ids; returns the number of ids before them in this file."""
        first = self.written + self.held
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.width:
            joined = np.concatenate(self.waiting)
            whole = self.held // self.width * self.width
            for at in range(0, whole, self.width):
                self._batch(joined[at : at + self.width])
            self.waiting, self.held = [joined[whole:].copy()], self.held - whole
        return first

    def _batch(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.length)
        padded = np.zeros(rows * self.length, self.dtype)
        padded[: len(ids)] = ids
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (padded, np.arange(len(padded)) < len(ids))]
        self.stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.written += len(ids)

    def close(self) -> None:
        if self.held:
            self._batch(np.concatenate(self.waiting))
        self.stream.close()
        self.sink.close()


def read_sequences(path: str) -> pa.Table:
    """The sequences of one file; local files are mapped into memory, not copied."""
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(path)
    source = pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner)
    return pa.ipc.open_stream(source).read_all()


def tokens_between(table: pa.Table, first: int, count: int) -> Iterator[np.ndarray]:
    """Views of ``count`` token ids from number ``first`` on, in one piece for each batch they touch."""
    ids = table.column("ids")
    width = ids.type.list_size * BATCH_SEQUENCES
    while count:
        batch, at = divmod(first, width)
        piece = ids.chunk(batch).flatten().to_numpy(zero_copy_only=True)[at : at + count]
        yield piece
        first, count = first + len(piece), count - len(piece)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None, files: int | None = None,
                      length: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize all texts, write them below ``folder`` and return the index of documents.

    The index has doc_id, file, part (order of the files), first (ids before the document in its
    file) and n_tokens, which counts the ``end_id`` that closes every document. NULL texts are empty.
    Rows with equal ids stand next to each other; rows without an id come first. ``folder`` must be storage
    that all executors share; by default a new one is made. ``files`` defaults to the session's
    shuffle partitions.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token_files")
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    dtype = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    # A broadcast value lives as long as its Python worker, so the tasks of a worker share one encoder.
    shared = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from pyspark import TaskContext

        writer, kept = None, shared.value
        if "encoder" not in kept:
            kept["encoder"] = WordEncoder(kept["tokenizer"], dtype)
        part = TaskContext.get().partitionId()
        for batch in batches:
            if writer is None:
                store, inner = fs.FileSystem.from_uri(folder)
                store.create_dir(inner, recursive=True)
                path = os.path.join(folder, f"part-{part:06d}-{uuid.uuid4().hex}.arrow")
                writer = SequenceWriter(path, dtype, length)
            firsts, counts = [], []
            for text in texts(batch):
                ids = np.append(np.frombuffer(kept["encoder"].encode(text), dtype), dtype.type(end_id))
                firsts.append(writer.add(ids))
                counts.append(len(ids))
            rows = len(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([path] * rows), pa.array([part] * rows, pa.int32()), pa.array(firsts, pa.int64()),
                 pa.array(counts, pa.int64())], ["doc_id", "file", "part", "first", "n_tokens"])
        if writer is not None:
            writer.close()

    ordered = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(run, "doc_id bigint, file string, part int, first bigint, n_tokens bigint"), "token_index")


def read_token_report(index: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from its file.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row for each file
    starts = (index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, table = None, None
        for batch in batches:
            sums = []
            for path, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if path != opened:
                    opened, table = path, read_sequences(path)
                check = 0
                for piece in tokens_between(table, first, count):
                    check = zlib.crc32(piece.astype("<u4"), check)
                sums.append(check)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "part", "first", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "part", "first", "n_tokens", "ids_crc32"])

    read = index.mapInArrow(run, "doc_id bigint, part int, first bigint, n_tokens bigint, ids_crc32 bigint")
    return (read.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))
