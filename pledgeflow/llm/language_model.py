"""Score texts by a hidden Markov language model that is trained on the corpus itself.

A text is its lower-case words followed by an end mark. Each token is drawn from the current hidden
state, and the state moves on after every token. Words that make up at least ``COMMON_SHARE`` of all
tokens, of which there can only be ``1 / COMMON_SHARE``, are symbols of their own. All others share
one of 256 symbols with words of the same ending, and within it a word's probability follows from
its count. All words are counted, however rare, by a Spark aggregate.

The states are trained by the Baum-Welch algorithm: every task computes the expected counts of its
documents, Spark adds them up by symbol, and the next pass starts from the sums. The first pass starts
from the frequent words that occur together. That start and every pass read all training documents.

Missing and empty texts consist of the end mark. Rows may repeat; each is scored. Without training texts
every word is unknown.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pledgeflow.llm.common import stored

#: Words with at least this share of all tokens get a symbol, and with it probabilities, of their own.
COMMON_SHARE = 2.0**-18
#: The counts of words with at least this share are known to every task. Those of rarer words are joined.
LISTED_SHARE = 2.0**-21
STATES = 16
#: Passes of the Baum-Welch algorithm over the training documents.
PASSES = 9
#: The most frequent symbols, from whose common occurrence the states start.
_FREQUENT = 256
_ENDINGS = 256
#: Documents that go through the recursion side by side, and the most tokens they may have together.
_SIDE_BY_SIDE = 2048
_TOKENS_HELD = 1 << 19
#: Bytes of text whose words are counted together, and whose words are encoded together.
_BYTES_COUNTED = 1 << 24
_BYTES_ENCODED = 1 << 23
#: Rows of a matrix that are added up together.
_ROWS_TOGETHER = 64
#: Tokens whose states are turned from rows into columns together, few enough for the processor's cache.
_ROWS_TURNED = 2048


def _pieces(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about so many bytes, or single rows, so that long texts do not fill the memory together."""
    rows = max(1, len(batch) * size // max(1, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def tokens(batch: pa.RecordBatch) -> pa.ListArray:
    """Each text's words between ASCII blanks, A-Z in lower case, and the end mark: the empty word."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
    # A blank at the end leaves one empty word behind it; an empty text is one already.
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " ")))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in _pieces(whole, _BYTES_COUNTED)):
            words, n = tokens(batch).flatten().value_counts().flatten()
            yield pa.RecordBatch.from_arrays([words.cast(pa.binary()), n], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _endings(words: pa.Array) -> np.ndarray:
    """The group of each word, by its last two bytes."""
    ends = pc.binary_slice(words, -2).dictionary_encode()
    groups = np.array([zlib.crc32(end) % _ENDINGS for end in ends.dictionary.to_pylist()], np.int64)
    return groups[ends.indices.to_numpy()]


@dataclass
class Vocabulary:
    """What is known of all words: totals, the listed words and the size of each ending's group."""

    total: int
    distinct: int
    listed: pa.Array  # first the common words, in the order of their symbols
    listed_counts: np.ndarray
    n_common: int
    counts: np.ndarray  # occurrences by symbol
    sizes: np.ndarray  # distinct words by symbol


def vocabulary(words: DataFrame) -> Vocabulary:
    """Collects the listed words, whose number is bounded, and sums over all that are not common."""
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = F.col("n") >= total * COMMON_SHARE
    listed = words.where(F.col("n") >= total * LISTED_SHARE).withColumn("rare", ~common).toPandas().sort_values(["rare", "word"])
    n_common = int((~listed["rare"].astype(bool)).sum())
    ending = F.crc32(F.expr("substring(word, -2, 2)")) % _ENDINGS
    rest = words.where(~common).groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("size")).collect()
    counts, sizes = np.zeros((2, n_common + _ENDINGS))
    counts[:n_common], sizes[:n_common] = listed["n"][:n_common], 1
    for group in rest:
        counts[n_common + group.ending], sizes[n_common + group.ending] = group.n, group["size"]
    return Vocabulary(total, distinct, pa.array(map(bytes, listed["word"]), pa.binary()), listed["n"].to_numpy(float), n_common, counts, sizes)


def _packed(symbols: int) -> np.dtype:
    """Smallest type for the numbers of so many symbols. Spark handles packed texts faster than arrays."""
    return np.dtype("<u2" if symbols <= 1 << 16 else "<u4")


def encode(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Each text as symbols, and the words whose count is still to be looked up, beside the other columns of the table."""
    n_common, n_listed = vocab.n_common, len(vocab.listed)
    # By place in the list; the last value stands for words that are not in it.
    symbol = np.concatenate([np.arange(n_common), n_common + _endings(vocab.listed[n_common:]), [0]])
    log_count = np.append(np.log10(vocab.listed_counts + 1), 0)
    log_in_group = np.where(np.arange(n_listed + 1) < n_common, 0, log_count)
    packed = _packed(len(vocab.counts))
    kept = [c for c in docs.columns if c != "text"]
    added = "symbols binary, n_listed bigint, log_counts double, log_in_groups double, rare array<struct<word: binary, n: bigint>>"
    schema = T.StructType([docs.schema[c] for c in kept] + T.StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in _pieces(whole, _BYTES_ENCODED)):
            split = tokens(batch)
            words, lengths = split.flatten().cast(pa.binary()), split.value_lengths().to_numpy()
            text = np.repeat(np.arange(len(batch)), lengths)
            place = pc.fill_null(pc.index_in(words, value_set=vocab.listed), n_listed).to_numpy()
            unusual = np.flatnonzero(place == n_listed)
            rare = words.take(pa.array(unusual))
            symbols = symbol[place]
            symbols[unusual] = n_common + _endings(rare)
            rare = rare.dictionary_encode()
            pairs, n = np.unique(text[unusual] * len(rare.dictionary) + rare.indices.to_numpy(), return_counts=True)
            of_text, word = np.divmod(pairs, max(1, len(rare.dictionary)))
            counted = pa.StructArray.from_arrays([rare.dictionary.take(pa.array(word)), pa.array(n, pa.int64())], ["word", "n"])
            ends = pa.array(np.searchsorted(of_text, np.arange(len(batch) + 1)), pa.int32())
            bounds = np.concatenate([[0], np.cumsum(lengths)]) * packed.itemsize
            encoded = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(symbols.astype(packed))])
            found = lengths - np.bincount(text[unusual], minlength=len(batch))
            logs = [pa.array(np.bincount(text, values[place], len(batch))) for values in (log_count, log_in_group)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), encoded, pa.array(found, pa.int64()), *logs,
                                              pa.ListArray.from_arrays(ends, counted)], schema.names)

    return docs.mapInArrow(run, schema)


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of each next state, and of each symbol (rows) in each state (columns)."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @cached_property
    def top(self) -> np.ndarray:
        """Each symbol's probability in the state that favours it most."""
        return self.emit.max(axis=1)

    @cached_property
    def relative(self) -> np.ndarray:
        """Each symbol's probabilities relative to that one."""
        return self.emit / self.top[:, None]

    @classmethod
    def from_counts(cls, counts: np.ndarray, usual: np.ndarray) -> HiddenMarkovModel:
        """Counts by symbol, then by state before, then of the first state. ``usual`` holds the symbols' overall shares."""
        states = counts.shape[1]
        seen, moves, first = counts[: -states - 1], counts[-states - 1 : -1], counts[-1]
        emit = (seen + 50 * usual[:, None]) / (seen.sum(axis=0) + 50)
        return cls((first + 1) / (first + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emit)


def _side_by_side(batches: Iterator[pa.RecordBatch], packed: np.dtype) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Texts of similar length together: (batch, their places in it, their lengths, their symbols)."""
    for batch in batches:
        texts = [np.frombuffer(text.as_buffer(), packed) for text in batch.column("symbols")]
        lengths = np.array([len(text) for text in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths[order])
        at = held = 0
        while at < len(order):
            some = order[at : min(at + _SIDE_BY_SIDE, max(at + 1, np.searchsorted(ends, held + _TOKENS_HELD, side="right")))]
            yield batch, some, lengths[some], [texts[i] for i in some]
            at += len(some)
            held = ends[at - 1]


class _Recursion:
    """Scaled forward and backward recursion over several texts at a time, longest first.

    Arrays hold the first tokens of all texts, then the second tokens, and so on, so that each step
    is one product of small matrices. Emissions are relative to the state that favours the symbol most.
    They then shrink the sums so little that every second step can go without scaling.
    """

    def __init__(self, model: HiddenMarkovModel, lengths: np.ndarray, texts: list[np.ndarray]):
        self.model = model
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts with a token at each place
        self.start = np.concatenate([[0], np.cumsum(running)])
        self.symbol = np.empty(self.start[-1], np.intp)
        for n, symbols in enumerate(texts):
            self.symbol[self.start[: len(symbols)] + n] = symbols
        self.forward = model.relative.take(self.symbol, axis=0)  # the emissions, until their step comes
        self.scale = np.ones(len(self.symbol), self.forward.dtype)
        ones, bounds = np.ones_like(model.first), self.start.tolist()
        now = self.forward[: bounds[1]]
        now *= model.first
        for step, (a, b) in enumerate(zip(bounds[1:], bounds[2:])):
            before, now = now[: b - a], self.forward[a:b]
            now *= np.dot(before, model.move)
            if step % 2:
                now /= np.dot(now, ones, out=self.scale[a:b])[:, None]
        self.left = self.forward[self.start[lengths - 1] + np.arange(len(lengths))] @ ones  # what the scales leave of each text's probability

    def log_likelihoods(self) -> np.ndarray:
        """log10 probability of each text's symbols."""
        text = np.arange(self.start[-1]) - np.repeat(self.start[:-1], np.diff(self.start))
        return np.bincount(text, np.log10(self.scale) + np.log10(self.model.top)[self.symbol]) + np.log10(self.left)

    def expected_counts(self) -> np.ndarray:
        """Expected counts as ``HiddenMarkovModel.from_counts`` takes them."""
        model, bounds = self.model, self.start.tolist()
        back, moves = np.ascontiguousarray(model.move.T), np.zeros_like(model.move, dtype=float)
        shares = model.relative.take(self.symbol, axis=0)  # the emissions, until their step comes
        backward = np.repeat(1 / self.left[:, None], len(back), axis=1)  # by text; it stays so until the text's last token
        after = shares[:0]
        for step in range(len(bounds) - 2, -1, -1):
            a, b = bounds[step : step + 2]
            forward, now = self.forward[a:b], shares[a:b]
            if len(after):
                moves += np.dot(forward[: len(after)].T, after)
                np.dot(after, back, out=backward[: len(after)])
            after = now * backward[: b - a]
            if step and step % 2 == 0:
                after /= self.scale[a:b, None]
            np.multiply(forward, backward[: b - a], out=now)
        states = np.empty(shares.shape[::-1], shares.dtype)
        for at in range(0, len(shares), _ROWS_TURNED):
            states[:, at : at + _ROWS_TURNED] = shares[at : at + _ROWS_TURNED].T
        seen = np.stack([np.bincount(self.symbol, s, len(model.emit)) for s in states], axis=1)
        return np.vstack([seen, model.move * moves, states[:, : bounds[1]].sum(axis=1)])


def _add_up(encoded: DataFrame, packed: np.dtype, count: Callable[[np.ndarray, list[np.ndarray]], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum of the matrices that ``count`` makes of the lengths and symbols of all texts, a few side by side."""
    columns = "at int, sums binary"

    def blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = [block.astype(np.float32).tobytes() for block in sums.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(values, pa.binary())], ["at", "sums"])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for _, _, lengths, texts in _side_by_side(batches, packed):
            counts += count(lengths, texts)
        yield blocks({at: counts[at : at + _ROWS_TOGETHER] for at in range(0, len(counts), _ROWS_TOGETHER)})

    def of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, values in zip(batch.column("at").to_pylist(), batch.column("sums").to_pylist()):
                sums[at] = sums.get(at, 0.0) + np.frombuffer(values, np.float32).astype(float)
        yield blocks(sums)

    total = np.zeros(shape)
    for block in encoded.select("symbols").mapInArrow(of_task, columns).repartition("at").mapInArrow(of_all, columns).collect():
        total[block["at"] : block["at"] + _ROWS_TOGETHER] = np.frombuffer(block.sums, np.float32).reshape(-1, shape[1])
    return total


def _one_pass(encoded: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Expected counts of all given texts under the model."""
    size, states = model.emit.shape
    light = HiddenMarkovModel(*(x.astype(np.float32) for x in (model.first, model.move, model.emit)))
    return _add_up(encoded, _packed(size), lambda lengths, texts: _Recursion(light, lengths, texts).expected_counts(), (size + states + 1, states))


def _first_counts(encoded: DataFrame, usual: np.ndarray, states: int) -> np.ndarray:
    """Start each state from the company of one frequent word, chosen to be unlike those before it; states tend to stay."""
    frequent = np.argsort(-usual, kind="stable")[:_FREQUENT]
    size = len(frequent)
    place = np.full(len(usual), size)
    place[frequent] = np.arange(size)

    def together(_: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
        shares = np.array([np.bincount(place[s], minlength=size + 1)[:size] / len(s) for s in texts])
        return shares.T @ shares

    company = _add_up(encoded, _packed(len(usual)), together, (size, size))
    company = company[company.any(axis=1)]
    shares = company / company.sum(axis=1, keepdims=True)
    roots = np.sqrt(shares)
    picked, nearest = [], np.zeros(len(shares))
    while len(picked) < min(states, len(shares)):
        picked.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, roots @ roots[picked[-1]])
    seen = np.tile(usual, (states, 1))
    seen[: len(picked), frequent] = shares[picked] * usual[frequent].sum()
    return np.vstack([1000 * seen.T, np.eye(states) * 80 * states, np.ones(states)])


def train(encoded: DataFrame, vocab: Vocabulary, states: int = STATES, passes: int = PASSES) -> HiddenMarkovModel:
    """Fit the states to encoded texts. Every pass reads all of them."""
    usual = (vocab.counts + 1) / (vocab.counts + 1).sum()
    model = HiddenMarkovModel.from_counts(_first_counts(encoded, usual, states), usual)
    for _ in range(passes):
        model = HiddenMarkovModel.from_counts(_one_pass(encoded, model), usual)
    return model


def _likelihoods(encoded: DataFrame, model: HiddenMarkovModel, vocab: Vocabulary) -> DataFrame:
    """Each row's log10 probability without the counts of its rare words."""
    within = np.log10(vocab.counts + vocab.sizes + 1)
    within[: vocab.n_common] = 0
    packed = _packed(len(vocab.counts))
    kept = [c for c in encoded.columns if c not in ("symbols", "rare")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some, lengths, texts in _side_by_side(batches, packed):
            found = _Recursion(model, lengths, texts).log_likelihoods() - [within[s].sum() for s in texts]
            rest = [batch.column(c).take(pa.array(some)) for c in kept]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(lengths, pa.int64()), pa.array(found, pa.float64())], schema.names)

    schema = T.StructType([encoded.schema[c] for c in kept] + T.StructType.fromDDL("n_tokens bigint, log_model double").fields)
    return encoded.select(*kept, "symbols").mapInArrow(run, schema)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under a model of those where ``training`` is true.

    Returns doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens, ``base_score`` (words
    drawn by their smoothed counts alone) and ``score`` (the hidden Markov model).
    """
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    words = stored(count_words(rows.where("training")), "language_model")
    vocab = vocabulary(words)
    encoded = stored(encode(rows.withColumn("row", F.monotonically_increasing_id()), vocab), "language_model")
    model = train(encoded.where("training"), vocab)
    rare = (encoded.select("row", F.inline("rare")).join(words.withColumnRenamed("n", "count"), "word", "left").groupBy("row")
            .agg(F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_logs"), F.sum(F.when(F.col("count").isNotNull(), F.col("n"))).alias("rare_known")))
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    smoothed = float(np.log10(vocab.total + vocab.distinct + 1))
    return (_likelihoods(encoded, model, vocab).join(rare, "row", "left")
            .select("doc_id", "training", "n_tokens", (F.col("n_listed") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(vocab.total).cast("bigint").alias("train_tokens"), (log_counts - F.col("n_tokens") * smoothed).alias("base_score"),
                    (F.col("log_model") + F.col("log_in_groups") + F.coalesce("rare_logs", F.lit(0.0))).alias("score")))
