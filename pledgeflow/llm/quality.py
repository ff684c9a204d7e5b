"""Score the quality of documents with word vectors and a small neural network.

Words get vectors by random indexing: each has a fixed sparse random vector, and adds up those
of the words around it. A document is the mean and the spread of its words' vectors and the
share of words that return at once. A network of two layers turns that into a probability, which a
temperature fitted on rows kept out of training makes honest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.llm.common import labelled_sample, texts

_DIMENSIONS = 64
_FEATURES = 2 * _DIMENSIONS + 1
#: Words share this many vectors by hash, so the table has a fixed size of 4 MB.
_VECTORS = 1 << 14
_NEIGHBOURS = 2
_PIECE = 1 << 16
_CACHED_WORDS = 400_000
#: The table of context sums travels in this many parts of 8 KB. As many tasks add them up as the session has shuffle partitions.
_PARTS = 1024
#: Letters and digits, or other signs in a row.
_TOKENS = re.compile(r"\w+|[^\w\s]+")


class _Buckets(dict):
    """Bucket of each word, kept while there is room."""

    def __missing__(self, word: str) -> int:
        bucket = zlib.crc32(word.encode("utf-8", "replace")) % _VECTORS
        if len(self) < _CACHED_WORDS:
            self[word] = bucket
        return bucket


def _pieces(text: str, buckets: _Buckets) -> Iterator[np.ndarray]:
    """The words' buckets, some 10,000 words at a time; a piece ends between words where it can."""
    at = 0
    while at < len(text):
        end = at + _PIECE
        if end < len(text) and (blank := text.rfind(" ", at, end)) > at:
            end = blank
        words = _TOKENS.findall(text, at, end)
        yield np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))
        at = end


def index_vectors() -> np.ndarray:
    """A fixed random vector for each bucket, with four entries of 1 and four of -1."""
    draw = np.random.default_rng(5)
    places = np.argsort(draw.random((_VECTORS, _DIMENSIONS)), axis=1)
    out = np.zeros((_VECTORS, _DIMENSIONS), np.float32)
    np.put_along_axis(out, places[:, :4], 1, axis=1)
    np.put_along_axis(out, places[:, 4:8], -1, axis=1)
    return out


def context_sums(buckets: np.ndarray, index: np.ndarray, into: np.ndarray) -> None:
    """Add to each word's row of ``into`` the index vectors of the words around it."""
    around = np.zeros((len(buckets), _DIMENSIONS), np.float32)
    vectors = index[buckets]
    for step in range(1, _NEIGHBOURS + 1):
        around[step:] += vectors[:-step]
        around[:-step] += vectors[step:]
    order = np.argsort(buckets, kind="stable")
    sorted_buckets = buckets[order]
    first = np.flatnonzero(np.r_[True, sorted_buckets[1:] != sorted_buckets[:-1]])
    into[sorted_buckets[first]] += np.add.reduceat(around[order], first, axis=0)


def pooled(text: str, vectors: np.ndarray, buckets: _Buckets) -> np.ndarray:
    """Mean and standard deviation of the word vectors of a whole text, and how often a word returns at once; zeros without words."""
    total, squares, returns, count = np.zeros(_DIMENSIONS), np.zeros(_DIMENSIONS), 0, 0
    for piece in _pieces(text, buckets):
        rows = vectors[piece]
        total += rows.sum(axis=0)
        squares += np.einsum("ij,ij->j", rows, rows)
        returns += np.count_nonzero((piece[2:] == piece[1:-1]) | (piece[2:] == piece[:-2]))
        count += len(piece)
    mean = total / max(1, count)
    deviation = np.sqrt(np.maximum(0, squares / max(1, count) - mean * mean))
    return np.r_[mean, deviation, returns / max(1, count)].astype(np.float32)


class QualityNetwork:
    """Two layers: tanh units over standardized features, then a logistic output."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int = 32, steps: int = 1500):
        draw = np.random.default_rng(3)
        self.shift, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.shift) / self.scale
        kept_out = draw.random(len(x)) < 0.2
        if len(set(y[kept_out])) < 2:
            kept_out[:] = False
        self.layers = [draw.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, 0.1, hidden), np.zeros(1)]
        self.temperature = 1.0
        self._fit(x[~kept_out], y[~kept_out], weight[~kept_out], steps, draw)
        if kept_out.any():
            self._calibrate(x[kept_out], y[kept_out], weight[kept_out])

    def _logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh(x @ a + b) @ c + d[0]

    def _fit(self, x, y, weight, steps, draw) -> None:
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.layers]
        for step in range(1, steps + 1):  # Adam on small batches
            rows = draw.integers(0, len(x), min(len(x), 256))
            a, b, c, d = self.layers
            inner = np.tanh(x[rows] @ a + b)
            error = weight[rows] / weight[rows].sum() * (1 / (1 + np.exp(-(inner @ c + d[0]))) - y[rows])
            back = np.outer(error, c) * (1 - inner * inner)
            slopes = [x[rows].T @ back + 1e-3 * a, back.sum(axis=0), inner.T @ error + 1e-3 * c, error.sum(keepdims=True)]
            for p, g, m in zip(self.layers, slopes, moments):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                p -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)

    def _calibrate(self, x, y, weight) -> None:
        """The temperature with the smallest loss on rows that were kept out of training."""
        logits = self._logits(x)
        loss = lambda t: float(weight @ np.logaddexp(0, np.where(y > 0.5, -1, 1) * logits / t))
        self.temperature = min(np.geomspace(0.25, 8, 61), key=loss)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of pooled vectors."""
        return 1 / (1 + np.exp(-np.clip(self._logits((x - self.shift) / self.scale) / self.temperature, -30, 30)))


def _context_table(docs: DataFrame) -> np.ndarray:
    """Context sums of all texts. Each task sends one table of 8 MB into the shuffle; the driver receives one table in all."""
    index = index_vectors()
    part_type = "part int, sums binary"

    def rows(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([values.tobytes()], pa.binary())], ["part", "sums"])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The sums are whole numbers, so in double precision they do not depend on how texts are dealt to tasks.
        sums, buckets = np.zeros((_VECTORS, _DIMENSIONS)), _Buckets()
        for batch in batches:
            for text in texts(batch):
                for piece in _pieces(text, buckets):
                    if len(piece) > _NEIGHBOURS:
                        context_sums(piece, index, sums)
        yield from rows(dict(enumerate(np.split(sums, _PARTS))))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("sums")):
                sums[part] = sums.get(part, 0) + np.frombuffer(values.as_buffer(), np.float64)
        yield from rows(sums)

    total = np.zeros((_PARTS, _VECTORS // _PARTS * _DIMENSIONS))
    for row in docs.select("text").mapInArrow(contexts, part_type).repartition("part").mapInArrow(added, part_type).collect():
        total[row.part] += np.frombuffer(row.sums, np.float64)
    return total.reshape(index.shape)


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> tuple[np.ndarray, QualityNetwork | None]:
    """Word vectors from all texts, and a network from about ``per_label`` labelled texts of each label.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1); rows without id or label teach
    the network nothing. The driver receives 8 MB of context sums and 0.5 KB for each sampled text.
    With fewer than two labels there is no network, and every text scores 0.5.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = labelled_sample(known, "quality", "doc_id", per_label)  # bounded, so it can be broadcast
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality", "weight").repartition(8, "doc_id").cache()
    total = _context_table(docs)
    vectors = (index_vectors() / np.sqrt(8) + total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)).astype(np.float32)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), batch.column("weight"),
                 pa.array([pooled(t, vectors, buckets).tobytes() for t in texts(batch)], pa.binary())], ["doc_id", "quality", "weight", "x"])

    rows = sorted(tuple(r) for r in sample.mapInArrow(features, "doc_id bigint, quality int, weight double, x binary").collect())
    sample.unpersist()
    if len({r[1] for r in rows}) < 2:
        return vectors, None
    x = np.frombuffer(b"".join(r[3] for r in rows), np.float32).reshape(len(rows), -1)
    return vectors, QualityNetwork(x, np.array([r[1] for r in rows], float), np.array([r[2] for r in rows]))


def score(text: Column | str, spark: SparkSession, model: tuple[np.ndarray, QualityNetwork | None]) -> Column:
    """The probability of label 1 for each whole text. NULL reads as the empty text."""
    shared, network = spark.sparkContext.broadcast(model[0]), model[1]

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets, vectors = _Buckets(), shared.value
        for column in columns:
            x = np.array([pooled(t.as_py() or "", vectors, buckets) for t in column]).reshape(len(column), _FEATURES)
            yield pa.array(network.score(x) if network else np.full(len(x), 0.5), pa.float64())

    return F.arrow_udf(run, "double")(text)
