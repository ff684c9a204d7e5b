"""Identify the language of documents in two steps: family first, then language.

A text becomes a vector of hashed counts of its letters, letter pairs and triples. Linear
support vector machines, one for each pair of classes, vote for a language family; those of
the chosen family then vote for a language. Related languages are thus told apart by machines
that never saw the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.llm.common import labelled_sample, texts

UNDETERMINED = "und"
_DIMENSIONS = 2048
_PIECE = 1 << 18

#: Language families by ISO 639-1 code. Other labels form one family of their own.
FAMILIES = {
    "Germanic": "en de nl af da sv no nb nn is fy lb yi",
    "Romance": "fr es it pt ca ro gl oc la",
    "Slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "Uralic": "fi et hu",
    "Turkic": "tr az kk ky uz tk",
    "Indo-Aryan": "hi ur bn pa gu mr ne si",
    "Semitic": "ar he am mt",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def letter_vector(text: str) -> np.ndarray | None:
    """Unit vector of hashed letter n-grams of a text; None without a letter."""
    if not any(map(str.isalpha, text)):
        return None
    counts = np.zeros(_DIMENSIONS)
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[max(0, at - 2) : at + _PIECE].lower().encode("utf-32-le", "replace"), np.uint32)
        # ASCII other than letters all count as one blank.
        codes = np.where((codes < 97) | ((codes > 122) & (codes < 128)), np.uint32(32), codes)
        codes = codes[(codes != 32) | np.r_[True, codes[:-1] != 32]]
        gram = codes
        for size in range(3):
            if size:
                gram = gram[:-1] * np.uint32(1_000_003) + codes[size:] if len(gram) > 1 else gram[:0]
            counts += np.bincount((gram * np.uint32(2_654_435_769)) >> np.uint32(21), minlength=_DIMENSIONS)
    vector = np.sqrt(counts)
    return (vector / np.linalg.norm(vector)).astype(np.float32)


def train_machine(x: np.ndarray, sign: np.ndarray, weight: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = (weight / weight.sum()).astype(np.float32)
    rate = 1.0 / (2 * float(weight @ (x * x).sum(axis=1)) + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):  # Nesterov's accelerated gradient
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        after = ahead + rate * (2 * (weight * slack * sign) @ x - penalty * ahead)
        ahead, w = after + step / (step + 3) * (after - w), after
    return w


class PairwiseVote:
    """One machine for each pair of classes; the class with most votes wins, then the larger margins."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.machines = {}
        for a, b in combinations(range(len(self.classes)), 2):
            first, second = labels == self.classes[a], labels == self.classes[b]
            use = first | second
            weight = np.where(first, 1 / max(1, first.sum()), 1 / max(1, second.sum()))[use]
            self.machines[a, b] = train_machine(x[use], np.where(first[use], 1, -1).astype(np.float32), weight)

    def choose(self, vector: np.ndarray) -> tuple[str, float]:
        """The winning class and how clearly it beat the closest other one, from 0 to 1."""
        votes, margins = np.zeros(len(self.classes)), np.ones((len(self.classes),) * 2) * 9
        for (a, b), w in self.machines.items():
            margin = float(vector @ w[:-1] + w[-1])
            votes[a if margin >= 0 else b] += 1
            margins[a, b], margins[b, a] = margin, -margin
        best = max(range(len(votes)), key=lambda k: (votes[k], np.tanh(margins[k]).sum()))
        return self.classes[best], float(1 / (1 + np.exp(-4 * margins[best].min())))


class LanguageModel:
    """Votes for a family, then for a language within it."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        labels = np.array(languages, dtype=object)
        families = np.array([_FAMILY_OF.get(code, "") for code in languages], dtype=object)
        self.family = PairwiseVote(x, families)
        self.within = {f: PairwiseVote(x[families == f], labels[families == f]) for f in self.family.classes}

    def predict(self, text: str) -> tuple[str, float]:
        vector = letter_vector(text) if self.within else None
        if vector is None:
            return UNDETERMINED, 0.0
        family, sure = self.family.choose(vector)
        language, surer = self.within[family].choose(vector)
        return language, sure * surer


def train(labelled: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language.

    ``labelled`` has doc_id, text and lang; rows without any of them teach nothing. The texts are
    turned into vectors by the executors; the driver receives 8 KB for each. Without usable rows
    the model calls every text undetermined.
    """
    known = labelled.where("text is not null and lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    sample = labelled_sample(known, "lang", "doc_id", per_language).select("doc_id", "text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.tobytes() if (v := letter_vector(t)) is not None else None for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(vectors, pa.binary())], ["doc_id", "lang", "vector"])

    rows = sorted((r.doc_id, r.lang, bytes(r.vector)) for r in
                  sample.mapInArrow(run, "doc_id bigint, lang string, vector binary").where("vector is not null").collect())
    x = np.frombuffer(b"".join(r[2] for r in rows), np.float32).reshape(-1, _DIMENSIONS)
    return LanguageModel(x, [r[1] for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text alone.

    NULL texts and texts without a letter are ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double")
