"""Whiten embeddings: project them on their principal components, scaled to unit variance.

Vectors are turned into whole numbers first, so that equal ones are found exactly and sums do not
depend on the order of the rows. Mean and covariance are taken over the distinct vectors, in Spark;
only the covariance matrix, whose size depends on the length of a vector alone, reaches the driver.
There it is brought into tridiagonal form, whose leading eigenvalues are found by bisection and whose
eigenvectors by inverse iteration. Every vector is then projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.llm.common import stored

#: Steps per unit, and the number added to each entry.
STEPS, OFFSET = 64, 1_000_000
#: Larger entries count as this many steps, so that sums stay exact.
_MOST_STEPS = 1 << 40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, Q) with ``matrix = Q T Q'``, by Householder reflections of a symmetric matrix."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0 or not v[1:].any():
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def _below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, term = np.zeros(len(at), int), np.ones(len(at))
    for d, e in zip(diagonal, np.concatenate([[0.0], off * off])):
        term = d - at - e / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        count += term < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling, each bisected until no number lies between its bounds."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += np.spacing(np.abs(high)) + np.finfo(float).tiny
    wanted = len(diagonal) - np.arange(k)  # this many eigenvalues lie below the upper bound, but not below the lower
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return low
        enough = _below(diagonal, off, middle) >= wanted
        high, low = np.where(enough, middle, high), np.where(enough, low, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) by inverse iteration; those of close eigenvalues are kept at right angles."""
    size, draw = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0.0), np.random.default_rng(5)
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    found: list[np.ndarray] = []
    for n, value in enumerate(values):
        cluster = [found[m] for m in range(n) if values[m] - value <= 1e-3 * size]
        # A shift just beside the eigenvalue keeps the system solvable; equal eigenvalues get different ones.
        shifted = t - (value + (1 + n) * 4 * np.finfo(float).eps * size) * np.eye(len(t))
        x = draw.normal(size=len(t))
        for _ in range(5):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):
                for other in cluster:
                    x -= (other @ x) * other
        found.append(x / np.linalg.norm(x))
    return np.array(found).reshape(-1, len(t)).T


def principal_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of the k leading components with a variance above rounding error."""
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(k, len(diagonal)))
    values = values[values > 1e-12 * np.trace(covariance)]
    return values, q @ eigenvectors(diagonal, off, values)


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, x): the usable vectors in whole steps. Empty and NULL vectors and those with NULL or non-finite entries are left out."""
    usable = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(float(_MOST_STEPS))), F.lit(-float(_MOST_STEPS)))) + OFFSET
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda c: c.cast("double")).alias("x"))
    return rows.where(F.coalesce(usable & (F.size("x") > 0), F.lit(False))).select("vec_id", F.transform("x", steps).alias("x"))


def _covariance(fit: DataFrame, n: int, mean: np.ndarray, project: np.ndarray) -> np.ndarray:
    """Covariance of the centred and projected vectors, added up in Spark cell by cell."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((project.shape[1],) * 2)
        for batch in batches:
            if len(batch):
                centred = (np.stack(batch["x"]) - mean) @ project
                total += centred.T @ centred
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "v": total[i, j]})

    cells = fit.mapInPandas(add, "i int, j int, v double").groupBy("i", "j").agg((F.sum("v") / n).alias("v")).toPandas()
    out = np.zeros((project.shape[1],) * 2)
    out[cells["i"], cells["j"]] = out[cells["j"], cells["i"]] = cells["v"]
    return out


def whiten(vectors: DataFrame, k: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: where the vector lies on it, in standard deviations.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (the squared
    distance from the mean, times n squared), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity).

    Vectors that are empty or NULL or hold NULL or non-finite entries have no rows. Equal vectors count once in the
    mean and covariance. Components without variance are left out, so equal vectors alone give no rows. All vectors
    must have one length; otherwise a ValueError tells which lengths there are. ``deviation`` is NULL where it exceeds a bigint.
    """
    rows = whole_numbers(vectors, id_col, vector_col)
    fit = stored(rows.select("x").distinct(), "whitening")
    n, shortest, longest = fit.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    empty = vectors.sparkSession.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    if shortest != longest:
        raise ValueError(f"vectors have lengths from {shortest} to {longest}; all must have the same")
    if not longest:
        return empty
    sums = np.array([r.s for r in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()])
    mean = sums / n
    covariance = _covariance(fit, n, mean, np.eye(longest))
    variances, axes = principal_components(covariance, k)
    if not len(variances):
        return empty
    axes = axes / np.sqrt(variances)
    error = float(np.abs(_covariance(fit, n, mean, axes) - np.eye(len(variances))).max())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                apart = n * x - sums
                # Whole numbers wrap around, so the sum is exact whenever it fits.
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pd.array((apart * apart).sum(axis=1), "Int64")
                deviation[~fits] = pd.NA
                yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": deviation, "whitened": list((x - mean) @ axes)})

    shares = F.array(*map(F.lit, (variances / np.trace(covariance)).tolist()))
    kind = vectors.schema[id_col].dataType.simpleString()
    return (rows.mapInPandas(project, f"vec_id {kind}, deviation bigint, whitened array<double>")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))
