"""Approximate nearest neighbours by inner product, through a tree of k-means clusters.

A tree fitted on a sample splits the space into leaves, and every vector is stored under its
leaf. A query walks the tree best bin first: a priority queue always opens the node whose centre
is nearest, until enough leaves are visited. How many are enough is measured on sample queries whose true
neighbours are known. Equal vectors count once in this, since their own copies are easy to find, and every
query goes on until its leaves hold as many vectors as it asks for.

Leaves are compared with their queries in blocks of bounded size, so neither a crowded leaf nor a
popular one has to fit into one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pledgeflow.llm.common import stored, unit_hash

#: Rows of one block of a leaf, and queries compared with it at a time.
BLOCK_ROWS = 4096
BLOCK_QUERIES = 1024
_BRANCHES = 8


def _kmeans(x: np.ndarray, k: int, draw: np.random.Generator, steps: int = 12) -> np.ndarray:
    """Cluster number of each row."""
    centres = x[draw.choice(len(x), k, replace=False)]
    for _ in range(steps):
        near = np.argmin((centres * centres).sum(axis=1) - 2 * x @ centres.T, axis=1)
        centres = np.array([x[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(k)])
    return np.argmin((centres * centres).sum(axis=1) - 2 * x @ centres.T, axis=1)


class ClusterTree:
    """Hierarchical k-means: each node splits its vectors among up to eight children."""

    def __init__(self, sample: np.ndarray, leaf_rows: int):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.visits = 1
        self.rows: dict[int, int] = {}
        self._grow(sample, leaf_rows, np.random.default_rng(9))
        self.leaves = [n for n, below in enumerate(self.children) if not below]

    def _grow(self, x: np.ndarray, leaf_rows: int, draw: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(x.mean(axis=0))
        self.children.append([])
        if len(x) > leaf_rows:
            part = _kmeans(x, _BRANCHES, draw)
            if len(set(part)) > 1:  # equal vectors stay together
                self.children[node] = [self._grow(x[part == c], leaf_rows, draw) for c in sorted(set(part))]
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is stored."""
        at = np.zeros(len(x), np.int64)
        while True:
            inner = [n for n in np.unique(at) if self.children[n]]
            if not inner:
                return at
            for node in inner:
                rows = np.flatnonzero(at == node)
                centres = np.array([self.centres[c] for c in self.children[node]])
                near = np.argmin((centres * centres).sum(axis=1) - 2 * x[rows] @ centres.T, axis=1)
                at[rows] = np.array(self.children[node])[near]

    def leaves_for(self, query: np.ndarray, visits: int, least: int = 0) -> list[int]:
        """Leaves for a query, nearest first, found by opening the best node of a priority queue.

        At least ``visits`` leaves, and more until they hold ``least`` vectors, as far as there are any.
        """
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or held < least):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(node)
                held += self.rows.get(node, 0)
            for child in self.children[node]:
                heapq.heappush(queue, (-float(query @ self.centres[child]), child))
        return found

    def calibrate(self, sample: np.ndarray, queries: np.ndarray, k: int, recall: float) -> None:
        """Widen the search until the sample queries find ``recall`` of their k true neighbours in the sample."""
        leaf, ranks = self.leaf_of(sample), []
        for query in queries:
            order = {node: n for n, node in enumerate(self.leaves_for(query, len(self.leaves)), 1)}
            nearest = np.argsort(-(sample @ query), kind="stable")[:k]
            ranks += [order[node] for node in leaf[nearest]]
        self.visits = int(np.quantile(ranks, recall, method="higher")) if ranks else 1


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vec) in double precision, without vectors that are NULL, zero or hold NULL or non-finite values."""
    vec = F.transform(vector_col, lambda x: x.cast("double") + 0.0)
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).alias("vec_id"), vec.alias("vec"))
            .where(F.coalesce(finite & F.exists("vec", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()))


def fit_tree(vectors: DataFrame, k: int, recall: float, sample_rows: int = 20_000, leaf_rows: int = 100) -> ClusterTree | None:
    """A tree over the distinct ones of about ``sample_rows`` vectors chosen by a hash of their id; None for an empty table.

    ``leaf_rows`` is the most that a leaf holds of the sample.
    """
    total, shortest, longest = vectors.agg(F.count("*"), F.min(F.size("vec")), F.max(F.size("vec"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have lengths from {shortest} to {longest}; all must have the same")
    chosen = vectors.where(unit_hash("vec_id", seed=4) * total < sample_rows).orderBy("vec_id").select("vec").toPandas()["vec"]
    if chosen.empty:
        return None
    sample = np.unique(np.stack(chosen), axis=0)
    sample = sample[np.random.default_rng(6).permutation(len(sample))]
    tree = ClusterTree(sample, leaf_rows)
    tree.calibrate(sample, sample[:: max(1, len(sample) // 300)], k + 1, recall)
    return tree


def _compare(k: int):
    """The k best rows of a block for each query of a block, by (score, smaller id)."""

    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, ids, asked = np.stack(rows["vec"]), rows["vec_id"].to_numpy(), np.stack(queries["query"])
        chosen, scores, counts = [], [], []
        for query_id, query, rough in zip(queries["query_id"], asked, asked @ x.T):
            if len(rough) > k + 1:  # leave room for rounding, then rank by sums taken in one fixed order
                near = np.flatnonzero(rough >= np.partition(rough, -k - 1)[-k - 1] - 1e-9 * np.abs(rough).max())
            else:
                near = np.arange(len(rough))
            near = near[ids[near] != query_id]
            exact = (x[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            chosen.append(ids[near][best])
            scores.append(exact[best])
            counts.append(len(best))
        return pd.DataFrame({"query_id": np.repeat(queries["query_id"].to_numpy(), counts), "vec_id": np.concatenate(chosen), "score": np.concatenate(scores)})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.94, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query but itself.

    ``queries`` holds rows of ``vectors``. Vectors that are NULL, zero or not finite take no part. Of
    equal vectors only the k + 1 with the smallest ids can be among the results, so only those are
    compared; equal scores rank by the smaller id. All vectors must have one length; otherwise a ValueError
    tells which lengths there are.
    """
    every = usable(vectors, id_col, vector_col)
    copies = F.row_number().over(W.partitionBy("vec").orderBy("vec_id"))
    searched = stored(every.withColumn("_copy", copies).where(f"_copy <= {k + 1}").select("vec_id", "vec"), "neighbours")
    tree = fit_tree(searched, k, recall)
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if tree is None:
        return vectors.sparkSession.createDataFrame([], empty)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf_of(np.stack(batch["vec"])))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=[tree.leaves_for(q, tree.visits, k + 1) for q in batch["query"]]).explode("leaf").astype({"leaf": "int64"})

    placed = stored(searched.mapInPandas(place, "vec_id bigint, vec array<double>, leaf bigint"), "neighbours")
    tree.rows = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}  # one entry for each leaf of the tree
    asked = (usable(queries, id_col, vector_col).select(F.col("vec_id").alias("query_id"), F.col("vec").alias("query"))
             .mapInPandas(route, "query_id bigint, query array<double>, leaf bigint"))
    asked = stored(asked, "neighbours")
    # Both sides are cut into blocks, and every block of a leaf meets every block of its queries.
    blocks = (placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
              .join(asked.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "leaf"))
    blocks = F.broadcast(blocks)  # one row for each leaf of the tree
    rows = (placed.join(blocks, "leaf").withColumn("row_block", F.pmod(F.xxhash64("vec_id"), "row_blocks"))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("query_blocks") - 1))))
    asking = (asked.join(blocks, "leaf").withColumn("query_block", F.pmod(F.xxhash64("query_id"), "query_blocks"))
              .withColumn("row_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("row_blocks") - 1))))
    keys = ["leaf", "row_block", "query_block"]
    found = (rows.select(*keys, "vec_id", "vec").groupBy(*keys).cogroup(asking.select(*keys, "query_id", "query").groupBy(*keys))
             .applyInPandas(_compare(k), "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
