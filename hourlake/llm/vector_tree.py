"""Approximate nearest neighbours by inner product in a hierarchical k-means tree.

A tree of clusters is trained on a sample of at most ``TRAIN_ROWS`` vectors; then every
vector goes to its leaf. A query walks the tree best bin first: a priority queue holds the
clusters seen so far, the one whose centre has the largest inner product with the query is
opened next, and opened leaves are searched in full. How many leaves a query opens is
calibrated: a sample of about ``CALIBRATION_ROWS`` queries is answered exactly over all vectors,
and the visits widen until the leaves hold ``recall`` of their true neighbours.

Leaves lie in tree order on a line of all rows that is cut into shards of equal size. Small
leaves share a shard, a leaf of very many equal vectors spreads over several, and each query
goes once to every shard that holds a part of its leaves.

Edge cases: vectors that are null, zero, or hold null, NaN or infinite components, and rows
without an id take no part. Shorter vectors count as padded with zeros. Of rows that repeat an
id the smallest vector counts. Equal scores go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.llm.frames import struct
from hourlake.session import configure, materialize

TRAIN_ROWS = 40_000
CALIBRATION_ROWS = 200
LEAF_ROWS = 256
SHARD_ROWS = 4096
_BRANCHES = 8
_TRAINED_PER_LEAF = 12


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): one vector of doubles per usable id."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(fine & F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products in doubles; equal vectors always give equal numbers."""
    return np.einsum("qd,rd->qr", queries, rows)


def _clusters(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres of at most ``k`` clusters and each row's cluster, by k-means."""
    centres = np.unique(rows[rng.choice(len(rows), min(k, len(rows)), replace=False)], axis=0)
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        held = np.unique(nearest)
        centres = np.stack([rows[nearest == c].mean(axis=0) for c in held])
    return centres, np.argmax(rows @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)


class Tree:
    """Clusters of clusters: ``children[i]`` and ``centres[i]`` of inner node i; leaves are numbered ~0, ~1, ..."""

    def __init__(self, rows: np.ndarray, leaves: int):
        self.children: list[list[int]] = []
        self.centres: list[np.ndarray] = []
        self.leaves = 0
        self.root = self._grow(rows, max(1.0, len(rows) / max(1, leaves)), np.random.default_rng(7))

    def _grow(self, rows: np.ndarray, leaf_rows: float, rng: np.random.Generator) -> int:
        if len(rows) > leaf_rows:
            centres, nearest = _clusters(rows, min(_BRANCHES, max(2, round(len(rows) / leaf_rows))), rng)
            held = np.unique(nearest)
            if len(held) > 1:
                node = len(self.children)
                self.children.append([])
                self.centres.append(centres[held])
                self.children[node] = [self._grow(rows[nearest == c], leaf_rows, rng) for c in held]
                return node
        self.leaves += 1
        return ~(self.leaves - 1)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: from the root on, the cluster with the nearest centre."""
        at = np.full(len(rows), self.root)
        while (inner := np.unique(at[at >= 0])).size:
            for node in inner.tolist():
                here = np.flatnonzero(at == node)
                centres = self.centres[node]
                at[here] = np.array(self.children[node])[np.argmax(rows[here] @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)]
        return ~at

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, those of the most promising clusters first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            for score, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                heapq.heappush(queue, (-score, child))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first, ties to the smaller id."""
    at = np.arange(len(ids))
    if len(ids) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _first_k(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _sample(rows: DataFrame, n: int, total: int, seed: str) -> pa.Table:
    """About ``n`` rows, never more than a few above, chosen by a hash of their ids."""
    share = int(min(1.0, n / max(1, total)) * (1 << 30))
    return rows.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < share).limit(2 * n).toArrow().sort_by("vec_id")


def calibrated_visits(rows: DataFrame, queries: DataFrame, width: int, tree: Tree, k: int, recall: float) -> int:
    """Leaves that a query must open so that they hold ``recall`` of its true neighbours, on average."""
    asked = _sample(queries, CALIBRATION_ROWS, queries.count(), "calibrate")
    ids, queries = asked.column("vec_id").to_numpy(), _matrix(asked.column("v"), width)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, matrix = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            leaf, scores = tree.leaf_of(matrix), products(queries, matrix)
            scores[own[None] == ids[:, None]] = -np.inf
            best = [b[s[b] > -np.inf] for s in scores for b in [_best(own, s, k)]]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids, [len(b) for b in best])), pa.array(own[np.concatenate(best)]),
                pa.array(leaf[np.concatenate(best)]), pa.array(np.concatenate([s[b] for s, b in zip(scores, best)]))],
                ["query_id", "vec_id", "leaf", "score"])

    true = _first_k(rows.mapInArrow(exact, struct("query_id long, vec_id long, leaf long, score double")), k).select("query_id", "leaf").toArrow()
    place = np.zeros((len(ids), tree.leaves), dtype=np.int64)
    for i, query in enumerate(queries):
        place[i, list(tree.best_first(query))] = np.arange(1, tree.leaves + 1)
    needed = np.sort(place[np.searchsorted(ids, true.column("query_id").to_numpy()), true.column("leaf").to_numpy()])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, recall: float = 0.94) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found of all other rows for each id divisible by ``every``."""
    configure(vectors.sparkSession)
    rows = materialize(usable_vectors(vectors), "vectors")
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    trained = _matrix(_sample(rows, TRAIN_ROWS, total, "train").column("v"), width)
    tree = Tree(trained, min(-(-total // LEAF_ROWS), max(1, len(trained) // _TRAINED_PER_LEAF)))
    visits = calibrated_visits(rows, rows.where(F.col("vec_id") % every == 0), width, tree, k, recall)

    def to_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(_matrix(batch.column(1), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "v", "leaf"])

    placed = materialize(rows.mapInArrow(to_leaf, struct("vec_id long, v array<double>, leaf long")), "vector-leaves")
    held = np.zeros(tree.leaves, dtype=np.int64)
    for leaf, n in placed.groupBy("leaf").count().toLocalIterator():
        held[leaf] = n
    start = np.cumsum(held) - held

    def to_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaf = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % held[leaf].astype(np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((start[leaf] + spread.astype(np.int64)) // SHARD_ROWS)], ["vec_id", "v", "leaf", "shard"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shards, leaves = [], [], []
            for i, query in enumerate(_matrix(batch.column(1), width)):
                wanted: dict[int, list[int]] = {}
                for leaf in islice(tree.best_first(query), visits):
                    for shard in range(start[leaf] // SHARD_ROWS, (start[leaf] + max(1, held[leaf]) - 1) // SHARD_ROWS + 1):
                        wanted.setdefault(shard, []).append(leaf)
                at += [i] * len(wanted)
                shards += wanted
                leaves += wanted.values()
            picked = batch.select([0, 1]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(shards, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))],
                                             ["query_id", "v", "shard", "leaves"])

    def open_leaves(shard: pa.Table, asked: pa.Table) -> pa.Table:
        ids, leaf, matrix = shard.column("vec_id").to_numpy(), shard.column("leaf").to_numpy(), _matrix(shard.column("v"), width)
        order = np.argsort(leaf, kind="stable")
        ids, leaf, matrix = ids[order], leaf[order], matrix[order]
        own, out = asked.column("query_id").to_numpy(), []
        for query_id, query, leaves in zip(own, _matrix(asked.column("v"), width), asked.column("leaves").to_pylist()):
            spans = zip(np.searchsorted(leaf, leaves), np.searchsorted(leaf, leaves, side="right"))
            at = np.concatenate([np.arange(low, high) for low, high in spans])
            at = at[ids[at] != query_id]
            scores = products(query[None], matrix[at])[0]
            best = _best(ids[at], scores, k)
            out.append((np.full(len(best), query_id), ids[at][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    shards = placed.mapInArrow(to_shard, struct("vec_id long, v array<double>, leaf long, shard long"))
    queries = placed.where(F.col("vec_id") % every == 0).mapInArrow(ask, struct("query_id long, v array<double>, shard long, leaves array<long>"))
    found = shards.groupBy("shard").cogroup(queries.groupBy("shard")).applyInArrow(open_leaves, struct("query_id long, vec_id long, score double"))
    return _first_k(found, k).select("query_id", "rank", "vec_id", "score")
