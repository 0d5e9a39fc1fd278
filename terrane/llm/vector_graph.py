"""Nearest neighbours by largest inner product, through pruned directed graphs.

Vectors are dealt over shards, and each shard is a graph of bounded degree.  A
vector's neighbours are proposed by a greedy search for it and pruned with a
relaxed distance rule, which drops a candidate only if a kept neighbour is
clearly closer to it, so that short and long edges stay.  A query runs a beam
search in every shard, and the best of all shards are its result.

An extra coordinate gives all vectors of a shard the same length; the nearest
by distance are then those with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

SHARD_VECTORS = 16384
DEGREE = 32
# Nodes that a query keeps in view, where vectors have one length and where they differ.
BEAM, WIDE_BEAM = 128, 512
BUILD_BEAM = 24
RELAXED = 1.2
EXPANDED = 4
BLOCK = 512
FOUND = "query_id long, vec_id long, score double"


def _distances(points: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance of each row's candidates to the row's query; missing candidates are infinitely far."""
    return np.where(ids >= 0, _apart(points[ids], queries), np.float32(np.inf))


def _apart(groups: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance between each row's points and the row's query; all points have the same length."""
    return 2 * ((queries**2).sum(axis=1)[:, None] - np.matmul(groups, queries[:, :, None])[:, :, 0])


def beam_search(points: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query the nearest nodes that a beam search meets, nearest first, -1 where there are fewer."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [entry, -1]] = True
    ids = np.full((len(queries), beam), -1)
    ids[:, 0] = entry
    far = _distances(points, ids, queries)
    fresh = ids >= 0
    while fresh.any():
        order = np.argsort(~fresh, axis=1, kind="stable")[:, :EXPANDED]
        nodes = np.where(fresh[rows, order], ids[rows, order], -1)
        fresh[rows, order] = False
        near = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(len(queries), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        ids = np.concatenate([ids, near], axis=1)
        far = np.concatenate([far, _distances(points, near, queries)], axis=1)
        fresh = np.concatenate([fresh, near >= 0], axis=1)
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        ids, far, fresh = ids[rows, best], far[rows, best], fresh[rows, best]
    return ids


def prune(
    points: np.ndarray, owners: np.ndarray, places: np.ndarray, candidates: np.ndarray, degree: int, relaxed: float
) -> np.ndarray:
    """The robustly pruned neighbours of each owner, seen from its place and nearest first, from its row of candidates."""
    candidates = np.where(candidates == owners[:, None], -1, candidates)
    candidates.sort(axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    group = points[candidates]
    far = np.where(candidates >= 0, _apart(group, places), np.float32(np.inf))
    kept = np.full((len(owners), degree), -1)
    rows = np.arange(len(owners))
    left = far.copy()
    for k in range(degree):
        nearest = left.argmin(axis=1)
        alive = np.isfinite(left[rows, nearest])
        if not alive.any():
            break
        node = np.where(alive, candidates[rows, nearest], -1)
        kept[:, k] = node
        between = _apart(group, points[node])
        left[alive[:, None] & (relaxed**2 * between <= far)] = np.inf
        left[rows, nearest] = np.inf
    return kept


def lengths_differ(points: np.ndarray) -> bool:
    """Whether the vectors differ in length, so that some have an extra coordinate above rounding errors."""
    return bool((np.abs(points[:, -1]) > 1e-3 * np.sqrt((points[:1] ** 2).sum())).any())


def as_queries(points: np.ndarray) -> np.ndarray:
    """The points moved to where a query of the same direction lies: no extra coordinate, the same length."""
    moved = points.copy()
    moved[:, -1] = 0
    own = np.sqrt((moved**2).sum(axis=1, keepdims=True))
    return moved * np.sqrt((points**2).sum(axis=1, keepdims=True)) / np.maximum(own, np.float32(1e-30))


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> tuple[np.ndarray, int]:
    """Out-neighbours of every point (-1 where there are fewer) and the node where searches start.

    Queries lie where the extra coordinate is 0.  Where vectors differ in
    length, hardly any point lies there, so half of each point's neighbours
    are those that a query of its direction would look for.
    """
    places = [points, as_queries(points)] if lengths_differ(points) else [points]

    def pruned(owners: np.ndarray, candidates: np.ndarray, relaxed: float) -> np.ndarray:
        share = degree // len(places)
        return np.concatenate([prune(points, owners, p[owners], candidates, share, relaxed) for p in places], axis=1)

    count = len(points)
    random = np.random.default_rng(count)
    graph = random.integers(0, count, (count, degree))
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    for relaxed in (1.0, RELAXED):
        for block in np.array_split(random.permutation(count), -(-count // BLOCK)):
            met = [beam_search(points, graph, entry, p[block], beam) for p in places]
            graph[block] = pruned(block, np.concatenate([*met, graph[block]], axis=1), relaxed)
            source, target = np.repeat(block, degree), graph[block].ravel()
            order = np.lexsort((source, target))
            source, target = source[order], target[order]
            source, target = source[target >= 0], target[target >= 0]
            hit, first, times = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(hit), int(times.max(initial=0))), -1)
            back[np.repeat(np.arange(len(hit)), times), np.arange(len(target)) - np.repeat(first, times)] = source
            for part in np.array_split(np.arange(len(hit)), max(1, len(hit) // BLOCK)):
                joined = np.concatenate([graph[hit[part]], back[part]], axis=1)
                graph[hit[part]] = pruned(hit[part], joined, relaxed)
    return graph, entry


class ShardIndex:
    """One shard's graph.  Equal vectors are one node with all their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        self.vectors, node = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(node.ravel(), kind="stable")
        self.ids = np.split(ids[order], np.cumsum(np.bincount(node.ravel()))[:-1])
        squares = (self.vectors**2).sum(axis=1)
        self.points = np.column_stack([self.vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)
        self.graph, self.entry = build_graph(self.points)
        self.beam = WIDE_BEAM if lengths_differ(self.points) else BEAM

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        """Each query's k best (query_id, vec_id, score) in this shard, itself left out; ties go to smaller ids."""
        scale = np.sqrt((self.vectors**2).sum(axis=1).max() / (queries**2).sum(axis=1))
        placed = np.column_stack([queries * scale[:, None], np.zeros(len(queries))]).astype(np.float32)
        found = beam_search(self.points, self.graph, self.entry, placed, max(self.beam, 2 * k))
        scores = (self.vectors[found] * queries[:, None]).sum(axis=2)
        scores[found < 0] = -np.inf
        for query_id, nodes, row in zip(query_ids.tolist(), found, scores):
            best: list[tuple[float, int]] = []
            for at in np.argsort(-row, kind="stable"):
                if nodes[at] < 0 or len(best) >= k and -row[at] > best[k - 1][0]:
                    break
                best += [(-row[at], i) for i in self.ids[nodes[at]][: k + 1].tolist() if i != query_id]
                best.sort()
            for negative, vec_id in best[:k]:
                yield query_id, vec_id, -negative


def _searched(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Rows come by shard, vectors before queries; a shard's graph is built when its first query arrives."""
    shard, held, index = None, [], None
    for frame in frames:
        for (key, is_query), part in frame.groupby(["shard", "is_query"], sort=True):
            if key != shard:
                shard, held, index = key, [], None
            ids, vectors = part["id"].to_numpy(np.int64), np.stack(part["vector"]).astype(np.float64)
            if not is_query:
                held.append((ids, vectors))
                continue
            if index is None and held:
                index = ShardIndex(*(np.concatenate(x) for x in zip(*held)))
                held = []
            for at in range(0, len(ids) if index else 0, BLOCK):
                rows = index.search(ids[at : at + BLOCK], vectors[at : at + BLOCK], k)
                yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def usable(vector: Column) -> Column:
    """Whether a vector has direction: not null or zero, and no null or non-finite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Up to k nearest vectors of every query, by inner product in double precision.

    Both tables have vec_id and embedding; a query never finds its own vec_id.
    Vectors that are not `usable` or lack an id take no part, and vectors are
    compared with those of the same width.  Returns query_id, rank, vec_id and
    score, nearest first, ties to the smaller vec_id.  Every query visits
    every shard, so the work grows with queries times shards; larger shards
    make that factor smaller.  Rows that repeat a vec_id are found once.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")
        )

    base, asked = clean(vectors), clean(queries)
    shards = -(-base.count() // shard_vectors) or 1
    width = F.size("vector").cast("long") * shards
    rows = base.select((width + F.pmod(F.xxhash64("id"), F.lit(shards))).alias("shard"), F.lit(0).alias("is_query"), "id", "vector").union(
        asked.select(F.explode(F.sequence(width, width + shards - 1)).alias("shard"), F.lit(1).alias("is_query"), "id", "vector")
    )
    found = (
        rows.repartition("shard").sortWithinPartitions("shard", "is_query", "id")
        .mapInPandas(lambda frames: _searched(frames, k), FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
