"""Approximate nearest neighbours with a navigable small-world graph per shard.

Equal vectors are one graph node that remembers its smallest ids, so groups
of copies cannot wall off a part of the graph.  Nodes are dealt into shards
of about ``SHARD`` nodes.  A task builds its shard's hierarchical graph, kept
as flat neighbour arrays, then streams all queries through it.  The nearest
of all shards are merged.

Null and empty vectors, and those that are zero or hold a null or non-finite
component, take no part.  Vectors are compared with those of equal dimension.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .storage import settle

SHARD = 4000
LINKS = 12
BUILD_WIDTH = 64
SEARCH_WIDTH = 128


class SmallWorldGraph:
    """Hierarchical graph over the rows of ``vectors``.

    ``neighbours[level][i, :degree[level][i]]`` are the links of row ``i``.
    Every row is on level 0; each further level holds a random ``1 / LINKS``.
    """

    def __init__(self, vectors: np.ndarray, links: int = LINKS, width: int = BUILD_WIDTH):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        heights = (-np.log(1 - np.random.default_rng(n).random(n)) / math.log(links)).astype(int)
        self.top, self.entry = int(heights[0]), 0
        self.neighbours = [np.zeros((n, links * (2 if level == 0 else 1)), dtype=np.int32) for level in range(heights.max() + 1)]
        self.degree = [np.zeros(n, dtype=np.int32) for _ in self.neighbours]
        for i in range(1, n):
            self._insert(i, int(heights[i]), links, width)

    def _distances(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        apart = self.vectors[rows] - query
        return np.einsum("ij,ij->i", apart, apart)

    def _search(self, query: np.ndarray, start: list[tuple[float, int]], width: int, level: int) -> list[tuple[float, int]]:
        """The ``width`` nearest rows that a best-first walk from ``start`` finds, nearest first."""
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[[i for _, i in start]] = True
        ahead, found = list(start), [(-d, i) for d, i in start]
        heapq.heapify(ahead)
        heapq.heapify(found)
        neighbours, degree = self.neighbours[level], self.degree[level]
        while ahead:
            distance, i = heapq.heappop(ahead)
            if len(found) >= width and distance > -found[0][0]:
                break
            near = neighbours[i, :degree[i]]
            near = near[~seen[near]]
            seen[near] = True
            for d, j in zip(self._distances(near, query).tolist(), near.tolist()):
                if len(found) < width:
                    heapq.heappush(found, (-d, j))
                    heapq.heappush(ahead, (d, j))
                elif d < -found[0][0]:
                    heapq.heapreplace(found, (-d, j))
                    heapq.heappush(ahead, (d, j))
        return sorted((-d, i) for d, i in found)

    def _choose(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` links in different directions; what is left over fills free places."""
        if len(near) <= most:
            return [i for _, i in near]
        rows = np.array([i for _, i in near])
        points = self.vectors[rows]
        square = np.einsum("ij,ij->i", points, points)
        between = square[:, None] + square[None, :] - 2 * points @ points.T
        closest = np.full(len(rows), np.inf)
        chosen, passed = [], []
        for k, (distance, _) in enumerate(near):
            if len(chosen) == most:
                break
            if distance <= closest[k]:
                chosen.append(k)
                np.minimum(closest, between[k], out=closest)
            else:
                passed.append(k)
        return rows[chosen + passed[:most - len(chosen)]].tolist()

    def _insert(self, i: int, height: int, links: int, width: int) -> None:
        query = self.vectors[i]
        near = [(float(self._distances(np.array([self.entry]), query)[0]), self.entry)]
        for level in range(self.top, height, -1):
            near = self._search(query, near, 1, level)[:1]
        for level in range(min(height, self.top), -1, -1):
            near = self._search(query, near, width, level)
            neighbours, degree = self.neighbours[level], self.degree[level]
            most = neighbours.shape[1]
            chosen = self._choose(near, links)
            neighbours[i, :len(chosen)], degree[i] = chosen, len(chosen)
            for j in chosen:
                if degree[j] < most:
                    neighbours[j, degree[j]] = i
                    degree[j] += 1
                else:
                    rows = np.append(neighbours[j], i)
                    kept = self._choose(sorted(zip(self._distances(rows, self.vectors[j]).tolist(), rows.tolist())), most)
                    neighbours[j, :len(kept)], degree[j] = kept, len(kept)
        if height > self.top:
            self.top, self.entry = height, i

    def nearest(self, query: np.ndarray, count: int, width: int = SEARCH_WIDTH) -> list[int]:
        """About the ``count`` rows nearest to ``query``."""
        query = query.astype(np.float32)
        near = [(float(self._distances(np.array([self.entry]), query)[0]), self.entry)]
        for level in range(self.top, 0, -1):
            near = self._search(query, near, 1, level)[:1]
        return [i for _, i in self._search(query, near, max(width, count), 0)[:count]]


def _search_shards(count: int, width: int):
    """Reads rows ordered by shard, its nodes before its queries; yields each query's nearest ids of the shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, vectors, ids, graph = None, [], [], None
        for batch in batches:
            found: tuple[list, list, list] = ([], [], [])
            values = batch.column("vector").flatten().to_numpy()
            offsets = np.r_[0, np.cumsum(batch.column("vector").value_lengths().to_numpy())]
            rows = zip(batch.column("size").to_pylist(), batch.column("shard").to_pylist(), batch.column("query").to_pylist(), batch.column("ids").to_pylist())
            for k, (size, number, query, own) in enumerate(rows):
                vector = values[offsets[k]:offsets[k + 1]]
                if shard != (size, number):
                    shard, vectors, ids, graph = (size, number), [], [], None
                if query is None:
                    vectors.append(vector.copy())
                    ids.append(own)
                    continue
                if not vectors:
                    continue
                if graph is None:
                    points = np.stack(vectors)
                    graph = SmallWorldGraph(points)
                near = graph.nearest(vector, count + 1, width)
                distance = np.sqrt(((points[near].astype(np.float64) - vector.astype(np.float64)) ** 2).sum(axis=1))
                hits = sorted((d, i) for d, j in zip(distance.tolist(), near) for i in ids[j] if i != query)[:count]
                found[0].extend([query] * len(hits))
                found[1].extend(i for _, i in hits)
                found[2].extend(d for d, _ in hits)
            yield pa.record_batch({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", count: int = 10,
                       shard_size: int = SHARD, width: int = SEARCH_WIDTH) -> DataFrame:
    """Columns query_id, rank, vec_id and score (Euclidean distance) of the ``count`` nearest rows of each query row.

    ``is_query`` marks the rows that search; candidates are all rows but the
    query's own.  Equal distances go to the smaller id.
    """
    ensure_workers_import(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("searches"))
    copies = Window.partitionBy("vector").orderBy("id")
    nodes = settle(
        usable.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= count + 1)
        .groupBy("vector").agg(F.collect_list("id").alias("ids")))
    shards = max(1, math.ceil(nodes.count() / shard_size))
    index = nodes.select(F.size("vector").alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                         F.lit(None).cast("long").alias("query"), "ids", "vector")
    queries = usable.filter("searches").select(
        F.size("vector").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.col("id").alias("query"), F.array().cast("array<long>").alias("ids"), "vector")
    hits = (
        index.unionByName(queries).repartitionByRange(shards, "shard").sortWithinPartitions("size", "shard", F.col("query").asc_nulls_first())
        .mapInArrow(_search_shards(count, width), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
