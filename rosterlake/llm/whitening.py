"""Whitening of vectors: projection on their principal axes, each scaled to variance one.

Vectors are first rounded down to whole steps of ``1 / STEPS``.  Copies count
once: mean and covariance are those of the distinct rounded vectors.  Spark
sums both; only the covariance, whose size follows the dimension and not the
number of vectors, reaches the driver.

There, single-precision eigenvectors are refined by the iterations of Ogita
and Aishima, matrix products in double precision that converge
quadratically.  Clustered eigenvalues are solved in the space of their own axes.

Null vectors and those with a null or non-finite component take no part.
Vectors of different dimension are whitened apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .storage import settle

STEPS = 256
COMPONENTS = 4
# Refinement ends when what it corrects is down to this many units of rounding per dimension.
ROUNDING = 8
MOST_ROUNDS = 12
# Eigenvalues closer than the mean distance divided by this are solved as a cluster.
CLOSENESS = 16


def eigenvectors(matrix: np.ndarray, noise: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of a symmetric ``matrix`` in double precision.

    Starts from single-precision vectors.  With R their lack of orthogonality
    and S the matrix in their basis, each pair is corrected by
    (S + value * R) / (distance of the eigenvalues), and a close pair is only
    made orthogonal.  Once close eigenvalues share a space of their own, the
    matrix of that space, less its mean, is solved in the same way: its
    eigenvalues are far apart for its size.  Spaces in which the matrix
    varies by no more than ``noise`` stay as they are.
    """
    size = len(matrix)
    unit, rounding = np.eye(size), ROUNDING * size * np.finfo(np.float64).eps
    middle = np.trace(matrix) / size
    matrix = (matrix + matrix.T) / 2 - middle * unit
    spread = np.abs(matrix).sum(axis=1).max()
    if spread <= noise:
        return np.full(size, middle), unit
    noise = max(noise, rounding * spread)
    vectors = np.linalg.eigh((matrix / spread).astype(np.float32))[1].astype(np.float64)
    for _ in range(MOST_ROUNDS):
        lack, inside = unit - vectors.T @ vectors, vectors.T @ (matrix @ vectors)
        values = np.diag(inside) / (1 - np.diag(lack))
        apart = values[None, :] - values[:, None]
        near = np.abs(apart) <= np.ptp(values) / (CLOSENESS * size)
        if np.abs(inside[~near]).max(initial=0) <= noise and np.abs(lack).max() <= rounding:
            break
        vectors = vectors + vectors @ np.where(near, lack / 2, (inside + lack * values) / np.where(near, 1, apart))
    order = np.argsort(values)
    values, vectors = values[order], vectors[:, order]
    for cluster in np.split(np.arange(size), np.flatnonzero(np.diff(values) > np.ptp(values) / (CLOSENESS * size)) + 1):
        if len(cluster) > 1:
            own = vectors[:, cluster]
            values[cluster], turned = eigenvectors(own.T @ (matrix @ own), noise)
            vectors[:, cluster] = own @ turned
    return values + middle, vectors


@dataclass
class Axes:
    """Whitening of vectors of one dimension: ``count`` distinct vectors, their sums, and axes by falling variance."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    vectors: np.ndarray

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        """Coordinates [vectors, components] of whole-numbered vectors."""
        centre = self.sums // self.count
        return (steps - centre - (self.sums % self.count) / self.count) @ self.vectors / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Exact sums of (count * vector - sums) ** 2; None beyond 64 bits."""
        longest = self.count * np.abs(steps).max(initial=0).astype(float) + np.abs(self.sums).max().astype(float)
        kind = np.int64 if steps.shape[1] * longest**2 < 2**62 else object
        apart = self.count * steps.astype(kind) - self.sums.astype(kind)
        return [d if d < 2**63 else None for d in (apart * apart).sum(axis=1).tolist()]


def principal_axes(count: int, sums: np.ndarray, products: np.ndarray, components: int) -> Axes:
    """Axes from the sum of ``products`` of vectors less their whole-numbered mean.

    Axes without variance are left out.
    """
    rest = (sums % count) / count
    covariance = products / count - np.outer(rest, rest)
    values, vectors = eigenvectors(covariance)
    trace = np.trace(covariance)
    chosen = [i for i in range(len(values))[::-1][:components] if values[i] > trace * len(values) * np.finfo(np.float64).eps]
    vectors = vectors[:, chosen]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(len(chosen))])
    return Axes(count, sums, values[chosen], values[chosen] / trace, vectors)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """The vectors of each batch as matrices, one for each dimension, with the rows that they come from."""
    for batch in batches:
        sizes = batch.column("steps").value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            yield rows, int(size), rows.column("steps").flatten().to_numpy().reshape(-1, size)


def _sum_products(vectors: DataFrame, prepare: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """By dimension, the sum of outer products of what ``prepare`` makes of the vectors.

    Each task adds up its own vectors; the matrices of all tasks are added row by row in Spark.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for _, size, steps in _matrices(batches):
            ready = prepare(size, steps)
            held[size] = held.get(size, 0) + ready.T @ ready
        for size, total in held.items():
            yield pa.record_batch({"size": pa.array(np.full(len(total), size, np.int32)), "row": pa.array(np.arange(len(total), dtype=np.int32)),
                                   "products": pa.array(list(total), pa.list_(pa.float64()))})

    def add(rows: pa.Table) -> pa.Table:
        total = np.stack(rows["products"].to_numpy()).sum(axis=0)
        return pa.table({"size": rows["size"][:1], "row": rows["row"][:1], "products": pa.array([total], pa.list_(pa.float64()))})

    schema = "size int, row int, products array<double>"
    rows = vectors.mapInArrow(products, schema).groupBy("size", "row").applyInArrow(add, schema).orderBy("size", "row").collect()
    found: dict[int, list] = {}
    for row in rows:
        found.setdefault(row["size"], []).append(row["products"])
    return {size: np.array(matrix) for size, matrix in found.items()}


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
           steps: int = STEPS) -> DataFrame:
    """Columns key, component, n, deviation, whitened, explained and identity_error of every row and component.

    Components count from 1 by falling variance; a vector has fewer than
    ``components`` rows if fewer axes vary.  ``n`` counts distinct vectors,
    ``deviation`` is the exact squared length of n * vector - sums (null
    beyond 64 bits), ``explained`` the component's share of all variance.
    ``identity_error`` is measured after the fact: the largest entry of the
    whitened vectors' covariance, less the identity.
    """
    spark = vectors.sparkSession
    ensure_workers_import(spark)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rounded = vectors.filter(F.col(vector).isNotNull() & finite).select(
        F.col(key).alias("key"), F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")).alias("steps"))
    distinct = settle(rounded.select("steps").distinct())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, size, steps in _matrices(batches):
            yield pa.record_batch({"size": pa.array([size], pa.int32()), "n": pa.array([len(steps)]), "sums": pa.array([steps.sum(axis=0)], pa.list_(pa.int64()))})

    def add(rows: pa.Table) -> pa.Table:
        total = np.stack(rows["sums"].to_numpy()).sum(axis=0)
        return pa.table({"size": rows["size"][:1], "n": [pa.compute.sum(rows["n"]).as_py()], "sums": pa.array([total], pa.list_(pa.int64()))})

    schema = "size int, n long, sums array<long>"
    means = {r["size"]: (r["n"], np.array(r["sums"], dtype=np.int64)) for r in
             distinct.filter(F.size("steps") > 0).mapInArrow(add_up, schema).groupBy("size").applyInArrow(add, schema).collect()}
    used = distinct.filter(F.size("steps") > 0)
    products = _sum_products(used, lambda size, steps: (steps - means[size][1] // means[size][0]).astype(np.float64))
    axes = {size: principal_axes(*means[size], products[size], components) for size in means}
    error = {size: float(np.abs(found / axes[size].count - np.eye(len(found))).max(initial=0))
             for size, found in _sum_products(used, lambda size, steps: axes[size].whiten(steps)).items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, size, steps in _matrices(batches):
            own = axes[size]
            count = len(own.variances)
            yield pa.record_batch({
                key: rows.column("key").take(pa.array(np.repeat(np.arange(len(steps)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(steps))),
                "n": pa.array(np.full(len(steps) * count, own.count)),
                "deviation": pa.array([d for d in own.deviations(steps) for _ in range(count)], pa.int64()),
                "whitened": pa.array(own.whiten(steps).ravel()),
                "explained": pa.array(np.tile(own.explained, len(steps))),
                "identity_error": pa.array(np.full(len(steps) * count, error.get(size, 0.0)))})

    return rounded.filter(F.size("steps") > 0).mapInArrow(
        project, f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double")
