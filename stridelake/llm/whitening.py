"""Whitening of embeddings from exact whole-number covariances.

Sums of products over billions of rows lose digits in floating point, and copies of one
vector would bend the axes. So components become whole numbers, each distinct vector counts
once, and products are summed by bit planes: bit b of dimension i over 64 rows is one word,
and the AND of two such words, with its bits counted, adds 64 products of two bits at once.
Tasks send one table of sums each. It is centred in whole numbers before the eigenvectors
are computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.common import read_corpus
from stridelake.llm.vectors import extent, scaled_vectors

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Components returned.
COMPONENTS = 4
#: Rows whose bit planes are held at once.
ROWS_AT_ONCE = 1 << 15
#: Largest long.
_LONG = (1 << 63) - 1


def _packed(scale: int, dims: int) -> Callable:
    """Each scaled vector as bytes, in the narrowest whole numbers that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, whole = scaled_vectors(batch, scale, dims)
            size = np.abs(whole).max(axis=1, initial=0)
            for dtype, least, most in (("<i2", 0, 1 << 15), ("<i8", 1 << 15, _LONG)):
                rows = whole[(size >= least) & (size < most)].astype(dtype)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["packed"])
    return run


def bit_plane_products(whole: np.ndarray) -> np.ndarray:
    """For non-negative whole numbers (rows, dims), the sum over rows of x_i * x_j for all i, j.

    The result holds Python ints, so it never overflows.
    """
    dims = whole.shape[1]
    bits = [max(1, int(top).bit_length()) for top in whole.max(axis=0, initial=0)]
    owner = np.repeat(np.arange(dims), bits)
    shift = np.concatenate([np.arange(b) for b in bits]) if dims else np.zeros(0, int)
    padded = np.zeros((-(-len(whole) // 64) * 64, dims), np.int64)
    padded[:len(whole)] = whole
    planes = np.stack([np.packbits((padded[:, d] >> s & 1).astype(bool)).view(np.uint64)
                       for d, s in zip(owner, shift)]) if dims else np.zeros((0, 0), np.uint64)
    total = np.zeros((dims, dims), object)
    starts = np.cumsum([0, *bits[:-1]])
    for p in range(len(planes)):
        common = np.bitwise_count(planes[p] & planes).sum(axis=1, dtype=np.int64).astype(object)
        weighted = common * np.array([1 << int(s + shift[p]) for s in shift], object)
        total[owner[p]] += np.add.reduceat(weighted, starts)
    return total


def _scatter(dims: int) -> Callable:
    """Per task: sums of x_i * x_j as (i, j, total), of x_i as (i, -1, total), rows as (-1, -1, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums, n = np.zeros((dims, dims), object), np.zeros(dims, object), 0
        for batch in batches:
            packed = [r for r in batch.column(0).to_pylist()]
            for start in range(0, len(packed), ROWS_AT_ONCE):
                rows = np.stack([np.frombuffer(r, "<i2" if len(r) == 2 * dims else "<i8").astype(np.int64)
                                 for r in packed[start:start + ROWS_AT_ONCE]])
                low = rows.min(axis=0)
                shifted = rows - low
                part = shifted.sum(axis=0).astype(object)
                low = low.astype(object)
                products += (bit_plane_products(shifted) + np.outer(low, part) + np.outer(part, low)
                             + len(rows) * np.outer(low, low))
                sums += part + len(rows) * low
                n += len(rows)
        if n:
            i, j = np.triu_indices(dims)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*i, *range(dims), -1], pa.int32()), pa.array([*j, *[-1] * dims, -1], pa.int32()),
                 pa.array([Decimal(v) for v in [*products[i, j], *sums, n]], pa.decimal128(38, 0))],
                names=["i", "j", "total"])
    return run


class Whitening:
    """The axes of a set of vectors, fitted from exact sums."""

    def __init__(self, n: int, sums: list[int], products: np.ndarray, components: int):
        dims = len(sums)
        centred = np.array([[n * products[i, j] - sums[i] * sums[j] for j in range(dims)] for i in range(dims)],
                           object).reshape(dims, dims)
        covariance = np.array([[int(v) / (n * n) for v in row] for row in centred], float).reshape(dims, dims)
        values, axes = np.linalg.eigh(covariance) if dims else (np.zeros(0), np.zeros((0, 0)))
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
        trace = float(np.trace(covariance))
        self.n, self.sums = n, sums
        self.mean = np.array([s / n for s in sums], float)
        self.explained = np.maximum(values, 0) / trace if trace else np.zeros(len(values))
        # Rounding leaves tiny values where there is no variance.
        real = values > trace * 1e-13
        self.axes = np.where(real, axes / np.sqrt(np.where(real, values, 1)), 0.0)
        off = self.axes.T @ covariance @ self.axes - np.diag(real.astype(float))
        self.identity_error = float(np.abs(off).max(initial=0))

    def apply(self, whole: np.ndarray) -> np.ndarray:
        return (whole - self.mean) @ self.axes

    def deviation(self, whole: np.ndarray) -> list[int | None]:
        """The sum over dimensions of (n * x - sum)^2; None where a long can't hold it."""
        reach = int(np.abs(whole).max(initial=0)) * self.n + max(map(abs, self.sums), default=0)
        if reach * reach * max(1, len(self.sums)) <= _LONG:
            return ((self.n * whole - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * whole.astype(object) - np.array(self.sums, object)) ** 2).sum(axis=1)
        return [int(v) if v <= _LONG else None for v in exact]


def fit_whitening(vectors: DataFrame, dims: int, scale: int = SCALE, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct scaled vector of (id, vector) rows; None where there is none.

    Only sums reach the driver: dims * dims numbers, whatever the number of rows.
    """
    distinct = vectors.mapInArrow(_packed(scale, dims), "packed binary").distinct()
    table = (distinct.mapInArrow(_scatter(dims), "i int, j int, total decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("total").cast("string").alias("total")).toArrow())
    found = dict(zip(zip(table.column("i").to_pylist(), table.column("j").to_pylist()),
                     map(int, table.column("total").to_pylist())))
    if not found:
        return None
    products = np.array([[found[min(i, j), max(i, j)] for j in range(dims)] for i in range(dims)], object)
    return Whitening(found[-1, -1], [found[i, -1] for i in range(dims)], products.reshape(dims, dims), components)


def _apply(model: Whitening, scale: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, whole = scaled_vectors(batch, scale, len(model.sums))
            white = model.apply(whole)
            width, rows = white.shape[1], np.repeat(np.arange(len(ids)), white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows)), pa.array(np.tile(np.arange(1, width + 1), len(ids)), pa.int32()),
                 pa.array(np.full(rows.size, model.n), pa.int64()),
                 pa.array(model.deviation(whole), pa.int64()).take(pa.array(rows)), pa.array(white.ravel(), pa.float64()),
                 pa.array(np.tile(model.explained, len(ids)), pa.float64()),
                 pa.array(np.full(rows.size, model.identity_error), pa.float64())],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Every usable row of ``vectors``, read by position as (id, vector), on its main axes.

    Returns one row per input row and component: (id, component, n, deviation, whitened,
    explained, identity_error). The axes come from the n distinct vectors, in components
    rounded down to 1/``scale``. Rows whose vector is null or holds a null or non-finite
    component are left out; a null id stays; repeated rows are returned as often as they
    occur. Shorter vectors count as ending in zeros. Along an axis without variance every
    row is 0. A deviation that a long can't hold is null. No usable row gives no rows.
    """
    vectors = vectors.toDF("id", "vector").select(F.col("id").cast("long"), "vector")
    dims, _ = extent(vectors, scale)
    model = fit_whitening(vectors, dims, scale, components) if dims else None
    schema = ("id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.mapInArrow(_apply(model, scale), schema)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every row of the ``embeddings`` table."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return whiten(vectors).withColumnRenamed("id", "vec_id")
