"""Embedding vectors as whole numbers, for exact arithmetic."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this size are set to it.
LARGEST = float(1 << 40)


def scaled_vectors(batch: pa.RecordBatch, scale: int, dims: int | None = None) -> tuple[pa.Array, np.ndarray]:
    """Ids (column 0) and floor(scale * component) (column 1) of the usable rows of a batch.

    Rows whose vector is null or holds a null, NaN or infinite component are left out.
    Shorter vectors count as ending in zeros.
    """
    column = batch.column(1)
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.asarray(pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False), np.float64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    usable = column.is_valid().to_numpy(zero_copy_only=False)
    usable[row[~np.isfinite(flat)]] = False
    width = int(lengths.max(initial=0)) if dims is None else dims
    matrix = np.zeros((len(lengths), width))
    matrix[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    whole = np.clip(np.floor(matrix[usable] * scale), -LARGEST, LARGEST).astype(np.int64)
    return batch.column(0).filter(pa.array(usable)), whole


def _extents(scale: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, norm = 0, 0.0
        for batch in batches:
            _, whole = scaled_vectors(batch, scale)
            if len(whole):
                dims = max(dims, whole.shape[1])
                norm = max(norm, float(np.sqrt((whole.astype(float) ** 2).sum(axis=1)).max()))
        yield pa.RecordBatch.from_pydict({"dims": [dims], "norm": [norm]},
                                         pa.schema([("dims", pa.int32()), ("norm", pa.float64())]))
    return run


def extent(vectors: DataFrame, scale: int) -> tuple[int, float]:
    """The number of dimensions and the largest length of a scaled vector, over (id, vector) rows."""
    found = vectors.mapInArrow(_extents(scale), "dims int, norm double").agg(F.max("dims"), F.max("norm")).first()
    return found[0] or 0, found[1] or 0.0
