"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.sources.tables import table_path

#: Text handled at once inside a task; numpy temporaries are a small multiple of it.
SLICE_BYTES = 4 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A table of the corpus folder."""
    return spark.read.parquet(table_path(data_dir, name))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (null as empty), whatever else the table has."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def id_bucket(n: int) -> Column:
    """The remainder of crc32 of the id's decimal text, which splits off held-out rows."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text and at most ``rows`` rows, one at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            stop = min(stop, start + rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each begins and ends."""
    array = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = array.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among those of ``dropped``.

    Rows with a null id always stay.
    """
    gone = dropped.select(F.col("doc_id").cast("long").alias("_gone_id"))
    return docs.join(gone, docs["doc_id"].cast("long") == gone["_gone_id"], "left_anti")
