"""Exact nearest vectors by inner product, found by refining histograms of scores.

Every score is computed, none is shuffled. For each query the tasks count their scores per
bin; the summed histogram shows in which bin the k-th highest score lies, and the next pass
divides that bin again, until its exact value is known. A last pass returns what lies above
it, and of the scores equal to it as many rows as are still needed, smallest ids first.
A task leaves out bins that k of its own higher scores already rule out, so what it sends
for a query never exceeds k entries, however many rows it reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.llm.common import read_corpus
from stridelake.llm.vectors import extent, scaled_vectors
from stridelake.sources.storage import settle

#: Components are multiplied by this and rounded down.
SCALE = 64
#: Vectors returned for each query.
NEAREST = 20
#: Queries answered in one go; it bounds what is broadcast, whatever their number.
QUERIES_AT_ONCE = 4096
#: Bins into which each pass divides the range that is left.
BINS = 64
#: Scores held at once inside a task.
SCORES_AT_ONCE = 1 << 21


class _Queries:
    """A block of queries in order of id, with the range in which each k-th score lies."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bound: int, nearest: int):
        order = np.argsort(ids, kind="stable")
        # Sums stay below ``bound`` on the way, so floats hold them exactly.
        self.vectors = vectors[order].astype(np.float32 if bound < 1 << 24 else np.float64)
        self.ids, self.nearest = ids[order], nearest
        self.lowest = -float(bound)
        self.low = np.full(len(ids), self.lowest)
        self.above = np.zeros(len(ids), np.int64)
        self.width = -(-(2 * bound + 1) // BINS)


def _scores(batches: Iterator[pa.RecordBatch], queries: _Queries, scale: int) -> Iterator[tuple]:
    """Blocks of (ids, scores of all queries); the score of a query with its own row is -inf."""
    count, dims = queries.vectors.shape
    rows = max(1, SCORES_AT_ONCE // count)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            ids, whole = scaled_vectors(batch.slice(start, rows), scale, dims)
            ids = ids.to_numpy(zero_copy_only=False)
            scores = queries.vectors @ whole.T.astype(queries.vectors.dtype)
            first, end = np.searchsorted(queries.ids, ids, "left"), np.searchsorted(queries.ids, ids, "right")
            for i in np.flatnonzero(end > first):
                scores[first[i]:end[i], i] = -np.inf
            yield ids, scores


def _histograms(shared: Broadcast, scale: int) -> Callable:
    """(query, bin, n): scores per bin, the bin after the last one holding all higher scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: _Queries = shared.value
        count = len(queries.ids)
        counts = np.zeros((count, BINS + 1), np.int64)
        floor = queries.low.copy()
        for _, scores in _scores(batches, queries, scale):
            q, i = np.nonzero(scores >= floor[:, None])
            if not q.size:
                continue
            bins = np.minimum((scores[q, i].astype(np.float64) - queries.low[q]) // queries.width, BINS)
            counts += np.bincount(q * (BINS + 1) + bins.astype(np.int64),
                                  minlength=counts.size).reshape(counts.shape)
            enough = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] >= queries.nearest
            lowest = np.where(enough.any(axis=1), enough.sum(axis=1) - 1, 0)
            floor = queries.low + lowest * queries.width
        keep = (np.arange(BINS + 1) >= ((floor - queries.low) // queries.width)[:, None]) & (counts > 0)
        q, bins = np.nonzero(keep)
        yield pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), pa.array(bins, pa.int32()),
                                          pa.array(counts[q, bins], pa.int64())], names=["query", "bin", "n"])
    return run


def _selected(shared: Broadcast, scale: int) -> Callable:
    """(query, query_id, id, score): scores above the k-th one, and enough of those equal to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: _Queries = shared.value
        wanted = queries.nearest - queries.above
        tied_q, tied_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        last = np.full(len(wanted), np.iinfo(np.int64).max)

        def rows(q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(q, pa.int32()), pa.array(queries.ids[q], pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(scores.astype(np.int64), pa.int64())], names=["query", "query_id", "id", "score"])

        for ids, scores in _scores(batches, queries, scale):
            q, i = np.nonzero(scores > queries.low[:, None])
            yield rows(q, ids[i], scores[q, i])
            q, i = np.nonzero((scores == queries.low[:, None]) & (ids[None, :] < last[:, None]))
            if not q.size:
                continue
            tied_q, tied_id = np.concatenate([tied_q, q]), np.concatenate([tied_id, ids[i]])
            order = np.lexsort((tied_id, tied_q))
            tied_q, tied_id = tied_q[order], tied_id[order]
            place = np.arange(tied_q.size) - np.searchsorted(tied_q, tied_q)
            keep = place < wanted[tied_q]
            tied_q, tied_id, place = tied_q[keep], tied_id[keep], place[keep]
            full = place == wanted[tied_q] - 1
            last[tied_q[full]] = tied_id[full]
        yield rows(tied_q, tied_id, queries.low[tied_q])
    return run


def _answer(vectors: DataFrame, queries: _Queries, scale: int) -> DataFrame:
    """(query_id, rank, id, score) for one block of queries."""
    context = vectors.sparkSession.sparkContext
    down = Window.partitionBy("query").orderBy(F.desc("bin"))
    while True:
        counts = (vectors.mapInArrow(_histograms(context.broadcast(queries), scale), "query int, bin int, n long")
                  .groupBy("query", "bin").agg(F.sum("n").alias("n"))
                  .withColumn("reached", F.sum("n").over(down)))
        found = (counts.where(F.col("reached") >= queries.nearest).groupBy("query")
                 .agg(F.max_by(F.struct("bin", (F.col("reached") - F.col("n")).alias("above")), "bin").alias("at"))
                 .select("query", "at.*").toArrow())
        q, bins, above = (found.column(i).to_numpy() for i in range(3))
        # A query with too few candidates never reaches k: it takes all scores above its range.
        few = np.ones(len(queries.ids), bool)
        few[q] = False
        queries.low[few] = queries.lowest - 1
        queries.low[q] += bins * queries.width
        queries.above[q] = above
        if queries.width == 1:
            break
        queries.width = -(-queries.width // BINS)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (vectors.mapInArrow(_selected(context.broadcast(queries), scale),
                               "query int, query_id long, id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= queries.nearest)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, scale: int = SCALE) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` with the highest inner product for each query.

    Both tables are read by position as (id, vector). Returns (query_id, rank, id, score), with
    ties to the smaller id; a query never finds rows of its own id. Scores are inner products
    of components rounded down to 1/``scale``. Rows whose id is null, or whose vector is null or
    holds a null or non-finite component, take no part; shorter vectors count as ending in
    zeros. Rows that repeat an id are candidates of their own; a repeated query is answered as
    often as it occurs. Raises ValueError where scores pass 2^53, as they would not be exact.
    """
    def plain(table: DataFrame) -> DataFrame:
        return table.toDF("id", "vector").select(F.col("id").cast("long"), "vector").where("id IS NOT NULL")

    spark = vectors.sparkSession
    vectors = plain(vectors)
    asked = settle(plain(queries).withColumn("_no", F.monotonically_increasing_id()), "queries")
    (dims, longest), (asked_dims, longest_asked) = extent(vectors, scale), extent(asked, scale)
    bound = int(longest * longest_asked) + 2
    if bound >= 1 << 53:
        raise ValueError("components are too large for exact scores")
    blocks = -(-asked.count() // QUERIES_AT_ONCE)
    answers = spark.createDataFrame([], "query_id long, rank int, id long, score long")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("_no"), F.lit(blocks)) == block).select("id", "vector").toArrow()
        ids, whole = scaled_vectors(part.combine_chunks().to_batches()[0], scale, max(dims, asked_dims)) \
            if part.num_rows else (pa.array([], pa.int64()), None)
        if len(ids):
            found = _answer(vectors, _Queries(ids.to_numpy(), whole, bound, nearest), scale)
            answers = answers.unionByName(settle(found, "nearest"))
    return answers


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every embedding whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
