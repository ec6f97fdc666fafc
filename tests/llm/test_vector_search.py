"""Nearest vectors against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stridelake.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<float>"


def brute(rows, queries, nearest, scale=vs.SCALE):
    def usable(table):
        return [(i, [math.floor(scale * float(np.float32(c))) for c in v]) for i, v in table
                if i is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)]

    out = []
    for q, a in usable(queries):
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable(rows) if i != q)[:nearest]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def search(spark, rows, queries, nearest):
    tables = [spark.createDataFrame(t, SCHEMA) for t in (rows, queries)]
    return sorted(tuple(r) for r in vs.nearest_vectors(*tables, nearest=nearest).collect())


@pytest.mark.parametrize("nearest", [1, 7, 500])
def test_equals_brute_force_with_ties_and_odd_vectors(spark, nearest, monkeypatch):
    monkeypatch.setattr(vs, "SCORES_AT_ONCE", 300)
    r = np.random.default_rng(5)
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(r.permutation(300), r.normal(size=(300, 6)) / 3)]
    hot = [0.5, -0.25, 0.5, 0.0, 0.1, 0.9]
    rows += [(1000 + i, hot) for i in range(90)] + [(1001, hot), (5, rows[0][1])]
    # Made-up broken vectors: none may appear in a result.
    rows += [(2000, None), (2001, [None] * 6), (2002, [math.nan] * 6), (2003, [math.inf] + [0.0] * 5), (None, hot)]
    rows += [(2004, []), (2005, [1.0, 1.0]), (2006, [-40.0, 30.0, 0.0, 0.0, 0.0, 9.0])]
    queries = [row for row in rows if row[0] is None or row[0] % 20 == 0] + [rows[0], rows[0]]
    assert search(spark, rows, queries, nearest) == brute(rows, queries, nearest)


def test_many_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(vs, "QUERIES_AT_ONCE", 10)
    r = np.random.default_rng(6)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(r.normal(size=(60, 3)))]
    assert search(spark, rows, rows, 4) == brute(rows, rows, 4)


def test_few_or_no_rows(spark):
    assert search(spark, [], [], 3) == []
    assert search(spark, [(1, [1.0])], [(1, [1.0])], 3) == []
    assert search(spark, [(1, [1.0]), (2, [0.5])], [(1, [1.0])], 3) == [(1, 1, 2, 64 * 32)]
    assert search(spark, [(1, None)], [(2, [1.0])], 3) == []


def test_scores_beyond_exact_floats_are_refused(spark):
    with pytest.raises(ValueError):
        search(spark, [(1, [1e9])], [(2, [1e9])], 3)


def test_embeddings_table(spark, sf_medium):
    found = vs.find_nearest_embeddings(spark, sf_medium)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    rows = [tuple(r) for r in vs.read_corpus(spark, sf_medium, "embeddings").select("vec_id", "embedding").collect()]
    matrix = np.floor(np.array([v for _, v in rows], float) * vs.SCALE).astype(np.int64)
    ids = np.array([i for i, _ in rows])
    expected = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:vs.NEAREST]
        expected += [(ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(order, 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
