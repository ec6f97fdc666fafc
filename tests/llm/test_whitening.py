"""Whitening against plain sums and its own properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from stridelake.llm import whitening as w

SCHEMA = "vec_id long, embedding array<double>, label int, n int, component string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0, 1, "x") for i, v in rows], SCHEMA).select("vec_id", "embedding")


@settings(deadline=None, max_examples=40)
@given(arrays(np.int64, st.tuples(st.integers(0, 150), st.integers(1, 5)), elements=st.integers(0, 1 << 40)))
def test_bit_plane_products_are_exact(whole):
    exact = whole.astype(object)
    assert (w.bit_plane_products(whole) == exact.T.dot(exact)).all() if len(whole) else True


def expected(rows, scale=w.SCALE):
    """Deviation per distinct vector, mean and covariance, all from the definition."""
    whole = np.array([[math.floor(scale * c) for c in v] for _, v in rows], object)
    distinct = np.array(sorted(set(map(tuple, whole.tolist()))), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = n * distinct - sums
    covariance = (centred.T.dot(centred) / n**3).astype(float)
    return whole, n, sums, covariance


def check(found, rows, components):
    whole, n, sums, covariance = expected(rows)
    assert len(found) == len(rows) * components
    values = np.linalg.eigvalsh(covariance)[::-1][:components]
    table = {}
    for r in found:
        assert r["n"] == n and r["identity_error"] < 1e-6
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / covariance.trace(), rel=1e-6)
        table.setdefault(r["id"], {})[r["component"]] = r
    white = []
    for (key, _), x in zip(rows, whole):
        assert table[key][1]["deviation"] == ((n * x - sums) ** 2).sum()
        white.append([table[key][c]["whitened"] for c in range(1, components + 1)])
    distinct = np.array([v for _, v in {tuple(x): v for x, v in zip(whole.tolist(), white)}.items()])
    assert np.allclose(distinct.T @ distinct / n - distinct.mean(axis=0) ** 2, np.eye(components), atol=1e-6)
    return np.array(white)


def test_equals_the_definition(spark):
    r = np.random.default_rng(1)
    rows = [(i, v) for i, v in enumerate((r.normal(size=(400, 6)) * [9, 5, 3, 2, 1, 0.5]).tolist())]
    rows += [(1000 + i, rows[3][1]) for i in range(200)]
    # Made-up broken vectors, which are left out.
    broken = [(7000, None), (7001, [None] * 6), (7002, [math.nan] * 6), (7003, [-math.inf] * 6)]
    found = w.whiten(frame(spark, rows + broken)).collect()
    white = check(found, rows, 4)
    whole, n, sums, covariance = expected(rows)
    values, axes = np.linalg.eigh(covariance)
    plain = ((whole - sums / n).astype(float) @ axes[:, ::-1][:, :4]) / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(plain), np.abs(white), atol=1e-9)


def test_large_and_flat_components(spark):
    rows = [(1, [1e6, 2.0, 5.0]), (2, [-1e6, 2.0, 5.0]), (3, [3.0, 2.0, 5.0]), (3, [3.0, 2.0, 5.0]), (None, [0.0])]
    found = w.whiten(frame(spark, rows)).collect()
    assert len(found) == 5 * 3
    assert all(r["identity_error"] < 1e-6 for r in found)
    assert {r["whitened"] for r in found if r["component"] == 3} == {0.0}


def test_one_vector_and_none(spark):
    one = w.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in one] == [(1, 0, 0.0, 0.0)] * 4
    assert w.whiten(frame(spark, [(1, None)])).collect() == []
    assert w.whiten(frame(spark, [])).collect() == []


def test_embeddings_table(spark, sf_medium):
    found = w.whiten_embeddings(spark, sf_medium)
    assert found.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
                            ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    rows = [tuple(r) for r in w.read_corpus(spark, sf_medium, "embeddings").select("vec_id", "embedding").collect()]
    check(found.withColumnRenamed("vec_id", "id").collect(), rows, 4)
