"""Indexed search against brute force over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import vector_search
from shopledger.llm.vector_search import nearest, whole_vectors


def _brute(rows, k):
    use = [(i, [math.floor(256 * float(c)) for c in v]) for i, v in rows
           if i is not None and v and all(c is not None and math.isfinite(c) for c in v)]
    out = []
    for q, a in use:
        if q % 50 == 0:
            s = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in use if i != q and len(b) == len(a))[:k]
            out += [(q, r + 1, i, -t) for r, (t, i) in enumerate(s)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_matches_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "RING", 7)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    rnd = np.random.RandomState(1)
    centres = rnd.normal(size=(5, 8))
    rows = [(i, [float(x) for x in (centres[i % 5] + rnd.normal(size=8) * 0.2) * scale]) for i in range(900)]
    rows += [(i, rows[50][1]) for i in range(900, 1200)]  # one vector many times over
    rows += [(1200, None), (1250, []), (1300, [1.0, None]), (1350, [float("nan")] * 8), (1400, [float("inf")] * 8), (None, rows[0][1])]
    rows += [(1450, [1.0, 2.0]), (1451, [0.5, 0.5]), (1500, [1.0])]
    vectors = whole_vectors(spark.createDataFrame([(*r, 3) for r in rows], "vec_id long, embedding array<double>, label int"))
    got = nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert sorted(tuple(r) for r in got) == _brute(rows, 5)


def test_empty_table(spark):
    none = whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest(none, none).collect() == []


def test_queries_repeated_for_every_cell_are_not_broadcast(spark):
    rows = [(i, [float(i % 7), float(i % 11)]) for i in range(300)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).withColumn("least", F.lit(float("-inf")))
    pivots = vector_search.choose_pivots(vectors)
    rings, asked = vector_search.pack_rings(vectors, pivots, 50), vector_search.pack_rings(vectors, pivots, 50, True)
    found = vector_search._search(asked, rings, pivots, 5, own=False)
    assert found.count() > 0
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
