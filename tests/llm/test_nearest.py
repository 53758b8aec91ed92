"""Neighbours against exact search."""

import numpy as np
from pyspark.sql import functions as F

from laborlens.llm.nearest import hadamard, nearest_vectors


def test_hadamard_is_a_rotation_but_for_scale():
    rows = np.random.default_rng(1).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(rows)) / 16, rows)


def test_recall_against_exact_search(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 32))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(rows, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        cosine = unit @ unit[query]
        cosine[query] = -2
        hits += len(set(np.argsort(-cosine)[:5].tolist()) & set(found[query]))
        assert all(abs(cosine[i] - s) < 1e-12 for i, s in found[query].items())
    assert hits >= 0.9 * 150


def test_odd_vectors_and_ties(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]),
            (7, [nan, 1.0]), (8, [None, 1.0]), (9, [1.0, 1.0, 1.0]), (10, [1e300, 1e300]), (50, [nan, nan])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 2), (0, 2, 3), (0, 3, 10)]
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
