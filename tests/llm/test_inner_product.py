"""Exact search for inner products against all products in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfunnel.llm import inner_product

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score long, shard int"


def some_vectors(n, seed=3):
    """Random vectors; many equal ones, a zero vector, a shorter one, and ones that take no part."""
    r = random.Random(seed)
    rows = [(i, [r.gauss(0, 1) for _ in range(6)]) for i in range(n)]
    rows += [(n + i, [1.0, -1.0, 0.5, 0.0, 0.25, 2.0]) for i in range(n // 2)]
    unusable = [None, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    return rows + [(2 * n + i, v) for i, v in enumerate([[0.0] * 6, [3.0], []] + unusable)]


def expected(rows, every, k):
    whole = {}
    for i, vector in rows:
        if vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            whole[i] = np.floor(256 * np.array(vector + [0.0] * (6 - len(vector)), np.float32).astype(float)).astype(int)
    found = []
    for i in whole:
        if i % every == 0:
            best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:k]
            found += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    return sorted(found)


@pytest.mark.parametrize("n, shard_rows, query_rows", [(400, 90, 5), (400, 8_000, 4_000), (2, 8_000, 4_000)])
def test_highest_products_equal_plain_python(spark, tmp_path, monkeypatch, n, shard_rows, query_rows):
    monkeypatch.setattr(inner_product, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(inner_product, "QUERY_ROWS", query_rows)
    rows = some_vectors(n)
    spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = inner_product.highest_embedding_products(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == expected(rows, 50, 5)


def test_balls_hold_their_vectors_and_far_ones_are_skipped():
    r = np.random.default_rng(5)
    # Two groups far apart, so that a query near one never needs the other.
    vectors = np.vstack([r.normal(50, 1, (600, 4)), r.normal(-50, 1, (600, 4))])
    root = inner_product.ball_tree(vectors, np.arange(1200))
    compared = []

    def check(ball):
        assert np.sqrt(((vectors[ball.rows] - ball.centre) ** 2).sum(axis=1)).max() <= ball.radius + 1e-9
        for half in ball.halves or ():
            check(half)

    check(root)
    search = inner_product.Search(np.arange(1200), vectors, np.array([0]), vectors[:1], np.array([-np.inf]), 3)
    compare = search.compare
    search.compare = lambda rows, asking: (compared.extend(rows), compare(rows, asking))
    search.visit(root, np.array([0]), search.bound(root, np.array([0])))
    assert max(compared) < 600 and set(search.found[0]) == set(1 + np.argsort(-(vectors[1:600] @ vectors[0]))[:3])


def test_tables_without_rows_and_too_large_numbers(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert inner_product.highest_products(empty, F.col("vec_id") == 0, 5).collect() == []
    large = spark.createDataFrame([(0, [2**40])], "vec_id long, vector array<long>")
    with pytest.raises(ValueError):
        inner_product.highest_products(large, F.col("vec_id") == 0, 5)
