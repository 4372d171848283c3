"""With no more vectors than neighbours asked for, all of them are found."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickfunnel.llm import neighbours


@pytest.mark.parametrize("vectors", [
    [[1.0, 0.0], [-1.0, 0.0]],
    [[random.Random(i).gauss(0, 1) for _ in range(16)] for i in range(6)],
    [[1.0, 2.0]] * 7 + [[-1.0, -2.0], [0.0, 0.0], None, [3.0, 1.0]],
])
def test_every_other_vector_is_found(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.lit(True), 10).collect()
    known = {i: v for i, v in enumerate(vectors) if v and any(v)}
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5
    for i, v in known.items():
        nearest = sorted((distance(v, w), j) for j, w in known.items() if j != i)[:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == i)
        assert [(rank, j) for rank, j, _ in own] == [(at + 1, j) for at, (_, j) in enumerate(nearest)]
        assert [score for *_, score in own] == pytest.approx([d for d, _ in nearest])
    assert len({r.query_id for r in found}) == len(known)
