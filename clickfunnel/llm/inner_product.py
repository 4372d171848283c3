"""Exact search for the highest inner products by branch and bound in ball trees.

The vectors are dealt out to shards, and each shard's task builds a ball tree:
nodes halve along their widest direction, and each knows a ball around its
vectors. A query's inner product with anything in a ball is at most that with
the centre plus the radius times the query's length. So a query goes down the
more promising side first, and skips a ball that can't beat its k-th score.

A first pass searches every query in one shard. Its k-th score there goes with
it to all other shards, where it counts from the start.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickfunnel.llm.tables import stored
from clickfunnel.sources.tables import read_table

#: Vectors in a shard, and queries that one task searches in it.
SHARD_ROWS, QUERY_ROWS = 8_000, 4_000
#: Vectors in a leaf of a tree.
LEAF_ROWS = 128
#: Doubles hold whole numbers up to here exactly.
EXACT = 2.0**53
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Ball:
    """A node: the ``rows`` of its vectors, a ball around them, and two halves unless it is a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, Ball] | None = None


def ball_tree(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """The tree over ``rows`` of ``vectors``. Equal vectors are halved like others."""
    members = vectors[rows]
    centre = members.mean(axis=0)
    away = members - centre
    distances = np.sqrt((away**2).sum(axis=1))
    ball = Ball(rows, centre, float(distances.max()))
    if len(rows) > LEAF_ROWS:
        # The direction of the vector farthest out stands for the widest one.
        order = np.argsort(away @ away[distances.argmax()], kind="stable")
        ball.halves = ball_tree(vectors, rows[order[: len(rows) // 2]]), ball_tree(vectors, rows[order[len(rows) // 2 :]])
    return ball


class Search:
    """The ``k`` best rows of one shard for each of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        self.ids, self.vectors, self.query_ids, self.queries, self.k = ids, vectors, query_ids, queries, k
        self.lengths = np.sqrt((queries**2).sum(axis=1))
        #: A score below this can't be among the k best: the k-th so far, here or in an earlier shard.
        self.floors = floors
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(self, ball: Ball, asking: np.ndarray) -> np.ndarray:
        """The most that each query can score in the ball, with room for rounding."""
        reach = self.lengths[asking] * (ball.radius + np.sqrt((ball.centre**2).sum()) * 1e-9)
        return self.queries[asking] @ ball.centre + reach * (1 + 1e-9)

    def visit(self, ball: Ball, asking: np.ndarray, bounds: np.ndarray) -> None:
        """Search ``ball`` for the queries ``asking`` that may find something there."""
        asking = asking[bounds >= self.floors[asking]]
        if not len(asking):
            return
        if ball.halves is None:
            self.compare(ball.rows, asking)
            return
        left, right = ball.halves
        at_left, at_right = self.bound(left, asking), self.bound(right, asking)
        leftward = at_left >= at_right
        for group, order in ((leftward, (0, 1)), (~leftward, (1, 0))):
            for side in order:
                self.visit(ball.halves[side], asking[group], (at_left, at_right)[side][group])

    def compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        """Score every row for every query and keep the best, ties to the smaller id."""
        scores = self.queries[asking] @ self.vectors[rows].T
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        scores = np.where(ids == self.query_ids[asking][:, None], -np.inf, scores)
        better = scores.max(axis=1) >= self.floors[asking]
        scores, ids, asking = scores[better], ids[better], asking[better]
        scores, ids = np.hstack([self.scores[asking], scores]), np.hstack([self.found[asking], ids])
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[asking], self.found[asking] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        self.floors[asking] = np.maximum(self.floors[asking], self.scores[asking, -1])

    def result(self) -> pa.Table:
        query, place = np.nonzero(self.scores > -np.inf)
        columns = self.query_ids[query], self.found[query, place], self.scores[query, place].astype(np.int64)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers; shorter vectors go on with zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def searched(shards: DataFrame, queries: DataFrame, k: int, width: int) -> DataFrame:
    """Each query's ``k`` best in the shard it is sent to. Both tables have ``shard`` and ``block``."""

    def search(vectors: pa.Table, asking: pa.Table) -> pa.Table:
        ids, matrix = vectors.column("vec_id").to_numpy(), as_matrix(vectors.column("vector"), width)
        block = Search(
            ids, matrix, asking.column("vec_id").to_numpy(), as_matrix(asking.column("vector"), width),
            asking.column("floor").to_numpy().astype(float), k,
        )
        if len(ids) and len(asking):
            everyone = np.arange(len(asking))
            root = ball_tree(matrix, np.arange(len(ids)))
            block.visit(root, everyone, block.bound(root, everyone))
        return block.result()

    return shards.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, FOUND)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ``rank``, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` highest inner products with other rows.

    ``vectors`` has unique ids in ``vec_id`` and whole numbers in ``vector``; a
    null vector takes no part, and a shorter one counts as ending in zeros. All
    other rows are returned if they are fewer than ``k``. Products must stay
    below 2 ** 53, or the search stops with an error.
    """
    dealt = stored(vectors.where("vector IS NOT NULL").select("vec_id", "vector", is_query.alias("asks")), "vectors")
    largest = F.coalesce(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))), F.lit(0.0))
    rows, asking, width, most = dealt.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.max(largest)).first()
    if rows and most**2 * width >= EXACT:
        raise ValueError("components are too large for exact products")
    n_shards, n_blocks = max(1, math.ceil(rows / SHARD_ROWS)), max(1, math.ceil(asking / QUERY_ROWS))
    part = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    shards = dealt.select("vec_id", "vector", part(n_shards, 0).alias("shard"))
    queries = dealt.where("asks").select("vec_id", "vector", part(n_shards, 0).alias("home"), part(n_blocks, 1).alias("block"))
    queries = stored(queries, "queries")

    # One shard first, a query's own. It is searched in one block per shard, since it gets few queries.
    first = searched(
        shards.withColumn("block", F.lit(0)),
        queries.select("vec_id", "vector", F.lit(float("-inf")).alias("floor"), F.col("home").alias("shard"), F.lit(0).alias("block")),
        k, width or 0,
    )
    first = stored(first, "first-shard")
    floors = best(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda shard: shard != F.col("home")))
    sent = queries.join(floors, "vec_id", "left").select(
        "vec_id", "vector", "block", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"), others.alias("shard")
    )
    copies = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    found = first.union(searched(copies, sent, k, width or 0))
    return best(found, k).select("query_id", "rank", "vec_id", "score")


def quantised(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers, ``floor(scale * x)``; null if one of them is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def highest_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, in whole numbers."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return highest_products(vectors, F.col("vec_id") % 50 == 0, 5)
