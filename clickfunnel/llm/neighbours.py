"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation turns all unit vectors alike; a vector's code is then
the axis, with its sign, that it comes closest to. Near vectors often share a
code. The rotation is three rounds of random signs and a fast Hadamard
transform. Several tables with rotations of their own, each also probed at the
next closest codes, collect candidates, whose true distances decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickfunnel.llm.tables import stored
from clickfunnel.sources.tables import read_table

#: Queries searched for in one pass over the vectors.
BLOCK = 10_000
#: Queries compared with every vector in one pass.
EXACT_BLOCK = 500


@dataclass(frozen=True)
class Tables:
    """Hash tables over unit vectors of ``size`` components.

    A code joins two hashes: one of all axes, and one of the first
    ``2 ** second_bits`` axes of another rotation, so that the number of codes
    can follow the number of vectors.
    """

    size: int
    second_bits: int
    tables: int = 16
    probes: int = 24
    seed: int = 7

    @property
    def width(self) -> int:
        return 1 << max(1, math.ceil(math.log2(self.size)))

    def rotated(self, vectors: np.ndarray, which: int) -> np.ndarray:
        """All ``vectors`` under pseudo-rotation ``which``."""
        signs = np.random.default_rng([self.seed, which]).choice([-1.0, 1.0], (3, self.width))
        x = np.zeros((len(vectors), self.width))
        x[:, : self.size] = vectors
        for flip in signs:
            x = hadamard(x * flip)
        return x

    def scores(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """How close vectors come to each signed axis of both hashes of a table."""
        first = self.rotated(vectors, 2 * table)
        second = self.rotated(vectors, 2 * table + 1)[:, : 1 << self.second_bits]
        return np.hstack([first, -first]), np.hstack([second, -second])

    def codes(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Per vector and table the ``probes`` closest codes."""
        found = []
        for table in range(self.tables):
            first, second = self.scores(vectors, table)
            near = min(probes, 12)
            a, b = np.argsort(-first, axis=1)[:, :near], np.argsort(-second, axis=1)[:, :near]
            lost_a = np.take_along_axis(first, a[:, :1], 1) - np.take_along_axis(first, a, 1)
            lost_b = np.take_along_axis(second, b[:, :1], 1) - np.take_along_axis(second, b, 1)
            lost = (lost_a**2)[:, :, None] + (lost_b**2)[:, None, :]
            code = (a[:, :, None] * second.shape[1] + b[:, None, :]).reshape(len(vectors), -1)
            best = np.argsort(lost.reshape(len(vectors), -1), axis=1)[:, :probes]
            found.append(np.take_along_axis(code, best, 1) * self.tables + table)
        return np.hstack(found)


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row, by butterflies."""
    rows, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(rows, width) / math.sqrt(width)


def search(nodes: DataFrame, ids: np.ndarray, sought: np.ndarray, tables: Tables, k: int) -> DataFrame:
    """``query``, ``node`` and ``score`` of the ``k`` nearest candidates that each task finds for each query.

    ``ids`` and ``sought`` are one block of queries. They go to the tasks, so
    neither vectors nor pairs of candidates are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probed = tables.codes(unit(sought), tables.probes)
        order = np.argsort(probed, axis=None)
        codes, asking = probed.ravel()[order], order // probed.shape[1]
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                vectors = np.array(part.column("vector").to_pylist())
                own = tables.codes(unit(vectors))
                low, high = np.searchsorted(codes, own.ravel(), "left"), np.searchsorted(codes, own.ravel(), "right")
                times = high - low
                within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                pairs = asking[np.repeat(low, times) + within] * len(own) + np.repeat(np.repeat(np.arange(len(own)), own.shape[1]), times)
                query, node = np.divmod(np.unique(pairs), len(own))
                scores = np.sqrt(((sought[query] - vectors[node]) ** 2).sum(axis=1))
                new = (query, part.column("node").to_numpy()[node], scores)
                best = closest(*(np.concatenate(x) for x in zip(best, new)), k)
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query", "node", "score"])

    return nodes.select("node", "vector").mapInArrow(run, "query long, node long, score double")


def compare_all(nodes: DataFrame, ids: np.ndarray, sought: np.ndarray, k: int) -> DataFrame:
    """Like :func:`search`, with every vector as a candidate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                vectors, node = np.array(part.column("vector").to_pylist()), part.column("node").to_numpy()
                scores = np.sqrt(((sought[:, None] - vectors[None]) ** 2).sum(axis=2))
                new = (np.repeat(np.arange(len(ids)), len(node)), np.tile(node, len(ids)), scores.ravel())
                best = closest(*(np.concatenate(x) for x in zip(best, new)), k)
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query", "node", "score"])

    return nodes.select("node", "vector").mapInArrow(run, "query long, node long, score double")


def unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` at length 1; dividing by the largest part first keeps squares within range."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def closest(query: np.ndarray, node: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` entries of lowest score of each query, ties to the smaller node."""
    order = np.lexsort((node, score, query))
    query, node, score = query[order], node[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], node[place < k], score[place < k]


def in_blocks(queries: DataFrame, size: int, find: Callable[[np.ndarray, np.ndarray], DataFrame]) -> DataFrame | None:
    """What ``find`` returns for all ``queries``, given about ``size`` of them at a time."""
    n_blocks, found = math.ceil(queries.count() / size), None
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("node"), F.lit(n_blocks)) == block).collect()
        if rows:
            part = find(np.array([r["node"] for r in rows]), np.array([r["vector"] for r in rows]))
            found = part if found is None else found.union(part)
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Each query's ``k`` nearest other rows of ``vectors`` (``vec_id``, ``embedding``), ties to the smaller id.

    Vectors that are null, zero, or hold null or non-finite components take no
    part; all others must be of one length. Equal vectors are searched once:
    of them only the first ``k + 1`` ids can be among the nearest of anything.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    clean = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector"), is_query.alias("asks"))
    clean = stored(clean.where(usable), "vectors")
    same = Window.partitionBy("vector").orderBy("vec_id")
    ranked = clean.select("vec_id", "vector").withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    nodes = stored(ranked.groupBy("vector").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")), "nodes")
    some = nodes.select("vector").first()
    asking = stored(clean.where("asks").select("vec_id", "vector").join(nodes.select("vector", "node"), "vector"), "asking")
    if some is None or asking.isEmpty():
        return asking.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    bits = max(0, min(5, round(math.log2(max(nodes.count(), 1) / 4000))))
    tables = Tables(len(some["vector"]), bits)
    queries = stored(asking.groupBy("node").agg(F.first("vector").alias("vector")), "queries")
    near = in_blocks(queries, BLOCK, lambda ids, sought: search(nodes, ids, sought, tables, k + 1))
    near = stored(near, "near")
    # Where the hash tables hold too few candidates, as in small tables, every vector is one.
    met = near.join(nodes.select("node", F.size("ids").alias("n")), "node").groupBy("query").agg(F.sum("n").alias("n"))
    wanted = min(k + 1, clean.count())
    short = queries.join(met, queries["node"] == met["query"], "left").where(F.coalesce("n", F.lit(0)) < wanted)
    short = stored(short.select("node", "vector"), "short")
    rest = in_blocks(short, EXACT_BLOCK, lambda ids, sought: compare_all(nodes, ids, sought, k + 1))
    scored = near if rest is None else near.join(short.select(F.col("node").alias("query")), "query", "left_anti").unionByName(rest)
    # Among k + 1 equal-or-nearer ids at least k are not the query's own.
    closest = Window.partitionBy("query").orderBy("score", "node")
    scored = scored.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k + 1)
    found = scored.drop("place").join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("found"))
    first = Window.partitionBy("query").orderBy("score", "found")
    found = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    each = asking.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(found, "query")
    each = each.where("found <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "found"))
    return each.select("query_id", rank.alias("rank"), F.col("found").alias("vec_id"), "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 100 == 0, 10)
