"""Mixing sources to target weights by systematic sampling.

Every source gets a number of words by weight. A document's expected copies are
its source's target divided by the source's size. Along the documents of a
source, in order of size, the expected copies are summed, one random offset is
added, and a document is taken once for each whole number that its part of the
sum crosses. So copies differ from the expectation by less than one, small and
large documents are taken alike, and the words taken come close to the target.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickfunnel.llm.quality import words_of
from clickfunnel.llm.tables import MOST_BROADCAST_KEYS, documents, numbered, stored

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
#: Documents of a source are ordered in cells: by size class, eight for each
#: doubling, then by a hash. A cell is small enough for one task to number.
SIZE_CLASSES, SLICES = 8, 256
CELL = ("source_index", "size_class", "slice")


def targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_COPIES) -> list[float]:
    """Words to take from each source: ``total`` by weight, at most ``most`` times its size.

    What a full source can't take is shared among the others by weight, until
    none is above its limit. With too few words in all, every source is full.
    """
    found, free, left = [most * size for size in sizes], set(range(len(sizes))), total
    while free:
        share = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * share >= most * sizes[i]}
        if not full:
            return [weights[i] * share if i in free else x for i, x in enumerate(found)]
        free -= full
        left -= sum(found[i] for i in full)
    return found


def source_plan(sized: DataFrame, weights: tuple[float, ...], share: float, seed: int) -> DataFrame:
    """One row per source with its size, target and random offset.

    Sources come in code point order, null last, and take ``weights`` in turn.
    They are the named parts of a mix, few enough to be planned together.
    """
    sums = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted(s for s in sums if s is not None) + [None] * (None in sums)
    sizes = [sums[name] for name in names]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes))
    offsets = random.Random(seed)
    rows = [(i, name, size, target, offsets.randrange(2**20) / 2**20) for i, (name, size, target) in enumerate(zip(names, sizes, goal))]
    return sized.sparkSession.createDataFrame(
        rows, "source_index int, plan_source string, source_size long, target double, offset double"
    )


def with_copies(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = 0
) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and how many ``copies`` the mix takes.

    ``sized`` is a stored table with ``key``, ``source`` and ``size``; it is
    read more than once. The same rows and ``seed`` give the same copies;
    repeated rows share them. An empty source has target 0 and no copies.
    """
    plan = source_plan(sized, weights, share, seed)
    placed = (
        sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source")))
        .drop("plan_source")
        .withColumn("size_class", F.floor(F.log2(F.col("size") + F.lit(1.0)) * SIZE_CLASSES))
        .withColumn("tie", F.xxhash64("key", F.lit(seed)))
        .withColumn("slice", F.pmod("tie", F.lit(SLICES)))
    )
    in_source = Window.partitionBy("source_index").orderBy(*CELL[1:]).rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*CELL).count().withColumn("before", F.coalesce(F.sum("count").over(in_source), F.lit(0)))
    in_cell = Window.partitionBy(*CELL).orderBy("size", "tie", "key")
    place = F.col("before") + F.row_number().over(in_cell)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    crossed = F.floor(F.col("offset") + rate * place) - F.floor(F.col("offset") + rate * (place - 1))
    return (
        placed.join(before.drop("count"), list(CELL))
        .withColumn("copies", crossed.cast("int"))
        .drop(*CELL, "tie", "before", "offset")
    )


def mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, with the columns of ``docs``.

    A document without words counts for nothing towards the target; it is taken
    as often as others of its source. A source without any words gives nothing.
    Copies are planned by row number, source and size alone. Documents of equal
    size are ordered by a hash of id and text, so reruns take the same ones.
    """
    packed = numbered(
        docs, "mixing", key=lambda doc: F.xxhash64(doc["doc_id"], doc["text"]), source=lambda doc: doc["source"],
        size=lambda doc: F.coalesce(F.size(words_of(doc["text"])), F.lit(0)).cast("long"),
    )
    taken = stored(with_copies(packed.drop("doc")).where("copies > 0").select("row", "copies"), "copies")
    taken = F.broadcast(taken) if taken.count() <= MOST_BROADCAST_KEYS else taken
    found = packed.select("row", "doc").join(taken, "row")
    return found.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its size in words, its source's size and target, and the words taken of it."""
    size = F.when(F.col("text").isNull(), 0).otherwise(F.size(words_of(F.col("text"))))
    docs = documents(spark, root, "doc_id", "text", "source")
    sized = stored(docs.select(F.col("doc_id").alias("key"), "source", size.cast("long").alias("size")), "mixing")
    return with_copies(sized).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
