"""A Merkle manifest of a corpus: one digest for all documents, and a proof for each.

Every source is a tree. Its leaves are the digests of its documents, and every
16 consecutive nodes of a level become one node of the next. The roots of the
sources are the leaves of a last tree. A document's proof holds the siblings on
its way up, so a changed document is found without reading any other.

Nodes are numbered along their tree and worked on in blocks that hold whole
subtrees. Within a block every level lies on the rows of its first leaves:
columns at fixed offsets before and behind a row hold its siblings, and the first
child of each parent hashes them. So a source of any size spreads over many
tasks, and only one node per block goes on to the levels above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickfunnel.llm.tables import documents, stored

#: Consecutive nodes that have one parent.
RUN = 16
#: Levels that one pass climbs within a block.
LEVELS = 3
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*parts: Column) -> Column:
    """The SHA-256 of all parts together, in hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: dict[str, Column]) -> Column:
    """A document's digest: each field by its length in bytes and its text, or ``-`` for null."""
    texts = [fields[name].cast("string") for name in FIELDS]
    return digest(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts))


def in_order(leaves: DataFrame, name: str, *order: str) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree`` by ``order``, and the tree's ``size``.

    They are dealt out by ranges and numbered within their range; counts of the
    ranges before give the rest. Rows equal in ``order`` are interchangeable.
    """
    dealt = leaves.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    dealt = stored(dealt, name)
    counts = dealt.groupBy("tree", "range").agg(F.count("*").alias("n"))
    of_tree = Window.partitionBy("tree")
    earlier = of_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(of_tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    placed = dealt.join(counts, ["tree", "range"]).withColumn("place", F.col("before") + within - 1)
    return stored(placed.drop("range", "before"), name)


def climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``block``, their ``path`` up to its top, and that top as ``top`` on the block's first row.

    A path has the digests before and behind the node at each level.
    """
    block, slot_of = F.floor(F.col("place") / BLOCK), lambda step: F.floor(F.col("place") / step) % RUN
    along = Window.partitionBy("tree", "block").orderBy("place")
    rows, path = nodes.withColumn("block", block).withColumn("top", F.col("node")), []
    for level in range(LEVELS):
        step, slot = RUN**level, slot_of(RUN**level)
        before = [F.when(slot >= j, F.lag("top", j * step).over(along)) for j in range(RUN - 1, 0, -1)]
        behind = [F.when(slot < RUN - j, F.lead("top", j * step).over(along)) for j in range(1, RUN)]
        siblings = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *behind).alias("behind"))
        rows = rows.withColumn("siblings", F.when(F.col("place") % step == 0, siblings))
        if level:  # leaves below a node find its siblings on the node's own row, the last one that has any
            rows = rows.withColumn("siblings", F.last("siblings", ignorenulls=True).over(along))
        grows = F.col("size") > step
        parent = F.when(grows, digest(F.col("top"), F.col("siblings.behind"))).otherwise(F.col("top"))
        rows = rows.withColumn(f"level{level}", F.when(grows, F.col("siblings")))
        rows = rows.withColumn("top", F.when(F.col("place") % (step * RUN) == 0, parent))
        path.append(f"level{level}")
    return rows.withColumn("path", F.array_compact(F.array(*path))).drop("siblings", *path)


def tops(nodes: DataFrame) -> DataFrame:
    """One node per block of ``nodes``: the next ones to climb from."""
    firsts = climbed(nodes).where(F.col("place") % BLOCK == 0)
    return stored(firsts.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node")), "nodes")


def ascent(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the tables of nodes above them, up to one node per tree."""
    tables = [leaves]
    while len(tables) == 1 or not tables[-1].where("size > 1").isEmpty():
        tables.append(tops(tables[-1]))
    return tables


def below(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their whole path and what else their block's top has in ``above``."""
    above = above.withColumnsRenamed({"place": "block", "path": "further"})
    found = climbed(nodes).drop("top").join(above, ["tree", "block"])
    return found.withColumn("path", F.concat("path", "further")).drop("block", "further")


def with_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``path``, ``subroot`` (of their tree) and ``root`` (of all trees).

    ``leaves`` come from :func:`in_order`.
    """
    trees = ascent(leaves)
    roots = trees.pop().select("tree", F.col("node").alias("subroot"))
    joint = in_order(roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("subroot").alias("node")), "roots", "of")
    last = ascent(joint)
    above = last.pop().select("tree", "place", F.array().cast("array<struct<before:string,behind:string>>").alias("path"), F.col("node").alias("root"))
    for nodes in reversed(last):
        above = stored(below(nodes, above).drop("size", *(["node"] if nodes is not joint else [])), "proofs")
    above = above.select(F.col("of").alias("tree"), F.lit(0).alias("place"), "path", F.col("node").alias("subroot"), "root")
    for nodes in reversed(trees[1:]):
        above = stored(below(nodes, above).drop("size", "node"), "proofs")
    return below(leaves, above)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["behind"]))


def manifest(docs: DataFrame, altered: dict[str, Column] | None = None) -> DataFrame:
    """Per document ``leaf``, ``subroot``, ``root``, ``path``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``altered`` gives fields as they are found when the corpus is checked; the
    root is folded from those and compared with the manifest's. Null fields and
    sources count as values of their own; of documents with equal ids the one of
    the smaller digest comes first. An empty table has no rows and no root.
    """
    fields = {name: F.col(name) for name in FIELDS}
    leaf, found = leaf_digest(fields), leaf_digest(fields | (altered or {}))
    # Sources in the order of their bytes, null before all others.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = in_order(docs.select("doc_id", tree.alias("tree"), leaf.alias("node"), found.alias("found")), "leaves", "doc_id", "node")
    proof = F.aggregate("path", F.lit(""), lambda text, level: F.concat(text, level["before"], level["behind"]))
    proven = with_proofs(leaves).withColumn("folded_root", folded(F.col("found"), F.col("path")))
    return proven.select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", "path", F.sha2(proof, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def lowered_by_chance(text: Column, key: Column) -> Column:
    """``text`` with small letters for A to Z where five divides the checksum of ``key``."""
    return F.when(F.crc32(key.cast("string")) % 5 == 0, F.translate(text, LETTERS, LETTERS.lower())).otherwise(text)


def verified_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which some texts lost their capitals."""
    docs = documents(spark, root, *FIELDS)
    return manifest(docs, {"text": lowered_by_chance(F.col("text"), F.col("doc_id"))}).drop("path")
