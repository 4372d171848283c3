"""Grouping near-duplicate documents by the Jaccard similarity of their shingles.

Two sets that overlap enough share tokens among the first few of each, if all
sets are sorted alike. How few depends on the threshold: with a prefix longer
by k tokens, k more of them are shared. Every document chooses its own length.
Where its tokens are popular, a longer prefix costs some more index entries but
spares many comparisons, since pairs must meet more often before they are
compared. Tokens are sorted by popularity, the rarest first.

Large groups of near copies would give pairs without end. So each document is
first compared with one central document of its surroundings, and afterwards
only documents that no chain of links joins yet are compared with each other.
Each set also has a small bitmap in which every token flips one bit. Sets differ
in at least as many tokens as their bitmaps do in bits, so most pairs just below
the threshold are told apart where they meet, without their tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.components import components
from clickfunnel.llm.shingles import run_hashes, word_hashes
from clickfunnel.llm.tables import MOST_BROADCAST_KEYS, ROWS_AT_ONCE, computed, documents, matching, stored

#: Counters of token popularity; many tokens share one, which only blurs the order.
SLOT_BITS = 18
#: The longest prefix asks for so many shared tokens.
MOST_SHARED = 6
#: Comparing two sets costs as much as so many index entries.
COMPARISON_COST = 50.0
#: Other documents expected by chance at a token that seems rare.
CHANCE_MEETINGS = 0.1
#: The columns of a set's bitmap, 64 bits each.
BITS = [f"bits{i}" for i in range(4)]
#: 64-bit parts of the wider bitmap that candidates are compared by before their tokens.
WIDE_PARTS = 32
#: Sets of either side that are compared under one join key.
SETS_AT_ONCE = 1000


@dataclass(frozen=True)
class Likeness:
    """Sets of ``words``-word shingles are alike if they share ``percent`` of their union."""

    words: int = 5
    percent: int = 80

    def shingles(self, text: str | None) -> np.ndarray:
        """The set as sorted hashes; a text shorter than a shingle has one, an empty text none."""
        return np.unique(run_hashes(word_hashes(text, lower=True), self.words))

    def least_common(self, size: int) -> int:
        """The fewest tokens that a set of ``size`` has in common with any set alike."""
        return -(self.percent * size // -100)

    def prefix(self, size: int, shared: int) -> int:
        """How many first tokens of a set of ``size`` hold ``shared`` tokens of any set alike."""
        return min(size, size - self.least_common(size) + shared)

    def prefix_column(self, size: Column, shared: Column) -> Column:
        return F.least(size, size - F.ceil(size * self.percent / F.lit(100.0) - 1e-9) + shared)

    def enough(self, common: Column, a: Column, b: Column) -> Column:
        """Whether sets of sizes ``a`` and ``b`` with ``common`` tokens in common are alike."""
        return common * (100 + self.percent) >= (a + b) * self.percent

    def near(self, different: Column, a: Column, b: Column) -> Column:
        """Whether sets of sizes ``a`` and ``b`` can be alike if at least ``different`` tokens are in only one."""
        return different * (100 + self.percent) <= (a + b) * (100 - self.percent)


def popularity(df: DataFrame, column: str, likeness: Likeness) -> np.ndarray:
    """How often the tokens of each slot occur in all of ``df``.

    Tasks count on their own and send one row per slot in use.
    """
    first, *inner = column.split(".")
    texts = df.select(F.col(column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                texts = batch.column(0).slice(at, ROWS_AT_ONCE).to_pylist()
                tokens = [run_hashes(word_hashes(text, lower=True), likeness.words) for text in texts]
                counts += np.bincount(slots(np.concatenate(tokens)), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    found = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return counts


def slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def bitmap(tokens: np.ndarray, parts: int) -> list[int]:
    """``parts`` values of 64 bits; a bit is set if an odd number of tokens falls on it."""
    width = 64 * parts
    odd = np.bincount((tokens % np.uint64(width)).astype(np.int64), minlength=width) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def ones(columns: Iterable[Column]) -> Column:
    return reduce(Column.__add__, map(F.bit_count, columns))


def chosen_prefix(tokens: np.ndarray, popular: np.ndarray, usual: float, likeness: Likeness) -> tuple[np.ndarray, int]:
    """The prefix of a set whose estimated cost is lowest, and how many tokens it must share.

    A prefix costs an entry per document met at its tokens. At most one in
    ``shared`` of these meetings leads to a comparison.
    """
    at = popular[slots(tokens)]
    order = np.lexsort((tokens, at))
    met = np.cumsum(np.maximum(at[order] - usual, 0) + CHANCE_MEETINGS)
    most = min(MOST_SHARED, likeness.least_common(len(tokens)))
    lengths = [likeness.prefix(len(tokens), shared) for shared in range(1, most + 1)]
    costs = [met[length - 1] * (1 + COMPARISON_COST / (k + 1)) for k, length in enumerate(lengths)]
    shared = int(np.argmin(costs)) + 1
    return tokens[order[: lengths[shared - 1]]], shared


def indexed(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """``docs`` stored as ``doc`` and ``row`` with ``size``, ``signature``, ``shared``, ``tokens``, ``wide`` and ``BITS``.

    Equal sets have equal signatures. Empty sets have none.
    """
    packed = docs.select(F.struct("*").alias("doc")).withColumn("row", F.monotonically_increasing_id())
    popular = popularity(packed, "doc.text", likeness)
    usual = 1.5 * float(popular.mean())

    def start():
        def describe(text: str | None) -> tuple:
            tokens = likeness.shingles(text)
            if not len(tokens):
                return 0, None, 0, [], None, *(0 for _ in BITS)
            signature = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
            prefix, shared = chosen_prefix(tokens, popular, usual, likeness)
            return len(tokens), signature, shared, prefix.view(np.int64), bitmap(tokens, WIDE_PARTS), *bitmap(tokens, len(BITS))

        return describe

    fields = "size long, signature binary, shared int, tokens array<long>, wide array<long>"
    fields = ", ".join([fields, *(f"{name} long" for name in BITS)])
    return stored(computed(packed, "doc.text", start, fields), "shingles")


def alike(pairs: DataFrame, index: DataFrame, likeness: Likeness) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose documents' whole sets are alike."""
    pairs = stored(pairs, "pairs")
    rows_of = lambda pairs: stored(pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct(), "rows")
    side = lambda sets, name, *columns: sets.select(F.col("row").alias(name), F.struct(*columns).alias(f"of_{name}"))
    sets = matching(index.select("row", "size", "wide"), rows_of(pairs), "row")
    both = pairs.join(side(sets, "a", "size", "wide"), "a").join(side(sets, "b", "size", "wide"), "b")
    pairs = stored(both.where(near_by_wide("of_a", "of_b", likeness)).select("a", "b"), "pairs")
    texts = matching(index.select("row", F.col("doc.text").alias("text")), rows_of(pairs), "row")

    def start():
        return lambda text: (likeness.shingles(text).view(np.int64),)

    sets = stored(computed(texts, "text", start, "tokens array<long>").drop("text"), "sets")
    both = pairs.join(side(sets, "a", "tokens"), "a").join(side(sets, "b", "tokens"), "b")
    common = F.size(F.array_intersect("of_a.tokens", "of_b.tokens"))
    return stored(both.where(likeness.enough(common, F.size("of_a.tokens"), F.size("of_b.tokens"))).select("a", "b"), "alike")


def near_by_wide(x: str, y: str, likeness: Likeness) -> Column:
    """Whether two sets can be alike by their sizes and wide bitmaps."""
    flipped = F.zip_with(f"{x}.wide", f"{y}.wide", lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    different = F.aggregate(flipped, F.lit(0), lambda total, n: total + n)
    return likeness.near(different, F.col(f"{x}.size"), F.col(f"{y}.size"))


def meeting(index: DataFrame, likeness: Likeness) -> DataFrame:
    """One row per distinct set, with the prefix tokens ``met`` in another set's prefix as well.

    ``reaches`` bounds what the set has in common with any other: sets alike
    share their first k common tokens within both prefixes, so the k-th of them
    stands no earlier than the k-th token met elsewhere. Sets whose first such
    token stands too late are like no other and left out.
    """
    nodes = index.where("size > 0").groupBy("signature").agg(F.min("row").alias("row")).select("row")
    sets = matching(index.drop("doc", "signature", "wide"), stored(nodes, "nodes"), "row").withColumnRenamed("row", "node")
    places = sets.select("node", F.posexplode("tokens").alias("place", "token"))
    met = stored(places.groupBy("token").count().where("count > 1").select("token"), "tokens")
    places = matching(places, met, "token").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("place", "token"))).alias("met"))
    reaches = F.transform(F.slice("met", 1, MOST_SHARED), lambda entry, k: F.col("size") - entry["place"] + k)
    sets = places.join(sets.drop("tokens"), "node").withColumn("reaches", reaches)
    return stored(sets.where(F.col("reaches")[0] * 100 >= F.col("size") * likeness.percent), "meeting")


def links(index: DataFrame, likeness: Likeness) -> DataFrame:
    """Links that join the same documents as all pairs alike do, between one row per distinct set."""
    sets = meeting(index, likeness)
    entries = sets.select("*", F.inline("met")).drop("met")

    def possible(x: str, y: str) -> Column:
        different = ones(F.col(f"{x}.{name}").bitwiseXOR(F.col(f"{y}.{name}")) for name in BITS)
        return reachable(x, y, likeness) & likeness.near(different, F.col(f"{x}.size"), F.col(f"{y}.size"))

    share = F.coalesce(F.get("reaches", F.col("shared") - 1), F.lit(0)) / F.col("size")
    slim = entries.select("token", "node", "shared", share.cast("float").alias("share"))
    centres = slim.groupBy("token").agg(F.max(F.struct("share", (-F.col("node")).alias("last"))).alias("c"))
    around = slim.join(centres.select("token", (-F.col("c.last")).alias("centre")), "token").where("node != centre")
    votes = around.groupBy("node", "centre").agg(F.count("*").alias("n"), F.first("shared").alias("shared")).where("n >= shared")
    votes = votes.select(F.col("node").alias("a"), F.col("centre").alias("b"), "n")
    nodes = sets.drop("met")
    votes = votes.join(nodes.alias("x"), F.col("a") == F.col("x.node")).join(nodes.alias("y"), F.col("b") == F.col("y.node"))
    best = votes.where(possible("x", "y")).groupBy("a").agg(F.max(F.struct("n", -F.col("b"), "b")).alias("c")).select("a", "c.b")
    near = alike(best, index, likeness)

    grouped = components(near).withColumnRenamed("component", "part")
    small = grouped.count() <= MOST_BROADCAST_KEYS // 2
    entries = entries.join(F.broadcast(grouped) if small else grouped, "node", "left").withColumn("part", F.coalesce("part", "node"))
    spread = entries.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    entries = stored(matching(entries, stored(spread.select("token"), "tokens"), "token"), "entries")
    meetings = stored(apart(entries, likeness), "meetings")
    single = meetings.where("single").groupBy("a", "b").agg(F.count("*").alias("n"), F.first("asked").alias("asked"))
    several = meetings.where("not single").select("token", "part", "other")
    pairs = between_parts(entries.select("token", "part", "node"), several)
    wide = index.select(F.col("row").alias("node"), "wide")
    used = stored(pairs.select("node").distinct(), "nodes")
    known = matching(nodes, used, "node").join(matching(wide, used, "node"), "node")
    pairs = pairs.join(known, "node")
    x, y = pairs.where("asks").alias("x"), pairs.where("not asks").alias("y")
    met = x.join(y, ["part", "line", "column"]).where(possible("x", "y") & near_by_wide("x", "y", likeness))
    met = met.select(*pair("x", "y")).select("a", "b")
    return near.union(alike(single.where("n >= asked").select("a", "b").union(met).distinct(), index, likeness))


def between_parts(entries: DataFrame, several: DataFrame) -> DataFrame:
    """The sets to compare for all meetings of ``several``, each two of them once however many tokens they share.

    A row is a ``node`` that ``asks`` for sets alike in ``part``, or one of the
    sets there. They are compared if ``line`` and ``column`` agree as well:
    these cut the comparisons with a large part into many small blocks.
    """
    asking = entries.join(several, ["token", "part"]).select(F.col("other").alias("part"), "node", F.lit(True).alias("asks"))
    places = several.select("token", F.col("other").alias("part")).distinct()
    there = entries.join(places, ["token", "part"], "left_semi").select("part", "node", F.lit(False).alias("asks"))
    sets = stored(asking.union(there).distinct(), "compared")
    blocks = lambda asks: F.ceil(F.count_if(F.col("asks") == asks) / F.lit(SETS_AT_ONCE))
    sets = sets.join(sets.groupBy("part").agg(blocks(True).alias("lines"), blocks(False).alias("columns")), "part")
    own = lambda n: F.array(F.pmod(F.xxhash64("node"), F.col(n)))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    line = F.when(F.col("asks"), own("lines")).otherwise(every("lines"))
    column = F.when(F.col("asks"), every("columns")).otherwise(own("columns"))
    sets = sets.select("part", "node", "asks", "columns", F.explode(line).alias("line"), column.alias("column"))
    return stored(sets.select("part", "node", "asks", "line", F.explode("column").alias("column")), "blocks")


def asked(x: str, y: str) -> Column:
    """How many tokens the prefixes of two sets must share."""
    return F.least(f"{x}.shared", f"{y}.shared")


def pair(x: str, y: str) -> list[Column]:
    """The nodes of two sets as ``a`` and ``b``, the same way round at every token, and ``asked``."""
    nodes = (f"{x}.node", f"{y}.node")
    return [F.least(*nodes).alias("a"), F.greatest(*nodes).alias("b"), asked(x, y).alias("asked")]


def reachable(x: str, y: str, likeness: Likeness) -> Column:
    """Whether two sets can have enough in common, by where the tokens stand that they meet others at."""
    reach = lambda side: F.coalesce(F.get(f"{side}.reaches", asked(x, y) - 1), F.lit(0))
    sizes = F.col(f"{x}.size"), F.col(f"{y}.size")
    return likeness.enough(F.least(reach(x), reach(y), *sizes), *sizes)


def within_prefixes(x: str, y: str, likeness: Likeness) -> Column:
    """Whether the token stands in both prefixes once these ask for equally many shared tokens."""
    inside = lambda side: F.col(f"{side}.place") < likeness.prefix_column(F.col(f"{side}.size"), asked(x, y))
    return inside(x) & inside(y)


def apart(entries: DataFrame, likeness: Likeness) -> DataFrame:
    """Per ``token`` the pairs of parts (``part``, ``other``) that may hold sets alike, the smaller part first.

    Bits that all sets of one part have and none of the other's differ in every pair.
    Most parts have one set at a token. Two such sets (``single``) are told
    apart here, and those that are not come with :func:`pair`.
    """
    bits = [f(name).alias(f"{kind}_{name}") for kind, f in (("all", F.bit_and), ("any", F.bit_or)) for name in BITS]
    one = F.first(F.struct("node", "place", "shared", "size", "reaches")).alias("one")
    parts = entries.groupBy("token", "part").agg(F.count("*").alias("n"), F.max("size").alias("size"), one, *bits)
    parts = stored(parts, "parts")
    only = lambda p, q: (F.col(f"{p}.all_{name}").bitwiseAND(F.bitwise_not(f"{q}.any_{name}")) for name in BITS)
    different = ones([*only("p", "q"), *only("q", "p")])
    smaller = F.struct("p.n", "p.part") < F.struct("q.n", "q.part")
    single = (F.col("p.n") == 1) & (F.col("q.n") == 1)
    meet = reachable("p.one", "q.one", likeness) & within_prefixes("p.one", "q.one", likeness)
    possible = smaller & likeness.near(different, F.col("p.size"), F.col("q.size")) & (~single | meet)
    pairs = parts.alias("p").join(parts.alias("q"), "token").where(possible)
    return pairs.select("token", "p.part", F.col("q.part").alias("other"), single.alias("single"), *pair("p.one", "q.one"))


def grouped(index: DataFrame, likeness: Likeness) -> DataFrame:
    """Per signature the ``first`` document of its group: the smallest ``doc_id``, then ``row``."""
    parts = components(links(index, likeness))
    first = F.min(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")).alias("first")
    sets = index.where("size > 0").groupBy("signature").agg(F.min("row").alias("node"), first)
    sets = stored(sets.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")), "sets")
    return sets.select("signature", "component").join(sets.groupBy("component").agg(F.min("first").alias("first")), "component")


def keep_one_of_each(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest ``doc_id``.

    Null ids come last; of repeated rows one stays. Documents without words are
    like no other and all stay.
    """
    index = indexed(docs, likeness)
    first = grouped(index, likeness).select("first.row").distinct()
    kept = stored(first.union(index.where("size = 0").select("row")), "rows")
    return matching(index.select("row", "doc"), kept, "row").select("doc.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its set of 4-word shingles and its group at 85 % likeness.

    ``component_id`` is the smallest ``doc_id`` of the group, for a document
    that is like no other its own.
    """
    likeness = Likeness(words=4, percent=85)
    index = indexed(documents(spark, root, "doc_id", "text"), likeness)
    groups = grouped(index, likeness).select("signature", F.col("first.doc_id").alias("component_id"))
    found = index.select("doc.doc_id", "size", "signature").join(groups, "signature", "left")
    own = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))
