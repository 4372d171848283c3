"""Scoring documents by cross-entropy difference.

Two bigram models are counted over the same vocabulary: one from documents known
to be good, the target, and one from all documents, the background. A document
that the target model predicts better than the background model does resembles
the target. Its score is the difference of the loss per word.

The chance of a word after another is ``(pair + PRIOR * alone) / (before + PRIOR)``:
how often the pair occurs, the chance of the word alone, and how often anything
follows the first word. So a word that rarely or never followed the other is
judged by how common it is. The numerator belongs to the pair and its second
word, the denominator to the first word alone, so each can be worked out where
all pairs that end in one word meet.

Counts are exact, so the vocabulary grows with the corpus and stays spread over
the tasks. Each document's distinct pairs are dealt out by their second words.
Only costs go back to the documents. Words and pairs that stand in many
documents would crowd one task. Tasks count them in place and get their sums;
other pairs that end in such a word are dealt out each on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.shingles import run_hashes, word_hashes
from clickfunnel.llm.tables import MOST_BROADCAST_KEYS, ROWS_AT_ONCE, computed, documents, stored
from clickfunnel.sources.tables import read_table

#: An unseen word counts as this share of one occurrence in all documents.
UNSEEN_SHARE = 0.1
#: How many occurrences of the first word the chance of the second word alone weighs.
PRIOR = 100.0
#: Words and pairs in more than this share of the documents are counted in place, and in larger corpora
#: all that would give more entries than this. Which they are is seen from documents in which they occur so often.
COMMON_SHARE = 0.01
MOST_ENTRIES = 500_000
SEEN = 20
#: Entries that a task gathers before it deals them out, and entries that meet in one group.
GATHERED = 1_000_000
GROUP = 1_000_000
#: Costs return in groups of up to 2 to this power documents.
ROW_BITS = 12

#: Bytes of a pair's hash that tell apart the pairs with the same second word.
PAIR_BYTES = 6

ENTRIES = "part long, words binary, repeats binary, pairs binary, rows binary, times binary"
COSTS = "part long, rows binary, costs binary"
#: Stands before the first word of a text.
START = np.zeros(1, np.uint64)


def word_pairs(text: str | None) -> tuple[np.ndarray, ...]:
    """A text's distinct pairs of neighbouring words: hash of the second word, of the pair, times, and whether it ends the text.

    The first word forms a pair with the start of the text.
    """
    words = word_hashes(text, lower=True)
    if not len(words):
        return words, words, np.empty(0, np.int64), np.empty(0, np.int64)
    every = run_hashes(np.concatenate([START, words]), 2)
    pairs, at, times = np.unique(every, return_index=True, return_counts=True)
    return words[at], pairs, times, (pairs == every[-1]).astype(np.int64)


def packed(values: np.ndarray, width: int = 8) -> bytes:
    """The ``width`` low bytes of 8-byte values, all first bytes first, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def unpacked(column: pa.ChunkedArray, kind: type, width: int = 8) -> np.ndarray:
    """The values of all rows of a column of ``packed`` arrays."""
    parts = [np.frombuffer(data, np.uint8).reshape(width, -1).T for data in column.to_pylist()]
    values = np.zeros((sum(map(len, parts)), 8), np.uint8)
    np.concatenate(parts, out=values[:, :width])
    return values.view(kind).ravel()


@dataclass(frozen=True)
class Totals:
    """How many words and texts with words there are among the target documents and among all."""

    target: tuple[int, int]
    background: tuple[int, int]

    def pair_costs(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """What the numerators cost more bits under the target model, from counts of pairs and of their second words.

        Both arrays have a row for the target and one for all documents. Both
        models give an unseen word the same small chance, whatever their size.
        """
        of_all = max(self.background[0], 1)
        alone = lambda counts, total: (1 - UNSEEN_SHARE) * counts / max(total, 1) + UNSEEN_SHARE / of_all
        target = pairs[0] + PRIOR * alone(words[0], self.target[0])
        return np.log2((pairs[1] + PRIOR * alone(words[1], of_all)) / target)

    @staticmethod
    def first_word_costs(followed: np.ndarray) -> np.ndarray:
        """What the denominators cost more bits, from how often anything follows a word in the target and in all documents."""
        return np.log2((followed[0] + PRIOR) / (followed[1] + PRIOR))

    def start_cost(self) -> float:
        return float(self.first_word_costs(np.array([[self.target[1]], [self.background[1]]]))[0])


def places(known: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``found`` are in the sorted ``known``, and the places of those."""
    at = np.searchsorted(known, found)
    inside = at < len(known)
    inside[inside] = known[at[inside]] == found[inside]
    return inside, at[inside]


@dataclass(frozen=True)
class Common:
    """Sorted hashes of common words and pairs. The second word of a common pair is common."""

    words: np.ndarray
    pairs: np.ndarray


@dataclass(frozen=True)
class Counts:
    """How often common words occur, are followed by another and common pairs occur, in the target and in all documents."""

    words: np.ndarray
    followed: np.ndarray
    pairs: np.ndarray


def common_tokens(index: DataFrame) -> Common:
    """Words and pairs that stand in many of some documents. The choice spreads the work and changes no score."""
    n = index.count()
    share = min(COMMON_SHARE, MOST_ENTRIES / max(n, 1))
    step = max(1, int(n * share / SEEN))
    some = index.where(F.pmod(F.xxhash64("row"), F.lit(step)) == 0).select("row", F.col("doc.text").alias("text"))

    def start():
        def describe(text: str | None) -> tuple:
            words, pairs, *_ = word_pairs(text)
            return [np.unique(words).view(np.int64), pairs.view(np.int64)],

        return describe

    found = computed(some, "text", start, "tokens array<array<long>>").select(F.posexplode("tokens").alias("pair", "tokens"))
    often = found.select("pair", F.explode("tokens").alias("token")).groupBy("pair", "token").count().where(F.col("count") > SEEN).toArrow()
    tokens, pair = often.column("token").to_numpy().astype(np.int64).view(np.uint64), often.column("pair").to_numpy()
    return Common(np.sort(tokens[pair == 0]), np.sort(tokens[pair == 1]))


def each_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Row, whether it is a target, and :func:`word_pairs` of each document (``row``, ``is_target``, ``text``)."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            for row, good, text in zip(*(column.to_pylist() for column in batch.slice(at, ROWS_AT_ONCE).columns)):
                yield row, good, *word_pairs(text)


def count_common(texts: DataFrame, common: Common) -> Counts:
    """Counts of the common words and pairs."""
    n_words = len(common.words)
    size = 2 * n_words + len(common.pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for _, good, words, pairs, times, last in each_text(batches):
            known, at = places(common.words, words)
            paired, pair_at = places(common.pairs, pairs)
            at = np.concatenate([at, at + n_words, pair_at + 2 * n_words])
            times = np.concatenate([times[known], (times - last)[known], times[paired]])
            np.add.at(counts[1], at, times)
            if good:
                np.add.at(counts[0], at, times)
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, counts[0][used], counts[1][used])], ["at", "target", "background"])

    parts = texts.mapInArrow(count, "at long, target long, background long")
    sums = parts.groupBy("at").agg(F.sum("target").alias("target"), F.sum("background").alias("background")).toArrow()
    counts = np.zeros((2, size), np.int64)
    for row, name in zip(counts, ("target", "background")):
        row[sums.column("at").to_numpy()] = sums.column(name).to_numpy()
    return Counts(*np.split(counts, [n_words, 2 * n_words], axis=1))


def cut(values: np.ndarray, starts: np.ndarray, width: int = 8) -> pa.Array:
    return pa.array([packed(piece, width) for piece in np.split(values, starts[1:])], pa.binary())


def dealt(common: Common, groups: int) -> Callable:
    """Deals out all but common pairs by their second word, or each on its own if that word is common.

    Each second word is sent once with the number of its entries: a common one
    as its place among these, which is far below any likely hash, others as hashes.
    """

    def deal(gathered: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        words, pairs, rows, times = (np.concatenate(x) for x in zip(*gathered))
        known, at = places(common.words, words)
        key = np.where(known, pairs, words)
        words[known] = at
        part = ((key >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((words, part))
        part, words = part[order], words[order]
        parts, starts = np.unique(part, return_index=True)
        firsts = np.flatnonzero(np.diff(words, prepend=~words[:1]) | np.diff(part, prepend=part[:1]).view(np.uint64))
        word_starts = np.searchsorted(firsts, starts)
        columns = [cut(words[firsts], word_starts), cut(np.diff(firsts, append=len(words)), word_starts)]
        columns += [cut(pairs[order], starts, PAIR_BYTES), *(cut(x[order], starts) for x in (rows, times))]
        return pa.RecordBatch.from_arrays([pa.array(parts), *columns], ["part", "words", "repeats", "pairs", "rows", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for row, good, words, pairs, times, last in each_text(batches):
            rare = ~places(common.pairs, pairs)[0]
            if rare.any():
                times = (times * 4 + last * 2 + good)[rare]
                gathered.append((words[rare], pairs[rare], np.full(len(times), row), times))
                n += len(times)
            if n >= GATHERED:
                yield deal(gathered)
                gathered, n = [], 0
        if n:
            yield deal(gathered)

    return run


def priced(totals: Totals, common: Common, counts: Counts) -> Callable:
    """Counts the words and pairs of one group and sums up what they cost each document."""

    def run(table: pa.Table) -> pa.Table:
        repeats, rows, times = (unpacked(table.column(name), np.int64) for name in ("repeats", "rows", "times"))
        words = np.repeat(unpacked(table.column("words"), np.uint64), repeats)
        pairs = unpacked(table.column("pairs"), np.uint64, PAIR_BYTES)
        good, last, times = times & 1, times >> 1 & 1, times >> 2
        both = lambda which, times: np.array([np.bincount(which, times * good), np.bincount(which, times)])
        order = np.lexsort((pairs, words))
        new = (np.diff(words[order], prepend=words[order[:1]]) | np.diff(pairs[order], prepend=pairs[order[:1]])) != 0
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new)
        of_pairs = both(which, times)[:, which]
        _, which = np.unique(words, return_inverse=True)
        of_words = both(which, times)[:, which]
        known = words < len(common.words)
        of_words[:, known] = counts.words[:, words[known].astype(np.int64)]
        first = np.where(known, 0.0, totals.first_word_costs(both(which, times - last))[which])
        costs = totals.pair_costs(of_pairs, of_words) * times + first * (times - last)
        rows, which = np.unique(rows, return_inverse=True)
        parts, starts = np.unique(rows >> ROW_BITS, return_index=True)
        return pa.table([pa.array(parts), cut(rows, starts), cut(np.bincount(which, costs), starts)], ["part", "rows", "costs"])

    return run


def summed(table: pa.Table) -> pa.Table:
    """The costs of each document, from all groups of pairs."""
    rows, costs = unpacked(table.column("rows"), np.int64), unpacked(table.column("costs"), np.float64)
    rows, which = np.unique(rows, return_inverse=True)
    return pa.table([rows, np.bincount(which, costs)], ["row", "cost"])


def scored(docs: DataFrame, is_target: Column) -> DataFrame:
    """``docs`` with ``score``, the loss per word under the target model less that under the background.

    Lower is closer to the target. Texts without words, and null texts, score 0.
    Without any target document the score says nothing.
    """
    marked = docs.select(F.struct("*").alias("doc"), F.coalesce(is_target, F.lit(False)).alias("is_target"))
    marked = marked.withColumn("row", F.monotonically_increasing_id())
    index = stored(computed(marked, "doc.text", lambda: lambda text: (len((text or "").encode().split()),), "n long"), "documents")
    n_texts = F.when(F.col("n") > 0, 1)
    of_target = (F.when(F.col("is_target"), x) for x in (F.col("n"), n_texts))
    sums = index.select(*(F.coalesce(F.sum(x), F.lit(0)) for x in (*of_target, F.col("n"), n_texts))).first()
    totals = Totals(tuple(sums[:2]), tuple(sums[2:]))

    texts = index.select("row", "is_target", F.col("doc.text").alias("text"))
    common = common_tokens(index)
    counts = count_common(texts, common)

    def start():
        first, start_cost = totals.first_word_costs(counts.followed), totals.start_cost()

        def cost(text: str | None) -> tuple:
            words, pairs, times, last = word_pairs(text)
            known, at = places(common.words, words)
            paired, pair_at = places(common.pairs, pairs)
            of_words = counts.words[:, places(common.words, words[paired])[1]]
            of_pairs = totals.pair_costs(counts.pairs[:, pair_at], of_words)
            return (float(start_cost + first[at] @ (times - last)[known] + of_pairs @ times[paired]),)

        return cost

    often = computed(texts.select("row", "text"), "text", start, "cost double").drop("text")
    groups = 1 + totals.background[0] // GROUP
    costs = texts.mapInArrow(dealt(common, groups), ENTRIES).groupBy("part").applyInArrow(priced(totals, common, counts), COSTS)
    rare = costs.groupBy("part").applyInArrow(summed, "row long, cost double")
    both = often.union(rare).groupBy("row").agg(F.sum("cost").alias("cost"))
    score = F.when(F.col("n") > 0, F.col("cost") / F.col("n")).otherwise(0.0)
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() != "score"]
    return index.select("row", "doc", "n").join(both, "row").select(*kept, score.alias("score"))


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its score; the target are the documents labelled good and not toxic."""
    good = read_table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    good = stored(good.withColumn("is_target", F.lit(True)), "target")
    docs = documents(spark, root, "doc_id", "text")
    marked = docs.join(F.broadcast(good) if good.count() <= MOST_BROADCAST_KEYS else good, "doc_id", "left")
    return scored(marked, F.col("is_target")).select("doc_id", "score")
