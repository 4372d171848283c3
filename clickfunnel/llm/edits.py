"""Token counts that follow edits of a text.

A text's pre-tokens are the leaves of a segment tree, whose nodes hold the
characters and tokens below them. An edit re-splits the text from just before
it until the split meets an old boundary again. Only the pre-tokens in between
are encoded, and only the sums above them change.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.bpe import SPLIT, Vocabulary, read_rank_file, vocabulary
from clickfunnel.llm.tables import computed, documents

#: Pre-tokens below one leaf of the tree.
LEAF = 32
#: How far behind a pre-token's end its split can look.
LOOKAHEAD = 2


class CountedText:
    """A text with its token count, kept up to date through edits.

    ``leaves`` hold runs of pre-tokens as ``(characters, tokens)``; ``sums`` is
    the segment tree over them, its node ``i`` adding up ``2i`` and ``2i + 1``.
    """

    def __init__(self, text: str, words: Vocabulary):
        self.text, self.words, self.encoded = text, words, 0
        pieces = self.count(SPLIT.findall(text))
        self.leaves = [pieces[i : i + LEAF] for i in range(0, len(pieces), LEAF)]
        self.build()

    def count(self, pieces: list[str]) -> list[tuple[int, int]]:
        self.encoded += len(pieces)
        return [(len(piece), len(self.words.packed[piece]) // 4) for piece in pieces]

    def build(self) -> None:
        self.width = 1 << max(0, len(self.leaves) - 1).bit_length()
        empty = [(0, 0)] * (self.width - len(self.leaves))
        self.sums = [(0, 0)] * self.width + [self.total(leaf) for leaf in self.leaves] + empty
        for node in range(self.width - 1, 0, -1):
            self.add_up(node)

    @staticmethod
    def total(leaf: list[tuple[int, int]]) -> tuple[int, int]:
        return sum(chars for chars, _ in leaf), sum(tokens for _, tokens in leaf)

    def add_up(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = (a + c, b + d)

    @property
    def n_tokens(self) -> int:
        return self.sums[1][1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        return node - self.width, start

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters ``[start, stop)`` and recount around it."""
        longer = len(new) - (stop - start)
        self.text = self.text[:start] + new + self.text[stop:]
        if not self.leaves:
            self.leaves = [[]]
            self.build()
        first, at = self.leaf_at(max(0, start - LOOKAHEAD))
        ends = list(accumulate((chars for chars, _ in self.leaves[first]), initial=at))
        kept = max(0, bisect_right(ends, max(at, start - LOOKAHEAD)) - 1)
        position, pieces, last = ends[kept], self.leaves[first][:kept], first
        old = ends[-1]
        boundaries = {end + longer: i for i, end in enumerate(ends) if end >= stop}
        rest: list[tuple[int, int]] = []
        while position < len(self.text) and position not in boundaries:
            found = SPLIT.match(self.text, position).group()
            pieces += self.count([found])
            position += len(found)
            while position > old + longer and last + 1 < len(self.leaves):
                last += 1
                more = list(accumulate((chars for chars, _ in self.leaves[last]), initial=old))
                boundaries = {end + longer: i for i, end in enumerate(more) if end >= stop}
                old = more[-1]
        if position in boundaries:
            rest = self.leaves[last][boundaries[position] :]
        else:
            last = len(self.leaves) - 1
        self.put(first, last, pieces + rest)

    def put(self, first: int, last: int, pieces: list[tuple[int, int]]) -> None:
        """Hold ``pieces`` in the leaves from ``first`` to ``last`` and update the sums above them."""
        if len(pieces) > 8 * LEAF:
            parts = [pieces[i : i + LEAF] for i in range(0, len(pieces), LEAF)]
            self.leaves[first : last + 1] = parts
            self.build()
            return
        changed = range(first, last + 1)
        for leaf in changed:
            self.leaves[leaf] = pieces if leaf == first else []
            self.sums[self.width + leaf] = self.total(self.leaves[leaf])
        nodes = {(self.width + leaf) // 2 for leaf in changed}
        while nodes and nodes != {0}:
            for node in nodes:
                self.add_up(node)
            nodes = {node // 2 for node in nodes}


def repeated_lines(text: str) -> list[tuple[int, int]]:
    """Where lines stand that the text already had, from last to first, each with its line break."""
    seen: set[str] = set()
    found, at = [], 0
    for line in text.split("\n"):
        if line.strip() and line in seen:
            found.append((at - 1, at + len(line)))
        seen.add(line)
        at += len(line) + 1
    return found[::-1]


def recounted(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``docs`` with their token counts before and after dropping repeated lines.

    Adds ``n_tokens``, ``n_edits``, ``n_tokens_after`` and ``n_encoded``, the
    pre-tokens encoded for the edits. Null and empty texts have no tokens.
    """

    def start():
        words = vocabulary(rank_file)

        def recount(text: str | None) -> tuple:
            counted = CountedText(text or "", words)
            before, encoded, edits = counted.n_tokens, counted.encoded, repeated_lines(counted.text)
            for begin, end in edits:
                counted.replace(begin, end, "")
            return before, len(edits), counted.n_tokens, counted.encoded - encoded

        return recount

    packed = docs.select(F.struct("*").alias("doc"))
    fields = "n_tokens long, n_edits long, n_tokens_after long, n_encoded long"
    new = ("n_tokens", "n_edits", "n_tokens_after", "n_encoded")
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() not in new]
    return computed(packed, "doc.text", start, fields).select(*kept, *new)


def counts_without_repeats(spark: SparkSession, root: str, rank_path: str | None = None) -> DataFrame:
    """Every document's token count, and what is left of it without repeated lines."""
    return recounted(documents(spark, root, "doc_id", "text"), read_rank_file(rank_path)).drop("text")
