"""Byte-level byte-pair encoding by a table of last tokens.

The encoding of a byte string ends in one particular token, and what stands
before that token is the encoding of the shorter prefix. So one token per
prefix describes the encodings of all prefixes: the last token of a prefix is
the one token that ends there and that byte-pair merging would leave apart from
the last token before it. The table is filled from left to right, can be
extended by appending bytes, and after an edit needs new entries only from the
edit to where it agrees with the old table again. Its time grows with the
length of the string, also for words of a million letters.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.tables import computed, documents

#: Splits a text into the pieces that are encoded one by one.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Distinct pieces whose tokens a worker remembers before it starts afresh.
REMEMBERED_PIECES = 400_000
#: Beginnings of tokens with a next byte whose tokens a worker remembers.
REMEMBERED_ENDINGS = 200_000


class Packed(dict):
    """The token ids of pieces as bytes, computed when first asked for."""

    def __init__(self, words: Vocabulary):
        self.words = words

    def __missing__(self, piece: str) -> bytes:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        ids = self.words.path(self.words.extend(piece.encode()))
        self[piece] = found = struct.pack(f"<{len(ids)}i", *ids)
        return found


class Endings(dict):
    """What ends with each byte of a string, found when first asked for.

    A key is the number of a beginning of some token, which is the longest that
    the bytes read so far end in, plus the next byte. Its value is the number
    of the longest beginning after that byte, and the tokens that end there as
    ``(length, token)``, the longest first.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.beginnings = sorted({token[:i] for token in ranks for i in range(len(token) + 1)})
        self.numbers = {data: i << 8 for i, data in enumerate(self.beginnings)}

    def begun(self, data: bytes) -> int:
        """The number of the longest end of ``data`` that a token begins with."""
        while data not in self.numbers:
            data = data[1:]
        return self.numbers[data]

    def __missing__(self, key: int) -> tuple[int, list[tuple[int, int]]]:
        if len(self) > REMEMBERED_ENDINGS:
            self.clear()
        number = self.begun(self.beginnings[key >> 8] + bytes([key & 255]))
        data = self.beginnings[number >> 8]
        ends = (data[i:] for i in range(len(data)))
        self[key] = found = number, [(len(end), self.ranks[end]) for end in ends if end in self.ranks]
        return found


class Vocabulary:
    """Tokens with their merge ranks, read from the text of a rank file."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ranks))
        self.endings = Endings(self.ranks)
        self.sides: dict[int, dict[int, list[tuple[bytes, int]]]] = {0: {}, -1: {}}
        self.apart: dict[tuple[int, int], bool] = {}
        self.packed = Packed(self)

    def merge(self, data: bytes, down_to: int = 1) -> list[bytes]:
        """Byte-pair merging as defined: join the pair of lowest rank until none is left.

        It stops early at ``down_to`` parts.
        """
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            pairs = [(self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, at = min(pairs)
            if rank == len(self.tokens):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edges(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that merging leaves at one side of ``token``, from a byte to the whole.

        Each comes with the rank at which it merges into the next. ``side`` is 0
        for the beginning and -1 for the end.
        """
        known = self.sides[side].get(token)
        if known is None:
            whole = self.tokens[token]
            parts = self.merge(whole, 2)
            known = self.edges(self.ranks[parts[side]], side)[:-1] + [(parts[side], token)] if len(parts) > 1 else []
            known = self.sides[side][token] = known + [(whole, len(self.tokens))]
        return known

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again.

        It does if at no time the parts next to the border merge with each
        other before one of them merges inward. Of equal ranks the leftmost
        pair goes first.
        """
        known = self.apart.get((left, right))
        if known is None:
            ends, begins, i, j = self.edges(left, -1), self.edges(right, 0), 0, 0
            while known is None:
                (a, inward), (b, onward) = ends[i], begins[j]
                rank = self.ranks.get(a + b, len(self.tokens))
                if rank < inward and rank <= onward and rank < len(self.tokens):
                    known = False
                elif inward == onward == len(self.tokens):
                    known = True
                elif inward <= onward:
                    i += 1
                else:
                    j += 1
            self.apart[left, right] = known
        return known

    def last_tokens(self, data: bytes, last: list[int]) -> Iterator[int]:
        """The last token of each prefix longer than those in ``last``, to which the caller adds them one by one."""
        endings, apart = self.endings, self.apart
        begun = endings.begun(data[max(0, len(last) - self.longest) : len(last)])
        for at in range(len(last), len(data)):
            begun, tokens = endings[begun + data[at]]
            for length, token in tokens:
                if length > at:
                    break
                pair = last[at - length], token
                known = apart.get(pair)
                if known or known is None and self.stays_apart(*pair):
                    break
            else:
                raise ValueError("the vocabulary lacks a token for some byte")
            yield token

    def extend(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The table of ``data``, going on from ``last``, the table of one of its prefixes."""
        last = list(last or [])
        for token in self.last_tokens(data, last):
            last.append(token)
        return last

    def edit(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """``data`` with ``new`` in place of ``[start, stop)``, and its table.

        An entry depends on the ``longest`` entries before it. So once as many
        in a row agree with the old table behind the edit, the rest does too.
        """
        edited, table, agreed = data[:start] + new + data[stop:], last[:start], 0
        for token in self.last_tokens(edited, table):
            table.append(token)
            old = len(table) - 1 - len(edited) + len(data)
            agreed = agreed + 1 if old >= stop and last[old] == token else 0
            if agreed == self.longest:
                break
        return edited, table + last[len(table) - len(edited) + len(data) :] if len(table) < len(edited) else table

    def path(self, last: list[int]) -> list[int]:
        """The encoding that a table describes."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return found[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, each piece of the split encoded separately."""
        return np.frombuffer(b"".join(map(self.packed.__getitem__, SPLIT.findall(text))), "<i4")

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """The vocabulary of a rank file; a worker builds it once."""
    return Vocabulary(rank_file)


def read_rank_file(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the English one in the folder ``TOKENIZER_DIR``.

    It is read where the job is planned and sent with it (under 1 MB), so
    executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def tokenize(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` in place of columns of those names.

    Empty and null texts have no tokens. Repeated rows stay.
    """

    def start():
        encode = vocabulary(rank_file).encode
        return lambda text: (encode(text or ""),)

    found = computed(docs.select(F.struct("*").alias("doc")), "doc.text", start, "token_ids array<int>")
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() not in ("token_ids", "n_tokens")]
    return found.select(*kept, "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


def detokenize(tokens: DataFrame, rank_file: bytes) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``token_ids`` stand for."""

    def start():
        decode = vocabulary(rank_file).decode
        return lambda ids: (decode(ids or []),)

    return computed(tokens, "token_ids", start, "decoded binary")


def token_digests(spark: SparkSession, root: str, rank_path: str | None = None) -> DataFrame:
    """Per document: token count, and digests of the ids (as 32-bit integers) and of the decoded bytes."""
    rank_file = read_rank_file(rank_path)

    def start():
        words = vocabulary(rank_file)

        def describe(text: str | None) -> tuple:
            ids = words.encode(text or "")
            decoded = words.decode(ids.tolist())
            return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return describe

    digests = computed(documents(spark, root, "doc_id", "text"), "text", start, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return digests.drop("text")
