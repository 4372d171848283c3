"""Aligning the tokens of two tokenizers by the bytes they stand for.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte,
the text falls into groups that hold whole tokens of either side, and the two
tokens that end there are linked. How often a link joins the same two ids in the
whole corpus tells which token of one vocabulary stands for one of the other.

Texts are worked on as Arrow tables, many at a time: token lists are flattened,
running sums of token lengths give every token's end, and a join on text and end
finds the common ones. Each task counts its own pairs; Spark adds the counts up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from clickfunnel.llm.bpe import SPLIT
from clickfunnel.llm.tables import MOST_BROADCAST_KEYS, documents, stored

#: Bytes of text in one Arrow table; a longer text has one of its own.
TABLE_BYTES = 1_000_000
#: A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 32
FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


@dataclass(frozen=True)
class Tokens:
    """A tokenizer: the ids of a text, and the bytes that each id stands for."""

    encode: Callable[[str], np.ndarray]
    bytes: pa.Array

    @property
    def lengths(self) -> pa.Array:
        return pc.binary_length(self.bytes).cast("int64")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    letters from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_level(file: bytes) -> Tokens:
    """The tokenizer of a byte-level vocabulary in JSON, for texts after one added space.

    Ids follow the order of merges, so they serve as merge ranks. Names of special
    tokens in a text are ordinary text.
    """
    found, letters = json.loads(file), byte_letters()
    special = {token["content"]: token["id"] for token in found["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in found["model"]["vocab"].items() if token not in special}
    names = {i: token for token, i in ranks.items()} | {i: name.encode() for name, i in special.items()}
    coding = tiktoken.Encoding("byte-level", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    return Tokens(lambda text: coding.encode_to_numpy(" " + text, disallowed_special=()), pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary()))


@lru_cache(maxsize=2)
def pieces(file: bytes) -> Tokens:
    """The tokenizer of a piece model with byte fallback, which adds a space by itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    spelled = lambda i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return Tokens(lambda text: np.array(model.encode(text), np.int64), pa.array(map(spelled, range(model.vocab_size())), pa.binary()))


NONE = np.empty(0, np.int64)


def as_lists(tokens: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, tokens)])
    return pa.ListArray.from_arrays(pa.array(ends, "int32"), pa.array(np.concatenate([NONE, *tokens]).astype(np.int64)))


def spelled(tokens: pa.ListArray, of: Tokens) -> pa.Array:
    """The bytes of each list of tokens together."""
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, of.bytes.take(tokens.values)), b"")


def token_ends(tokens: pa.ListArray, of: Tokens, name: str) -> pa.Table:
    """One row per token: its ``text``, where it ends there, its id as ``name``, and its place in the table."""
    ids, text = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    run = pa.concat_arrays([pa.array([0], "int64"), pc.cumulative_sum(of.lengths.take(ids))])
    before = run.take(tokens.offsets[:-1])
    ends = pc.subtract(run[1:], before.take(text))
    return pa.table({"text": text, "end": ends, name: ids, f"{name}_at": np.arange(len(ids))})


def written(a: pa.ListArray, b: pa.ListArray, closes_a: np.ndarray, closes_b: np.ndarray) -> pa.Array:
    """Groups as ``a1,a2|b1;a3|b2,b3``. ``closes_a`` and ``closes_b`` mark the last token of each group."""
    marked = []
    for tokens, closes, last in ((a, closes_a, "|"), (b, closes_b, ";")):
        ids = tokens.values.cast("string")
        marked.append(pc.binary_join_element_wise(ids, pc.if_else(pa.array(closes), last, ","), ""))
    groups = [np.cumsum(closes) - closes for closes in (closes_a, closes_b)]
    order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
    offsets = pc.add(a.offsets, b.offsets)
    return pc.utf8_rtrim(pc.binary_join(pa.ListArray.from_arrays(offsets, pa.concat_arrays(marked).take(pa.array(order))), ""), ";")


def per_text(keys: pa.ChunkedArray, values: pa.ChunkedArray, n: int) -> pa.ListArray:
    """``values`` as one list per text, ``keys`` being their texts in order."""
    offsets = np.searchsorted(keys.to_numpy(), np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, "int32"), values.combine_chunks().cast("int64"))


def align(texts: list[str | None], first: Tokens, second: Tokens) -> list[pa.Array]:
    """The columns of ``FIELDS`` for some texts."""
    coded = [[of.encode(text) if text else NONE for text in texts] for of in (first, second)]
    a, b = map(as_lists, coded)
    whole = pa.array([b" " + text.encode() if text else b"" for text in texts], pa.binary())
    same = pc.and_(pc.equal(spelled(a, first), whole), pc.equal(spelled(b, second), whole)).to_pylist()
    if not all(same):
        a, b = (as_lists([ids if keep else NONE for ids, keep in zip(side, same)]) for side in coded)

    links = token_ends(a, first, "a").join(token_ends(b, second, "b"), ["text", "end"], join_type="inner", use_threads=False)
    closes = [np.zeros(len(side.values), bool) for side in (a, b)]
    for marks, name in zip(closes, ("a_at", "b_at")):
        marks[links.column(name).to_numpy()] = True
    text, n = links.column("text").to_numpy(), len(texts)
    pair = pc.add(pc.multiply(links.column("a"), PAIR), links.column("b"))
    counted = pa.table({"text": links.column("text"), "pair": pair}).group_by(["text", "pair"], use_threads=False)
    counted = counted.aggregate([([], "count_all")]).sort_by([("text", "ascending"), ("pair", "ascending")])
    groups = np.bincount(pc.list_parent_indices(a).to_numpy()[closes[0]], minlength=n)
    return [
        pa.array(a.value_lengths()).cast("int64"), pa.array(b.value_lengths()).cast("int64"),
        pa.array(groups, "int64"), pa.array(np.bincount(text, minlength=n), "int64"), written(a, b, *closes),
        *(per_text(counted.column("text"), counted.column(name), n) for name in ("pair", "count_all")),
    ]


def alignments(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """``docs`` as ``doc`` with the alignment of its ``text``, and the distinct id ``pairs`` linked, each so many ``times``.

    ``first`` is a byte-level vocabulary and ``second`` a piece model. Texts that
    are null, empty, or whose bytes a tokenizer doesn't keep have no tokens.
    """
    packed = docs.select(F.struct("*").alias("doc"))
    schema = StructType(packed.schema.fields + StructType.fromDDL(FIELDS).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_level(first), pieces(second)
        for batch in batches:
            texts = pc.struct_field(batch.column(0), "text")
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
            cuts = np.flatnonzero(np.diff(sizes // TABLE_BYTES, prepend=0)) if len(sizes) else []
            cuts = np.unique([0, *cuts, batch.num_rows])
            for start, stop in zip(cuts, cuts[1:]):
                found = align(texts.slice(start, stop - start).to_pylist(), *tokens)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *found], schema.names)

    return packed.mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per linked ``pair`` of ids its ``count`` in all texts, and whether it is the ``best`` of its second id."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = (pc.list_flatten(batch.column(i)) for i in range(2))
            summed = pa.table({"pair": pairs, "times": times}).group_by("pair", use_threads=False).aggregate([("times", "sum")])
            yield from summed.select(["pair", "times_sum"]).to_batches()

    parts = aligned.select("pairs", "times").mapInArrow(add, "pair long, times long")
    counts = parts.groupBy("pair").agg(F.sum("times").alias("count"))
    same_second = Window.partitionBy(F.col("pair") % PAIR)
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_second))


def with_agreement(aligned: DataFrame) -> DataFrame:
    """``aligned``, a stored table, with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    They are the links whose pair is the most frequent one of its second id, and
    the sum of all links' counts. A text's pairs are looked up where it lies; with
    more than ``MOST_BROADCAST_KEYS`` different pairs they go to the counts.
    """
    counts = stored(pair_counts(aligned), "pairs")
    counts = F.broadcast(counts) if counts.count() <= MOST_BROADCAST_KEYS else counts
    rows = aligned.withColumn("row", F.monotonically_increasing_id())
    linked = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    linked = linked.withColumnRenamed("pairs", "pair").join(counts, "pair")
    sums = linked.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    found = rows.drop("pairs", "times").join(sums, "row", "left").drop("row")
    return found.fillna(0, ["n_best", "count_sum"])


def read_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of ``folder``, by default ``TOKENIZER_DIR``. It is read where the job is planned and sent with it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def aligned_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per document: tokens, groups and links of both tokenizers, how usual the links are, and a digest of the groups."""
    files = read_file("byte_bpe_50k.json", folder), read_file("piece_bpe_32k.model", folder)
    found = alignments(documents(spark, root, "doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counts = ("n_a", "n_b", "n_groups", "n_links")
    kept = stored(found.select("doc.doc_id", *counts, digest.alias("groups_sha256"), "pairs", "times"), "alignments")
    return with_agreement(kept).select("doc_id", *counts, "n_best", "count_sum", "groups_sha256")
