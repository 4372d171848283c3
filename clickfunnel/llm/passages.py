"""Removing passages that an earlier document already holds.

The reference is an index of the passages of all documents: for each run of 50
words, the first document that has it, and where. Each document is factored
against this index from left to right. A factor follows one earlier document as
long as its text goes on there; where it ends, the passage across its boundary
is looked up as well, so nothing is missed between two factors. What factors
cover is repeated text.

Only passages that can have an equal elsewhere are indexed. Of the 8-word runs
within a passage the one with the smallest hash stands for it. Equal passages
have equal such anchors, so a passage whose anchor no other document holds is
left out without ever being sent anywhere.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.shingles import run_hashes, word_hashes
from clickfunnel.llm.tables import computed, documents, matching, stored

PASSAGE = 50
ANCHOR = 8
FACTORS = "array<struct<start:int,words:int,source:long,source_start:int>>"


def lowest(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        h, span = np.minimum(h[:-span], h[span:]), 2 * span
    rest = width - span
    return np.minimum(h[: len(h) - rest], h[rest:])


def anchors(words: np.ndarray) -> np.ndarray:
    """Per passage of a text the hash of the run that stands for it."""
    if len(words) < PASSAGE:
        return words[:0]
    return lowest(run_hashes(words, ANCHOR), PASSAGE - ANCHOR + 1)


def words_digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def indexed(docs: DataFrame) -> DataFrame:
    """``docs`` stored as ``doc`` and ``row`` with word count, digest and signature of the words, and anchors."""

    def describe(text: str | None) -> tuple:
        words = word_hashes(text)
        signature = hashlib.blake2b(words.tobytes(), digest_size=16).digest()
        digest = words_digest((text or "").encode().split())
        return len(words), digest, signature, np.unique(anchors(words)).view(np.int64)

    packed = docs.select(F.struct("*").alias("doc")).withColumn("row", F.monotonically_increasing_id())
    fields = "n_words long, digest string, signature binary, anchors array<long>"
    return stored(computed(packed, "doc.text", lambda: describe, fields), "passages")


def follow(matches: list[dict]) -> list[dict]:
    """Factors from matched passages (``at``, ``source``, ``source_at``), greedily from left to right."""
    factors: list[dict] = []
    for m in sorted(matches, key=lambda m: m["at"]):
        last = factors[-1] if factors else None
        ahead = m["at"] - last["start"] if last else 0
        if last and last["source"] == m["source"] and m["source_at"] - last["source_start"] == ahead == last["words"] - PASSAGE + 1:
            last["words"] += 1
        else:
            factors.append({"start": m["at"], "words": PASSAGE, "source": m["source"], "source_start": m["source_at"]})
    return factors


def repeated_passages(index: DataFrame) -> DataFrame:
    """``row`` and ``factors`` of the documents that repeat text of a smaller ``doc_id``.

    Documents of equal ``doc_id`` don't count as earlier than each other, and
    those without an id neither repeat nor are repeated.
    """
    long = index.where((F.col("n_words") >= PASSAGE) & F.col("doc.doc_id").isNotNull())
    long = long.select("row", F.col("doc.doc_id").alias("doc_id"), "n_words", "signature", "anchors")
    first = long.groupBy("signature").agg(F.min("doc_id").alias("source"))
    found = stored(long.drop("anchors").join(first, "signature"), "first")
    copies = found.where("source < doc_id").select(
        "row",
        F.array(F.struct(F.lit(0), F.col("n_words").cast("int"), F.col("source"), F.lit(0))).cast(FACTORS).alias("factors"),
    )

    originals = stored(found.where("source = doc_id").select("row"), "rows")
    held = stored(matching(long, originals, "row").select("row", "doc_id", F.explode("anchors").alias("anchor")), "anchors")
    several = held.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    several = stored(several.select("anchor"), "anchors")
    by_row = stored(matching(held, several, "anchor").groupBy("row").agg(F.collect_list("anchor").alias("anchors")), "anchors")

    texts = matching(index.select("row", "doc.doc_id", "doc.text"), stored(by_row.select("row"), "rows"), "row")
    both = texts.join(by_row, "row").select("row", "doc_id", F.struct("text", "anchors").alias("item"))

    def passages(item: dict) -> tuple:
        words = word_hashes(item["text"])
        at = np.flatnonzero(np.isin(anchors(words).view(np.int64), item["anchors"]))
        return at, run_hashes(words, PASSAGE)[at].view(np.int64)

    passed = computed(both, "item", lambda: passages, "at array<int>, passage array<long>").drop("item")
    passed = stored(passed.select("row", "doc_id", F.explode(F.arrays_zip("at", "passage")).alias("p")).select("row", "doc_id", "p.*"), "passages")
    reference = passed.groupBy("passage").agg(F.min(F.struct("doc_id", "at")).alias("source"), F.max("doc_id").alias("last"))
    reference = reference.where("source.doc_id < last").select("passage", F.col("source.doc_id").alias("source"), F.col("source.at").alias("source_at"))
    matches = passed.join(reference, "passage").where("source < doc_id")
    by_row = matches.groupBy("row").agg(F.collect_list(F.struct("at", "source", "source_at")).alias("matches"))
    factored = computed(by_row, "matches", lambda: lambda found: (follow(found),), f"factors {FACTORS}")
    return copies.union(factored.select("row", "factors"))


def kept_words(text: str | None, factors: list[dict]) -> list[bytes]:
    """The words of a text that no factor covers."""
    words = (text or "").encode().split()
    kept, done = [], 0
    for f in factors:
        kept += words[done : f["start"]]
        done = max(done, f["start"] + f["words"])
    return kept + words[done:]


def remaining_text(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words, how many of them repeat earlier documents, and a digest of the rest."""
    index = indexed(documents(spark, root, "doc_id", "text"))
    factors = stored(repeated_passages(index), "factors")
    texts = matching(index.select("row", "doc.text"), stored(factors.select("row"), "rows"), "row")
    items = texts.join(factors, "row").select("row", F.struct("text", "factors").alias("item"))

    def rest(item: dict) -> tuple:
        kept = kept_words(item["text"], item["factors"])
        return len(kept), words_digest(kept)

    cut = computed(items, "item", lambda: rest, "n_kept long, kept_digest string").drop("item")
    return index.select("row", "doc.doc_id", "n_words", "digest").join(cut, "row", "left").select(
        "doc_id",
        "n_words",
        (F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
        F.coalesce("kept_digest", "digest").alias("kept_sha256"),
    )
