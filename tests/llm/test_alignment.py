"""Aligned tokens against a plain-Python version with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickfunnel.llm import alignment

TEXTS = [
    "The river rose, and fell again.", "The river rose, and fell again.", "  Zwei   Wörter\n\n\tüber 3000 Dinge …  ", None, "", " ",
    "a<|endoftext|>b </s> <0x41>", "keeps ▁ no mark", "日本語と emoji 👩‍🚀 mixed", "x" * 30_000, "new\r\nline\x00end", "The river",
]


@pytest.fixture(scope="module")
def coders():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def spans(text, coders):
    """Ids and end offsets of both tokenizers, or nothing where the bytes differ."""
    first, second = coders
    letters = alignment.byte_letters()
    spell = lambda p: bytes([int(p[1:-1], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, spell(second.id_to_piece(i))) for i in second.encode(text)]
    found = []
    for tokens in (a, b):
        if b"".join(t for _, t in tokens) != (" " + text).encode():
            return [], []
        end, ends = 0, []
        for i, token in tokens:
            end += len(token)
            ends.append((end, i))
        found.append(ends)
    return found


def expected(texts, coders):
    cut = [spans(text, coders) if text else ([], []) for text in texts]
    links = [[(i, dict(b)[end]) for end, i in a if end in dict(b)] for a, b in cut]
    counts, best, rows = Counter(pair for doc in links for pair in doc), Counter(), []
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    for doc, ((a, b), linked) in enumerate(zip(cut, links)):
        groups, start = [], 0
        for end in sorted(set(dict(a)) & set(dict(b))):
            groups.append("|".join(",".join(str(i) for at, i in side if start < at <= end) for side in (a, b)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best, total = sum(counts[p] == best[p[1]] for p in linked), sum(counts[p] for p in linked)
        rows.append((doc, len(a), len(b), len(groups), len(linked), n_best, total, digest))
    return rows


@pytest.mark.parametrize("table_bytes, most_keys", [(1_000_000, 2_000_000), (40, 0)])
def test_alignment_equals_plain_python(spark, tmp_path, monkeypatch, coders, table_bytes, most_keys):
    monkeypatch.setattr(alignment, "TABLE_BYTES", table_bytes)
    monkeypatch.setattr(alignment, "MOST_BROADCAST_KEYS", most_keys)
    rows = [(i, text, 1, "p", "g") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int, pairs string, groups string").write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.aligned_documents(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == expected(TEXTS, coders)


def test_groups_are_written_out(spark):
    docs = spark.createDataFrame([(None, "The river"), (None, "The river")], "doc_id long, text string")
    files = alignment.read_file("byte_bpe_50k.json"), alignment.read_file("piece_bpe_32k.model")
    found = alignment.alignments(docs, *files).collect()
    assert len(found) == 2 and found[0] == found[1]
    assert all(len(side.split(",")) >= 1 for group in found[0].groups.split(";") for side in group.split("|"))
    assert alignment.with_agreement(alignment.alignments(docs.limit(0), *files)).collect() == []
