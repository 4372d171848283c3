"""The Merkle manifest against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from clickfunnel.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, node string, tree string, path string"


def joined_digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return joined_digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over ``nodes``, and for each the digests before and behind it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i // 16 * 16
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 16])))
        nodes, at = [joined_digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        members = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((members, *climb([leaf_of(r) for r in members])))
    root, above = climb([subroot for _, subroot, _ in trees])
    found = []
    for (members, subroot, paths), further in zip(trees, above):
        for row, path in zip(members, paths):
            *rest, text = row
            if row[0] is not None and text is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
            node = leaf_of((*rest, text))
            for before, behind in path + further:
                node = joined_digest(before, node, behind)
            siblings = joined_digest(*(a + b for a, b in path + further))
            found.append((row[0], leaf_of(row), subroot, root, siblings, node, node == root))
    return found


def some_rows(n, sources):
    """Made-up documents: nulls in every column, empty and long texts, repeated rows, ids in no order."""
    r = random.Random(n)
    rows = [
        (i * 7 % 1009, r.choice(sources), r.choice(["en", None]), r.choice([None, 5, 12]), r.choice(["", None, "ÀB C d\n", f"Text {i}"]))
        for i in range(n)
    ]
    return rows + [rows[0], rows[0], (None, None, None, None, None), (None, "a", "en", 1, "No Id"), (-3, "é", "", 0, "Z" * 50_000)]


@pytest.mark.parametrize("levels, sources", [(1, ["a"] * 9 + ["b", None, "", "z", "é"]), (3, [f"host{i}" for i in range(70)])])
def test_proofs_equal_plain_python(spark, tmp_path, monkeypatch, levels, sources):
    # One level per pass makes trees of several blocks from few rows.
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 16**levels)
    rows = some_rows(600, sources)
    docs = spark.createDataFrame([(*row, "n", "t", "p") for row in rows], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.verified_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)


def test_only_changed_documents_fail(spark):
    docs = spark.createDataFrame([(i, "a", "en", 3, "same") for i in range(40)], "doc_id long, source string, lang string, n_chars int, text string")
    changed = F.when(F.col("doc_id") == 17, "other").otherwise(F.col("text"))
    found = manifest.manifest(docs, {"text": changed})
    assert [r.doc_id for r in found.where("NOT verified").collect()] == [17]


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "a", "en", 3, "abc")], "doc_id long, source string, lang string, n_chars int, text string")
    (row,) = manifest.manifest(one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of((1, "a", "en", 3, "abc")) and row.path == []
    assert manifest.manifest(one.limit(0)).collect() == []
