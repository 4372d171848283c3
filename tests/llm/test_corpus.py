"""Corpus operators against plain-Python versions, on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickfunnel.llm import bpe, edits, jaccard, mixing, neighbours, pages, passages, quality, scoring, secret_scan
from clickfunnel.llm.automaton import build

WORDS = "the river rose and fell again while people of town watched from old bridge near mill".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(30)) * (r.random() < 0.4) for _ in range(n))


LONG = prose(1, 300)
#: Nulls, empty and very long texts, repeated rows and repeated ids, and a column named like those the operators add.
ROWS = [
    (1, LONG, "a"), (2, LONG, "a"), (2, LONG, "a"), (3, LONG.replace("river", "stream", 1), "b"), (4, None, None),
    (5, "", "b"), (None, prose(2, 80), "b"), (6, prose(3, 120) + " " + " ".join(LONG.split()[40:110]), None),
    (7, "x" * 20_000, "c"), (8, "one two", "a"), (9, prose(4, 400), "a"), (10, " \n\t ", "c"),
]
SCHEMA = "doc_id long, text string, source string, row int, score string, tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, "s", "t") for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def root(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{folder}/empty/documents.parquet")
    return folder


def listed(df, *names):
    key = lambda row: tuple((x is not None, x) for x in row)
    return sorted((tuple(r[n] for n in names) for r in df.collect()), key=key)


def in_order(rows):
    return sorted(rows, key=lambda row: tuple((x is not None, x) for x in row))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_and_votes(spark, root):
    found = quality.document_quality(spark, root)
    expected = []
    for doc_id, text, _ in ROWS:
        w = words(text)
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        expected.append((doc_id, len(w), sum(map(len, w)), len(repeated)))
    assert listed(found, "doc_id", "n_words", "word_chars", "n_repeat_words") == in_order(expected)
    assert found.where("kept and base_failed").isEmpty()


def test_agreeing_rules_outvote_a_single_one():
    counts = {"++++": 900, "+++-": 20, "--++": 60, "-++-": 1, "---+": 20}
    prior, weights = quality.estimate(counts)
    odds = lambda votes: prior + sum(w[v] for w, v in zip(weights, votes))
    assert odds("+++-") > 0 > odds("--++") and odds("0000") == prior


def test_automaton_agrees_with_regular_expressions():
    patterns = ["a(b|c)*d", "[0-2]{2,}x?", r"\x41+b{2}"]
    machine, r = build(patterns), random.Random(5)
    for _ in range(3000):
        text = "".join(r.choice("abcd012xA") for _ in range(r.randrange(7)))
        state = 0
        for byte in text.encode():
            state = machine.table[state, byte]
        expected = sum(bool(re.fullmatch(p, text)) << i for i, p in enumerate(patterns))
        assert machine.accepts[state] == expected


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials.
    text = 'é Token = "abcdef123", secret: token: abcdefgh AKIA' + "Q7" * 8 + " " + "0af1" * 7
    table = spark.createDataFrame([(1, text, len(text)), (2, None, None), (3, "", 0)], "doc_id long, text string, n_chars int")
    spans = secret_scan.with_secrets(table, "text").collect()[0]["spans"]
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans] == [
        ("assign", 'Token = "abcdef123'), ("access", "AKIA" + "Q7" * 8), ("hex", "0af1" * 7),
    ]
    masked = secret_scan.mask_secrets(table).orderBy("doc_id").collect()
    assert masked[0]["text"] == 'é <assign>", secret: token: abcdefgh <access> <hex>'
    assert masked[0]["n_chars"] == len(masked[0]["text"]) and masked[1]["text"] is None


def test_private_keys_are_masked_whole(spark):
    # Made-up keys.
    lines = "\n".join("Mq7+/xZ0" * 8 for _ in range(3)) + "\nMq7x=="
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    key = f"{first}\n{lines}\n{last}"
    locked = f"{first}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0AF1\n\n{lines}"
    texts = {
        f"a {key} b - c\n{key}\nd": "a <private_key> b - c\n<private_key>\nd",
        "k = '" + key.replace("\n", "\\n") + "'": "k = '<private_key>'",
        f"a {locked}\n{last} b": "a <private_key> b",
        f"cut off: {locked}": "cut off: <private_key>",
        f"the line {first} begins a key": "the line <private_key> begins a key",
    }
    masked = secret_scan.mask_secrets(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert [row["text"] for row in masked.collect()] == list(texts.values())


def test_near_duplicates_match_all_pairs(spark, root, docs):
    sets = []
    for _, text, _ in ROWS:
        w = [x.lower() for x in words(text)]
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = lambda g: min((ROWS[i][0] for i, x in enumerate(group) if x == g and ROWS[i][0] is not None), default=None)
    expected = [(ROWS[i][0], len(s), first(group[i]) if s else ROWS[i][0]) for i, s in enumerate(sets)]
    found = jaccard.similar_documents(spark, root)
    assert listed(found, "doc_id", "n_shingles", "component_id") == in_order(expected)
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert listed(kept, "doc_id") == in_order((i,) for i in (1, 4, 5, None, 6, 7, 8, 9, 10))


def test_copies_around_the_threshold_match_all_pairs(spark, tmp_path):
    r, base, rows = random.Random(5), prose(6, 120).split(), []
    for i in range(150):
        text = list(base)
        for at in r.sample(range(len(text)), r.choice([1, 2, 2, 3, 3, 4])):
            text[at] = r.choice(["", "mill", f"new{r.randrange(20)}", f"own{i}"])
        rows.append((i, " ".join(text)))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in (words(text) for _, text in rows)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 5 < len(set(group)) < 145
    found = jaccard.similar_documents(spark, str(tmp_path))
    assert listed(found, "doc_id", "component_id") == list(enumerate(group))


def test_long_groups_below_the_threshold_are_told_apart_where_they_meet(spark, monkeypatch):
    r = random.Random(7)
    first = [f"word{r.randrange(10**6)}" for _ in range(1200)]
    second = [f"other{i}" if i % 33 == 0 else w for i, w in enumerate(first)]
    rows = [(100 * g + i, " ".join([*text, f"end{g}x{i}"])) for g, text in enumerate((first, second)) for i in range(15)]
    candidates, alike = [], jaccard.alike

    def watched(pairs, *others):
        candidates.append(pairs.count())
        return alike(pairs, *others)

    monkeypatch.setattr(jaccard, "alike", watched)
    kept = jaccard.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert listed(kept, "doc_id") == [(0,), (100,)]
    assert candidates[-1] == 0


def test_large_parts_are_compared_in_blocks_that_miss_no_pair(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_AT_ONCE", 3)
    entries = [(token, part, 100 * part + i) for token in range(4) for part, n in ((1, 8), (2, 11)) for i in range(n)]
    entries = spark.createDataFrame(entries, "token long, part long, node long")
    several = spark.createDataFrame([(token, 1, 2) for token in range(4)], "token long, part long, other long")
    sets = jaccard.between_parts(entries, several)
    asking, there = (sets.where(F.col("asks") == asks).withColumnRenamed("node", name) for asks, name in ((True, "a"), (False, "b")))
    met = asking.join(there, ["part", "line", "column"])
    assert listed(met, "a", "b") == [(100 + i, 200 + j) for i in range(8) for j in range(11)]
    assert met.select("line", "column").distinct().count() > 1


def test_short_near_duplicates_are_found(spark):
    rows = []
    for n in (8, 9, 10):
        text = [f"{w}{n}" for w in WORDS[:n]]
        rows += [(10 * n, " ".join(text)), (10 * n + 1, " ".join(text[:-1]))]
    kept = jaccard.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    # Five-word runs in common: 3 of 4, 4 of 5 and 5 of 6.
    assert listed(kept, "doc_id") == [(80,), (81,), (90,), (100,)]


def test_repeated_passages_match_all_windows(spark, root):
    first = {}
    for doc_id, text, _ in ROWS:
        w = words(text)
        for i in range(len(w) - 49):
            if doc_id is not None:
                first[tuple(w[i : i + 50])] = min(doc_id, first.get(tuple(w[i : i + 50]), doc_id))
    expected = []
    for doc_id, text, _ in ROWS:
        w = words(text)
        covered = {i + k for i in range(len(w) - 49) if doc_id and first[tuple(w[i : i + 50])] < doc_id for k in range(50)}
        expected.append((doc_id, len(w), len(covered)))
    assert listed(passages.remaining_text(spark, root), "doc_id", "n_words", "n_removed") == in_order(expected)


def test_tokens_are_those_of_plain_merging_and_decode_back(spark, docs):
    rank_file = bpe.read_rank_file()
    known, r = bpe.Vocabulary(rank_file), random.Random(2)
    for _ in range(300):
        text = "".join(r.choice("aab \n=.0'steé") for _ in range(40))
        merged = [known.ranks[part] for piece in bpe.SPLIT.findall(text) for part in known.merge(piece.encode())]
        assert known.encode(text).tolist() == merged
        data = text.encode()
        edited, table = known.edit(data, known.extend(data), 10, 15, b"the")
        assert table == known.extend(edited)
    tokens = bpe.detokenize(bpe.tokenize(docs, rank_file), rank_file)
    assert all(bytes(t["decoded"]).decode() == (t["text"] or "") for t in tokens.collect())


def test_a_table_takes_one_step_for_each_byte():
    known, steps = bpe.Vocabulary(bpe.read_rank_file()), []

    class Counted(bpe.Endings):
        def __getitem__(self, key):
            steps.append(key)
            return super().__getitem__(key)

    known.endings = Counted(known.ranks)
    data = b" internationalisation" * 50
    assert known.path(known.extend(data)) == [known.ranks[part] for part in known.merge(data)]
    assert len(steps) == len(data)


def test_counts_follow_edits():
    known, r = bpe.Vocabulary(bpe.read_rank_file()), random.Random(3)
    for size in (0, 5, 40, 900):
        counted = edits.CountedText("".join(r.choice(["a", "the", " ", "\n", "'s", "1"]) for _ in range(size)), known)
        for _ in range(40):
            start = r.randint(0, len(counted.text))
            counted.replace(start, min(len(counted.text), start + r.randrange(9)), r.choice(["", " ", "x1", "'"]))
            assert counted.n_tokens == len(known.encode(counted.text))


def test_targets_and_copies(spark):
    assert mixing.targets([10, 100, 100], [3, 1, 2], 210) == pytest.approx([20, 190 / 3, 380 / 3])
    rows = [(i, s, 1 + i % 50) for s in ("a", "b", None) for i in range(600)] + [(1, "empty", 0)]
    sized = spark.createDataFrame(rows, "key long, source string, size long")
    found = mixing.with_copies(sized).toPandas()
    taken = (found["copies"] * found["size"]).groupby(found["source"], dropna=False).sum()
    target = found.groupby("source", dropna=False)["target"].first()
    assert (abs(taken - target) <= 0.03 * target).all() and found["copies"].max() <= 2


def test_neighbours_match_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = [list(map(float, v)) for v in r.normal(size=(1500, 16))]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, vectors[0], vectors[0]]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, 10).toPandas()
    x = np.array([np.float32(v) for i, v in rows if i < 1500 or i > 1502], float)
    ids = np.array([i for i, _ in rows if i < 1500 or i > 1502])
    hits = total = 0
    for q in range(0, 1500, 50):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in ids[np.lexsort((ids, far))] if i != q][:10]
        hits += len(set(best) & set(found[found["query_id"] == q]["vec_id"]))
        total += 10
    assert hits >= 0.9 * total
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist()[:2] == [1503, 1504]


def test_main_text_of_pages_not_trained_on(spark):
    html = (
        "<body><header>Daily paper</header><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>Short.<p>More\n  words"
        "</p><script>x('</p>')</script></article><div class='comments'><p>So true, thanks for this!</p></div></body>"
    )
    table = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    assert [r["text"] for r in pages.extract_text(table).orderBy("page_id").collect()] == ["A & B\nShort.\nMore words", "", ""]


def test_end_tags_may_be_left_out():
    text = lambda html: [block[0] for block in pages.blocks(html)]
    assert text("<html><head><title>T</title><meta charset=utf-8><style>p {}</style><body><p>One<p>Two") == ["One", "Two"]
    assert text("<p>One</p><datalist><option>A<option>B</datalist><p>Two</p>") == ["One", "Two"]
    assert text("<p>One</p><select><option>A<option>B</select><p>Two</p>") == ["One", "Two"]


def test_short_blocks_between_long_ones_are_kept_without_content_elements(spark):
    long = [" ".join(prose(seed, 35).split()) for seed in range(4)]
    html = (
        f"<div><a href='/'>Start</a> <a href='/a'>All news</a></div><div><h1>A walk by the mill</h1><p>{long[0]}</p><h2>The way up</h2><p>{long[1]}</p>"
        f"<p>It was steep.</p><p>{long[2]}</p><h3>Food</h3><ul><li>Bread</li><li>Two apples each</li></ul><p>{long[3]}</p></div><div>Privacy</div>"
    )
    expected = ["A walk by the mill", long[0], "The way up", long[1], "It was steep.", long[2], "Food", "Bread", "Two apples each", long[3]]
    found = pages.extract_text(spark.createDataFrame([(html,)], "html string")).first()["text"]
    assert found.split("\n") == expected
    ends_with_text = pages.extract_text(spark.createDataFrame([(f"<h1>Old mill</h1><p>{long[0]}</p><p>{long[1]}</p>",)], "html string"))
    assert ends_with_text.first()["text"].split("\n") == ["Old mill", long[0], long[1]]


@pytest.mark.parametrize("around", ['div class="has-sidebar"', 'div class="page-with-header"', "form", 'div class="menu"'])
def test_articles_are_content_in_any_layout(around):
    html = f"<{around}><article><p>One</p><aside><article>Two</article></aside></article><div class='comment-list'><article>Three</article></div>"
    assert [(block[0], block[3]) for block in pages.blocks(html)] == [("One", 1), ("Two", -1), ("Three", -1)]


def test_the_tree_judges_every_block():
    html = "<nav>Home</nav><article><p>One two three.</p><p>Four.</p></article>"
    assert pages.main_text(html, [(0, 1.0, 1, 2), (-1, 1.0, 0, 0), (-1, 0.0, 0, 0)]) == "Home\nFour."


def test_names_tell_as_a_whole():
    place = lambda name: pages.blocks(f'<div class="a {name} b">x</div>')[0][3]
    assert [place(x) for x in ("site-footer", "cookie-notice", "navbar", "comments", "ad_slot")] == [-1] * 5
    assert [place(x) for x in ("has-sidebar", "page-with-header", "post-" + "1" * 60 + "x")] == [0] * 3
    assert [place(x) for x in ("post-body", "main-content", "post-123")] == [1] * 3


def test_score_tells_target_like_texts_apart(spark):
    other = lambda seed: " ".join(w[::-1] for w in prose(seed, 100).split())
    rows = [(i, prose(i, 100), i < 40) for i in range(60)] + [(i, other(i), False) for i in range(60, 100)] + [(100, None, None)]
    scores = scoring.scored(spark.createDataFrame(rows, "doc_id long, text string, good boolean"), F.col("good")).toPandas()
    held_out = scores[scores["doc_id"].between(40, 59)]["score"]
    assert held_out.max() < scores[scores["doc_id"].between(60, 99)]["score"].min()


def test_scores_are_those_of_two_bigram_models(spark):
    r = random.Random(6)
    text = lambda: " ".join(r.choice(["the", "of", f"w{r.randrange(400_000)}"]) for _ in range(2000))
    rows = [(i, text(), i % 3 == 0) for i in range(300)] + [(300, "alone", True), (301, None, None), (302, "the The\tof", False), (303, " ", True)]
    pairs, before, alone = Counter(), Counter(), Counter()
    neighbours_in = lambda text: list(zip([None, *text.lower().split()], text.lower().split()))
    for _, text, good in rows:
        for model in ("all", "good")[: 1 + bool(good)]:
            for first, word in neighbours_in(text or ""):
                pairs[model, first, word] += 1
                before[model, first] += 1
                alone[model, word] += 1
                alone[model] += 1

    def loss(model, text):
        word_chance = lambda word: 0.9 * alone[model, word] / alone[model] + 0.1 / alone["all"]
        chance = lambda first, word: (pairs[model, first, word] + 100 * word_chance(word)) / (before[model, first] + 100)
        return -np.mean([np.log2(chance(*pair)) for pair in neighbours_in(text)])

    found = scoring.scored(spark.createDataFrame(rows, "doc_id long, text string, good boolean"), F.col("good"))
    scores = {row["doc_id"]: row["score"] for row in found.collect()}
    assert len(scores) == len(rows) and scores[301] == scores[303] == 0
    for i, text, _ in rows[:20] + [rows[300], rows[302]]:
        assert scores[i] == pytest.approx(loss("good", text) - loss("all", text))


def test_second_words_are_dealt_out_once():
    common = scoring.Common(np.sort(scoring.word_hashes("the of")), np.empty(0, np.uint64))
    text = " ".join(f"{a} {b}" for a in ("red", "blue", "green") for b in ("the", "of", "river", "mill"))
    docs = pa.RecordBatch.from_pydict({"row": [7, 8], "is_target": [True, False], "text": [text, text]})
    (entries,) = scoring.dealt(common, 1)([docs])
    n_pairs, n_words = len(scoring.word_pairs(text)[0]), len(set(text.split()))
    size = lambda name: len(entries.column(name)[0].as_py())
    assert (size("words"), size("rows")) == (8 * n_words, 8 * 2 * n_pairs)
    assert size("pairs") == scoring.PAIR_BYTES * 2 * n_pairs


def test_long_monotonous_texts_get_a_bad_vote(spark):
    texts = [("buy now cheap " * 3000,), (" ".join(prose(seed, 400) for seed in range(60)),)]
    found = spark.createDataFrame(texts, "text string").select(quality.measures(F.col("text")).alias("m"))
    good, bad = quality.rules(F.col("m"))["varied words"]
    assert [tuple(row) for row in found.select(good, bad).collect()] == [(False, True), (True, False)]


def test_empty_tables(spark, root):
    for query in (quality.document_quality, jaccard.similar_documents, passages.remaining_text, mixing.mixed_documents, secret_scan.secret_spans):
        assert query(spark, f"{root}/empty").isEmpty()
