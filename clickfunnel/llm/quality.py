"""Document quality by weak supervision.

Rules look at simple measures of a text and vote for good, for bad, or not at
all. How often each rule is right is not given: expectation-maximisation
estimates it from how the rules agree over the whole corpus. A document is
kept when the votes together make it more likely good than bad, so a single
rule that misfires does not reject a document.

All measures are built-in functions. What reaches the planning process is the
number of documents per combination of votes, at most three to the power of
the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.tables import documents, stored

SPACES = r"[\x20\t-\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
#: Words are varied or not within so many; over a whole long text any language repeats itself.
STRETCH = 500
#: Rounds of expectation-maximisation; it settles within a few dozen.
ROUNDS = 50


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: what stands between ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column) -> Column:
    """Words inside windows of five words that the text holds at least twice."""

    def windows(h: Column) -> Column:
        hashes = F.transform(h, lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, WINDOW))))
        return F.slice(hashes, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(p: Column) -> Column:
            same = lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])
            return F.transform(F.filter(p, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"])

        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        grow = lambda sofar, at: F.struct(
            (sofar["words"] + at + WINDOW - F.greatest(at, sofar["end"])).alias("words"), (at + WINDOW).alias("end")
        )
        return F.aggregate(F.array_sort(let(placed, twice)), start, grow, lambda total: total["words"])

    count = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))
    return let(let(F.transform(words, lambda word: F.xxhash64(word)), windows), count)


def distinct_words(words: Column) -> Column:
    """The distinct words of each stretch of a text, added up."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(STRETCH))
    return F.aggregate(starts, F.lit(0), lambda total, at: total + F.size(F.array_distinct(F.slice(words, at, STRETCH))))


def measures(text: Column) -> Column:
    """A struct of the measures that the rules look at; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)
    of_words = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
        distinct_words(words).cast("long").alias("n_distinct_words"),
    )
    of_lines = lambda rows: F.struct(
        F.size(rows).cast("long").alias("n_lines"),
        (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
    )
    return F.struct(
        let(words_of(text), of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Ll} ")).cast("long").alias("n_plain_ends"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"),
    )


def rules(m: Column) -> dict[str, tuple[Column, Column]]:
    """Per rule: when it votes good, and when it votes bad. Between the two it abstains."""
    n = m["words"]["n_words"]
    per_word = lambda count: F.try_divide(count, n)
    length = per_word(m["words"]["word_chars"])
    symbols, shouts, plain = per_word(m["n_symbols"]), per_word(m["n_shouts"]), per_word(m["n_plain_ends"])
    repeats, distinct = per_word(m["words"]["n_repeat_words"]), per_word(m["words"]["n_distinct_words"])
    lines = F.try_divide(m["lines"]["n_dup_lines"], m["lines"]["n_lines"])
    return {
        "enough words": (n >= 20, n < 5),
        "word length": (length.between(3, 10), ~length.between(2, 16)),
        "few symbols": (symbols <= 0.05, symbols > 0.3),
        "few exclamations": (shouts <= 0.1, shouts > 0.5),
        "words end in small letters": (plain >= 0.7, (plain < 0.55) & (n >= 20)),
        "few repeated passages": (repeats <= 0.05, repeats > 0.2),
        "varied words": (distinct >= 0.3, distinct < 0.1),
        "few repeated lines": (lines <= 0.1, lines > 0.5),
    }


def votes(m: Column) -> Column:
    """One character per rule: ``+`` good, ``-`` bad, ``0`` no vote."""
    vote = lambda good, bad: F.when(good, "+").when(bad, "-").otherwise("0")
    return F.concat(*(vote(*rule) for rule in rules(m).values()))


#: How rules are taken to vote on good and on bad documents before anything is
#: learned, and how many documents this assumption weighs.
ASSUMED = {"good": {"+": 0.98, "-": 0.02}, "bad": {"+": 0.67, "-": 0.33}}
ASSUMED_GOOD, ASSUMED_WEIGHT = 0.85, 10


def estimate(counts: dict[str, int]) -> tuple[float, list[dict[str, float]]]:
    """The log odds of a good document, and per rule what each vote adds to them.

    ``counts`` has the number of documents per combination of votes. Given the
    quality, rules count as independent; each has its own chance to be right
    on good and on bad documents, when it votes. No vote tells nothing. The
    assumed start settles which of the two groups is the good one.
    """

    def rightness(quality: str, of: dict[str, float], rule: int) -> dict[str, float]:
        cast = {v: sum(n for k, n in of.items() if k[rule] == v) + ASSUMED[quality][v] * ASSUMED_WEIGHT for v in "+-"}
        return {v: n / sum(cast.values()) for v, n in cast.items()}

    n_rules, total = len(next(iter(counts), "")), sum(counts.values())
    share, chances = ASSUMED_GOOD, [ASSUMED] * n_rules
    for _ in range(ROUNDS + 1):
        prior = math.log(share / (1 - share))
        weights = [{v: math.log(c["good"][v] / c["bad"][v]) for v in "+-"} | {"0": 0.0} for c in chances]
        good = {k: 1 / (1 + math.exp(-prior - sum(w[v] for w, v in zip(weights, k)))) for k in counts}
        mass = {"good": {k: n * good[k] for k, n in counts.items()}, "bad": {k: n * (1 - good[k]) for k, n in counts.items()}}
        share = (sum(mass["good"].values()) + ASSUMED_GOOD * ASSUMED_WEIGHT) / (total + ASSUMED_WEIGHT)
        chances = [{quality: rightness(quality, of, i) for quality, of in mass.items()} for i in range(n_rules)]
    return prior, weights


def judged(measured: DataFrame) -> DataFrame:
    """``measured`` (with a column ``measures``) with ``quality``, the chance to be good, and ``kept``.

    ``measured`` is read twice, to count the votes and to apply them; pass a
    stored table. An empty table has no votes and gives no rows. Null and empty
    texts have no words, which only the length rule judges, and are not kept.
    """
    cast = measured.withColumn("votes", votes(F.col("measures")))
    counts = {r["votes"]: r["count"] for r in cast.groupBy("votes").count().collect()}
    prior, weights = estimate(counts)
    odds = F.lit(prior)
    for i, weight in enumerate(weights):
        vote = F.substring("votes", i + 1, 1)
        odds += F.when(vote == "+", weight["+"]).when(vote == "-", weight["-"]).otherwise(0.0)
    quality = F.when(F.col("measures.words.n_words") == 0, 0.0).otherwise(1 / (1 + F.exp(-odds)))
    return cast.withColumn("quality", quality).withColumn("kept", F.col("quality") >= 0.5)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules together take for good, with the columns of ``docs``."""
    packed = docs.select(F.struct("*").alias("doc"))
    measured = stored(packed.withColumn("measures", measures(F.col("doc.text"))), "quality")
    return judged(measured).where("kept").select("doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its measures, votes and quality.

    ``base_failed`` marks texts under ten words or with more than a fifth of
    their words in repeated passages; those are never kept.
    """
    docs = documents(spark, root, "doc_id", "text")
    measured = stored(docs.select("doc_id", measures(F.col("text")).alias("measures")), "quality")
    words = F.col("measures.words.n_words")
    failed = (words < 10) | (100 * F.col("measures.words.n_repeat_words") > 20 * words)
    return judged(measured).select(
        "doc_id",
        words.alias("n_words"),
        "measures.words.word_chars",
        "measures.n_symbols",
        "measures.lines.n_dup_lines",
        "measures.words.n_repeat_words",
        failed.alias("base_failed"),
        (F.col("kept") & ~failed).alias("kept"),
        "quality",
        "votes",
    )
