"""Finding and masking secrets with one automaton for all rules.

All rules together are compiled into one deterministic automaton that reads a
text backward. At each byte its state says for which rules a match begins
there, so a single pass finds the places for every rule, whatever their number.
Only there is a rule followed forward to the end of its match.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.automaton import Automaton, build
from clickfunnel.llm.tables import computed, documents

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Of overlapping matches the leftmost counts, then the longest.

    ``value_after`` describes what stands before the value proper; a match whose
    value is shorter than ``least`` is dropped. ``more`` describes what belongs to
    a match if it follows; it takes no part in finding where matches begin.
    """

    kind: str
    pattern: str
    value_after: str = ""
    least: int = 0
    more: str = ""


def either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


NAMES = "|".join(either_case(w) for w in ("password", "passwd", "secret", "token", "api_?key"))
BEFORE_VALUE = rf"""({NAMES})["']?\x20*[:=]\x20*["']?"""
#: Values assigned to a telling name, cloud access keys, long hexadecimal strings.
COMMON = (
    Rule("assign", BEFORE_VALUE + "[A-Za-z0-9+/_.=-]+", BEFORE_VALUE, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: What follows the first line of a private key: all up to its last line or, where that is missing, the lines that look like a key.
KEY_LINES = (
    r"([\x00-,.-\xff]|-{1,4}[\x00-,.-\xff])*-----END [A-Z ]*PRIVATE KEY-----"
    r"|([\x20\t\r\n]*[A-Za-z-]+:\x20[\x20-\x7e]*)*([\x20\t\r\n\\]+[A-Za-z0-9+/=]{16,})+([\x20\t\r\n\\]+[A-Za-z0-9+/=]+)?"
)
#: Further formats that their first characters give away.
FORMATS = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", more=KEY_LINES),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", "gh[opsu]_[A-Za-z0-9]+", "gh[opsu]_", 36),
)
RULES = COMMON + FORMATS

codecs.register_error("one-byte", lambda e: (b"\xff" * (e.end - e.start), e.end))


@lru_cache(maxsize=4)
def compile_rules(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton], list[Automaton | None]]:
    """The automaton that finds where matches begin, and per rule those for its match and what precedes its value."""
    return (
        build([r.pattern for r in rules], backward=True, anywhere=True),
        [build([f"({r.pattern})({r.more})?" if r.more else r.pattern]) for r in rules],
        [build([r.value_after]) if r.value_after else None for r in rules],
    )


class Scanner:
    def __init__(self, rules: tuple[Rule, ...], begins: Automaton, match: list[Automaton], before: list[Automaton | None]):
        self.rules = rules
        self.begins = begins.rows()[0]
        self.match = [automaton.rows()[0] for automaton in match]
        self.before = [automaton and automaton.rows()[0] for automaton in before]

    @staticmethod
    def end(row: list, data: bytes, start: int) -> int:
        """The end of the longest match from ``start``."""
        found = start
        for at in range(start, len(data)):
            row = row[data[at]]
            if row[256]:
                found = at + 1
            elif row[257]:
                break
        return found

    def scan(self, text: str) -> list[dict]:
        """Kind, start and end (exclusive) of each secret, by start, then in the rules' order."""
        data = text.encode("latin-1", "one-byte")  # a byte per character; rules are ASCII
        starts, row, at = [], self.begins, len(data)
        for byte in reversed(data):
            row = row[byte]
            at -= 1
            if row[256]:
                starts.append((at, row[256]))
        found, ends = [], [0] * len(self.rules)
        for at, which in reversed(starts):
            for i, rule in enumerate(self.rules):
                if which >> i & 1 and at >= ends[i]:
                    ends[i] = self.end(self.match[i], data, at)
                    value = self.end(self.before[i], data, at) if self.before[i] else at
                    if ends[i] - value >= rule.least:
                        found.append({"kind": rule.kind, "start": at, "end": ends[i]})
        return found


def with_secrets(df: DataFrame, column: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with ``spans``: the kind, start and end in characters of each secret in ``column``.

    A null or empty text has none.
    """
    compiled = compile_rules(rules)

    def start():
        scan = Scanner(rules, *compiled).scan
        return lambda text: (scan(text or ""),)

    return computed(df, column, start, f"spans {SPANS}")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping spans replaced by ``<kind>`` of its first."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(fresh, F.concat(done["text"], between, F.lit("<"), span["kind"], F.lit(">"))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text`` and, if there, ``n_chars`` counted anew."""
    packed = with_secrets(docs.select(F.struct("*").alias("doc")), "doc.text")
    columns = [
        F.col("text") if name == "text"
        else F.length("text").cast(kind).alias(name) if name == "n_chars"
        else F.col("doc")[name].alias(name)
        for name, kind in docs.dtypes
    ]
    return packed.withColumn("text", masked(F.col("doc.text"), F.col("spans"))).select(columns)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its secrets: counts by common kind, a digest of those, all spans."""
    found = with_secrets(documents(spark, root, "doc_id", "text"), "text").withColumnRenamed("spans", "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    common = F.filter("found", lambda s: s["kind"].isin([rule.kind for rule in COMMON]))
    return found.select(
        "doc_id",
        *(count(rule.kind) for rule in COMMON),
        F.sha2(listed(common), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
