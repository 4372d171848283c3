"""JSON activity lines in and out, as Spark column expressions.

A line is accepted when, ignoring surrounding JSON white space, it starts with
one JSON object (trailing text after the closing brace is ignored) in which

* ``timeStamp`` holds a JSON integer that fits a 64-bit long, and
  ``productId``, ``userId``, ``retailPrice``, ``productDiscountPct``,
  ``cartDiscountPct``, ``actionCode`` and ``marginPct`` hold JSON integers that
  fit a 32-bit int (names are case-sensitive, nulls are not allowed);
* the key ``referrer`` is present (its value may be null; a number or any
  other JSON value keeps its JSON text);
* ``inputProps`` is absent, null or an object (it becomes a string map, empty
  when absent or null).

Everything runs inside Spark's JSON reader (``from_json``), so parsing stays in
the JVM and inside whole-stage code generation. Lines that fail are classified
by the first reason that applies: ``blank``, ``malformed``, ``missing_field``,
``bad_value``. The classification only runs for rejected lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfunnel.functions.buckets import hour_index_to_start
from clickfunnel.schemas import ACTIVITY, ACTIVITY_COLUMNS, REQUIRED_NUMERIC_FIELDS

CORRUPT = "_corrupt_record"

# Strict JSON: no single quotes, no NaN or Infinity, no unquoted names.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

PARSE_SCHEMA = T.StructType(list(ACTIVITY.fields) + [T.StructField(CORRUPT, T.StringType())])

# Top-level keys with their raw JSON text; used to tell a missing key from a
# key holding a value of the wrong type, and "referrer": null from no referrer.
KEYS_SCHEMA = T.MapType(T.StringType(), T.StringType())

# JSON white space: space, tab, line feed and carriage return.
BLANK_PATTERN = r"^[ \t\r\n]*$"

REASONS = ("blank", "malformed", "missing_field", "bad_value")



def empty_props() -> Column:
    """An empty string map, the default property map of an event."""
    return F.create_map().cast(T.MapType(T.StringType(), T.StringType()))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_struct(text: Column | str) -> Column:
    """The typed parse of a line; null for a blank line."""
    return F.from_json(_col(text), PARSE_SCHEMA, JSON_OPTIONS)


def keys_map(text: Column | str) -> Column:
    """Top-level keys of a line with their raw JSON text; null unless it starts with an object."""
    return F.from_json(_col(text), KEYS_SCHEMA, JSON_OPTIONS)


def _has_referrer_key(parsed: Column, text: Column) -> Column:
    # The map parse runs only when the typed referrer is null, which is rare.
    return F.when(parsed["referrer"].isNotNull(), F.lit(True)).otherwise(
        F.coalesce(F.map_contains_key(keys_map(text), F.lit("referrer")), F.lit(False))
    )


def is_valid(parsed: Column, text: Column | str) -> Column:
    """True when the typed parse ``parsed`` of ``text`` is an accepted activity."""
    text = _col(text)
    checks = [parsed.isNotNull(), parsed[CORRUPT].isNull()]
    checks += [parsed[name].isNotNull() for name in REQUIRED_NUMERIC_FIELDS]
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return cond & _has_referrer_key(parsed, text)


def rejection_reason(text: Column | str, keys: Column | None = None) -> Column:
    """Why a line is rejected, for lines that are; the first applicable reason.

    ``keys`` is :func:`keys_map` of ``text`` when the caller has already
    projected it (so that it is parsed once per row).
    """
    text = _col(text)
    keys = keys_map(text) if keys is None else keys
    missing = ~F.map_contains_key(keys, F.lit("referrer"))
    for name in REQUIRED_NUMERIC_FIELDS:
        missing = missing | keys[name].isNull()
    return (
        F.when(text.isNull() | text.rlike(BLANK_PATTERN), F.lit("blank"))
        .when(keys.isNull(), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .otherwise(F.lit("bad_value"))
    )


def _typed_fields(parsed: Column) -> list[Column]:
    out = []
    for name in ACTIVITY_COLUMNS:
        if name == "inputProps":
            out.append(F.coalesce(parsed["inputProps"], empty_props()).alias("inputProps"))
        else:
            out.append(parsed[name].alias(name))
    return out


def _staged(lines: DataFrame, text_col: str) -> DataFrame:
    """``lines`` plus the typed parse ``__p`` and the verdict ``__valid``."""
    parsed = lines.withColumn("__p", parse_struct(text_col))
    return parsed.withColumn("__valid", F.coalesce(is_valid(F.col("__p"), F.col(text_col)), F.lit(False)))


def _zero_or_one(condition: Column, row: Column) -> Column:
    # A generator that yields ``row`` when ``condition`` holds and nothing
    # otherwise. Unlike a filter, it is not pushed below the projection that
    # parses the line, so each line is parsed exactly once.
    return F.inline(F.when(condition, F.array(row)))


def parse_activities(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed activities from the accepted lines of ``lines``; one row per accepted line.

    ``keep`` names columns of ``lines`` to carry along (for example the file
    path or the topic offset). Works on batch and streaming frames alike.
    """
    staged = lines.select(
        *[F.col(c) for c in keep], F.col(text_col).alias("__text"), parse_struct(text_col).alias("__p")
    )
    valid = F.coalesce(is_valid(F.col("__p"), F.col("__text")), F.lit(False))
    row = F.struct(*[F.col(c).alias(c) for c in keep], *_typed_fields(F.col("__p")))
    return staged.select(_zero_or_one(valid, row))


def classify_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``lines`` with a ``reason`` column: ``accepted`` or the rejection reason."""
    staged = _staged(lines, text_col)
    staged = staged.withColumn("__keys", F.when(~F.col("__valid"), keys_map(text_col)))
    reason = F.when(F.col("__valid"), F.lit("accepted")).otherwise(
        rejection_reason(text_col, F.col("__keys"))
    )
    return staged.withColumn("reason", reason).drop("__p", "__valid", "__keys")


def rejected_activities(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """The lines that :func:`parse_activities` rejects, unchanged, with a ``reason``."""
    cols = lines.columns
    staged = lines.withColumn("__p", parse_struct(text_col))
    valid = F.coalesce(is_valid(F.col("__p"), F.col(text_col)), F.lit(False))
    rejected = staged.select(_zero_or_one(~valid, F.struct(*[F.col(c) for c in cols])))
    rejected = rejected.withColumn("__keys", keys_map(text_col))
    return rejected.withColumn("reason", rejection_reason(text_col, F.col("__keys"))).drop("__keys")


def judge_lines(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its ``event`` if it is accepted, and its text ``value`` and the ``reason`` if not.

    Store the result to take accepted and rejected lines from one parse.
    """
    staged = lines.select(*keep, F.col(text_col).alias("__text"), parse_struct(text_col).alias("__p"))
    valid = F.coalesce(is_valid(F.col("__p"), F.col("__text")), F.lit(False))
    event = F.when(valid, F.struct(*_typed_fields(F.col("__p")))).alias("event")
    # One row per line through a generator, so that the parse above it runs once.
    judged = staged.select(*keep, "__text", F.inline(F.array(F.struct(event))))
    rejected = F.col("event").isNull()
    judged = judged.withColumn("__keys", F.when(rejected, keys_map("__text")))
    return judged.select(
        *keep, "event", F.when(rejected, F.col("__text")).alias("value"),
        F.when(rejected, rejection_reason("__text", F.col("__keys"))).alias("reason"),
    )


def encode_activity(cols: dict[str, Column] | None = None) -> Column:
    """One compact JSON object per row with every activity field.

    A null ``referrer`` is written as ``null`` rather than left out, so that the
    line parses back to the same values. ``cols`` overrides field expressions.
    """
    cols = dict(cols or {})
    fields = []
    for f in ACTIVITY.fields:
        expr = cols.get(f.name, F.col(f.name))
        if f.name == "inputProps":
            expr = F.coalesce(expr, empty_props())
        fields.append(expr.cast(f.dataType).alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_archived(archive: DataFrame) -> DataFrame:
    """Archive rows back to activity lines: the event time is ``eventMillis``,
    or the start of the archived hour where an older job did not keep it."""
    value = encode_activity(
        {
            "timeStamp": F.coalesce(F.col("eventMillis"), hour_index_to_start("timeStamp")),
            "inputProps": empty_props(),
        }
    )
    return archive.select(value.alias("value"))
