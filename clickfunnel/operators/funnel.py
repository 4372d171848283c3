"""The funnel rollup: views, cart additions and purchases per key.

Every aggregation here is a plain ``groupBy().agg()`` of algebraic counters, so
Spark plans a partial (map-side) aggregate before the shuffle: however hot one
product, referrer or hour is, each task sends at most one row per key. Nothing
is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.functions.buckets import bucket, event_time, hour_index_to_start
from clickfunnel.schemas import COUNTERS, ROLLUP, ROLLUP_KEY

# What counts as a view, by name:
#   known        action codes 0, 1 and 2 (every view, cart addition or purchase
#                is also a view); the default
#   non_negative any code >= 0
#   all          every valid event
#   exclusive    code 0 only, so the three counters are disjoint
VIEW_RULES = ("known", "non_negative", "all", "exclusive")

VIEW = 0
CART = 1
PURCHASE = 2


def is_view(code: Column, views: str = "known") -> Column:
    """Whether an action code counts as a view under the rule ``views``."""
    if views == "known":
        return code.isin(VIEW, CART, PURCHASE)
    if views == "non_negative":
        return code >= 0
    if views == "all":
        return F.lit(True)
    if views == "exclusive":
        return code == VIEW
    raise ValueError(f"unknown view rule {views!r}; expected one of {VIEW_RULES}")


def funnel_counters(views: str = "known", code: str = "actionCode") -> list[Column]:
    """The three 64-bit counters as aggregate expressions."""
    c = F.col(code)
    return [
        F.count_if(F.coalesce(is_view(c, views), F.lit(False))).cast("bigint").alias("viewCount"),
        F.count_if(c == CART).cast("bigint").alias("cartCount"),
        F.count_if(c == PURCHASE).cast("bigint").alias("purchaseCount"),
    ]


def with_rollup_key(events: DataFrame, bucket_kind: str = "hour_start", time_col: str = "timeStamp") -> DataFrame:
    """Replace the event time by its bucket, keying events by product, referrer and bucket.

    ``bucket_kind`` is ``hour_start`` (UTC hour start in ms, the default),
    ``hour_index`` (whole hours since the epoch, the stream's form),
    ``legacy`` (the historical bucket; negative times are left out) or
    ``day_start``.
    """
    keyed = events.withColumn("timeStamp", bucket(F.col(time_col), bucket_kind))
    if bucket_kind == "legacy":
        keyed = keyed.where(F.col("timeStamp").isNotNull())
    return keyed


def action_flags(events: DataFrame, bucket_kind: str = "hour_start", views: str = "known") -> DataFrame:
    """One row per event: its rollup key and 0/1 flags for view, cart and purchase."""
    keyed = with_rollup_key(events, bucket_kind)
    code = F.col("actionCode")
    return keyed.select(
        "productId",
        "referrer",
        "timeStamp",
        F.coalesce(is_view(code, views), F.lit(False)).cast("int").alias("isView"),
        (code == CART).cast("int").alias("isCart"),
        (code == PURCHASE).cast("int").alias("isPurchase"),
    )


def funnel(events: DataFrame, keys: Sequence[str | Column], views: str = "known") -> DataFrame:
    """Counters per ``keys`` over events that carry ``actionCode``."""
    return events.groupBy(*keys).agg(*funnel_counters(views))


def hourly_funnel(
    events: DataFrame,
    bucket_kind: str = "hour_start",
    views: str = "known",
    product_col: str = "productId",
) -> DataFrame:
    """The rollup: counters per product, referrer and time bucket.

    ``events`` are parsed activities (epoch-ms ``timeStamp``). A key whose
    events all carry unknown codes still gives a row of zeros.
    """
    keyed = with_rollup_key(events, bucket_kind)
    out = funnel(keyed, list(ROLLUP_KEY), views)
    if product_col != "productId":
        out = out.withColumnRenamed("productId", product_col)
    return out


def funnel_from_archive(archive: DataFrame, views: str = "known", as_hour_start: bool = True) -> DataFrame:
    """The rollup over archived events, whose ``timeStamp`` is already an hour index.

    With ``as_hour_start`` the key is the hour start in epoch ms, otherwise the
    hour index itself (the serving table's form).
    """
    keyed = archive
    if as_hour_start:
        keyed = archive.withColumn("timeStamp", hour_index_to_start("timeStamp"))
    return funnel(keyed, list(ROLLUP_KEY), views)


def merge_rollups(*rollups: DataFrame) -> DataFrame:
    """Add up rollup rows that share a key; a key missing on one side counts zero."""
    if not rollups:
        raise ValueError("merge_rollups needs at least one rollup")
    cols = list(ROLLUP_KEY) + list(COUNTERS)
    union = rollups[0].select(*cols)
    for r in rollups[1:]:
        union = union.unionByName(r.select(*cols))
    return union.groupBy(*ROLLUP_KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def view_rule_disagreements(events: DataFrame, bucket_kind: str = "hour_start") -> DataFrame:
    """Keys where the ``known`` and ``non_negative`` view rules give different counts.

    One pass: both counts come from the same aggregate, with no join.
    """
    keyed = with_rollup_key(events, bucket_kind)
    code = F.col("actionCode")
    agg = keyed.groupBy(*ROLLUP_KEY).agg(
        F.count_if(is_view(code, "known")).cast("bigint").alias("viewCountKnown"),
        F.count_if(is_view(code, "non_negative")).cast("bigint").alias("viewCountNonNegative"),
    )
    return agg.where(F.col("viewCountKnown") != F.col("viewCountNonNegative"))


def distinct_visitors(events: DataFrame, keys: Sequence[str] = ROLLUP_KEY, bucket_kind: str = "hour_start") -> DataFrame:
    """Exact number of distinct ``userId`` per key (time bucket in ``timeStamp``)."""
    keyed = with_rollup_key(events, bucket_kind)
    return keyed.groupBy(*keys).agg(F.count_distinct("userId").cast("bigint").alias("visitors"))


# Size of a distinct-count sketch: 2 ** 12 registers, for a standard error of
# 1.6%. A key with few visitors takes few bytes.
SKETCH_BITS = 12


def approx_distinct_visitors(
    events: DataFrame,
    keys: Sequence[str] = ROLLUP_KEY,
    bucket_kind: str = "hour_start",
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Estimated distinct ``userId`` per key with a HyperLogLog sketch.

    The sketch merges map-side, so unlike the exact count it needs no shuffle
    of (key, user) pairs.
    """
    keyed = with_rollup_key(events, bucket_kind)
    return keyed.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", bits)).alias("visitors"))


def count_activities(events: DataFrame) -> DataFrame:
    """Exactly one row: the number of events."""
    return events.agg(F.count(F.lit(1)).cast("bigint").alias("activities"))


def rollup_order(product_col: str = "productId") -> list[Column]:
    """Total ascending key order: product, referrer (null first, code-point order), time."""
    return [F.col(product_col).asc(), F.col("referrer").asc_nulls_first(), F.col("timeStamp").asc()]


def sort_by_key(rollup: DataFrame, product_col: str = "productId") -> DataFrame:
    """The rollup in total key order (a range-partitioned sort, not a collect)."""
    return rollup.orderBy(*rollup_order(product_col))


def first_n_by_key(rollup: DataFrame, n: int = 10, product_col: str = "productId") -> DataFrame:
    """The ``n`` first rows in key order; planned as a per-task top-n, then a merge."""
    return rollup.orderBy(*rollup_order(product_col)).limit(n)


def filter_products(events: DataFrame, products: Sequence[int]) -> DataFrame:
    """Keep the listed products; placed before the aggregate so it reaches the scan."""
    return events.where(F.col("productId").isin(list(products)))


def top_products_daily(events: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day, the ``n`` products with the most purchases, ranked 1..n.

    Ties go to the smaller product id. Products without a purchase that day are
    not ranked. The per-day window sees at most one row per product, and Spark
    applies the rank limit per task before the window's shuffle.
    """
    keyed = with_rollup_key(events.where(F.col("actionCode") == PURCHASE), "day_start")
    per_day = keyed.groupBy("timeStamp", "productId").agg(F.count(F.lit(1)).cast("bigint").alias("purchaseCount"))
    w = Window.partitionBy("timeStamp").orderBy(F.col("purchaseCount").desc(), F.col("productId").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("timeStamp", F.col("rank").cast("int"), "productId", "purchaseCount")


def as_rollup(df: DataFrame) -> DataFrame:
    """Shape key and counters as the six-column rollup record with 64-bit counts."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ROLLUP.fields])


def windowed_funnel(
    events: DataFrame,
    size: str,
    slide: str | None = None,
    keys: Sequence[str] = ("productId", "referrer"),
    delay: str | None = None,
) -> DataFrame:
    """Counters per ``keys`` over event-time windows of ``size`` sliding by ``slide``.

    Windows start at UTC boundaries of ``slide``, which must divide ``size`` (tumbling when ``slide`` is
    None); an event falls in every window that covers it. With no ``keys``
    the result has one row per window. Works on streams too; ``delay`` adds a
    watermark so that closed windows leave the state.
    """
    timed = events.withColumn("__eventTime", event_time("timeStamp"))
    if delay is not None:
        timed = timed.withWatermark("__eventTime", delay)
    w = F.window("__eventTime", size, slide) if slide else F.window("__eventTime", size)
    if slide and not events.isStreaming:
        # Counting each step first leaves few rows to spread over the windows. All windows begin with a step.
        steps = timed.groupBy(*keys, F.window("__eventTime", slide).alias("__step")).agg(*funnel_counters())
        timed, counters = steps.withColumn("__eventTime", F.col("__step.start")), [F.sum(c).alias(c) for c in COUNTERS]
    else:
        counters = funnel_counters()
    agg = timed.groupBy(*keys, w.alias("__w")).agg(*counters)
    return agg.select(
        *keys,
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        *COUNTERS,
    )
