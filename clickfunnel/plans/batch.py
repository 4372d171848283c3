"""Batch jobs over the landed activity lines.

Each function takes a session and the root folder of the tables and returns a
lazy DataFrame; nothing is collected. They are the building blocks a report or
a scheduled job runs, and each reads the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfunnel.functions.buckets import event_time
from clickfunnel.functions import buckets
from clickfunnel.functions.codec import classify_lines, parse_activities, rejected_activities
from clickfunnel.functions.text import fold_referrer
from clickfunnel.operators import funnel as fn
from clickfunnel.schemas import ACTIVITY_COLUMNS
from clickfunnel.session import new_work_dir
from clickfunnel.sources.files import set_aside
from clickfunnel.sources.tables import read_activity_lines


def activities(spark: SparkSession, root: str) -> DataFrame:
    """Valid activities parsed from the landed lines."""
    return parse_activities(read_activity_lines(spark, root))


def parse_activity_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed events, one per valid line, repeats included."""
    return activities(spark, root).select(*ACTIVITY_COLUMNS)


def rejected_activity_lines(spark: SparkSession, root: str) -> DataFrame:
    """Set rejected lines aside in a quarantine table, with their file and the first reason that applies."""
    rejected = rejected_activities(read_activity_lines(spark, root)).select("value", "path", "reason")
    return set_aside(rejected, new_work_dir(spark, "quarantine"))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines per input file and verdict (``accepted`` or the rejection reason)."""
    classified = classify_lines(read_activity_lines(spark, root))
    return classified.groupBy("path", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def hourly_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Views (codes 0 to 2), cart additions and purchases per product, referrer, UTC hour."""
    return fn.hourly_funnel(activities(spark, root))


def hourly_funnel_sql_rule(spark: SparkSession, root: str) -> DataFrame:
    """The rollup where any non-negative code is a view; product column ``product_id``."""
    return fn.hourly_funnel(activities(spark, root), views="non_negative", product_col="product_id")


def hourly_funnel_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rollup where every valid event is a view."""
    return fn.hourly_funnel(activities(spark, root), views="all")


def hourly_funnel_exclusive(spark: SparkSession, root: str) -> DataFrame:
    """The rollup where only code 0 is a view, so the counters are disjoint."""
    return fn.hourly_funnel(activities(spark, root), views="exclusive")


def hourly_funnel_legacy_bucket(spark: SparkSession, root: str) -> DataFrame:
    """The rollup keyed by the historical near-hour bucket."""
    return fn.hourly_funnel(activities(spark, root), bucket_kind="legacy")


def hourly_funnel_by_hour_index(spark: SparkSession, root: str) -> DataFrame:
    """The rollup keyed by whole hours since the epoch."""
    return fn.hourly_funnel(activities(spark, root), bucket_kind="hour_index")


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The daily layer: counters per product, referrer and UTC day."""
    return fn.hourly_funnel(activities(spark, root), bucket_kind="day_start")


def funnel_method_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the two batch view rules disagree (only codes 3 and up can cause it)."""
    return fn.view_rule_disagreements(activities(spark, root))


def distinct_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per product, referrer and UTC hour."""
    return fn.distinct_visitors(activities(spark, root))


def approx_distinct_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct users per product, referrer and UTC hour."""
    return fn.approx_distinct_visitors(activities(spark, root))


def daily_distinct_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per product and UTC day, across referrers."""
    return fn.distinct_visitors(activities(spark, root), keys=("productId", "timeStamp"), bucket_kind="day_start")


def count_activities(spark: SparkSession, root: str) -> DataFrame:
    """The number of valid lines."""
    return fn.count_activities(activities(spark, root))


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The hourly funnel in total key order."""
    return fn.sort_by_key(hourly_funnel(spark, root))


def sort_by_product_referrer(spark: SparkSession, root: str) -> DataFrame:
    """The non-negative-rule funnel ordered by product, referrer, then hour."""
    return fn.sort_by_key(hourly_funnel_sql_rule(spark, root), product_col="product_id")


def first_n_by_key(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` hourly funnel rows in key order."""
    return fn.first_n_by_key(hourly_funnel(spark, root), n)


def preview_visitors(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` distinct-visitor rows in key order."""
    return fn.first_n_by_key(distinct_visitors(spark, root), n)


def top_products_daily(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per UTC day, the ``n`` products with the most purchases."""
    return fn.top_products_daily(activities(spark, root), n)


def hour_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Each valid event's hour index, UTC hour start and legacy bucket."""
    t = F.col("timeStamp")
    return activities(spark, root).select(
        "timeStamp",
        "productId",
        buckets.hour_index(t).alias("hour_index"),
        buckets.hour_start(t).alias("hour_start"),
        buckets.hour_start_legacy(t).alias("hour_start_legacy"),
    )


def action_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each valid event keyed by product, referrer and UTC hour, with 0/1 action flags."""
    return fn.action_flags(activities(spark, root))


# Three-hour event-time windows that start at every UTC hour.
SLIDING_SIZE = "3 hours"
SLIDING_STEP = "1 hour"


def sliding_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Counters per product and referrer over 3-hour windows sliding every hour."""
    return fn.windowed_funnel(activities(spark, root), SLIDING_SIZE, SLIDING_STEP)


def sliding_activity_total(spark: SparkSession, root: str) -> DataFrame:
    """Valid events per 3-hour window sliding every hour, without keys."""
    timed = activities(spark, root).withColumn("__t", event_time("timeStamp"))
    windows = timed.groupBy(F.window("__t", SLIDING_SIZE, SLIDING_STEP).alias("__w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("activities")
    )
    return windows.select(
        F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), "activities"
    )


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def conversion_rates_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per product and UTC day: funnel counters and cart and purchase rates per view.

    Rates are null on a day without views. One aggregate, no join.
    """
    daily = fn.funnel(fn.with_rollup_key(activities(spark, root), "day_start"), ["productId", "timeStamp"])
    return daily.select(
        "*",
        _rate("cartCount", "viewCount").alias("cartRate"),
        _rate("purchaseCount", "viewCount").alias("purchaseRate"),
    )


def promo_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per product and UTC day, the funnel split by whether the event carried a promotion.

    An event is promoted when it came through a referrer other than the shop's
    own ``site`` or carried a product or cart discount; comparing the two
    rows of a product-day shows how promotions move conversion.
    """
    events = activities(spark, root)
    promoted = (
        F.coalesce(F.col("referrer") != F.lit("site"), F.lit(True))
        | (F.col("productDiscountPct") > 0)
        | (F.col("cartDiscountPct") > 0)
    )
    keyed = fn.with_rollup_key(events, "day_start").withColumn("promoted", promoted)
    daily = fn.funnel(keyed, ["productId", "timeStamp", "promoted"])
    return daily.select("*", _rate("purchaseCount", "viewCount").alias("purchaseRate"))


def funnel_by_referrer_share(spark: SparkSession, root: str) -> DataFrame:
    """Per product, UTC day and referrer: the funnel and the referrer's share of the product's views.

    The share's window sees one row per referrer of a product-day, after the
    aggregate, so it stays small however many events the day holds.
    """
    daily = fn.funnel(fn.with_rollup_key(activities(spark, root), "day_start"), ["productId", "timeStamp", "referrer"])
    w = Window.partitionBy("productId", "timeStamp")
    total = F.sum("viewCount").over(w)
    return daily.select("*", F.when(total > 0, F.col("viewCount") / total).alias("viewShare"))


def referrer_variants(spark: SparkSession, root: str) -> DataFrame:
    """Referrer texts that fold to the same form, with their event counts.

    One row per (folded form, exact text) where the folded form has more than
    one exact text: the variants a normalised report would merge. Events are
    first counted per exact referrer, so the fold runs once per distinct text.
    """
    per_text = activities(spark, root).where(F.col("referrer").isNotNull()).groupBy("referrer").agg(
        F.count(F.lit(1)).cast("bigint").alias("events")
    )
    folded = per_text.withColumn("folded", fold_referrer("referrer"))
    w = Window.partitionBy("folded")
    variants = folded.withColumn("__variants", F.count(F.lit(1)).over(w))
    return variants.where(F.col("__variants") > 1).select("folded", "referrer", "events")
