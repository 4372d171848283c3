"""What users do over time: visits, and the referrers that lead to purchases.

A user may have any number of events. They are first added up per user and
millisecond, and worked on per user and hour. What an hour leaves for later ones
is a row or two, and only those rows are put in order over a user's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.functions.buckets import day_start, hour_index
from clickfunnel.operators.funnel import PURCHASE, funnel_counters
from clickfunnel.schemas import COUNTERS

# A user who does nothing for so long begins a new visit.
IDLE_MS = 30 * 60 * 1000
# A referrer is credited with purchases up to so long after it brought the user.
TOUCH_MS = 7 * 24 * 60 * 60 * 1000
# The shop's own pages, which bring nobody.
OWN_REFERRER = "site"


def _joined(parts: DataFrame, gap_ms: int, *within: str) -> DataFrame:
    """Parts of visits, joined with the one before if less than ``gap_ms`` lies between them."""
    order = Window.partitionBy("userId", *within).orderBy("session_start")
    starts = F.coalesce(F.col("session_start") - F.lag("session_end").over(order) >= gap_ms, F.lit(True))
    numbered = parts.withColumn("__new", starts.cast("long")).withColumn("__visit", F.sum("__new").over(order))
    return numbered.groupBy("userId", *within, "__visit").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.min("landing").alias("landing"),
        F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"),
        *[F.sum(c).alias(c) for c in COUNTERS],
    ).drop("__visit")


def user_sessions(archive: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Each user's visits: their events, with less than ``idle_ms`` between one and the next.

    ``landing_referrer`` is that of the first event; of several in that
    millisecond null comes first, then the first by code point. Rows without an
    event time are left out.
    """
    t = F.col("eventMillis")
    moments = archive.where(t.isNotNull()).groupBy("userId", "eventMillis").agg(
        F.min(F.struct(t.alias("at"), F.col("referrer").isNotNull().alias("named"), "referrer")).alias("landing"),
        F.count(F.lit(1)).alias("events"), F.collect_set("productId").alias("products"), *funnel_counters(),
    )
    moments = moments.withColumns({"session_start": t, "session_end": t, "hour": hour_index(t)})
    visits = _joined(_joined(moments, idle_ms, "hour"), idle_ms)
    return visits.select(
        "userId", "session_start", "session_end", F.col("landing.referrer").alias("landing_referrer"),
        "events", F.size("products").cast("bigint").alias("products"), *COUNTERS,
    )


def last_touch_attribution(archive: DataFrame, reach_ms: int = TOUCH_MS) -> DataFrame:
    """Purchases per product and the outside referrer that last brought the buyer.

    That is the referrer of the buyer's latest event from outside at or before the
    purchase, up to ``reach_ms`` earlier; of several in that millisecond the first
    by code point. Purchases without one are credited to null. Rows without an
    event time are left out.
    """
    t, outside = F.col("eventMillis"), F.col("referrer") != OWN_REFERRER
    events = archive.where(t.isNotNull()).withColumn("hour", hour_index(t))
    user_hour = ["userId", "hour"]
    touches = events.where(outside).groupBy(*user_hour, "eventMillis").agg(F.min("referrer").alias("referrer"))
    touches = touches.select(*user_hour, "eventMillis", F.struct("eventMillis", "referrer").alias("touch"))
    bought = events.where(F.col("actionCode") == PURCHASE).groupBy(*user_hour, "eventMillis", "productId").agg(F.count(F.lit(1)).alias("purchases"))
    rows = touches.unionByName(bought, allowMissingColumns=True)
    # Rows of the same millisecond are peers, so a purchase sees touches of its own moment.
    latest = F.last("touch", ignorenulls=True).over(Window.partitionBy(*user_hour).orderBy("eventMillis"))
    earlier = Window.partitionBy("userId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*user_hour).agg(F.max("touch").alias("last"))
    hours = hours.select(*user_hour, F.last("last", ignorenulls=True).over(earlier).alias("before"))
    found = rows.withColumn("latest", latest).where("purchases IS NOT NULL").join(hours, user_hour)
    touch = F.coalesce("latest", "before")
    credited = F.when(t - touch["eventMillis"] <= reach_ms, touch["referrer"])
    return found.groupBy("productId", credited.alias("referrer")).agg(F.sum("purchases").alias("purchases"))


def promo_buyer_retention(archive: DataFrame) -> DataFrame:
    """New buyers per day and discount of their first purchase, and how many came back.

    Of several first purchases in one millisecond the one of the largest discount
    counts. ``returnedFullPrice`` counts those who later bought without a discount.
    """
    t, discount = F.col("eventMillis"), F.col("productDiscountPct") + F.col("cartDiscountPct")
    bought = archive.where(t.isNotNull() & (F.col("actionCode") == PURCHASE))
    buyers = bought.groupBy("userId").agg(
        F.min(F.struct(t.alias("at"), (-discount).alias("minus"))).alias("first"),
        F.max(t).alias("last"), F.max(F.when(discount == 0, t)).alias("lastFullPrice"),
    )
    return buyers.groupBy(day_start("first.at").alias("timeStamp"), (-F.col("first.minus")).alias("discountPct")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("last") > F.col("first.at")).alias("returned"),
        F.count_if(F.col("lastFullPrice") > F.col("first.at")).alias("returnedFullPrice"),
    )
