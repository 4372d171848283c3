"""Reports that say which promotions, channels and products work.

Each function takes a session and the root folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfunnel.functions.buckets import MS_PER_DAY, day_start, hour_index_to_start, hour_start
from clickfunnel.functions.text import latin_reading
from clickfunnel.operators import funnel as fn
from clickfunnel.operators import visits
from clickfunnel.operators.serving import latest_per_key
from clickfunnel.plans.batch import activities
from clickfunnel.schemas import COUNTERS
from clickfunnel.session import new_work_dir
from clickfunnel.sources.tables import read_archive, read_rollup_changelog

# First hour (2026-05-14 00:00 UTC) that reports take from the stream; all before it comes from the archive.
SPEED_LAYER_START = 494088
# First hour (2026-05-13 00:00 UTC) whose offers are scored by what was learnt before it.
SCORED_FROM = 494064


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every user in the archive, separated by 30 idle minutes."""
    return visits.user_sessions(read_archive(spark, root))


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Archived purchases by the outside referrer that last brought the buyer."""
    return visits.last_touch_attribution(read_archive(spark, root))


def promo_buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    """New buyers by day and discount, and how many of them bought again."""
    return visits.promo_buyer_retention(read_archive(spark, root))


def batch_speed_funnel(spark: SparkSession, root: str, boundary: int = SPEED_LAYER_START) -> DataFrame:
    """One funnel table: days from the archive before the hour ``boundary``, hours from the serving table after it.

    Both sides are cut by the hour in their scan, so no hour is counted twice.
    """
    hour = F.col("timeStamp")
    history = read_archive(spark, root).where(hour < boundary)
    history = history.withColumn("timeStamp", day_start(hour_index_to_start(hour)))
    days = fn.funnel(history, ["productId", "referrer", "timeStamp"]).withColumn("grain", F.lit("day"))
    served = latest_per_key(read_rollup_changelog(spark, root).where(hour >= boundary))
    hours = served.withColumn("timeStamp", hour_index_to_start(hour)).withColumn("grain", F.lit("hour"))
    columns = ["productId", "referrer", "grain", "timeStamp", *COUNTERS]
    return days.select(*columns).union(hours.select(*columns))


def promo_profit_by_discount(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and profit of each product at each total discount, in hundredths of the price unit.

    The discount comes out of the margin, so profit may be negative.
    """
    discount = F.col("productDiscountPct") + F.col("cartDiscountPct")
    price = F.when(F.col("actionCode") == fn.PURCHASE, F.col("retailPrice").cast("bigint"))
    total = lambda pct: F.coalesce(F.sum(price * pct), F.lit(0))
    views, _, purchases = fn.funnel_counters()
    sums = read_archive(spark, root).withColumn("discountPct", discount).groupBy("productId", "discountPct").agg(
        views, purchases, total(100 - F.col("discountPct")).alias("revenue"), total(F.col("marginPct") - F.col("discountPct")).alias("profit")
    )
    return sums.withColumn("profitPerView", F.when(F.col("viewCount") > 0, F.col("profit") / F.col("viewCount")))


def referrer_confusables(spark: SparkSession, root: str) -> DataFrame:
    """Referrers that read alike once look-alike letters of other scripts are taken for Latin ones.

    Events are counted per exact text first, so each text is read once.
    """
    texts = read_archive(spark, root).where("referrer IS NOT NULL").groupBy("referrer").agg(F.count(F.lit(1)).alias("events"))
    texts = texts.withColumn("reading", latin_reading("referrer"))
    alike = F.count(F.lit(1)).over(Window.partitionBy("reading"))
    return texts.withColumn("__alike", alike).where("__alike > 1").select("reading", "referrer", "events")


def store_visitor_sketches(events: DataFrame, path: str) -> None:
    """Store one sketch of the visitors of each product and UTC hour."""
    hourly = events.groupBy("productId", hour_start("timeStamp").alias("timeStamp"))
    hourly.agg(F.hll_sketch_agg("userId", fn.SKETCH_BITS).alias("visitors")).write.parquet(path)


def reach_by_day(sketches: DataFrame) -> DataFrame:
    """Visitors of each product per UTC day and over the seven days that end with it, from hourly sketches."""
    days = sketches.groupBy("productId", day_start("timeStamp").alias("day")).agg(F.hll_union_agg("visitors").alias("visitors"))
    days = days.withColumn("day_visitors", F.hll_sketch_estimate("visitors"))
    # Each day counts towards the weeks that end up to six days later.
    spread = days.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(6))))
    weeks = spread.groupBy("productId", (F.col("day") + F.col("later") * F.lit(MS_PER_DAY)).alias("timeStamp")).agg(
        F.max(F.when(F.col("later") == 0, F.col("day_visitors"))).alias("day_visitors"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("week_visitors"),
    )
    return weeks.where("day_visitors IS NOT NULL")


def visitor_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many people each product reached per day and per week, from stored hourly sketches."""
    path = new_work_dir(spark, "visitor-sketches")
    store_visitor_sketches(activities(spark, root), path)
    return reach_by_day(spark.read.parquet(path))


# Views that a product's own record needs to weigh as much as that of all products at the discount.
PRIOR_VIEWS = 500


def purchase_propensity(spark: SparkSession, root: str, scored_from: int = SCORED_FROM) -> DataFrame:
    """The chance that a view of an offer sells, learnt from the hours before ``scored_from``.

    It is the purchase share of the product at the same total discount, drawn
    towards that of all products at this discount, and this towards the overall
    share, the more so the fewer views there are.
    """
    rows = read_archive(spark, root).where(F.col("actionCode").isin(0, 1, 2))
    rows = rows.withColumn("discount", F.col("productDiscountPct") + F.col("cartDiscountPct"))
    views, _, purchases = fn.funnel_counters()
    past = rows.where(F.col("timeStamp") < scored_from).groupBy("productId", "discount").agg(views, purchases)
    drawn = lambda sold, seen, towards: (sold + PRIOR_VIEWS * towards) / (seen + PRIOR_VIEWS)
    added = lambda name: F.coalesce(F.sum(name), F.lit(0))
    overall = past.agg(F.coalesce(F.try_divide(F.sum("purchaseCount"), F.sum("viewCount")), F.lit(0.0)).alias("share")).first()["share"]
    by_discount = past.groupBy("discount").agg(drawn(added("purchaseCount"), added("viewCount"), F.lit(overall)).alias("usual"))
    offer = ["productId", "referrer", "retailPrice", "productDiscountPct", "cartDiscountPct"]
    offers = rows.where(F.col("timeStamp") >= scored_from).groupBy(*offer, "discount").agg(views, purchases)
    known = past.select("productId", "discount", F.col("viewCount").alias("seen"), F.col("purchaseCount").alias("sold"))
    found = offers.join(by_discount, "discount", "left").join(known, ["productId", "discount"], "left")
    chance = drawn(F.coalesce("sold", F.lit(0)), F.coalesce("seen", F.lit(0)), F.coalesce("usual", F.lit(overall)))
    return found.select(*offer, "viewCount", "purchaseCount", chance.alias("purchaseChance"))
