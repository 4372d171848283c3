"""The funnel rollups: view rules, keys, visitors, order and laws."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from comparing import rows
from clickfunnel.operators import funnel as fn
from clickfunnel.plans import batch

H = 1484614800000  # 2017-01-17 01:00 UTC, hour index 412393

EVENT = (
    "timeStamp long, productId int, userId int, referrer string, actionCode int"
)
# (ms after H, productId, userId, referrer, actionCode)
EVENTS = [
    (1000, 1001, 1, "bing", 0),
    (2000, 1001, 1, "bing", 1),
    (3599999, 1001, 2, "bing", 2),
    (3000, 1001, 3, "bing", 3),
    (4000, 1001, 3, "bing", -1),
    (3600000, 1001, 1, "bing", 0),
    (5000, 1002, 4, "site", 3),
    (6000, 1003, 5, None, 2),
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([(H + e[0],) + e[1:] for e in EVENTS], EVENT)


@pytest.mark.parametrize(
    "views,expected",
    [
        ("known", {(1001, "bing", 0): 3, (1001, "bing", 1): 1, (1002, "site", 0): 0, (1003, None, 0): 1}),
        ("non_negative", {(1001, "bing", 0): 4, (1001, "bing", 1): 1, (1002, "site", 0): 1, (1003, None, 0): 1}),
        ("all", {(1001, "bing", 0): 5, (1001, "bing", 1): 1, (1002, "site", 0): 1, (1003, None, 0): 1}),
        ("exclusive", {(1001, "bing", 0): 1, (1001, "bing", 1): 1, (1002, "site", 0): 0, (1003, None, 0): 0}),
    ],
)
def test_view_rules(events, views, expected):
    out = fn.hourly_funnel(events, bucket_kind="hour_index", views=views).collect()
    got = {(r.productId, r.referrer, r.timeStamp - 412393): r.viewCount for r in out}
    assert got == expected
    carts = {(r.productId, r.referrer, r.timeStamp - 412393): (r.cartCount, r.purchaseCount) for r in out}
    assert carts == {(1001, "bing", 0): (1, 1), (1001, "bing", 1): (0, 0), (1002, "site", 0): (0, 0), (1003, None, 0): (0, 1)}


def test_visitors(events):
    out = fn.distinct_visitors(events, bucket_kind="hour_index").collect()
    got = {(r.productId, r.referrer, r.timeStamp - 412393): r.visitors for r in out}
    assert got == {(1001, "bing", 0): 3, (1001, "bing", 1): 1, (1002, "site", 0): 1, (1003, None, 0): 1}


def test_disagreement_only_for_codes_above_two(events):
    out = fn.view_rule_disagreements(events, "hour_index").collect()
    assert sorted((r.productId, r.viewCountKnown, r.viewCountNonNegative) for r in out) == [(1001, 3, 4), (1002, 0, 1)]


def test_sort_order_null_first_code_points(spark):
    df = spark.createDataFrame(
        [(1, "bing", 5), (1, None, 9), (1, "Google", 1), (1, " google", 2), (0, "z", 3), (1, "bing", 4)],
        "productId int, referrer string, timeStamp long",
    )
    got = [(r.productId, r.referrer, r.timeStamp) for r in fn.sort_by_key(df).collect()]
    assert got == [(0, "z", 3), (1, None, 9), (1, " google", 2), (1, "Google", 1), (1, "bing", 4), (1, "bing", 5)]


def test_laws_on_table(spark, sf001):
    hourly = batch.hourly_funnel(spark, sf001)
    assert hourly.where(F.col("viewCount") < F.col("cartCount") + F.col("purchaseCount")).count() == 0
    known = batch.activities(spark, sf001).where(F.col("actionCode").isin(0, 1, 2)).count()
    assert hourly.agg(F.sum("viewCount")).first()[0] == known
    # The daily layer is the sum of the hourly one.
    daily = batch.daily_funnel(spark, sf001)
    again = fn.merge_rollups(hourly.withColumn("timeStamp", F.col("timeStamp") - F.pmod("timeStamp", F.lit(86400000))))
    assert rows(daily) == rows(again)
    # Every valid event counts once in the all-rows rule.
    all_rows = batch.hourly_funnel_all_rows(spark, sf001)
    assert all_rows.agg(F.sum("viewCount")).first()[0] == batch.activities(spark, sf001).count()


def test_merge_over_any_split_equals_whole(spark, sf001):
    events = batch.activities(spark, sf001)
    a = events.where(F.col("userId") % 3 == 0)
    b = events.where(F.col("userId") % 3 != 0)
    merged = fn.merge_rollups(fn.hourly_funnel(a), fn.hourly_funnel(b))
    assert rows(merged) == rows(fn.hourly_funnel(events))


def test_approx_visitors_close_to_exact(spark, sf001):
    exact = {tuple(r[:3]): r[3] for r in batch.distinct_visitors(spark, sf001).collect()}
    approx = {tuple(r[:3]): r[3] for r in batch.approx_distinct_visitors(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    close = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= 0.05 * v)
    assert close >= 0.95 * len(exact)
    assert all(approx[k] >= 1 and abs(approx[k] - v) <= 0.15 * v for k, v in exact.items())


def test_top_products_daily(spark):
    day = 86400000
    data = [(day + i, pid, 1, "site", 2) for pid, n in [(5, 3), (3, 3), (7, 1)] for i in range(n)]
    data += [(day + 10, 9, 1, "site", 0), (3 * day, 4, 1, "x", 1)]
    df = spark.createDataFrame(data, EVENT)
    got = [tuple(r) for r in fn.top_products_daily(df, n=2).orderBy("timeStamp", "rank").collect()]
    assert got == [(day, 1, 3, 3), (day, 2, 5, 3)]


def test_sliding_windows_sum_hours(spark, sf001):
    sliding = batch.sliding_funnel(spark, sf001)
    hourly = batch.hourly_funnel(spark, sf001)
    expanded = hourly.withColumn("k", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))).withColumn(
        "window_start", F.timestamp_millis(F.col("timeStamp") - F.col("k") * 3600000)
    )
    expected = expanded.groupBy("productId", "referrer", "window_start").agg(
        *[F.sum(c).alias(c) for c in ("viewCount", "cartCount", "purchaseCount")]
    )
    cols = ["productId", "referrer", "window_start", "viewCount", "cartCount", "purchaseCount"]
    assert rows(sliding, cols) == rows(expected, cols)


def test_daily_rates_and_promo_split_add_up(spark, sf001):
    rates = batch.conversion_rates_daily(spark, sf001)
    assert rates.where(F.col("viewCount") == 0).where(F.col("purchaseRate").isNotNull()).count() == 0
    promo = batch.promo_funnel_daily(spark, sf001)
    folded = promo.groupBy("productId", "timeStamp").agg(*[F.sum(c).alias(c) for c in ("viewCount", "cartCount", "purchaseCount")])
    cols = ["productId", "timeStamp", "viewCount", "cartCount", "purchaseCount"]
    assert rows(folded, cols) == rows(rates, cols)


def _brute_funnel(table, bucket):
    from brute import classify

    out = {}
    for r in table:
        verdict, obj = classify(r["value"])
        if verdict != "accepted":
            continue
        ref = obj["referrer"]
        ref = None if ref is None else (ref if isinstance(ref, str) else json.dumps(ref))
        key = (obj["productId"], ref, bucket(obj["timeStamp"]))
        v, c, p = out.get(key, (0, 0, 0))
        code = obj["actionCode"]
        out[key] = (v + (code in (0, 1, 2)), c + (code == 1), p + (code == 2))
    return sorted(((k + v) for k, v in out.items()), key=lambda t: tuple((x is not None, x) for x in t))


def _legacy(t):
    u = t - t % 3600000 + t % 1000
    return u - u % 9999


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hourly_funnel_matches_brute_force(spark, data_dir, which):
    import pyarrow.parquet as pq

    root = f"{data_dir}/{which}"
    table = pq.read_table(f"{root}/activity_lines.parquet").to_pylist()
    assert rows(batch.hourly_funnel(spark, root)) == _brute_funnel(table, lambda t: t - t % 3600000)
    got = rows(batch.hourly_funnel_legacy_bucket(spark, root))
    expected = [r for r in _brute_funnel(table, lambda t: _legacy(t) if t >= 0 else None) if r[2] is not None]
    assert got == expected


def test_referrer_shares_sum_to_one(spark, sf001):
    shares = batch.funnel_by_referrer_share(spark, sf001)
    per_day = shares.groupBy("productId", "timeStamp").agg(F.sum("viewShare").alias("s"), F.sum("viewCount").alias("v"))
    assert per_day.where((F.col("v") > 0) & (F.abs(F.col("s") - 1) > 1e-9)).count() == 0


def test_late_histogram_counts_every_valid_record(spark, sf001):
    from clickfunnel.plans import operations

    hist = operations.late_arrival_histogram(spark, sf001)
    assert hist.agg(F.sum("records")).first()[0] == operations.parse_activity_topic(spark, sf001).count()
    late = operations.late_activity_report(spark, sf001).count()
    beyond_90 = hist.where(F.col("upToMinutes").isNull() | (F.col("upToMinutes") > 90)).agg(F.sum("records")).first()[0]
    assert beyond_90 <= late


def test_referrer_variants(spark):
    from clickfunnel.functions.text import fold_referrer

    df = spark.createDataFrame([("Google",), (" google",), ("google",), ("ｇｏｏｇｌｅ",), ("bing",), (None,)], "r string")
    got = {r.r: r.f for r in df.select("r", fold_referrer("r").alias("f")).collect()}
    assert got["Google"] == got[" google"] == got["google"] == got["ｇｏｏｇｌｅ"] == "google"
    assert got["bing"] == "bing" and got[None] is None


def test_referrer_variants_on_table(spark, sf001):
    out = batch.referrer_variants(spark, sf001)
    assert out.groupBy("folded").count().where("count < 2").count() == 0
    total = out.agg(F.sum("events")).first()[0] or 0
    assert total <= batch.activities(spark, sf001).count()
