"""Reports on users, promotions and channels, compared with plain Python over every archived row."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from comparing import rows
from brute import classify
from clickfunnel.operators import visits
from clickfunnel.plans import insight
from clickfunnel.schemas import ARCHIVE

HOUR, DAY, MIN = 3_600_000, 86_400_000, 60_000
EVENT = "timeStamp productId userId referrer retailPrice productDiscountPct cartDiscountPct actionCode marginPct eventMillis".split()
first_text = lambda referrer: (referrer is not None, referrer or "")


def ordered(found):
    return sorted(found, key=lambda t: tuple((x is not None, x) for x in t))


def archive_of(folder):
    return pq.read_table(f"{folder}/activity_archive.parquet").to_pylist()


@pytest.fixture(scope="module")
def archive(odd_dir):
    return archive_of(odd_dir)


def counters(codes):
    return sum(c in (0, 1, 2) for c in codes), codes.count(1), codes.count(2)


def by_user(events):
    users = defaultdict(list)
    for e in events:
        if e["eventMillis"] is not None:
            users[e["userId"]].append(e)
    return {user: sorted(found, key=lambda e: e["eventMillis"]) for user, found in users.items()}


def sessions(events):
    found = []
    for user, own in by_user(events).items():
        visit = []
        for e in [*own, None]:
            if visit and (e is None or e["eventMillis"] - visit[-1]["eventMillis"] >= 30 * MIN):
                start = visit[0]["eventMillis"]
                landing = min((v["referrer"] for v in visit if v["eventMillis"] == start), key=first_text)
                codes = [v["actionCode"] for v in visit]
                found.append((user, start, visit[-1]["eventMillis"], landing, len(visit), len({v["productId"] for v in visit}), *counters(codes)))
                visit = []
            visit.append(e)
    return ordered(found)


def credits(events):
    found = Counter()
    for own in by_user(events).values():
        touches = [(e["eventMillis"], e["referrer"]) for e in own if e["referrer"] not in (None, "site")]
        for e in own:
            if e["actionCode"] == 2:
                t = e["eventMillis"]
                near = [(-at, referrer) for at, referrer in touches if t - 7 * DAY <= at <= t]
                found[e["productId"], min(near)[1] if near else None] += 1
    return ordered((*key, n) for key, n in found.items())


# A made-up busy user: gaps of exactly 30 minutes and just below, visits over midnight, equal times, and
# touches exactly seven days before a purchase and a moment earlier.
D = 20_000 * DAY
BUSY = [
    (D, "bing", 0), (D, None, 1), (D, "Bing", 2), (D + 30 * MIN - 1, "site", 2), (D + 60 * MIN - 1, "site", 0), (D + DAY - MIN, "yahoo", 0),
    (D + DAY + MIN, "site", 2), (D + 8 * DAY - MIN, "site", 2), (D + 8 * DAY - MIN + 1, "site", 2), (None, "bing", 2),
    *((D + 20 * DAY + i * 7 * MIN, "site" if i % 3 else f"r{i % 5}", i % 4) for i in range(900)),
]


@pytest.fixture(scope="module")
def busy(spark):
    events = [dict(zip(EVENT, (0, 1 + i % 4, 7, referrer, 9, 0, 0, code, 10, at))) for i, (at, referrer, code) in enumerate(BUSY)]
    return events, spark.createDataFrame([tuple(e.values()) for e in events], ARCHIVE)


def test_sessions(spark, odd_dir, archive, busy):
    assert rows(insight.user_sessions(spark, odd_dir)) == sessions(archive)
    assert rows(visits.user_sessions(busy[1])) == sessions(busy[0])


def test_last_touch(spark, odd_dir, archive, busy):
    assert rows(insight.last_touch_attribution(spark, odd_dir)) == credits(archive)
    assert rows(visits.last_touch_attribution(busy[1])) == credits(busy[0])


def test_retention(spark, odd_dir, archive):
    found = defaultdict(lambda: [0, 0, 0])
    discount = lambda e: e["productDiscountPct"] + e["cartDiscountPct"]
    for own in by_user(e for e in archive if e["actionCode"] == 2).values():
        start = own[0]["eventMillis"]
        later = [e for e in own if e["eventMillis"] > start]
        row = found[start - start % DAY, max(discount(e) for e in own if e["eventMillis"] == start)]
        for i, true in enumerate((True, later, any(discount(e) == 0 for e in later))):
            row[i] += bool(true)
    assert rows(insight.promo_buyer_retention(spark, odd_dir)) == ordered((*k, *v) for k, v in found.items())


def test_days_and_hours_meet_at_the_boundary(spark, odd_dir, archive):
    start, expected = insight.SPEED_LAYER_START, defaultdict(list)
    for e in archive:
        if e["timeStamp"] < start:
            expected[e["productId"], e["referrer"], "day", e["timeStamp"] // 24 * DAY].append(e["actionCode"])
    expected = {key: counters(codes) for key, codes in expected.items()}
    for c in sorted(pq.read_table(f"{odd_dir}/rollup_changelog.parquet").to_pylist(), key=lambda c: c["batchId"]):
        if c["timeStamp"] >= start:
            expected[c["productId"], c["referrer"], "hour", c["timeStamp"] * HOUR] = (c["viewCount"], c["cartCount"], c["purchaseCount"])
    found = insight.batch_speed_funnel(spark, odd_dir)
    assert rows(found) == ordered((*k, *v) for k, v in expected.items())
    plan = found._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert len(pushed) == 2 and all(f"(timeStamp,{start})" in line for line in pushed)


def test_profit(spark, odd_dir, archive):
    found = defaultdict(lambda: [0, 0, 0, 0])
    for e in archive:
        off = e["productDiscountPct"] + e["cartDiscountPct"]
        row, sold = found[e["productId"], off], e["actionCode"] == 2
        row[0] += e["actionCode"] in (0, 1, 2)
        row[1] += sold
        row[2] += sold * e["retailPrice"] * (100 - off)
        row[3] += sold * e["retailPrice"] * (e["marginPct"] - off)
    expected = ordered((*k, *v, v[3] / v[0] if v[0] else None) for k, v in found.items())
    assert rows(insight.promo_profit_by_discount(spark, odd_dir)) == expected


def test_look_alike_referrers(spark, tmp_path):
    texts = ["google", "google", "гoogle", "Google", "gоοgle", "bing", "bіng ", "café", "cafe", None]
    events = [tuple(dict(zip(EVENT, (0, 1, 7, text, 9, 0, 0, 0, 10, 0))).values()) for text in texts]
    spark.createDataFrame(events, ARCHIVE).write.parquet(f"{tmp_path}/activity_archive.parquet")
    found = rows(insight.referrer_confusables(spark, str(tmp_path)))
    assert found == sorted([("google", "google", 2), ("google", "гoogle", 1), ("google", "gоοgle", 1)])


def test_reach_keeps_within_its_error(spark, sf001):
    lines = pq.read_table(f"{sf001}/activity_lines.parquet").column("value").to_pylist()
    days = defaultdict(set)
    for verdict, e in map(classify, lines):
        if verdict == "accepted":
            days[e["productId"], e["timeStamp"] // DAY * DAY].add(e["userId"])
    found = rows(insight.visitor_reach(spark, sf001))
    assert [r[:2] for r in found] == sorted(days)
    errors = []
    for product, day, daily, weekly in found:
        week = set().union(*(days.get((product, day - back * DAY), ()) for back in range(7)))
        errors += [abs(daily / len(days[product, day]) - 1), abs(weekly / len(week) - 1)]
        assert daily >= 1 and weekly >= 1
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_chances_are_learnt_from_the_past_and_forecast_as_well_as_discounts(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    table, past = archive_of(folder), defaultdict(list)
    known = [e for e in table if e["actionCode"] in (0, 1, 2)]
    discount = lambda e: e["productDiscountPct"] + e["cartDiscountPct"]
    for e in known:
        if e["timeStamp"] < insight.SCORED_FROM:
            past[discount(e)].append(e["actionCode"] == 2)
    share = {k: sum(v) / len(v) for k, v in past.items()}
    offer = lambda e: (e["productId"], e["referrer"], e["retailPrice"], e["productDiscountPct"], e["cartDiscountPct"])
    found = {tuple(r[:5]): r for r in insight.purchase_propensity(spark, folder).collect()}
    scored = [e for e in known if e["timeStamp"] >= insight.SCORED_FROM]
    assert set(found) == set(map(offer, scored)) and sum(r.viewCount for r in found.values()) == len(scored)
    miss = lambda chance: sum((chance(e) - (e["actionCode"] == 2)) ** 2 for e in scored)
    assert miss(lambda e: found[offer(e)].purchaseChance) <= 1.03 * miss(lambda e: share[discount(e)])
