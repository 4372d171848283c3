"""Whole jobs over a table root, compared with plain Python over every line."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from brute import classify
from comparing import rows
from clickfunnel.functions.codec import parse_activities
from clickfunnel.plans import batch, operations, recovery
from clickfunnel.schemas import ACTIVITY_TOPIC

HOUR = 3_600_000
ordered = lambda found: sorted(found, key=lambda t: tuple((x is not None, x) for x in t))


@pytest.fixture(scope="module")
def valid(odd_dir):
    """Every accepted line: product, referrer, time, user and action code."""
    lines = pq.read_table(f"{odd_dir}/activity_lines.parquet").column("value").to_pylist()
    found = [obj for verdict, obj in map(classify, lines) if verdict == "accepted"]
    text = lambda r: r if r is None or isinstance(r, str) else json.dumps(r)
    return [(o["productId"], text(o["referrer"]), o["timeStamp"], o["userId"], o["actionCode"]) for o in found]


def _visitors(valid, key):
    users = defaultdict(set)
    for event in valid:
        users[key(event)].add(event[3])
    return ordered((*k, len(v)) for k, v in users.items())


def test_count_activities(spark, odd_dir, valid):
    assert rows(batch.count_activities(spark, odd_dir)) == [(len(valid),)]


def test_action_flags(spark, odd_dir, valid):
    expected = ordered((p, r, t - t % HOUR, int(c in (0, 1, 2)), int(c == 1), int(c == 2)) for p, r, t, _, c in valid)
    assert rows(batch.action_flags(spark, odd_dir)) == expected


def test_first_rows_in_key_order(spark, odd_dir, valid):
    keys = ordered({(p, r, t - t % HOUR) for p, r, t, _, _ in valid})
    found = batch.first_n_by_key(spark, odd_dir, 25).collect()
    assert [tuple(r)[:3] for r in found] == keys[:25]


def test_visitors(spark, odd_dir, valid):
    hourly = _visitors(valid, lambda e: (e[0], e[1], e[2] - e[2] % HOUR))
    assert [tuple(r) for r in batch.preview_visitors(spark, odd_dir, 40).collect()] == hourly[:40]
    daily = _visitors(valid, lambda e: (e[0], e[2] - e[2] % (24 * HOUR)))
    assert rows(batch.daily_distinct_visitors(spark, odd_dir)) == daily


def test_sliding_totals_count_each_event_in_three_windows(spark, odd_dir, valid):
    expected = Counter(t - t % HOUR - back * HOUR for _, _, t, _, _ in valid for back in range(3))
    found = batch.sliding_activity_total(spark, odd_dir).selectExpr("unix_millis(window_start)", "activities")
    assert rows(found) == sorted(expected.items())


def test_written_logs_and_records_decode_to_the_archive(spark, odd_dir):
    events = lambda lines: rows(parse_activities(lines).selectExpr("productId", "referrer", "userId", "actionCode"))
    archived = rows(spark.read.parquet(f"{odd_dir}/activity_archive.parquet"), ["productId", "referrer", "userId", "actionCode"])
    assert events(operations.write_activity_log(spark, odd_dir)) == archived
    records = operations.publish_activities(spark, odd_dir)
    assert records.where(f"key IS NULL AND topic = '{ACTIVITY_TOPIC}'").count() == len(archived)
    assert events(records.selectExpr("CAST(value AS string) AS value")) == archived


def test_recount_of_open_hours(spark, odd_dir):
    archive = pq.read_table(f"{odd_dir}/activity_archive.parquet").to_pylist()
    at = lambda r: r["eventMillis"] if r.get("eventMillis") is not None else (r["timeStamp"] + 1) * HOUR - 1
    first_open = (max(map(at, archive)) - 90 * 60_000) // HOUR
    counts = defaultdict(lambda: [0, 0, 0])
    for r in archive:
        if r["timeStamp"] >= first_open:
            for i, codes in enumerate([(0, 1, 2), (1,), (2,)]):
                counts[r["productId"], r["referrer"], r["timeStamp"]][i] += r["actionCode"] in codes
    assert counts
    assert rows(recovery.recompute_open_hours(spark, odd_dir)) == ordered((*k, *v) for k, v in counts.items())
