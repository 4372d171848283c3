"""Jobs on the whole activity topic, read as a stream in parts with restarts, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from comparing import rows
from clickfunnel.schemas import ROLLUP
from clickfunnel.session import new_work_dir
from clickfunnel.sources import tables
from clickfunnel.sources import topic as tp
from clickfunnel.streaming import carts, continued, jobs, windows

HOUR, DAY = 3_600_000, 86_400_000
ordered = lambda found: sorted(found, key=lambda t: tuple((x is not None, x) for x in t))


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return tables.read_activity_topic(spark, odd_dir)


@pytest.fixture(scope="module")
def events(records):
    found = tp.parse_activity_topic(records)
    return found.select("productId", "referrer", "userId", "actionCode", "timeStamp", F.unix_millis("kafkaTimestamp").alias("arrived")).collect()


def in_parts(spark, records, step):
    """Let ``step`` run on a stream of the topic each time that more of it has arrived."""
    folder = new_work_dir(spark, "topic")
    cuts = [r[0] for r in records.select(F.explode(F.percentile_approx(F.unix_micros("timestamp"), [0.3, 0.7]))).collect()]
    at = F.unix_micros("timestamp")
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = records.where((F.lit(low).isNull() | (at > F.lit(low))) & (F.lit(high).isNull() | (at <= F.lit(high))))
        part.repartitionByRange(3, "partition", "offset").write.mode("append").parquet(folder)
        step(spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 2).parquet(folder))


def test_abandoned_carts(spark, records, events):
    path, checkpoint = new_work_dir(spark, "carts"), new_work_dir(spark, "checkpoint")
    in_parts(spark, records, lambda stream: jobs.finish(carts.cart_stream(stream, path, checkpoint)))
    last = defaultdict(dict)
    for e in events:
        pair = last[e.actionCode]
        pair[e.userId, e.productId] = max(e.timeStamp, pair.get((e.userId, e.productId), e.timeStamp))
    now = max(e.arrived for e in events)
    expected = [(*pair, t) for pair, t in last[1].items() if t <= now - DAY and last[2].get(pair, t - 1) < t]
    assert expected and rows(carts.abandoned_carts(spark, path)) == sorted(expected)


def test_closed_windows_are_published_once(spark, records, events):
    found, checkpoint, seen = windows.ClosedWindows(spark, new_work_dir(spark, "windows")), new_work_dir(spark, "checkpoint"), []

    def step(stream):
        jobs.finish(found.count(stream, checkpoint))
        found.publish()
        seen.append(set(map(tuple, found.read().collect())))

    in_parts(spark, records, step)
    for _ in range(2):
        found.publish(all_read=True)
        seen.append(set(map(tuple, found.read().collect())))
    assert all(before <= after for before, after in zip(seen, seen[1:])) and seen[0] < seen[-1]

    now, expected = max(e.arrived for e in events), defaultdict(lambda: [0, 0, 0])
    for e in events:
        for back in range(3):
            start = e.timeStamp - e.timeStamp % HOUR - back * HOUR
            if e.arrived < start + 4.5 * HOUR <= now:
                for i, codes in enumerate([(0, 1, 2), (1,), (2,)]):
                    expected[e.productId, e.referrer, start][i] += e.actionCode in codes
    published = found.read().withColumn("window_start", F.unix_millis("window_start")).drop("window_end")
    assert rows(published) == ordered((*k, *v) for k, v in expected.items())


def test_served_totals_are_written_again_only_for_keys_with_new_records(spark):
    # Made-up activities for the test; the key with code 9 counts nothing but has a record.
    line = '{"timeStamp": 3600000, "productId": %d, "userId": 1, "referrer": null, "retailPrice": 1, "productDiscountPct": 0, ' \
        '"cartDiscountPct": 0, "actionCode": %d, "marginPct": 1, "inputProps": {}}'
    values = [(line % (product, code)).encode() for product, code in [(1, 0), (1, 2), (2, 9)]]
    read = spark.createDataFrame([(v, "promo-activity", 0, i) for i, v in enumerate(values)], "value binary, topic string, partition int, offset long")
    served = spark.createDataFrame([(1, None, 1, 5, 1, 1), (3, None, 1, 7, 0, 0)], ROLLUP)
    totals = continued.continued_totals(read.withColumn("timestamp", F.current_timestamp()), served)
    assert rows(totals) == [(1, None, 1, 7, 1, 2), (2, None, 1, 0, 0, 0)]


def test_records_are_judged_as_by_the_two_separate_readings(spark, records):
    judged = tp.records_of(tp.judge_topic_records(records))
    columns = ["partition", "offset", "productId", "referrer", "timeStamp", "actionCode"]
    assert rows(judged.where("event IS NOT NULL").select("partition", "offset", "event.*"), columns) == rows(tp.parse_activity_topic(records), columns)
    columns = ["partition", "offset", "value", "reason"]
    assert rows(judged.where("event IS NULL"), columns) == rows(tp.rejected_topic_records(records), columns)
