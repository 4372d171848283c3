"""Streams equal batch, survive restarts and replays, and evict by watermark."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from comparing import rows
from clickfunnel.operators import funnel as fn
from clickfunnel.schemas import TOPIC_RECORD
from clickfunnel.session import checkpoint_root
from clickfunnel.sources import topic as tp
from clickfunnel.streaming import jobs

H = 1484614800000  # an hour start: 2017-01-17 01:00 UTC
MIN = 60_000


def _line(t, code, product=1001, referrer="bing", user=1):
    # A made-up activity for the test.
    return json.dumps({
        "timeStamp": t, "productId": product, "userId": user, "referrer": referrer, "retailPrice": 10,
        "productDiscountPct": 0, "cartDiscountPct": 0, "actionCode": code, "marginPct": 10, "inputProps": {},
    })


def _records(spark, events, first_offset):
    data = []
    for i, (t, code) in enumerate(events):
        value = _line(t, code).encode() if code is not None else None
        data.append((None, value, "promo-activity", 0, first_offset + i, dt.datetime.fromtimestamp(t / 1000, dt.UTC).replace(tzinfo=None), 0))
    return spark.createDataFrame(data, TOPIC_RECORD)


def _dir(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


@pytest.fixture()
def topic_dir(spark):
    return _dir(spark, "topic")


def _stream(spark, folder):
    return spark.readStream.schema(TOPIC_RECORD).parquet(folder)


RUNS = [
    [(H + 5 * MIN, 0), (H + 10 * MIN, 1)],
    [(H + 20 * MIN, 2), (H + 70 * MIN, 0), (H + 1, None)],  # None: a tombstone
    [(H + 30 * MIN, 0), (H + 240 * MIN, 0)],
    [(H + 40 * MIN, 2), (H + 245 * MIN, 1)],
]


def test_running_funnel_restarts_equal_batch(spark, topic_dir):
    serving_path, checkpoint = _dir(spark, "serving"), _dir(spark, "ck")
    offset = 0
    for run in RUNS:
        _records(spark, run, offset).write.mode("append").parquet(topic_dir)
        offset += len(run)
        jobs.finish(jobs.running_funnel(spark, _stream(spark, topic_dir), serving_path, checkpoint))
    # A restart with nothing new changes nothing.
    jobs.finish(jobs.running_funnel(spark, _stream(spark, topic_dir), serving_path, checkpoint))
    got = rows(jobs.read_serving_rollup(spark, serving_path))
    batch = fn.hourly_funnel(tp.parse_activity_topic(spark.read.parquet(topic_dir)), bucket_kind="hour_index")
    assert got == rows(batch)
    assert got == [(1001, "bing", 412393, 5, 1, 2), (1001, "bing", 412394, 1, 0, 0), (1001, "bing", 412397, 2, 1, 0)]


def test_watermarked_pipeline_drops_late_events_but_archives_them(spark, topic_dir):
    base = _dir(spark, "pipeline")
    paths = dict(archive_path=f"{base}/a", ledger_path=f"{base}/l", serving_path=f"{base}/s",
                 quarantine_path=f"{base}/q", checkpoint_root=f"{base}/ck")
    offset = 0
    for run in RUNS:
        _records(spark, run, offset).write.mode("append").parquet(topic_dir)
        offset += len(run)
        for q in jobs.activity_pipeline(spark, _stream(spark, topic_dir), **paths):
            jobs.finish(q)
    serving_rows = rows(jobs.read_serving_rollup(spark, paths["serving_path"]))
    assert serving_rows == [(1001, "bing", 412393, 4, 1, 1), (1001, "bing", 412394, 1, 0, 0), (1001, "bing", 412397, 2, 1, 0)]
    archive = jobs.read_stream_archive(spark, paths["archive_path"])
    assert archive.count() == 8
    recount = fn.funnel_from_archive(archive, as_hour_start=False)
    assert (1001, "bing", 412393, 5, 1, 2) in rows(recount)
    ledger = rows(jobs.read_ledger_rows(spark, paths["ledger_path"]))
    assert sorted((f, u) for _, _, f, u in ledger) == [(0, 2), (2, 5), (5, 7), (7, 9)]
    quarantine = spark.read.parquet(paths["quarantine_path"]).collect()
    assert [(r.offset, r.reason) for r in quarantine] == [(4, "tombstone")]


def test_state_snapshot_keeps_open_hours(spark, topic_dir):
    events = [e for run in RUNS for e in run if e[1] is not None]
    _records(spark, events, 0).write.parquet(topic_dir)
    snap = jobs.state_snapshot(spark, _stream(spark, topic_dir), _dir(spark, "ck"))
    # The newest event is at 05:05, so the watermark is 03:35: only the 05:00 hour is left.
    assert rows(snap) == [(1001, "bing", 412397, 2, 1, 0)]


def test_funnel_from_files(spark):
    folder = _dir(spark, "landing")
    base = _dir(spark, "files")
    waves = [[_line(H + 1, 0), _line(H + 2, 1), "not json"], [_line(H + 3, 2), "", _line(H + 3600000, 0)]]
    for wave in waves:
        spark.createDataFrame([(v,) for v in wave], "value string").coalesce(1).write.mode("append").text(folder)
        lines = spark.readStream.text(folder)
        for q in jobs.funnel_from_files(spark, lines, f"{base}/s", f"{base}/q", f"{base}/ck"):
            jobs.finish(q)
    got = rows(jobs.read_serving_rollup(spark, f"{base}/s"))
    assert got == [(1001, "bing", H, 3, 1, 1), (1001, "bing", H + 3600000, 1, 0, 0)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{base}/q").collect())
    assert reasons == ["blank", "malformed"]


def test_windowed_funnel_on_a_stream_equals_batch(spark, topic_dir):
    events = [e for run in RUNS for e in run]
    _records(spark, events, 0).write.parquet(topic_dir)
    stream = fn.windowed_funnel(tp.parse_activity_topic(_stream(spark, topic_dir)), "3 hours", "1 hour")
    name = f"windows_{uuid.uuid4().hex[:8]}"
    q = stream.writeStream.outputMode("complete").format("memory").queryName(name).trigger(availableNow=True).start()
    jobs.finish(q)
    batch = fn.windowed_funnel(tp.parse_activity_topic(spark.read.parquet(topic_dir)), "3 hours", "1 hour")
    assert rows(spark.table(name)) == rows(batch)


def test_totals_survive_a_new_checkpoint(spark, topic_dir):
    """A run from scratch numbers its batches after those stored, so its larger totals win."""
    serving_path = _dir(spark, "serving")
    for i, run in enumerate([[(H, 0), (H + MIN, 0)], [(H + 2 * MIN, 0)]]):
        _records(spark, run, 10 * i).write.mode("append").parquet(topic_dir)
        jobs.finish(jobs.running_funnel(spark, _stream(spark, topic_dir), serving_path, _dir(spark, "ck")))
    assert [r["viewCount"] for r in jobs.read_serving_rollup(spark, serving_path).collect()] == [3]


def test_ledger_keeps_rows_of_earlier_runs(spark, topic_dir):
    ledger_path = _dir(spark, "ledger")
    _records(spark, [(H, 0), (H + MIN, 0)], 0).write.parquet(topic_dir)
    for _ in range(2):
        jobs.finish(jobs.ledger_stream(_stream(spark, topic_dir), ledger_path, _dir(spark, "ck")))
    assert rows(spark.read.parquet(ledger_path), ["from_offset", "until_offset"]) == [(0, 2), (0, 2)]


def test_times_no_timestamp_can_hold_leave_a_watermarked_stream_running(spark, topic_dir):
    serving_path = _dir(spark, "serving")
    records = _records(spark, [(H, 0)], 0)
    odd = records.withColumn("offset", F.lit(1).cast("bigint")).withColumn("value", F.lit(_line(2**63 - 1, 0)).cast("binary"))
    records.union(odd).write.parquet(topic_dir)
    jobs.finish(jobs.running_funnel(spark, _stream(spark, topic_dir), serving_path, _dir(spark, "ck"), delay="90 minutes"))
    assert [r["viewCount"] for r in jobs.read_serving_rollup(spark, serving_path).collect()] == [1]
