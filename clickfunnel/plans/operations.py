"""Batch jobs over the archive, the topic, the offset ledger and the serving table.

Each function takes a session and the root folder of the tables. Jobs that
write (a quarantine, an export, a serving table) write under a new folder of
the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.functions import promo
from clickfunnel.functions.buckets import MS_PER_HOUR, day_start, hour_index_to_start, hour_start
from clickfunnel.functions.codec import encode_archived
from clickfunnel.operators import funnel as fn
from clickfunnel.operators import offsets as off
from clickfunnel.operators import serving as srv
from clickfunnel.schemas import ACTIVITY_TOPIC, ROLLUP_COLUMNS
from clickfunnel.session import new_work_dir
from clickfunnel.sources import files, serving
from clickfunnel.sources import topic as tp
from clickfunnel.sources.tables import (
    read_activity_topic,
    read_archive,
    read_offset_ledger,
    read_rollup_changelog,
)
from clickfunnel.plans.batch import activities

# Grace period after the end of an hour before an hourly stream drops its events.
LATENESS_MS = 90 * 60 * 1000


# Archive -------------------------------------------------------------------

def hourly_funnel_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """The rollup over every archived event, keyed by UTC hour start in ms."""
    return fn.funnel_from_archive(read_archive(spark, root))


def with_deep_discount_flag(spark: SparkSession, root: str) -> DataFrame:
    """Archived events with ``deepDiscount``: discounts adding up to more than 25%."""
    return promo.with_deep_discount_flag(read_archive(spark, root))


def deep_discount_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily counters per product, split by whether the event had a deep discount."""
    archive = read_archive(spark, root)
    keyed = archive.select(
        "productId",
        day_start(hour_index_to_start("timeStamp")).alias("timeStamp"),
        promo.deep_discount().alias("deepDiscount"),
        "actionCode",
    )
    return fn.funnel(keyed, ["productId", "timeStamp", "deepDiscount"])


def with_promo_terms(spark: SparkSession, root: str) -> DataFrame:
    """List promotion terms of every product present in the archive."""
    return promo.product_terms(read_archive(spark, root))


def promo_terms_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Archived events whose price, discounts or margin break their product's rules."""
    return promo.promo_terms_mismatch(read_archive(spark, root))


def encode_activities(spark: SparkSession, root: str) -> DataFrame:
    """Every archived event as one JSON activity line."""
    return encode_archived(read_archive(spark, root))


def write_activity_log(spark: SparkSession, root: str) -> DataFrame:
    """Append the archive as JSON lines to a new log folder; the lines read back."""
    folder = new_work_dir(spark, "activity-log")
    return files.append_activity_log(spark, encode_archived(read_archive(spark, root)), folder)


def publish_activities(spark: SparkSession, root: str, topic: str = ACTIVITY_TOPIC) -> DataFrame:
    """The records publishing the archive would produce: topic, null key, JSON value.

    Producing them needs a broker: pass the result to
    :func:`clickfunnel.sources.topic.publish`.
    """
    return tp.as_topic_records(read_archive(spark, root), topic)


def merge_rollups(spark: SparkSession, root: str) -> DataFrame:
    """The rollup of the landed lines plus the rollup of the archive, key by key."""
    lines = fn.hourly_funnel(activities(spark, root))
    archive = fn.funnel_from_archive(read_archive(spark, root))
    return fn.merge_rollups(lines, archive)


# Topic ---------------------------------------------------------------------

def parse_activity_topic(spark: SparkSession, root: str) -> DataFrame:
    """Valid activities of the topic with partition, offset and append time."""
    return tp.parse_activity_topic(read_activity_topic(spark, root))


def rejected_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Set topic records that are not valid activities aside in a quarantine table, with a reason."""
    return files.set_aside(tp.rejected_topic_records(read_activity_topic(spark, root)), new_work_dir(spark, "quarantine"))


def hourly_funnel_from_topic(spark: SparkSession, root: str) -> DataFrame:
    """The rollup over every retained valid record of the topic, by hour index."""
    events = tp.parse_activity_topic(read_activity_topic(spark, root))
    return fn.hourly_funnel(events, bucket_kind="hour_index")


def late_activity_report(spark: SparkSession, root: str, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Records that arrived after their hour's end plus the grace period."""
    events = tp.parse_activity_topic(read_activity_topic(spark, root))
    hour_end = hour_start("timeStamp") + F.lit(MS_PER_HOUR)
    arrived = F.unix_millis(F.col("kafkaTimestamp"))
    late = events.select(
        "partition", "offset", "productId", "referrer", "timeStamp", "kafkaTimestamp",
        hour_end.alias("hourEnd"), arrived.alias("__arrived"),
    )
    late = late.where(F.col("__arrived") >= F.col("hourEnd") + F.lit(lateness_ms))
    return late.select(
        "partition", "offset", "productId", "referrer", "timeStamp", "kafkaTimestamp", "hourEnd",
        (F.col("__arrived") - F.col("hourEnd")).alias("latenessMs"),
    )


# Offsets -------------------------------------------------------------------

def stream_resume_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Where each partition of the topic resumes, from the stored ledger."""
    r = off.resume_offsets(read_offset_ledger(spark, root), read_activity_topic(spark, root))
    return r.select("topic", "partition", "start_offset")


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: resume offset, end offset and lag."""
    return off.consumer_lag(read_offset_ledger(spark, root), read_activity_topic(spark, root))


def offset_ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    """Gaps and overlaps between stored offset ranges."""
    return off.ledger_audit(read_offset_ledger(spark, root))


def stream_restart_read(spark: SparkSession, root: str) -> DataFrame:
    """The records a restart from the ledger reads: each partition from its resume offset."""
    records = read_activity_topic(spark, root)
    resume = off.resume_offsets(read_offset_ledger(spark, root), records)
    kept = off.read_from_resume(records, resume)
    return kept.select("topic", "partition", "offset", "key", "value", "timestamp")


def with_source_props(spark: SparkSession, root: str) -> DataFrame:
    """Decoded topic events stamped with topic, partition and their ledger range."""
    records = read_activity_topic(spark, root)
    events = tp.parse_activity_topic(records)
    bounds = off.partition_bounds(records)
    stamped = off.with_source_props(events, read_offset_ledger(spark, root), bounds=bounds)
    return stamped.select("partition", "offset", "inputProps")


# Serving table -------------------------------------------------------------

def upsert_serving_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Apply the rollup changelog to a new serving table and read it back."""
    path = new_work_dir(spark, "serving")
    serving.upsert(spark, path, read_rollup_changelog(spark, root))
    return serving.read_serving(spark, path).select(*ROLLUP_COLUMNS)


def rollup_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Serving writes whose totals fell below the key's previous write."""
    return srv.rollup_regressions(read_rollup_changelog(spark, root))


def rollup_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the serving table and a full recount of the topic differ."""
    serving_rows = srv.latest_per_key(read_rollup_changelog(spark, root))
    recount = hourly_funnel_from_topic(spark, root)
    return srv.rollup_differences(serving_rows, recount)


def rebuild_serving_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Recount hourly totals from the archive and overwrite those keys in a serving table.

    The table starts from the stored changelog, so keys the archive lacks keep
    their rows. Returns the recount (by hour index).
    """
    path = new_work_dir(spark, "serving")
    serving.upsert(spark, path, read_rollup_changelog(spark, root))
    rebuilt = fn.funnel_from_archive(read_archive(spark, root), as_hour_start=False)
    serving.override(spark, path, rebuilt)
    return rebuilt.select(*ROLLUP_COLUMNS)


# Upper bounds, in minutes after the end of the event's hour, of the lateness buckets.
LATENESS_BOUNDS_MIN = (0, 15, 30, 60, 90, 120, 240, 480)


def late_arrival_histogram(spark: SparkSession, root: str, bounds_min: tuple[int, ...] = LATENESS_BOUNDS_MIN) -> DataFrame:
    """Valid topic records counted by how long after their hour's end they arrived.

    ``upToMinutes`` is the bucket's upper bound (null for the open last
    bucket); records that arrived before their hour ended fall in the first.
    Shows how many events a watermark of a given delay would drop.
    """
    events = tp.parse_activity_topic(read_activity_topic(spark, root))
    late_ms = F.unix_millis(F.col("kafkaTimestamp")) - (hour_start("timeStamp") + F.lit(MS_PER_HOUR))
    bucket = F.lit(None).cast("int")
    for b in sorted(bounds_min, reverse=True):
        bucket = F.when(late_ms <= F.lit(b * 60_000), F.lit(b)).otherwise(bucket)
    return events.groupBy(bucket.alias("upToMinutes")).agg(F.count(F.lit(1)).cast("bigint").alias("records"))
