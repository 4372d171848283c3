"""The activity topic: reading, decoding, quarantining and publishing records.

Records have the layout of Spark's Kafka source (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``). Any DataFrame
with those columns works, batch or streaming: a live Kafka subscription, or
a Parquet copy of retained records.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.functions.codec import (
    encode_archived,
    is_valid,
    judge_lines,
    keys_map,
    parse_activities,
    parse_struct,
    rejection_reason,
)
from clickfunnel.operators.offsets import starting_offsets
from clickfunnel.schemas import ACTIVITY_COLUMNS, ACTIVITY_TOPIC


# Kafka's mark for the oldest retained record.
EARLIEST = -2


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = ACTIVITY_TOPIC,
    starting_offsets: str | Mapping[int, int] = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` with Spark's Kafka source.

    ``starting_offsets`` is ``latest``, ``earliest`` or a map from partition to
    the first offset to read (see :func:`starting_offsets_json`). Needs the
    Kafka connector on the class path.
    """
    if isinstance(starting_offsets, Mapping):
        starting_offsets = starting_offsets_json(topic, starting_offsets)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def starting_offsets_json(topic: str, offsets: Mapping[int, int]) -> str:
    """Kafka ``startingOffsets`` for explicit per-partition positions.

    List every partition of the topic; an offset of -2 means its earliest
    retained record and -1 its end.
    """
    return json.dumps({topic: {str(int(p)): int(o) for p, o in sorted(offsets.items())}})


def records_of(records: DataFrame, topic: str = ACTIVITY_TOPIC) -> DataFrame:
    """Records of one topic only."""
    return records.where(F.col("topic") == F.lit(topic))


def parse_activity_topic(records: DataFrame, topic: str = ACTIVITY_TOPIC) -> DataFrame:
    """Valid activities of ``topic`` with their ``partition``, ``offset`` and append time.

    The record key is ignored and a null value (a tombstone) is invalid. A
    value sent twice yields two rows, at its two offsets.
    """
    lines = records_of(records, topic).select(
        "partition",
        "offset",
        F.col("timestamp").alias("kafkaTimestamp"),
        F.col("value").cast("string").alias("value"),
    )
    parsed = parse_activities(lines, keep=("partition", "offset", "kafkaTimestamp"))
    return parsed.select("partition", "offset", "kafkaTimestamp", *ACTIVITY_COLUMNS)


def rejected_topic_records(records: DataFrame, topic: str = ACTIVITY_TOPIC) -> DataFrame:
    """Records of ``topic`` whose value is not a valid activity, with a reason.

    The reason is ``tombstone`` for a null value, otherwise the reason a
    rejected line gets.
    """
    lines = records_of(records, topic).select(
        "partition", "offset", F.col("value").cast("string").alias("value")
    )
    staged = lines.withColumn("__p", parse_struct("value"))
    valid = F.coalesce(is_valid(F.col("__p"), F.col("value")), F.lit(False))
    rejected = staged.select(
        F.inline(F.when(~valid, F.array(F.struct("partition", "offset", "value"))))
    ).withColumn("__keys", keys_map("value"))
    reason = F.when(F.col("value").isNull(), F.lit("tombstone")).otherwise(
        rejection_reason("value", F.col("__keys"))
    )
    return rejected.select("partition", "offset", "value", reason.alias("reason"))


def judge_topic_records(records: DataFrame) -> DataFrame:
    """Every record's position with its ``event`` if the value is a valid activity, and else ``value`` and ``reason``.

    Store the result to take activities and rejected records from one parse.
    The reasons are those of :func:`rejected_topic_records`.
    """
    position = ("topic", "partition", "offset")
    judged = judge_lines(records.select(*position, F.col("value").cast("string").alias("value")), keep=position)
    tombstone = F.col("event").isNull() & F.col("value").isNull()
    return judged.withColumn("reason", F.when(tombstone, F.lit("tombstone")).otherwise(F.col("reason")))


def as_topic_records(archive: DataFrame, topic: str) -> DataFrame:
    """Archive rows as records to produce: no key, the activity line as the value."""
    lines = encode_archived(archive)
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def publish(records: DataFrame, bootstrap_servers: str, checkpoint: str | None = None):
    """Produce ``records`` (``topic``, ``key``, ``value``) with ``acks=all``.

    A batch frame is written at once; a streaming frame starts a query and
    returns it. Needs the Kafka connector on the class path.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all"}
    if records.isStreaming:
        writer = records.writeStream.format("kafka").options(**options)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    records.write.format("kafka").options(**options).save()
    return None


def kafka_stream_from_ledger(
    spark: SparkSession,
    bootstrap_servers: str,
    ledger: DataFrame,
    partitions: int,
    topic: str = ACTIVITY_TOPIC,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` starting each partition at its stored ledger position.

    ``partitions`` is how many the topic has. Those without ledger rows start at
    their oldest retained record. Only applies on a first start: a query
    restarted from its checkpoint resumes from there. Records lost at the broker
    end the query with an error.
    """
    start = dict.fromkeys(range(partitions), EARLIEST) | starting_offsets(ledger, topic)
    return kafka_stream(spark, bootstrap_servers, topic, start, max_offsets_per_trigger)
