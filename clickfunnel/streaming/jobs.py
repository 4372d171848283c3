"""Structured Streaming jobs: the running funnel, the archive, the offset ledger.

Each sink is its own streaming query with its own checkpoint, as Structured
Streaming requires for exactly-once output:

* the archive uses the Parquet file sink, whose commit log makes every
  micro-batch appear once, even when a batch is replayed after a failure;
* the offset ledger and the quarantine are written by ``foreachBatch`` into a
  folder per batch id, overwritten on a replay, so a replay changes nothing;
* the running funnel is a streaming aggregation in update mode whose changed
  keys are upserted into the serving table; its totals live in the state
  store of the query checkpoint, so a restart neither loses nor recounts.

Sources are any streaming DataFrame: a Kafka subscription in production
(:func:`clickfunnel.sources.topic.kafka_stream`), or files.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickfunnel.functions.buckets import MS_PER_HOUR, bucket, event_time
from clickfunnel.functions.codec import parse_activities, rejected_activities
from clickfunnel.operators.funnel import funnel_counters
from clickfunnel.operators.offsets import batch_ranges, from_positions
from clickfunnel.schemas import ARCHIVE_PARTITION_COLUMNS, COUNTERS, OFFSET_RANGE, ROLLUP_COLUMNS, ROLLUP_KEY
from clickfunnel.session import create_text_file, exists, read_text_file
from clickfunnel.sources import serving
from clickfunnel.sources.archive import archive_rows, read_archive
from clickfunnel.sources.topic import parse_activity_topic, rejected_topic_records

# Default lateness limit of the hourly stream: an event is dropped once the
# watermark (this far behind the largest event time seen) passes its hour's end.
DEFAULT_DELAY = "90 minutes"


def funnel_stream(events: DataFrame, bucket_kind: str = "hour_index", delay: str | None = None) -> DataFrame:
    """Running counters per product, referrer and hour over a stream of events.

    Without ``delay`` every event is counted, however late, and state is kept
    for every key. With ``delay`` the query tracks a watermark that far behind
    the largest event time and evicts an hour once the watermark passes its
    end; later events of that hour are dropped. Only the hour forms
    (``hour_index``, ``hour_start``) can be evicted.
    """
    if delay is None:
        keyed = events.withColumn("timeStamp", bucket(F.col("timeStamp"), bucket_kind))
        return keyed.groupBy("productId", "referrer", "timeStamp").agg(*funnel_counters())
    if bucket_kind not in ("hour_index", "hour_start"):
        raise ValueError("a watermarked stream is keyed by hour_index or hour_start")
    timed = events.withColumn("__eventTime", event_time("timeStamp")).withWatermark("__eventTime", delay)
    agg = timed.groupBy("productId", "referrer", F.window("__eventTime", "1 hour").alias("__w")).agg(*funnel_counters())
    start = F.unix_millis(F.col("__w.start"))
    ts = F.call_function("div", start, F.lit(MS_PER_HOUR).cast("bigint")) if bucket_kind == "hour_index" else start
    return agg.select("productId", "referrer", ts.alias("timeStamp"), "viewCount", "cartCount", "purchaseCount")


def add_baseline(rollup: DataFrame, baseline: DataFrame) -> DataFrame:
    """``rollup`` with each key's ``baseline`` counters added (a missing key adds zero).

    A left join on the key with null-safe equality, so a null referrer matches.
    """
    b = baseline.select(
        *[F.col(k).alias(f"__b_{k}") for k in ROLLUP_KEY], *[F.col(c).alias(f"__b_{c}") for c in COUNTERS]
    )
    joined = rollup.join(b, [rollup[k].eqNullSafe(b[f"__b_{k}"]) for k in ROLLUP_KEY], "left")
    others = [c for c in rollup.columns if c not in COUNTERS]
    return joined.select(
        *others, *[(F.col(c) + F.coalesce(F.col(f"__b_{c}"), F.lit(0))).alias(c) for c in COUNTERS]
    )


def run_id(batch: DataFrame) -> str:
    """The id of the streaming query that a micro-batch belongs to; it lasts as long as the query's checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


# Micro-batches between two compactions of the serving table.
COMPACT_EVERY = 500


def upsert_each_batch(
    spark: SparkSession, serving_path: str, baseline: DataFrame | None = None, batch_offset: int | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch's changed keys.

    With a ``baseline`` (totals recounted before a restart without state),
    its counters are added to the stream's running totals, so a restarted
    stream continues from the recount instead of overwriting it. A stream
    started on a new checkpoint numbers its batches from 0 again, so they are
    shifted past those already in the table: by ``batch_offset``, or else by an
    offset that the table keeps for each run.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if baseline is None else add_baseline(batch, baseline)
        offset = serving.first_batch(spark, serving_path, run_id(batch)) if batch_offset is None else batch_offset
        serving.upsert(spark, serving_path, rows.withColumn("batchId", F.lit(offset + batch_id).cast("bigint")))
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            serving.compact(spark, serving_path)

    return write


def write_per_batch(path: str, partition_col: str = "batchId") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch into its own ``runId=R/batchId=N`` folder.

    The folder is overwritten when a batch is replayed, so replays are harmless.
    A stream with a new checkpoint is a new run and leaves earlier rows alone.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("runId", F.lit(run_id(batch))).withColumn(partition_col, F.lit(batch_id).cast("bigint"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("runId", partition_col)
            .parquet(path)
        )

    return write


def run(writer, trigger: str | None = None) -> StreamingQuery:
    """Start ``writer``; by default process what is available now and stop."""
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to end, raising its error if it failed.

    It waits as long as the backlog takes, unless ``timeout_s`` is given.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise err


def settle(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Process what is available, then let one batch without input advance the watermark.

    For a processing-time trigger: waits until a batch with no input rows has
    run after the data, then stops the query. Raises if that takes longer than
    ``timeout_s``, when given.
    """
    query.processAllAvailable()
    last = query.lastProgress["batchId"] if query.lastProgress else -1
    deadline = None if timeout_s is None else time.time() + timeout_s
    while True:
        err = query.exception()
        if err is not None:
            raise err
        p = query.lastProgress
        if p and p["batchId"] > last and p["numInputRows"] == 0:
            break
        if deadline is not None and time.time() >= deadline:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} did not settle in {timeout_s}s")
        time.sleep(0.2)
    query.stop()


def drain(query: StreamingQuery, timeout_s: float | None = None, poll_s: float = 0.5) -> None:
    """Stop a processing-time query once it has caught up with its source.

    Queries with processing-time state timeouts always schedule another batch,
    so they never report idle; this waits for a batch that read no rows while
    no data is pending, then stops the query.
    """
    deadline = None if timeout_s is None else time.time() + timeout_s
    while True:
        err = query.exception()
        if err is not None:
            raise err
        progress = query.lastProgress
        if progress and progress["numInputRows"] == 0 and not query.status["isDataAvailable"]:
            break
        if deadline is not None and time.time() >= deadline:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} did not catch up in {timeout_s}s")
        time.sleep(poll_s)
    query.stop()


def start_note(checkpoint: str) -> str:
    """The file beside a checkpoint that says what its stream started from."""
    return f"{checkpoint.rstrip('/')}-start.json"


def save_start(spark: SparkSession, checkpoint: str, positions: str, totals: str, first_batch: int) -> None:
    """Note that the stream of a new ``checkpoint`` starts without state.

    It reads each partition from its offset in the table ``positions``, adds the
    recounted ``totals`` (also a table) to its own, and numbers its batches from
    ``first_batch``. Every later start from the checkpoint does the same.
    """
    start = {"positions": positions, "totals": totals, "first_batch": first_batch}
    create_text_file(spark, start_note(checkpoint), json.dumps(start))


# Jobs ------------------------------------------------------------------------


def running_funnel(
    spark: SparkSession,
    records: DataFrame,
    serving_path: str,
    checkpoint: str,
    delay: str | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Hourly funnel over a stream of topic records, upserted into a serving table.

    Keys are (productId, referrer, hour index). With no ``delay`` (the default)
    a late event adds to its own hour however late it is. A checkpoint that
    began from the offset ledger (see :func:`save_start`) goes on from there.
    """
    baseline = batch_offset = None
    if exists(spark, start_note(checkpoint)):
        start = json.loads(read_text_file(spark, start_note(checkpoint)))
        records = from_positions(records, spark.read.parquet(start["positions"]))
        baseline, batch_offset = spark.read.parquet(start["totals"]), start["first_batch"]
    events = parse_activity_topic(records)
    agg = funnel_stream(events, "hour_index", delay)
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_each_batch(spark, serving_path, baseline, batch_offset))
    )
    return run(writer, trigger)


def state_snapshot(spark: SparkSession, records: DataFrame, checkpoint: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Every key still held in the watermarked hourly funnel's state, with its totals.

    Runs the stream until the data is processed and a further batch has
    advanced the watermark, then reads the state store of the checkpoint.
    """
    events = parse_activity_topic(records)
    agg = funnel_stream(events, "hour_index", delay)
    writer = agg.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    settle(run(writer, trigger="500 milliseconds"))
    return read_funnel_state(spark, checkpoint)


def read_funnel_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keys and totals in the state of a watermarked hourly funnel query.

    The state reader names all three counters ``count``; they are renamed by
    position, in the order the query declares them.
    """
    state = spark.read.format("statestore").load(checkpoint)
    renamed = state.selectExpr("key", "inline(array(value)) AS (viewCount, cartCount, purchaseCount)")
    # The window column's name in the key is chosen by Spark, so find it by position.
    window_field = [f for f in state.schema["key"].dataType.fieldNames() if f not in ("productId", "referrer")][0]
    start = F.unix_millis(F.col("key")[window_field]["start"])
    return renamed.select(
        F.col("key.productId").alias("productId"),
        F.col("key.referrer").alias("referrer"),
        F.call_function("div", start, F.lit(MS_PER_HOUR).cast("bigint")).alias("timeStamp"),
        *[F.col(n).cast("bigint").alias(n) for n in ("viewCount", "cartCount", "purchaseCount")],
    )


def archive_stream(records: DataFrame, archive_path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Archive every valid record once, partitioned by hour index and then product."""
    rows = archive_rows(parse_activity_topic(records))
    # One writer per folder in each micro-batch: one file per folder and batch
    # instead of one per folder and source task. A batch is bounded by the
    # trigger's offset limit, so a hot folder stays a bounded task.
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, 1)
    rows = rows.repartition(tasks, *ARCHIVE_PARTITION_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", archive_path)
        .partitionBy(*ARCHIVE_PARTITION_COLUMNS)
    )
    return run(writer, trigger)


def read_stream_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Committed rows of a stream-written archive (the sink's log hides partial batches)."""
    return read_archive(spark, archive_path)


def ledger_stream(records: DataFrame, ledger_path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Record, per micro-batch and partition, the half-open offset range read.

    Ranges count every record read, valid or not, tombstones included.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_per_batch(ledger_path)(batch_ranges(batch), batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run(writer, trigger)


def read_ledger_rows(spark: SparkSession, ledger_path: str, without_run: str | None = None) -> DataFrame:
    """Ranges in the ledger of :func:`ledger_stream`; ``without_run`` leaves out those of one run."""
    schema = T.StructType([*OFFSET_RANGE.fields, T.StructField("runId", T.StringType()), T.StructField("batchId", T.LongType())])
    rows = spark.read.schema(schema).parquet(ledger_path)
    return rows.where(F.lit(without_run is None) | (F.col("runId") != F.lit(without_run))).select(*OFFSET_RANGE.fieldNames())


def quarantine_stream(records: DataFrame, quarantine_path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Set aside topic records that are not valid activities, with a reason."""
    rejected = rejected_topic_records(records)
    writer = rejected.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_per_batch(quarantine_path))
    return run(writer, trigger)


def bookkeeping_stream(
    records: DataFrame, ledger_path: str, quarantine_path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Offset ranges and rejected records of each micro-batch, from one read of the source.

    The batch is cached for its two writes (it is bounded by the trigger's
    offset limit) and released afterwards; both writes go to ``batchId=N``
    folders, so a replayed batch overwrites its own output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_per_batch(ledger_path)(batch_ranges(batch), batch_id)
            write_per_batch(quarantine_path)(rejected_topic_records(batch), batch_id)
        finally:
            batch.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run(writer, trigger)


def activity_pipeline(
    spark: SparkSession,
    records: DataFrame,
    archive_path: str,
    ledger_path: str,
    serving_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    delay: str | None = DEFAULT_DELAY,
    trigger: str | None = None,
) -> list[StreamingQuery]:
    """The streaming entry point: archive, ledger and quarantine, and the serving funnel.

    One source feeds three queries, each with its own checkpoint under
    ``checkpoint_root``: the archive (file sink), the bookkeeping (ledger
    ranges and rejected records) and the watermarked funnel. They advance
    independently; a restart resumes each from its own checkpoint. With
    ``trigger=None`` each processes what is available and stops.
    """
    return [
        archive_stream(records, archive_path, f"{checkpoint_root}/archive", trigger),
        bookkeeping_stream(records, ledger_path, quarantine_path, f"{checkpoint_root}/bookkeeping", trigger),
        running_funnel(spark, records, serving_path, f"{checkpoint_root}/funnel", delay, trigger),
    ]


def funnel_from_files(
    spark: SparkSession,
    lines: DataFrame,
    serving_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    trigger: str | None = None,
) -> list[StreamingQuery]:
    """The hourly funnel (UTC hour start in ms) over a stream of JSON-lines text.

    ``lines`` is a streaming text source (``value``; ``path`` optional). Valid
    lines feed running totals upserted into the serving table; rejected lines
    go to the quarantine with their reason.
    """
    events = parse_activities(lines)
    agg = funnel_stream(events, "hour_start")
    funnel_q = run(
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_root}/funnel")
        .foreachBatch(upsert_each_batch(spark, serving_path)),
        trigger,
    )
    rejected = rejected_activities(lines)
    quarantine_q = run(
        rejected.writeStream.option("checkpointLocation", f"{checkpoint_root}/quarantine").foreachBatch(
            write_per_batch(quarantine_path)
        ),
        trigger,
    )
    return [funnel_q, quarantine_q]


def read_serving_rollup(spark: SparkSession, serving_path: str) -> DataFrame:
    """The serving table written by a stream, as a rollup."""
    return serving.read_serving(spark, serving_path).select(*ROLLUP_COLUMNS)


def show_stream(rows: DataFrame, output_mode: str = "update", trigger: str | None = None, rows_per_batch: int = 20) -> StreamingQuery:
    """Print each micro-batch of ``rows`` on the console (for inspection, not for serving)."""
    writer = (
        rows.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", str(rows_per_batch))
        .option("truncate", "false")
    )
    return run(writer, trigger)


def stream_activities(records: DataFrame, bucket_kind: str = "hour_index") -> DataFrame:
    """Valid topic events with ``timeStamp`` replaced by its bucket: the stream's keyed events."""
    events = parse_activity_topic(records)
    return events.withColumn("timeStamp", bucket(F.col("timeStamp"), bucket_kind))
