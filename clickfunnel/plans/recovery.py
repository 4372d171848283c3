"""Recovery after lost stream state.

A stream started from the offset ledger, rather than from its checkpoint, has
no state: totals of hours that are still open would restart from zero and
overwrite the stored ones. So hours are recounted from the archive, which holds
every event read before the restart, before the stream continues from the
ledger's positions. A stream that needs no recount is in ``streaming.durable``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.functions.buckets import MS_PER_HOUR
from clickfunnel.operators import funnel as fn
from clickfunnel.operators import offsets as off
from clickfunnel.schemas import ROLLUP_COLUMNS
from clickfunnel.session import exists, new_work_dir
from clickfunnel.sources import serving
from clickfunnel.sources.tables import read_activity_topic, read_archive, read_offset_ledger
from clickfunnel.streaming.jobs import running_funnel, save_start, start_note

LATENESS_MS = 90 * 60 * 1000


def open_hours_baseline(archive: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Totals, by hour index, of the hours a watermarked stream would still hold.

    An hour is open while its end lies after ``M - lateness_ms``, ``M`` being
    the largest archived event time. ``M`` is one aggregate value; the
    recount is a filter on the archive's hour partitions and a rollup.
    """
    newest = archive.agg(F.max(F.coalesce("eventMillis", (F.col("timeStamp") + 1) * MS_PER_HOUR - 1))).first()[0]
    if newest is None:
        return fn.funnel_from_archive(archive.limit(0), as_hour_start=False)
    watermark = int(newest) - lateness_ms
    first_open = watermark // MS_PER_HOUR  # hour whose end is the first after the watermark
    open_rows = archive.where(F.col("timeStamp") >= F.lit(first_open))
    return fn.funnel_from_archive(open_rows, as_hour_start=False)


def restart_from_ledger(
    spark: SparkSession,
    records: DataFrame,
    archive: DataFrame,
    ledger: DataFrame,
    serving_path: str,
    checkpoint: str,
    delay: str = "90 minutes",
    trigger: str | None = None,
):
    """Start the hourly funnel without state: from the ledger's positions, on top of a recount.

    Every hour is recounted from the archive and written to the serving
    table; the stream then reads each partition from its stored position and
    adds its running totals to that recount. So no hour is overwritten with a
    partial count, also when a late event reaches one that closed long ago. Its batches are numbered after those already in the
    table. ``records`` is the topic stream; records before the stored
    positions are skipped. All of this is decided once per ``checkpoint``: a
    further call, or :func:`running_funnel` on it, continues the same stream.
    """
    if exists(spark, start_note(checkpoint)):
        return running_funnel(spark, records, serving_path, checkpoint, delay, trigger)
    base_path = new_work_dir(spark, "serving-baseline")
    fn.funnel_from_archive(archive, as_hour_start=False).write.parquet(base_path)
    serving.override(spark, serving_path, spark.read.parquet(base_path))
    top = serving.read_serving_rows(spark, serving_path).agg(F.max("batchId")).first()[0]
    offset = 0 if top is None else int(top) + 1
    positions = new_work_dir(spark, "positions")
    off.stored_positions(ledger).write.parquet(positions)
    save_start(spark, checkpoint, positions, base_path, offset)
    return running_funnel(spark, records, serving_path, checkpoint, delay, trigger)


def recompute_open_hours(spark: SparkSession, root: str) -> DataFrame:
    """Recount the open hours from the archive into a serving table, before a restart.

    Also derives where the stream continues (the ledger's resume offsets);
    the returned rows are the recounted totals written to the serving table.
    """
    archive = read_archive(spark, root)
    baseline = open_hours_baseline(archive)
    path = new_work_dir(spark, "serving")
    serving.override(spark, path, baseline)
    resume = off.resume_offsets(read_offset_ledger(spark, root), read_activity_topic(spark, root))
    resume.write.parquet(f"{path}-resume")
    return serving.read_serving(spark, path).select(*ROLLUP_COLUMNS)
