"""The funnel stream that can lose its state and checkpoint at any time.

The stream keeps nothing that can't be found in its tables. Each micro-batch
writes its valid events, its rejected records and its counts per key, and last
the offset ranges that it read. Those ranges complete the batch: readers ignore
what an incomplete batch wrote, and a new stream starts where the ranges end. The
served total of a key is the sum of its counts, so a late event adds to its hour
however old that is, and however many streams have counted before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickfunnel.operators.funnel import hourly_funnel, merge_rollups
from clickfunnel.operators.offsets import batch_ranges, from_positions, stored_positions
from clickfunnel.schemas import ACTIVITY_TOPIC, ARCHIVE, OFFSET_RANGE, ROLLUP
from clickfunnel.session import new_work_dir
from clickfunnel.sources import commits
from clickfunnel.sources.archive import archive_rows
from clickfunnel.sources.topic import judge_topic_records, records_of
from clickfunnel.streaming.jobs import run, run_id

REJECTED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass(frozen=True)
class FunnelTables:
    """The tables of one funnel under ``root``; every stream that counts for it writes there."""

    spark: SparkSession
    root: str
    topic: str = ACTIVITY_TOPIC

    def ledger(self) -> DataFrame:
        """The offset ranges of all complete batches."""
        return commits.read_register(self.spark, f"{self.root}/ledger", OFFSET_RANGE)

    def archive(self) -> DataFrame:
        """Every valid event once, in archive form."""
        return commits.read_parts(self.spark, f"{self.root}/archive", ARCHIVE, self.ledger())

    def quarantine(self) -> DataFrame:
        """Records that are no valid activities, with the reason."""
        return commits.read_parts(self.spark, f"{self.root}/quarantine", REJECTED, self.ledger())

    def totals(self) -> DataFrame:
        """The served rollup by hour index: the sum of all batches' counts per key."""
        return merge_rollups(commits.read_parts(self.spark, f"{self.root}/counts", ROLLUP, self.ledger()))

    def add(self, records: DataFrame, name: str, ranges: DataFrame | None = None) -> None:
        """Store a batch of ``records`` under ``name``; one that is complete already stays as it is.

        ``ranges`` are the offset ranges to note, by default those of ``records``.
        """
        if commits.complete(self.spark, f"{self.root}/ledger", name):
            return
        # The archive keeps no property map. Every table below reads this one parse.
        judged = judge_topic_records(records).withColumn("event", F.col("event").dropFields("inputProps")).persist()
        try:
            ours = records_of(judged, self.topic)
            events = ours.where("event IS NOT NULL").select("event.*")
            commits.write_part(archive_rows(events), f"{self.root}/archive", name)
            commits.write_part(hourly_funnel(events, bucket_kind="hour_index"), f"{self.root}/counts", name)
            rejected = ours.where("event IS NULL").select(*REJECTED.fieldNames())
            commits.write_part(rejected, f"{self.root}/quarantine", name)
            # One row per topic partition, in one file, so that it appears as a whole.
            read = batch_ranges(judged) if ranges is None else ranges
            commits.write_part(read.coalesce(1), f"{self.root}/ledger", name)
        finally:
            judged.unpersist()


def durable_funnel(tables: FunnelTables, records: DataFrame, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Go on counting the stream ``records`` into ``tables``.

    With a new ``checkpoint`` each topic partition is read from where the ledger
    ends, and from its oldest record if the ledger lacks it. With an old one the
    stream goes on from there; the positions then change nothing. Offsets must
    arrive in order within a partition, as a broker serves them.
    """
    path = new_work_dir(tables.spark, "positions")
    stored_positions(tables.ledger(), tables.topic).write.parquet(path)
    unread = from_positions(records, tables.spark.read.parquet(path), tables.topic)
    writer = unread.writeStream.option("checkpointLocation", checkpoint)
    return run(writer.foreachBatch(lambda batch, batch_id: tables.add(batch, f"{run_id(batch)}-{batch_id}")), trigger)
