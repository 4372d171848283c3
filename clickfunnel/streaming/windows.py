"""Publishing final figures of the sliding funnel from a live topic.

Windows of three hours start at every hour. Each closes some time after its end,
by the clock of the topic: a record counts in those of its windows that close
after it arrived. That follows from the record alone, so batches can be counted
in any order. A window is published once, when everything that arrived before
it closed has been counted, and is never touched again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickfunnel.functions.buckets import MOST_MILLIS, MS_PER_HOUR, hour_start
from clickfunnel.operators.funnel import funnel_counters
from clickfunnel.schemas import COUNTERS
from clickfunnel.session import exists
from clickfunnel.sources import commits
from clickfunnel.sources.topic import parse_activity_topic
from clickfunnel.streaming.jobs import run, write_per_batch

WINDOW_HOURS = 3
# A window takes records for so long after its end.
GRACE_MS = 90 * 60 * 1000

COUNTS = T.StructType(
    [
        T.StructField("productId", T.IntegerType()), T.StructField("referrer", T.StringType()), T.StructField("start", T.LongType()),
        *[T.StructField(c, T.LongType()) for c in COUNTERS],
    ]
)
ARRIVALS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("arrived", T.LongType())])
UNTIL = T.StructType([T.StructField("until", T.LongType())])


def window_counts(events: DataFrame) -> DataFrame:
    """Counters per product, referrer and window ``start``, of records that arrived before the window closed.

    Records are counted by hour, and by the first window end that they are in time for, before they are spread.
    """
    hour = hour_start("timeStamp")
    late = F.unix_millis("kafkaTimestamp") - GRACE_MS - hour
    # The window that ends k hours after the hour's start closes after the arrival if late < k hours.
    first = F.greatest(F.lit(1), F.floor(late / MS_PER_HOUR) + 1)
    timed = events.where(F.col("timeStamp").between(-MOST_MILLIS, MOST_MILLIS))
    hours = timed.groupBy("productId", "referrer", hour.alias("hour"), first.alias("first")).agg(*funnel_counters())
    ends = F.explode(F.filter(F.sequence(F.lit(1), F.lit(WINDOW_HOURS)), lambda k: k >= F.col("first")))
    spread = hours.withColumn("end", ends).withColumn("start", F.col("hour") + (F.col("end") - WINDOW_HOURS) * MS_PER_HOUR)
    return spread.groupBy("productId", "referrer", "start").agg(*[F.sum(c).alias(c) for c in COUNTERS])


@dataclass(frozen=True)
class ClosedWindows:
    """The tables of one sliding funnel under ``root``."""

    spark: SparkSession
    root: str

    def count(self, records: DataFrame, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
        """Count a stream of topic records; each micro-batch adds its counts and how far each partition was read."""

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                events = parse_activity_topic(batch)
                write_per_batch(f"{self.root}/counts")(window_counts(events), batch_id)
                arrived = events.groupBy("partition").agg(F.max(F.unix_millis("kafkaTimestamp")).alias("arrived"))
                write_per_batch(f"{self.root}/arrivals")(arrived, batch_id)
            finally:
                batch.unpersist()

        return run(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)

    def publish(self, all_read: bool = False) -> None:
        """Publish the windows that closed since the last time.

        While the stream runs, the partition read least far sets the time. Once
        it has read all there is (``all_read``), the latest arrival does.
        """
        if not exists(self.spark, f"{self.root}/arrivals"):
            return
        newest = self.spark.read.schema(ARRIVALS).parquet(f"{self.root}/arrivals").groupBy("partition").agg(F.max("arrived").alias("arrived"))
        until = newest.agg((F.max if all_read else F.min)("arrived")).first()[0]
        before = commits.read_register(self.spark, f"{self.root}/until", UNTIL).agg(F.max("until")).first()[0]
        if until is None or (before is not None and until <= before):
            return
        closes = F.col("start") + WINDOW_HOURS * MS_PER_HOUR + GRACE_MS
        counts = self.spark.read.schema(COUNTS).parquet(f"{self.root}/counts").where(closes <= until)
        if before is not None:
            counts = counts.where(closes > before)
        closed = counts.groupBy("productId", "referrer", "start").agg(*[F.sum(c).alias(c) for c in COUNTERS])
        commits.write_part(closed, f"{self.root}/published", str(until))
        commits.write_part(self.spark.createDataFrame([(until,)], UNTIL), f"{self.root}/until", str(until))

    def read(self) -> DataFrame:
        """All published windows."""
        rows = commits.read_parts(self.spark, f"{self.root}/published", COUNTS, commits.read_register(self.spark, f"{self.root}/until", UNTIL))
        end = F.col("start") + WINDOW_HOURS * MS_PER_HOUR
        return rows.select("productId", "referrer", F.timestamp_millis("start").alias("window_start"), F.timestamp_millis(end).alias("window_end"), *COUNTERS)
