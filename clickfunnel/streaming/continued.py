"""A running funnel that takes over served totals as its starting state.

A new version of a stream can't read the checkpoint of the old one. It starts
with an empty checkpoint and puts the totals that are served into its own state
before it counts the first record. From then on its state is all it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfunnel.operators.funnel import action_flags
from clickfunnel.operators.offsets import from_positions, stored_positions
from clickfunnel.schemas import COUNTERS, ROLLUP, ROLLUP_COLUMNS, ROLLUP_KEY
from clickfunnel.session import create_text_file, exists, new_work_dir, read_text_file
from clickfunnel.sources import serving
from clickfunnel.sources.topic import parse_activity_topic
from clickfunnel.streaming.jobs import run, upsert_each_batch

FLAGS = ("isView", "isCart", "isPurchase")


def continued_totals(records: DataFrame, served: DataFrame) -> DataFrame:
    """Running totals of the keys in the stream ``records``, each on top of its row in the stream ``served``.

    Both feed one aggregation, so the served totals lie in its state like counts of its own.
    """
    events = action_flags(parse_activity_topic(records), bucket_kind="hour_index")
    counted = events.select(*ROLLUP_KEY, *[F.col(f).cast("bigint").alias(c) for f, c in zip(FLAGS, COUNTERS)], F.lit(True).alias("read"))
    rows = counted.unionByName(served.select(*ROLLUP_KEY, *COUNTERS, F.lit(False).alias("read")))
    totals = rows.groupBy(*ROLLUP_KEY).agg(*[F.sum(c).alias(c) for c in COUNTERS], F.max("read").alias("read"))
    # A key without a record keeps its served row.
    return totals.where("read").select(*ROLLUP_COLUMNS)


def continued_funnel(
    spark: SparkSession, records: DataFrame, ledger: DataFrame, serving_path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Count ``records`` on top of the totals served at ``serving_path``, and upsert changed keys there.

    On the first start of ``checkpoint`` each partition is read from where
    ``ledger`` ends, and the served totals become the state. Later starts go on
    from the checkpoint.
    """
    note = f"{checkpoint.rstrip('/')}-start.txt"
    if not exists(spark, note):
        start = new_work_dir(spark, "start")
        stored_positions(ledger).write.parquet(f"{start}/positions")
        serving.read_serving(spark, serving_path).write.parquet(f"{start}/totals")
        create_text_file(spark, note, start)
    start = read_text_file(spark, note)
    unread = from_positions(records, spark.read.parquet(f"{start}/positions"))
    # Without a limit on files, the first micro-batch takes all served totals.
    totals = continued_totals(unread, spark.readStream.schema(ROLLUP).parquet(f"{start}/totals"))
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return run(writer.foreachBatch(upsert_each_batch(spark, serving_path)), trigger)
