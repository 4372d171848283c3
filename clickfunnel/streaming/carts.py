"""A current list of carts that users left without buying.

What decides about a user and a product is when it was last put in the cart and
last bought. Both are greatest values, so each micro-batch adds its own and the
list follows from all of them, in whatever order records arrive or are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickfunnel.operators.funnel import CART, PURCHASE
from clickfunnel.sources.topic import parse_activity_topic
from clickfunnel.streaming.jobs import run, write_per_batch

# A cart counts as abandoned after so long without a purchase.
ABANDONED_MS = 24 * 60 * 60 * 1000
LATEST = T.StructType(
    [
        T.StructField("userId", T.IntegerType()),
        T.StructField("productId", T.IntegerType()),
        T.StructField("cartMillis", T.LongType()),
        T.StructField("purchaseMillis", T.LongType()),
        T.StructField("arrivedMillis", T.LongType()),
    ]
)


def latest_actions(events: DataFrame) -> DataFrame:
    """Per user and product the last cart addition, purchase and arrival of any event."""
    at = lambda code: F.max(F.when(F.col("actionCode") == code, F.col("timeStamp")))
    return events.groupBy("userId", "productId").agg(
        at(CART).alias("cartMillis"), at(PURCHASE).alias("purchaseMillis"), F.max(F.unix_millis("kafkaTimestamp")).alias("arrivedMillis")
    )


def cart_stream(records: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the table at ``path`` up to date with the carts and purchases of a stream of topic records."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_per_batch(path)(latest_actions(parse_activity_topic(batch)), batch_id)

    return run(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)


def abandoned_carts(spark: SparkSession, path: str, after_ms: int = ABANDONED_MS) -> DataFrame:
    """Users and products whose last cart addition is at least ``after_ms`` old and was not followed by a purchase.

    Now is the latest arrival of any event. A purchase in the same millisecond counts as following.
    """
    latest = spark.read.schema(LATEST).parquet(path)
    now = latest.agg(F.max("arrivedMillis")).first()[0]
    pairs = latest.groupBy("userId", "productId").agg(F.max("cartMillis").alias("cartMillis"), F.max("purchaseMillis").alias("bought"))
    left = F.col("bought").isNull() | (F.col("bought") < F.col("cartMillis"))
    return pairs.where(left & (F.col("cartMillis") <= F.lit(now) - after_ms)).drop("bought")
