"""Record layouts shared by every job.

Column names follow the activity feed as it is produced upstream (camelCase
event fields, snake_case ledger fields), so tables written by this library
line up with tables written by earlier jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight numeric event fields that a valid activity line must carry.
REQUIRED_NUMERIC_FIELDS = (
    "timeStamp",
    "productId",
    "userId",
    "retailPrice",
    "productDiscountPct",
    "cartDiscountPct",
    "actionCode",
    "marginPct",
)

# One user action: a view, a cart addition or a purchase of one product.
ACTIVITY = T.StructType(
    [
        T.StructField("timeStamp", T.LongType()),
        T.StructField("productId", T.IntegerType()),
        T.StructField("userId", T.IntegerType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("retailPrice", T.IntegerType()),
        T.StructField("productDiscountPct", T.IntegerType()),
        T.StructField("cartDiscountPct", T.IntegerType()),
        T.StructField("actionCode", T.IntegerType()),
        T.StructField("marginPct", T.IntegerType()),
        T.StructField("inputProps", T.MapType(T.StringType(), T.StringType())),
    ]
)

ACTIVITY_COLUMNS = tuple(f.name for f in ACTIVITY.fields)

# The nine scalar event fields, i.e. an activity without its property map.
SCALAR_COLUMNS = tuple(c for c in ACTIVITY_COLUMNS if c != "inputProps")

# Parsed events as kept by the Parquet archive: the hour index replaces the
# event time in ``timeStamp`` and the original milliseconds move to
# ``eventMillis``.
ARCHIVE = T.StructType(
    [
        T.StructField("timeStamp", T.LongType()),
        T.StructField("productId", T.IntegerType()),
        T.StructField("userId", T.IntegerType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("retailPrice", T.IntegerType()),
        T.StructField("productDiscountPct", T.IntegerType()),
        T.StructField("cartDiscountPct", T.IntegerType()),
        T.StructField("actionCode", T.IntegerType()),
        T.StructField("marginPct", T.IntegerType()),
        T.StructField("eventMillis", T.LongType()),
    ]
)

ARCHIVE_COLUMNS = tuple(f.name for f in ARCHIVE.fields)

# The archive's partition layout: hour index, then product.
ARCHIVE_PARTITION_COLUMNS = ("timeStamp", "productId")

# Hourly counters per product and referrer (the "rollup").
ROLLUP_KEY = ("productId", "referrer", "timeStamp")
COUNTERS = ("viewCount", "cartCount", "purchaseCount")

ROLLUP = T.StructType(
    [
        T.StructField("productId", T.IntegerType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("timeStamp", T.LongType()),
        T.StructField("viewCount", T.LongType()),
        T.StructField("cartCount", T.LongType()),
        T.StructField("purchaseCount", T.LongType()),
    ]
)

ROLLUP_COLUMNS = tuple(f.name for f in ROLLUP.fields)

# Serving-table writes: one row per key changed in a micro-batch.
ROLLUP_CHANGELOG = T.StructType(
    [T.StructField("batchId", T.LongType())] + list(ROLLUP.fields)
)

# One half-open offset range read from a topic partition in one micro-batch.
OFFSET_RANGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
    ]
)

# The record layout of Spark's Kafka source.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Text lines of activity files, with the file each came from.
ACTIVITY_LINE = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("path", T.StringType())]
)

# Default topic of the activity feed.
ACTIVITY_TOPIC = "promo-activity"

# Products of the standard batch report.
REPORT_PRODUCTS = (1001, 1002)
