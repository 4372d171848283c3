"""Hour and day buckets."""

from __future__ import annotations

from clickfunnel.functions import buckets

EXAMPLES = [
    # input, hour index, hour start, legacy bucket
    (1484614800000, 412393, 1484614800000, 1484614793673),
    (1484618399999, 412393, 1484614800000, 1484614793673),
    (1484643600791, 412401, 1484643600000, 1484643590793),
    (1484643600792, 412401, 1484643600000, 1484643600792),
    (1484643601000, 412401, 1484643600000, 1484643590793),
]


def test_examples(spark):
    df = spark.createDataFrame([(e[0],) for e in EXAMPLES], "t long")
    got = df.select(
        "t",
        buckets.hour_index("t").alias("i"),
        buckets.hour_start("t").alias("s"),
        buckets.hour_start_legacy("t").alias("l"),
    ).collect()
    assert sorted(tuple(r) for r in got) == sorted(EXAMPLES)


def test_negative_times(spark):
    df = spark.createDataFrame([(-1,), (-3600001,)], "t long")
    got = df.select(
        buckets.hour_index("t").alias("i"),
        buckets.hour_start("t").alias("s"),
        buckets.day_start("t").alias("d"),
        buckets.hour_start_legacy("t").alias("l"),
    ).collect()
    assert [tuple(r) for r in got] == [(0, -3600000, -86400000, None), (-1, -7200000, -86400000, None)]
