"""Validation, rejection reasons and the JSON round trip."""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq
import pytest

from brute import classify
from comparing import rows
from clickfunnel.functions.codec import classify_lines, encode_activity, parse_activities, rejected_activities
from clickfunnel.sources.tables import read_activity_lines

# A made-up event line for the test.
BASE = (
    '{"timeStamp":1484614800123,"productId":1001,"userId":10001,"referrer":"bing","retailPrice":40,'
    '"productDiscountPct":25,"cartDiscountPct":5,"actionCode":2,"marginPct":10,"inputProps":{}}'
)

CASES = [
    (BASE, "accepted"),
    (BASE[:-1] + ',"extra":1}', "accepted"),
    (BASE.replace(',"inputProps":{}', ""), "accepted"),
    (BASE.replace('"bing"', "null"), "accepted"),
    (BASE.replace('"bing"', "7"), "accepted"),
    (BASE + " trailing text", "accepted"),
    ("  \t" + BASE + "  ", "accepted"),
    (BASE.replace('"inputProps":{}', '"inputProps":null'), "accepted"),
    (BASE.replace('"referrer":"bing",', ""), "missing_field"),
    (BASE.replace('"userId":10001', '"userId":null'), "missing_field"),
    (BASE.replace('"userId":10001,', ""), "missing_field"),
    (BASE.replace("productId", "productid"), "missing_field"),
    (BASE.replace("1001,", '"1001",', 1), "bad_value"),
    (BASE.replace('"retailPrice":40', '"retailPrice":40.5'), "bad_value"),
    (BASE.replace('"userId":10001', '"userId":2147483648'), "bad_value"),
    (BASE.replace('"inputProps":{}', '"inputProps":3'), "bad_value"),
    (BASE[:60], "malformed"),
    (BASE.replace('"', "'"), "malformed"),
    ("[" + BASE + "]", "malformed"),
    ("", "blank"),
    ("   ", "blank"),
    ("\t", "blank"),
    # A missing field wins over a bad value.
    (BASE.replace('"userId":10001,', "").replace('"retailPrice":40', '"retailPrice":4.5'), "missing_field"),
]


def _lines(spark, values):
    return spark.createDataFrame([(v, f"f{i}") for i, v in enumerate(values)], "value string, path string")


def test_fixed_cases(spark):
    got = {r.path: r.reason for r in classify_lines(_lines(spark, [v for v, _ in CASES])).collect()}
    for i, (value, expected) in enumerate(CASES):
        assert got[f"f{i}"] == expected, value
        assert classify(value)[0] == expected, value


def test_accepted_values(spark):
    lines = _lines(spark, [BASE.replace('"bing"', "7"), BASE.replace(',"inputProps":{}', ""),
                           BASE.replace('"inputProps":{}', '"inputProps":{"a":1,"b":"x"}')])
    got = parse_activities(lines).collect()
    assert [r.referrer for r in got] == ["7", "bing", "bing"]
    assert got[1].inputProps == {}
    assert got[2].inputProps == {"a": "1", "b": "x"}
    assert all(r.timeStamp == 1484614800123 and r.userId == 10001 for r in got)


def test_accepted_plus_rejected_is_everything(spark, sf001):
    lines = read_activity_lines(spark, sf001)
    assert parse_activities(lines).count() + rejected_activities(lines).count() == lines.count()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_brute_force_on_whole_table(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    table = pq.read_table(f"{root}/activity_lines.parquet").to_pylist()
    expected = collections.Counter(classify(r["value"])[0] for r in table)
    got = collections.Counter(
        r.reason for r in classify_lines(read_activity_lines(spark, root)).select("reason").collect()
    )
    assert got == expected
    accepted = [classify(r["value"])[1] for r in table]
    exp_keys = collections.Counter(
        (o["timeStamp"], o["productId"], o["userId"], None if o["referrer"] is None else str(o["referrer"]))
        for o in accepted if o is not None
    )
    parsed = parse_activities(read_activity_lines(spark, root)).collect()
    got_keys = collections.Counter((r.timeStamp, r.productId, r.userId, r.referrer) for r in parsed)
    assert got_keys == exp_keys


def test_round_trip(spark):
    rows = [
        (1484614800123, 1001, 10001, "bing", 40, 25, 5, 2, 10, {"k": "v"}),
        (-5, 1002, 1, None, 1, 0, 0, 9, 30, {}),
        (1, 1003, 2, ' "quoted" \\ ünïcode\t', 100, 10, 0, 0, 15, None),
    ]
    df = spark.createDataFrame(
        rows,
        "timeStamp long, productId int, userId int, referrer string, retailPrice int, productDiscountPct int, "
        "cartDiscountPct int, actionCode int, marginPct int, inputProps map<string,string>",
    )
    lines = df.select(encode_activity().alias("value"))
    for v in lines.collect():
        assert "referrer" in json.loads(v.value)
    back = parse_activities(lines).collect()
    assert len(back) == 3
    assert sorted((r.timeStamp, r.referrer, r.inputProps) for r in back) == sorted(
        (r[0], r[3], r[9] or {}) for r in rows
    )


def test_topic_records_match_brute_force(spark, sf001):
    from clickfunnel.sources import topic as tp
    from clickfunnel.sources.tables import read_activity_topic

    table = pq.read_table(f"{sf001}/activity_topic.parquet").to_pylist()
    expected = collections.Counter()
    for r in table:
        if r["topic"] != "promo-activity":
            continue
        reason = "tombstone" if r["value"] is None else classify(r["value"].decode("utf-8"))[0]
        expected[reason] += 1
    records = read_activity_topic(spark, sf001)
    got = collections.Counter(r.reason for r in tp.rejected_topic_records(records).collect())
    got["accepted"] = tp.parse_activity_topic(records).count()
    assert got == expected


def test_archive_encodes_and_parses_back(spark, sf001):
    from pyspark.sql import functions as F

    from clickfunnel.functions.codec import encode_archived
    from clickfunnel.sources.tables import read_archive

    archive = read_archive(spark, sf001)
    back = parse_activities(encode_archived(archive))
    assert back.count() == archive.count()
    expected = archive.select(
        F.coalesce("eventMillis", F.col("timeStamp") * 3600000).alias("timeStamp"),
        "productId", "userId", "referrer", "retailPrice", "productDiscountPct", "cartDiscountPct", "actionCode", "marginPct",
    )
    assert rows(back, expected.columns) == rows(expected)
