"""The batch report entry point, end to end from a folder of text files."""

from __future__ import annotations

import json
import uuid

from clickfunnel.plans import reports
from clickfunnel.session import checkpoint_root

H = 1484614800000  # 2017-01-17 01:00 UTC

# Expected report rows: product, referrer, views, carts, purchases.
EXPECTED = [
    (1001, "bing", 40, 9, 25),
    (1001, "facebook", 41, 7, 27),
    (1001, "google", 49, 13, 31),
    (1001, "site", 295, 91, 126),
    (1001, "yahoo", 54, 12, 38),
    (1002, "bing", 50, 16, 18),
    (1002, "facebook", 48, 16, 18),
    (1002, "google", 39, 16, 12),
    (1002, "site", 260, 92, 83),
    (1002, "yahoo", 41, 11, 15),
]


def _lines():
    # Made-up events that reproduce the expected counts within one hour.
    out = []
    n = 0
    for product, referrer, views, carts, purchases in EXPECTED:
        codes = [1] * carts + [2] * purchases + [0] * (views - carts - purchases)
        for code in codes:
            n += 1
            out.append(json.dumps({
                "timeStamp": H + (n * 3931) % 3_600_000, "productId": product, "userId": 10000 + n,
                "referrer": referrer, "retailPrice": 40, "productDiscountPct": 0, "cartDiscountPct": 0,
                "actionCode": code, "marginPct": 10, "inputProps": {},
            }))
    out += [out[0].replace('"productId": 1001', '"productId": 1003')] * 3  # filtered out
    out += ["{not json", ""]  # set aside
    return out


def test_report_reproduces_rows(spark):
    root = checkpoint_root(spark)
    folder = f"{root}/landing-{uuid.uuid4().hex}"
    spark.createDataFrame([(v,) for v in _lines()], "value string").repartition(3).write.text(folder)
    quarantine = f"{root}/quarantine-{uuid.uuid4().hex}"
    for bucket, expected_ts in (("legacy", {1484614793673}), ("hour_start", {H})):
        out = reports.batch_funnel_report(spark, folder, quarantine, bucket_kind=bucket).collect()
        got = [(r.productId, r.referrer, r.viewCount, r.cartCount, r.purchaseCount) for r in out]
        assert got == EXPECTED
        assert {r.timeStamp for r in out} == expected_ts
    sql = reports.batch_funnel_sql_report(spark, folder, f"{quarantine}-sql").collect()
    assert [(r.product_id, r.referrer, r.viewCount, r.cartCount, r.purchaseCount) for r in sql] == EXPECTED
    # Both report runs above set their rejected lines aside in the same table.
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["blank", "blank", "malformed", "malformed"]
