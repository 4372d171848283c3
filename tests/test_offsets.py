"""Resume positions, ledger audit, the range join and per-batch ranges."""

from __future__ import annotations

import pytest

from comparing import rows

LEDGER = "topic string, partition int, from_offset long, until_offset long"
RECORD = "topic string, partition int, offset long"


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(
        [
            ("promo-activity", 0, 0, 100),
            ("promo-activity", 0, 100, 250),
            ("promo-activity", 1, 0, 80),
            ("other", 0, 0, 7),
            ("promo-activity", 3, 0, 5),
        ],
        LEDGER,
    )


@pytest.fixture(scope="module")
def records(spark):
    data = [("promo-activity", p, o) for p, lo, hi in [(0, 50, 300), (1, 0, 90), (2, 10, 20), (3, 40, 60)] for o in range(lo, hi)]
    data += [("other", 0, o) for o in range(10)]
    return spark.createDataFrame(data, RECORD)


def _brute_audit(ranges):
    out = []
    by_part = {}
    for t, p, f, u in set(ranges):
        if f < u:
            by_part.setdefault((t, p), []).append((f, u))
    for (t, p), rs in by_part.items():
        rs.sort()
        m = rs[0][1]
        for f, u in rs[1:]:
            if f > m:
                out.append((t, p, m, f, "gap"))
            elif f < m:
                out.append((t, p, f, min(u, m), "overlap"))
            m = max(m, u)
    return sorted(out)


def test_starting_offsets_json():
    import json

    from clickfunnel.sources.topic import starting_offsets_json

    got = json.loads(starting_offsets_json("promo-activity", {3: 5, 0: 250, 1: 80}))
    assert got == {"promo-activity": {"0": 250, "1": 80, "3": 5}}


def test_with_source_props_matches_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    from clickfunnel.plans import operations

    ledger = [r for r in pq.read_table(f"{sf001}/offset_ledger.parquet").to_pylist() if r["topic"] == "promo-activity"]
    got = {(r.partition, r.offset): r.inputProps for r in operations.with_source_props(spark, sf001).collect()}
    assert got
    for (p, o), props in got.items():
        holding = [(r["from_offset"], r["until_offset"]) for r in ledger
                   if r["partition"] == p and r["from_offset"] <= o < r["until_offset"]]
        assert props["topic"] == "promo-activity" and props["kafkaPartition"] == str(p)
        if holding:
            best = sorted(holding, key=lambda x: (-x[0], x[1]))[0]
            assert (props["fromOffset"], props["untilOffset"]) == (str(best[0]), str(best[1]))
        else:
            assert "untilOffset" not in props
