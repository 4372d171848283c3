"""Time buckets over epoch-millisecond event times, as Spark column expressions.

All arithmetic is on 64-bit integers, so results are UTC by construction and do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# The legacy bucket rounds down to a multiple of this many milliseconds.
LEGACY_MODULUS = 9_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_index(t: Column | str) -> Column:
    """Whole hours since the epoch, truncating toward zero (the stream's key)."""
    return F.call_function("div", _col(t).cast("bigint"), F.lit(MS_PER_HOUR).cast("bigint"))


def floor_to(t: Column | str, width_ms: int) -> Column:
    """``t`` minus its non-negative remainder modulo ``width_ms``."""
    t = _col(t).cast("bigint")
    return t - F.pmod(t, F.lit(width_ms).cast("bigint"))


def hour_start(t: Column | str) -> Column:
    """Start of the event's UTC hour in epoch milliseconds."""
    return floor_to(t, MS_PER_HOUR)


def day_start(t: Column | str) -> Column:
    """Start of the event's UTC day in epoch milliseconds."""
    return floor_to(t, MS_PER_DAY)


def hour_start_legacy(t: Column | str) -> Column:
    """The historical batch bucket, kept so that old reports can be reproduced.

    It drops minutes and seconds but keeps the milliseconds, then rounds down to
    a multiple of 9999 ms, so it lands near the hour rather than on it and can
    split one hour into two keys. Defined for non-negative times only; null
    otherwise.
    """
    t = _col(t).cast("bigint")
    u = t - t % MS_PER_HOUR + t % 1000
    return F.when(t >= 0, u - u % LEGACY_MODULUS)


def hour_index_to_start(h: Column | str) -> Column:
    """Epoch milliseconds of the start of an hour given as an hour index."""
    return _col(h).cast("bigint") * F.lit(MS_PER_HOUR).cast("bigint")


BUCKETS = {
    "hour_start": hour_start,
    "hour_index": hour_index,
    "legacy": hour_start_legacy,
    "day_start": day_start,
}


def bucket(t: Column | str, kind: str) -> Column:
    """The time bucket named ``kind``: one of :data:`BUCKETS`."""
    try:
        return BUCKETS[kind](t)
    except KeyError:
        raise ValueError(f"unknown bucket {kind!r}; expected one of {sorted(BUCKETS)}") from None


# The widest span of epoch milliseconds that a timestamp (microseconds) can hold.
MOST_MILLIS = (2**63 - 1) // 1000


def event_time(ts: str):
    """A time in epoch milliseconds as a timestamp; null if no timestamp can hold it.

    Such times come from clocks in other units. Windows leave their events out,
    while counts by hour index keep them.
    """
    t = F.col(ts)
    return F.timestamp_millis(F.when(t.between(-MOST_MILLIS, MOST_MILLIS), t))
