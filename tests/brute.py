"""Plain-Python statements of the validation rule, to test the Spark version against."""

from __future__ import annotations

import json

WS = " \t\r\n"
NUMERIC = (
    "timeStamp", "productId", "userId", "retailPrice",
    "productDiscountPct", "cartDiscountPct", "actionCode", "marginPct",
)


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def classify(line):
    """('accepted', object) or (reason, None) for one line."""
    if line is None or line.strip(WS) == "":
        return "blank", None
    try:
        obj, _ = _DECODER.raw_decode(line.lstrip(WS))
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(obj.get(k) is None for k in NUMERIC) or "referrer" not in obj:
        return "missing_field", None
    for k in NUMERIC:
        v = obj[k]
        limit = 2**63 if k == "timeStamp" else 2**31
        if isinstance(v, bool) or not isinstance(v, int) or not -limit <= v < limit:
            return "bad_value", None
    props = obj.get("inputProps")
    if props is not None and not isinstance(props, dict):
        return "bad_value", None
    return "accepted", obj
