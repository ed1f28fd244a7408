"""Plain-Python statements of the ingest rules, row by row, used to check
the Spark operators on whole test tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
FIELDS = ["transaction_id", "user_id", "timestamp", "merchant_category", "amount", "location"]


def parse_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text[:-1] + "+00:00" if text.endswith("Z") else text
    m = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)$", t)
    frac = (m.group(2) or "")[1:7].ljust(6, "0") if m.group(2) else ""
    t = m.group(1) + ("." + frac if frac else "") + m.group(3)
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        return v
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def parse_body(value):
    try:
        d = json.loads(value) if value is not None else None
    except (ValueError, RecursionError):
        d = None
    if not isinstance(d, dict):
        return dict.fromkeys(FIELDS) | {"event_time": None}
    out = {}
    for f in FIELDS:
        v = d.get(f)
        if f == "amount":
            out[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            out[f] = v if isinstance(v, str) else None
    out["event_time"] = parse_time(out["timestamp"])
    return out


def reason(p):
    if all(p[f] is None for f in FIELDS):
        return "malformed"
    if p["transaction_id"] is None:
        return "missing_transaction_id"
    if p["user_id"] is None:
        return "missing_user_id"
    if p["event_time"] is None:
        return "bad_timestamp"
    if p["amount"] is not None and (math.isnan(p["amount"]) or math.isinf(p["amount"])):
        return "bad_amount"
    return None


def cents(x):
    return None if x is None else Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
