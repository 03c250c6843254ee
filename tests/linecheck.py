"""A brute-force line classifier in plain Python, written straight from the rules, used
to check the Spark classifier line by line."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?")
FIELDS = ["ts", "service", "endpoint", "method", "status", "latency_ms", "bytes", "region", "user_id", "user_agent"]


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def first_object(line: str):
    """The first JSON object at the start of the line (after white space), or None."""
    s = line.lstrip(" \t\r\n")
    if not s.startswith("{"):
        return None
    try:
        obj, _ = _DECODER.raw_decode(s)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _is_int(v, bits):
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def text_of(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_instant(text: str):
    if not ISO.fullmatch(text):
        return None
    t = text.replace(" ", "T", 1)
    if not re.search(r"(Z|[+-][0-9]{2}:[0-9]{2})$", t):
        t += "+00:00"
    try:
        return dt.datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def classify(line: str) -> str:
    if re.fullmatch(r"[ \t\r]*", line):
        return "blank"
    obj = first_object(line)
    if obj is None:
        return "malformed"
    st, lat, by = obj.get("status"), obj.get("latency_ms"), obj.get("bytes")
    if st is not None and not _is_int(st, 32):
        return "malformed"
    if lat is not None and not (lat == "NaN" or (isinstance(lat, (int, float)) and not isinstance(lat, bool))):
        return "malformed"
    if by is not None and not _is_int(by, 64):
        return "malformed"
    if obj.get("ts") is None:
        return "missing_ts"
    if st is None:
        return "missing_status"
    if parse_instant(text_of(obj["ts"])) is None:
        return "bad_ts"
    return "accepted"
