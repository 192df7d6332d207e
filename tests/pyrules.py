"""Plain-Python statements of the validation rules, used for brute-force checks."""

from __future__ import annotations

import json
import re

PY_WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_WS = "[" + re.escape(PY_WS) + "]*"
_INT = re.compile(_WS + r"[+-]?[0-9]+(?:_[0-9]+)*" + _WS)
_FLOAT_ASCII = re.compile(r"[\x00-\x7f]*")


def python_int(text):
    """int(text) when it is an ASCII int literal within 64 bits, else None."""
    if text is None or not _INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def python_float(text):
    """float(text) for ASCII decimal literals (no hex, no suffix), else None."""
    if text is None or not _FLOAT_ASCII.fullmatch(text.strip(PY_WS)):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def transaction_error(line: str, strict: bool = False):
    parts = line.split(",")
    if strict:
        if len(parts) != 6:
            return "Invalid data. Does not match the number of elements"
        if python_int(parts[4]) is None:
            return f"invalid literal for int() with base 10: {parts[4]!r}"
        if python_float(parts[5]) is None:
            return f"could not convert string to float: {parts[5]!r}"
        return None
    if len(parts) < 5:
        return "list index out of range"
    if python_int(parts[4]) is None:
        return f"invalid literal for int() with base 10: {parts[4]!r}"
    if len(parts) < 6:
        return "list index out of range"
    if python_float(parts[5]) is None:
        return f"could not convert string to float: {parts[5]!r}"
    return None


class _Bad(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Bad()
    return dict(pairs)


def _no_constants(_):
    raise _Bad()


def strict_object(payload: bytes):
    """The JSON object in ``payload`` under strict rules, or None."""
    try:
        text = payload.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
    except (UnicodeDecodeError, ValueError, _Bad):
        return None
    return obj if isinstance(obj, dict) else None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


_RFC3339 = re.compile(r"\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})")


def _ts_ok(ts) -> bool:
    from datetime import datetime

    if ts is None:
        return False
    if re.fullmatch(r"[0-9]+", ts):
        return int(ts) <= 9_223_372_036_854_775
    if not _RFC3339.fullmatch(ts):
        return False
    s = ts.upper()
    s = s[:-1] + "+00:00" if s.endswith("Z") else s
    head, frac_and_offset = s[:19], s[19:]
    try:
        datetime.fromisoformat(head)
    except ValueError:
        return False
    return int(s[-6:-3]) <= 18 and frac_and_offset is not None


def ride_error(payload: bytes, attributes: dict | None):
    obj = strict_object(payload)
    if obj is None:
        return "malformed JSON"
    keys = ["timestamp", "passenger_count", "ride_status"]
    for k in keys:
        if k not in obj:
            return f"'{k}'"
    if not isinstance(obj["timestamp"], str):
        return "invalid value for 'timestamp'"
    if not _is_int(obj["passenger_count"]):
        return "invalid value for 'passenger_count'"
    if not isinstance(obj["ride_status"], str):
        return "invalid value for 'ride_status'"
    if not _ts_ok((attributes or {}).get("ts")):
        return "invalid ts attribute"
    return None


def score_error(payload: bytes):
    obj = strict_object(payload)
    if obj is None:
        return "malformed JSON"
    for k in ["player", "score", "timestamp"]:
        if k not in obj:
            return f"'{k}'"
    if not isinstance(obj["player"], str):
        return "invalid value for 'player'"
    if not _is_int(obj["score"]):
        return "invalid value for 'score'"
    ts = obj["timestamp"]
    if isinstance(ts, bool) or not isinstance(ts, (int, float)) or not abs(ts) < 9_223_372_036_854:
        return "invalid value for 'timestamp'"
    return None



def words(line: str) -> list[str]:
    import regex

    return regex.findall(r"[\p{L}\p{N}_']+", line)


def ride_event_micros(attributes) -> int | None:
    """Event time in epoch microseconds from a ride's ts attribute, or None."""
    from datetime import datetime, timezone

    ts = (attributes or {}).get("ts")
    if not _ts_ok(ts):
        return None
    if re.fullmatch(r"[0-9]+", ts):
        return int(ts) * 1000
    s = ts.upper().replace("Z", "+00:00")
    m = re.fullmatch(r"(.{19})(\.\d+)?([+-]\d{2}:\d{2})", s)
    base = datetime.fromisoformat(m.group(1) + m.group(3))
    micros = int((m.group(2) or ".0")[1:].ljust(6, "0")[:6])
    return int((base - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds()) * 1_000_000 + micros


def valid_rides(pdf):
    """(message_id, event_us, ride_id, ride_status, timestamp, passenger_count, publish_us) of valid rides."""
    out = []
    for r in pdf.drop_duplicates("message_id").itertuples():
        attrs = dict(r.attributes) if r.attributes is not None else None
        if ride_error(bytes(r.value), attrs) is not None:
            continue
        o = json.loads(bytes(r.value))
        rid = o.get("ride_id") if isinstance(o.get("ride_id"), str) else None
        out.append((r.message_id, ride_event_micros(attrs), rid, o["ride_status"], o["timestamp"], o["passenger_count"],
                    int(r.publish_time.value // 1000)))
    return out


def sliding_starts(t_us: int, size_s: int, slide_s: int):
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    start = (t_us // slide) * slide
    while start > t_us - size:
        yield start
        start -= slide
