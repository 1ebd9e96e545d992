"""A plain Python model of the jobs' rules, row by row, to check the Spark jobs against.

It reads the input tables with pyarrow and applies each rule literally: a
loop per key for the dedup and for the alert state machine. It is slow and
only meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
INT_TEXT = re.compile(r"-?[0-9]+")
TOPIC = re.compile(r"[A-Za-z0-9._-]{1,249}")
EDGE = "".join(chr(i) for i in range(0x21))
JAVA_WS = {chr(c) for c in list(range(9, 14)) + list(range(0x1C, 0x20))} | {
    chr(c) for c in range(0x110000)
    if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp") and c not in (0xA0, 0x2007, 0x202F)
}
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
TTL_US = 7 * 24 * 3600 * 1_000_000
WAIT_US = 10 * 60 * 1_000_000


def us(ts: dt.datetime) -> int:
    return int(round(ts.timestamp() * 1_000_000)) if ts.tzinfo else int(
        round(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))


def read(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def int_member(obj: dict, name: str, lo: int, hi: int):
    """(value, ok) under the decode rules for integer members."""
    if name not in obj or obj[name] is None:
        return None, True
    v = obj[name]
    if isinstance(v, bool):
        return None, False
    if isinstance(v, int):
        return (v, True) if lo <= v <= hi else (None, False)
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None, False
        t = int(v)
        return (t, True) if lo <= t <= hi else (None, False)
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        t = int(v)
        return (t, True) if lo <= t <= hi else (None, False)
    return None, False


def text_member(obj: dict, name: str):
    v = obj.get(name)
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def normalize(v, names):
    if v is None:
        return None
    c = v.upper().strip(EDGE)
    return c if c in names else v


def not_blank(v) -> bool:
    return v is not None and any(ch not in JAVA_WS for ch in v)


def decode(value: bytes | None, kind: str):
    """(reason, fields): reason None when the record decodes."""
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if obj is None:
        return "json_null", None
    if not isinstance(obj, dict):
        return "not_object", None
    user = obj.get("userId")
    if user is not None and not (isinstance(user, str) and UUID.fullmatch(user)):
        return "bad_user_id", None
    ts, ok = int_member(obj, "timestamp", LONG_MIN, LONG_MAX)
    if not ok:
        return "bad_timestamp", None
    out = {"userId": user.lower() if user else None, "timestamp": ts}
    if kind == "click":
        for m in ("object", "productName", "productTopic", "data"):
            out[m] = text_member(obj, m)
        out["raw_platform"] = text_member(obj, "platform")
        out["platform"] = normalize(out["raw_platform"], ("WEB", "APP", "SMART_TV", "CONSOLE"))
    else:
        cnt, ok = int_member(obj, "count", INT_MIN, INT_MAX)
        if not ok:
            return "bad_count", None
        out["count"] = 0 if cnt is None else cnt
        for m in ("triggerName", "deviceType", "category", "data"):
            out[m] = text_member(obj, m)
        out["raw_status"] = text_member(obj, "status")
        out["status"] = normalize(out["raw_status"], ("START", "STOP"))
    return None, out


def records(path: str, kind: str):
    """Distinct records, decoded: list of dicts with record columns, reason and fields."""
    seen = set()
    out = []
    for r in read(path):
        rid = (r["topic"], r["partition"], r["offset"])
        if rid in seen:
            continue
        seen.add(rid)
        reason, fields = decode(r["value"], kind)
        row = {"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
               "t": us(r["record_ts"]), "record_ts": r["record_ts"], "value": r["value"],
               "key": r["key"], "reason": reason}
        if fields:
            row.update(fields)
        out.append(row)
    return out


def order(row):
    return (row["t"], row["partition"], row["offset"])


def dedup(app_rows, ttl_us=TTL_US, seeds=None):
    """{(partition, offset): (emitted, emitted_at_us)} for APP rows with a user."""
    by_key = defaultdict(list)
    for r in app_rows:
        by_key[(r["userId"], r["timestamp"])].append(r)
    seeds = seeds or {}
    fate = {}
    for key, rows in by_key.items():
        last = seeds.get(key)
        for r in sorted(rows, key=order):
            if last is None or r["t"] >= last + ttl_us:
                last = r["t"]
                fate[(r["partition"], r["offset"])] = (True, last)
            else:
                fate[(r["partition"], r["offset"])] = (False, last)
    return fate


def clicks_kept(rows, ttl_us=TTL_US, seeds=None):
    """(kept rows before the topic check, fate of APP rows)."""
    decoded = [r for r in rows if r["reason"] is None]
    web = [r for r in decoded if r["platform"] == "WEB"]
    app = [r for r in decoded if r["platform"] == "APP" and r["userId"] is not None]
    fate = dedup(app, ttl_us, seeds)
    kept = web + [r for r in app if fate[(r["partition"], r["offset"])][0]]
    return kept, fate


def click_to_product(rows, seeds=None):
    kept, _ = clicks_kept(rows, seeds=seeds)
    return [r for r in kept if r["productTopic"] is not None and TOPIC.fullmatch(r["productTopic"])]


def valid_triggers(rows):
    return [r for r in rows if r["reason"] is None and r["status"] in ("START", "STOP")
            and r["userId"] is not None and not_blank(r["triggerName"])]


def alerts(rows, wait_us=WAIT_US, as_of_us=None, seeds=None):
    """Run the alert state machine per key; returns (alerts, outcome per START record).

    Alerts are (userId, triggerName, timestamp, due_us). Seeds map a key to
    (timestamp, due_us) of a pending alert restored before the rows.
    """
    by_key = defaultdict(list)
    for r in valid_triggers(rows):
        if as_of_us is None or r["t"] <= as_of_us:
            by_key[(r["userId"], r["triggerName"])].append(r)
    for key in (seeds or {}):
        by_key.setdefault(key, [])
    fired, outcome = [], {}
    for key, krows in by_key.items():
        pending = None  # (record id or None, timestamp, due)
        if seeds and key in seeds:
            pending = (None, seeds[key][0], seeds[key][1])
        for r in sorted(krows, key=order):
            if pending and pending[2] <= r["t"]:
                fired.append((key[0], key[1], pending[1], pending[2]))
                if pending[0]:
                    outcome[pending[0]] = ("fired", None)
                pending = None
            if pending and pending[0]:
                outcome[pending[0]] = ("cancelled" if r["status"] == "STOP" else "replaced", r["t"])
            if r["status"] == "START":
                pending = ((r["partition"], r["offset"]), r["timestamp"], r["t"] + wait_us)
            else:
                pending = None
        if pending:
            if as_of_us is None or pending[2] <= as_of_us:
                fired.append((key[0], key[1], pending[1], pending[2]))
                if pending[0]:
                    outcome[pending[0]] = ("fired", None)
            elif pending[0]:
                outcome[pending[0]] = ("pending", None)
    return fired, outcome
