"""The members that producers send, against a plain JSON reader."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

import model
from streamrelay.plans import payloads
from streamrelay.sources import decode

TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


@pytest.mark.parametrize("name", ["small", "odd"])
def test_payload_members(spark, request, name):
    tables = request.getfixturevalue(name)
    found = defaultdict(dict)
    for kind in ("click", "trigger"):
        for r in model.records(f"{tables}/{kind}_records.parquet", kind):
            if r["reason"] is None or r["reason"].startswith("bad_"):
                for member, value in json.loads(r["value"]).items():
                    found[r["topic"], member, TYPES[type(value)]][r["partition"], r["offset"]] = r["t"]
    expected = {key: (len(times), min(times.values()), max(times.values())) for key, times in found.items()}
    rows = payloads.payload_members(spark, tables).collect()
    got = {tuple(r[:3]): (r["records"], model.us(r["first_ts"].astimezone()), model.us(r["last_ts"].astimezone())) for r in rows}
    assert got == expected and len(rows) == len(got)
    known = {(r["topic"], r["member"]) for r in rows if r["known"]}
    assert ("trigger-topic", "count") in known and ("click-topic", "platform") in known and ("click-topic", "sessionId") not in known


def test_members_of_odd_objects(spark, tmp_path):
    # Values made up for the test.
    values = {
        '{"a":1,"a":"x"}': {("a", "string")}, '{"a":{"x":1,"x":2},"b":"[1]"}': {("a", "object"), ("b", "string")},
        '{"\\u0061 ":1.5,"A":null}': {("a ", "number"), ("A", "null")}, "{}": set(), ' {"n":1e400,"l":[{}]} ': {("n", "number"), ("l", "array")},
        '{"userId":5}': {("userId", "number")}, "[{}]": None, "null": None, "7": None, '{"a":1} x': None, '{"a":1},{"b":2}': None, "": None,
    }
    rows = [("click-topic", 0, i, None, bytearray(v, "utf-8")) for i, v in enumerate(values)] + [("click-topic", 0, 99, None, bytearray(b'{"a":"\xff"}'))]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, record_ts timestamp, value binary")
    session = payloads.own_session(spark)
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    records.write.parquet(f"{tmp_path}/records")
    got = {r["offset"]: {tuple(m) for m in r["members"]} for r in decode.json_members(session.read.parquet(f"{tmp_path}/records")).collect()}
    assert got == {i: members for i, members in enumerate(values.values()) if members is not None}
