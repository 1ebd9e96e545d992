"""Migrating versioned records between schema versions, with defaults for new members."""

from __future__ import annotations

from streamrelay.operators.migrate import migrate_json, to_json_records

V1 = "str_field STRING, int_field INT"
V2 = "str_field STRING, new_field STRING"


def test_up_and_back_down_with_defaults(spark):
    v1 = spark.createDataFrame([('{"str_field":"x","int_field":7}',)], "state STRING")
    up = migrate_json(v1, "state", V2, defaults={"new_field": "default_value"})
    assert [tuple(r) for r in up.collect()] == [("x", "default_value")]
    down = migrate_json(to_json_records(up, ["str_field", "new_field"]), "state", V1, defaults={"int_field": 0})
    assert [tuple(r) for r in down.collect()] == [("x", 0)]


def test_unknown_members_dropped_and_missing_read_null(spark):
    rows = spark.createDataFrame(
        [('{"str_field":"a","extra":true,"int_field":1}',), ('{"int_field":2}',), ('{}',)], "state STRING")
    out = migrate_json(rows, "state", V1)
    assert [tuple(r) for r in out.collect()] == [("a", 1), (None, 2), (None, None)]
    twice = migrate_json(to_json_records(out, ["str_field", "int_field"]), "state", V1)
    assert [tuple(r) for r in twice.collect()] == [tuple(r) for r in out.collect()]
