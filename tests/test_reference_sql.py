"""Record-level jobs equal their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from streamrelay.plans import lag, record_tables

TABLES = ["click_records", "trigger_records", "consumer_offsets", "stream_batches"]

CASES = [
    ("next_offsets", record_tables.next_offsets, record_tables.NEXT_OFFSETS_SQL),
    ("starting_offsets", record_tables.starting_offsets, record_tables.STARTING_OFFSETS_SQL),
    ("late_records", record_tables.late_records, record_tables.LATE_RECORDS_SQL),
    ("click_source", record_tables.click_source, record_tables.CLICK_SOURCE_SQL),
    ("trigger_source", record_tables.trigger_source, record_tables.TRIGGER_SOURCE_SQL),
    ("stream_lag", lag.stream_lag, lag.STREAM_LAG_SQL),
]


def normal(value):
    """Compare timestamps as UTC instants and binaries as bytes."""
    if isinstance(value, dt.datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, tables, name, job, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet").replace("'", "''")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    expected_rel = con.execute(sql)
    columns = [d[0] for d in expected_rel.description]
    expected = sorted(tuple(normal(v) for v in row) for row in expected_rel.fetchall())
    out = job(spark, tables)
    assert out.columns == columns
    got = sorted(tuple(normal(v) for v in row) for row in out.collect())
    assert got == expected
