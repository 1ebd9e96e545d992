"""Packs of records, with and without the stateful step."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Row

from streamrelay.sources.records import columns
from streamrelay.streaming.packs import PackedProcessor, arrow_schema, packing, unpacking
from streamrelay.streaming.processors import TtlDedupProcessor
from test_processors import Clock, Handle

RECORD = arrow_schema(columns(partition="integer", offset="long", t_us="long", userId="string", timestamp="long", raw="binary"))


def _packs(users: int, repeats: int) -> list[dict]:
    """Packs of ``users`` keys in three groups; timestamps lie beyond what a float holds, and some are null."""
    rows = [{"by_key": True, "number": u % 3, "partition": 0, "offset": r * users + u, "t_us": 5_000 + r, "userId": f"user-{u}",
             "timestamp": None if u % 2 else 2**60 + u, "raw": None} for r in range(repeats) for u in range(users)]
    table = pa.Table.from_pylist(rows, pa.schema([("by_key", pa.bool_()), ("number", pa.int64()), *RECORD]))
    packs = packing(["by_key", "number"], RECORD)(iter(table.to_batches(max_chunksize=7)))
    return [row for batch in packs for row in batch.to_pylist()]


def test_a_task_sends_one_row_per_group():
    packs = _packs(users=30, repeats=10)
    assert [(p["by_key"], p["number"]) for p in packs] == [(True, 0), (True, 1), (True, 2)]
    batch = pa.RecordBatch.from_pydict({"pack": [p["pack"] for p in packs]})
    records = [r for b in unpacking(RECORD)(iter([batch])) for r in b.to_pylist()]
    assert sorted(r["offset"] for r in records) == list(range(300))
    assert all(r["timestamp"] == (None if u % 2 else 2**60 + u) for r in records for u in [int(r["userId"][5:])])


def test_packed_records_are_deduplicated_as_single_ones():
    emitted = []
    for pack in _packs(users=30, repeats=10):
        processor = PackedProcessor(TtlDedupProcessor(1_000, ["place"]), ["partition", "offset", "t_us", "userId", "timestamp"], RECORD, RECORD)
        processor.init(Handle())
        out = list(processor.handleInputRows((True, pack["number"]), iter([Row(**pack)]), Clock()))
        assert len(out) == 1
        batch = pa.RecordBatch.from_pydict({"pack": [out[0]["pack"]]})
        emitted += [r["offset"] for b in unpacking(RECORD)(iter([batch])) for r in b.to_pylist()]
    assert sorted(emitted) == list(range(30))
