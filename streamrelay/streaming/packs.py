"""Packs: the records of one group in one binary value, on their way through a stateful step.

``transformWithState`` hands over each cell of each row on its own, which costs far
more than the rule that it applies. So each task first packs its records by
group, column by column; the stateful step takes and gives one row per pack, and its
results are unpacked again behind it. A processor still sees single records.

A pack is an Arrow record batch without its schema. Like the processors, the module is pickled by value.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

#: Bytes of records that a task holds before it packs them.
HELD_BYTES = 64 << 20
#: Records, about, of a batch that is unpacked.
BATCH_ROWS = 10_000

ARROW_TYPES = {"string": pa.string(), "binary": pa.binary(), "integer": pa.int32(), "long": pa.int64()}


def arrow_schema(schema: StructType) -> pa.Schema:
    return pa.schema([(field.name, ARROW_TYPES[field.dataType.typeName()]) for field in schema])


def _open(pack, schema: pa.Schema) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(pa.py_buffer(pack), schema)


def cells(column: pa.Array) -> list:
    """The values of a text or integer column; many times faster than ``to_pylist``."""
    if not (column.null_count and pa.types.is_integer(column.type)):
        return column.to_numpy(zero_copy_only=False).tolist()
    # A column with nulls would turn into floating point numbers, which are too coarse for 64 bits.
    values = cells(column.fill_null(0))
    for place in np.flatnonzero(column.is_null().to_numpy(zero_copy_only=False)).tolist():
        values[place] = None
    return values


def write_cells(columns: Iterable[Iterable], schema: pa.Schema) -> bytes:
    """Columns of cells as one value, for a state store, which converts each cell of its own on its own."""
    arrays = [pa.array(list(column), field.type) for column, field in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema).serialize().to_pybytes()


def read_cells(value, schema: pa.Schema) -> list[list]:
    """The columns of cells that :func:`write_cells` wrote."""
    return [cells(column) for column in _open(value, schema).columns]


def _one_batch(records: pa.Table) -> pa.RecordBatch:
    return records.combine_chunks().to_batches()[0]


def packing(keys: Sequence[str], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow``: one row per group, with its ``keys`` and the ``pack`` of its records."""
    def pack_groups(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        records = pa.Table.from_batches(held).combine_chunks()
        numbers = [records.column(key).to_numpy() for key in keys]
        order = np.lexsort(numbers[::-1])
        numbers = [n[order] for n in numbers]
        starts = np.flatnonzero(np.logical_or.reduce([np.append(True, n[1:] != n[:-1]) for n in numbers]))
        sizes = np.diff(np.append(starts, len(order)))
        sorted_records = _one_batch(records.select(schema.names).cast(schema).take(order))
        packs = [sorted_records.slice(start, size).serialize().to_pybytes() for start, size in zip(starts.tolist(), sizes.tolist())]
        return pa.RecordBatch.from_arrays([*(pa.array(n[starts]) for n in numbers), pa.array(packs, pa.binary())], [*keys, "pack"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= HELD_BYTES:
                yield pack_groups(held)
                held, size = [], 0
        if held:
            yield pack_groups(held)

    return pack


def unpacking(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow``: the records of all packs."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for pack in (pack for batch in batches for pack in batch.column(0)):
            held.append(_open(pack.as_buffer(), schema))
            size += held[-1].num_rows
            if size >= BATCH_ROWS:
                yield _one_batch(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield _one_batch(pa.Table.from_batches(held))

    return unpack


class PackedProcessor(StatefulProcessor):
    """Applies ``processor`` to the records in packs and packs its results.

    ``processor`` sees the columns ``reads`` of a record and its ``place``. What it
    returns with a place is that record; what it returns without one is new.
    """

    def __init__(self, processor: StatefulProcessor, reads: Sequence[str], taken: pa.Schema, given: pa.Schema):
        self.processor = processor
        self.reads = list(reads)
        self.taken = taken
        self.given = given

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.processor.init(handle)

    def close(self) -> None:
        self.processor.close()

    def _pack(self, results: Iterable[dict], records: pa.Table | None = None) -> Iterator[Row]:
        places, new = [], []
        for row in results:
            if row["place"] is None:
                new.append(row)
            else:
                places.append(row["place"])
        if places:
            yield Row(pack=_one_batch(records.select(self.given.names).take(places)).serialize().to_pybytes())
        if new:
            yield Row(pack=pa.RecordBatch.from_pylist(new, schema=self.given).serialize().to_pybytes())

    def handleInputRows(self, key, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        records = pa.Table.from_batches([_open(row["pack"], self.taken) for row in rows]).combine_chunks()
        names = [*self.reads, "place"]
        values = zip(*(cells(records.column(name).chunk(0)) for name in self.reads), range(records.num_rows))
        single = (dict(zip(names, record)) for record in values)
        yield from self._pack(self.processor.handleInputRows(key, single, timerValues), records)

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        yield from self._pack(self.processor.handleExpiredTimer(key, timerValues, expiredTimerInfo))

    def handleInitialState(self, key, initialState: Row, timerValues: TimerValues) -> None:
        self.processor.handleInitialState(key, initialState, timerValues)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
