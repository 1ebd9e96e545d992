"""Stateful processors of the two jobs, for ``transformWithState``.

A state store call costs far more than a row, so keys do not have their own calls:
they are dealt by hash into ``GROUPS`` groups. A group's state holds the entry of each of its
keys and is read and written once per micro-batch, and one timer stands at the time at
which the first of its entries falls due.

Each processor lets every record count once, however often and however late it
is landed again. Records that belong to no key of the job are grouped by
partition and a slice of offsets, and one bit per offset remembers which were
seen. So a stream has one stateful step, which passes on both its results and
the records that it rejects.

Rows of a group are applied in order of ``(arrival, partition, offset)`` within a
micro-batch, as in the batch operators, so a stream replayed in arrival order
ends with the batch result. Time is the ``t_us`` column (arrival in epoch
microseconds) or the wall clock; timers are in epoch milliseconds, rounded up so
that they never fire early. A row is anything that gives its cells by name, and a
result is a dict: the processors work inside a ``PackedProcessor``.

The module needs only pyspark and pyarrow, and it is pickled by value: Python workers,
including the driver-side one that reads the state schema, run the processors
without this package being installed where they run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import repeat
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from streamrelay.streaming.packs import read_cells, write_cells

#: Groups that the keys of a job are dealt into. A checkpoint keeps it for its life.
GROUPS = 4096
#: Offsets of one slice of a partition are two to the power of this.
SLICE_BITS = 12
#: How long a group on the wall clock remembers the records that it applied.
APPLIED_MS = 7 * 24 * 60 * 60 * 1000
HOUR_MS = 60 * 60 * 1000

# The last emission of each key of a group, as one Arrow record batch: state cells are converted one by one.
EMITTED = StructType([StructField("keys", BinaryType())])
EMITTED_KEYS = pa.schema([("userId", pa.string()), ("timestamp", pa.int64()), ("at_us", pa.int64())])
SEEN = StructType([StructField("offsets", BinaryType())])
HOUR = StructType([StructField("hour", LongType())])
# The records applied in one hour, as one Arrow record batch.
APPLIED = StructType([StructField("records", BinaryType())])
APPLIED_RECORDS = pa.schema([("partition", pa.int32()), ("offset", pa.int64())])
# Due time of each pending alert of a group and the START that set it, as one Arrow record batch.
PROGRESS = StructType([StructField("starts", BinaryType())])
PROGRESS_STARTS = pa.schema([("due_us", pa.int64()), ("t", pa.int64()), ("partition", pa.int32()), ("offset", pa.int64())])

# Pending-alert records of a group by state version: each field is a column of cells, and version 2 adds newField.
PENDING_V1 = StructType([StructField(name, BinaryType()) for name in ("userId", "triggerName", "timestamp")])
PENDING_V2 = StructType(PENDING_V1.fields + [StructField("newField", BinaryType())])
PENDING_BY_VERSION = {1: PENDING_V1, 2: PENDING_V2}


def _ceil_ms(t_us: int) -> int:
    return -((-int(t_us)) // 1000)


def _in_order(rows: Iterator[Row]) -> list[Row]:
    return sorted(rows, key=itemgetter("t_us", "partition", "offset"))


class _OnceProcessor(StatefulProcessor):
    """What both processors share: the clock, the timer, the output and the records without a key of the job.

    ``clock`` is ``arrival`` (record time, for replays and backfills) or
    ``processing`` (the wall clock of a live deployment). The grouping key is
    ``by_key`` and a number: that of a group of keys or, if ``by_key`` is false,
    of a slice of offsets.
    """

    def __init__(self, output_columns: list[str], clock: str):
        self.output_columns = list(output_columns)
        self.clock = clock

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", SEEN)

    def _unseen(self, rows: Iterator[Row]) -> Iterator[dict]:
        stored = self.seen.get()
        before = 0 if stored is None else int.from_bytes(stored[0], "little")
        seen = before
        for row in rows:
            bit = 1 << (row["offset"] % (1 << SLICE_BITS))
            if not seen & bit:
                seen |= bit
                yield self._output(row)
        if seen != before:
            self.seen.update((seen.to_bytes(-(-seen.bit_length() // 8), "little"),))

    def _output(self, row) -> dict:
        return {c: row[c] for c in self.output_columns}

    def _now_ms(self, timerValues: TimerValues) -> int:
        """The time up to which timers run out."""
        if self.clock == "arrival":
            return timerValues.getCurrentWatermarkInMs()
        return timerValues.getCurrentProcessingTimeInMs()

    def _move_timer(self, old_us: int | None, new_us: int | None) -> None:
        old, new = (None if t is None else _ceil_ms(t) for t in (old_us, new_us))
        if old == new:
            return
        if old is not None:
            self.handle.deleteTimer(old)
        if new is not None:
            self.handle.registerTimer(new)

    def close(self) -> None:
        pass


class TtlDedupProcessor(_OnceProcessor):
    """Emit a key's row when its last emission is at least ``ttl`` older.

    State per key: the arrival of the last emitted row, until it can no longer
    block a row. Initial state (an array for each column of ``EMITTED_KEYS``) counts as
    earlier emissions.
    """

    def __init__(self, ttl_ms: int, output_columns: list[str], clock: str = "arrival"):
        super().__init__(output_columns, clock)
        self.ttl_us = int(ttl_ms) * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.emitted = handle.getValueState("emitted", EMITTED)

    def _load(self) -> dict[tuple, int]:
        stored = self.emitted.get()
        if stored is None:
            return {}
        users, times, emitted = read_cells(stored[0], EMITTED_KEYS)
        return dict(zip(zip(users, times), emitted))

    def _due(self, last: dict[tuple, int]) -> int | None:
        return min(last.values()) + self.ttl_us if last else None

    def _store(self, last: dict[tuple, int], due_before: int | None, now_ms: int) -> None:
        """Keep the emissions that may still block a row."""
        last = {key: at for key, at in last.items() if at + self.ttl_us > now_ms * 1000}
        if last:
            self.emitted.update((write_cells([*zip(*last), last.values()], EMITTED_KEYS),))
        else:
            self.emitted.clear()
        self._move_timer(due_before, self._due(last))

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[dict]:
        if not key[0]:
            yield from self._unseen(rows)
            return
        last = self._load()
        due = self._due(last)
        now = None if self.clock == "arrival" else timerValues.getCurrentProcessingTimeInMs() * 1000
        changed = False
        for row in _in_order(rows):
            name = (row["userId"], row["timestamp"])
            t = row["t_us"] if now is None else now
            before = last.get(name)
            if before is None or t >= before + self.ttl_us:
                last[name] = t
                changed = True
                yield self._output(row)
        if changed:
            self._store(last, due, self._now_ms(timerValues))

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[dict]:
        now = max(self._now_ms(timerValues), expiredTimerInfo.getExpiryTimeInMs())
        self._store(self._load(), None, now)
        return iter([])

    def handleInitialState(self, key, initialState: Row, timerValues: TimerValues) -> None:
        last = self._load()
        due = self._due(last)
        for user, time, at in zip(initialState["userId"], initialState["timestamp"], initialState["at_us"]):
            last[user, time] = max(at, last.get((user, time), at))
        self._store(last, due, self._now_ms(timerValues))


class TimeoutAlertProcessor(_OnceProcessor):
    """Alert when a START is followed by neither a STOP nor a START within ``wait``.

    State per key with a pending alert: its record (version 1 or 2), and its due
    time and START. The timer fires the alerts that are due when no row of their key
    comes first; a row at or after the due time first fires the pending alert
    and is then applied. On the record clock, rows up to the pending START were
    applied before. On the wall clock rows count in the order in which they come,
    whatever their offset; the group remembers for ``APPLIED_MS`` which it applied.
    """

    def __init__(self, wait_ms: int, output_columns: list[str], state_version: int = 1, clock: str = "arrival"):
        super().__init__(output_columns, clock)
        self.wait_us = int(wait_ms) * 1000
        self.pending_schema = PENDING_BY_VERSION[state_version]
        self.fields = [pa.schema([(name, pa.int64() if name == "timestamp" else pa.string())]) for name in self.pending_schema.names]

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        # Both hold the keys in the same order.
        self.pending = handle.getValueState("pending", self.pending_schema)
        self.progress = handle.getValueState("progress", PROGRESS)
        self.applied = None
        if self.clock == "processing":
            self.applied = handle.getMapState("applied", HOUR, APPLIED, APPLIED_MS)

    def _load(self) -> dict[tuple, tuple]:
        """The record and progress of each key with a pending alert."""
        stored = self.pending.get()
        if stored is None:
            return {}
        # A field that the version which stored the records did not have is null.
        records = zip(*(repeat(None) if cells is None else read_cells(cells, schema)[0] for cells, schema in zip(stored, self.fields)))
        starts = zip(*read_cells(self.progress.get()[0], PROGRESS_STARTS))
        return {record[:2]: (record, progress) for record, progress in zip(records, starts)}

    def _due(self, waiting: dict[tuple, tuple]) -> int | None:
        return min((progress[0] for _, progress in waiting.values()), default=None)

    def _store(self, waiting: dict[tuple, tuple], due_before: int | None) -> None:
        if waiting:
            records, starts = zip(*waiting.values())
            self.pending.update(tuple(write_cells([column], schema) for column, schema in zip(zip(*records), self.fields)))
            self.progress.update((write_cells(zip(*starts), PROGRESS_STARTS),))
        elif due_before is not None:
            self.pending.clear()
            self.progress.clear()

    def _alert(self, record, progress) -> dict:
        """The alert of a pending record; restored ones have no START among the records."""
        known = progress[2] is not None and progress[2] >= 0
        return dict.fromkeys(self.output_columns) | {
            "userId": record[0], "triggerName": record[1], "timestamp": record[2],
            "due_us": int(progress[0]),
            "partition": progress[2] if known else None, "offset": progress[3] if known else None,
        }

    def _record(self, name, timestamp) -> tuple:
        return (*name, timestamp) + (None,) * (len(self.pending_schema) - 3)

    def _new_rows(self, rows: list[Row], now_ms: int) -> Iterator[Row]:
        """On the wall clock, the rows that were not applied before."""
        hour = (now_ms // HOUR_MS,)
        known = {record for _, (applied,) in self.applied.iterator() for record in zip(*read_cells(applied, APPLIED_RECORDS))}
        fresh = []
        for row in rows:
            record = (row["partition"], row["offset"])
            if record not in known:
                known.add(record)
                fresh.append(record)
                yield row
        if fresh:
            before = self.applied.getValue(hour)
            if before is not None:
                fresh = [*zip(*read_cells(before[0], APPLIED_RECORDS)), *fresh]
            self.applied.updateValue(hour, (write_cells(zip(*fresh), APPLIED_RECORDS),))

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[dict]:
        if not key[0]:
            yield from self._unseen(rows)
            return
        waiting = self._load()
        due = self._due(waiting)
        now = None if self.clock == "arrival" else timerValues.getCurrentProcessingTimeInMs()
        rows = _in_order(rows)
        last = {name: tuple(progress[1:]) for name, (_, progress) in waiting.items()}
        changed = False
        for row in rows if now is None else self._new_rows(rows, now):
            name = (row["userId"], row["triggerName"])
            place = (row["t_us"], row["partition"], row["offset"])
            if now is None and name in last and place <= last[name]:
                continue
            t = row["t_us"] if now is None else now * 1000
            # Any valid row ends the pending alert: it fires first if it is due, or is cancelled or replaced.
            pending = waiting.pop(name, None)
            if pending is not None and pending[1][0] <= t:
                yield self._alert(*pending)
            if row["status"] == "START":
                waiting[name] = (self._record(name, row["timestamp"]), (t + self.wait_us, *place))
            last[name] = place
            changed = True
        if changed:
            self._store(waiting, due)
            self._move_timer(due, self._due(waiting))

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[dict]:
        now = max(self._now_ms(timerValues), expiredTimerInfo.getExpiryTimeInMs())
        waiting = self._load()
        due = self._due(waiting)
        later = {}
        for name, pending in waiting.items():
            if _ceil_ms(pending[1][0]) <= now:
                yield self._alert(*pending)
            else:
                later[name] = pending
        self._store(later, due)
        self._move_timer(None, self._due(later))

    def handleInitialState(self, key, initialState: Row, timerValues: TimerValues) -> None:
        waiting = self._load()
        before = self._due(waiting)
        columns = (initialState[c] for c in ("userId", "triggerName", "timestamp", "due_us"))
        for user, trigger, timestamp, due in zip(*columns):
            waiting[user, trigger] = (self._record((user, trigger), timestamp), (due, -(2**62), -1, -1))
        self._store(waiting, before)
        self._move_timer(before, self._due(waiting))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
