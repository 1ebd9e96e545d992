"""State store calls of the stateful processors, without a stream."""

from __future__ import annotations

from pyspark.sql import Row

from streamrelay.streaming.processors import TtlDedupProcessor


class CountedState:
    """A value state in memory that counts its calls."""

    def __init__(self):
        self.value, self.calls = None, 0

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


class Handle:
    def __init__(self):
        self.states, self.timers = {}, set()

    def getValueState(self, name, schema):
        return self.states.setdefault(name, CountedState())

    def registerTimer(self, at):
        self.timers.add(at)

    def deleteTimer(self, at):
        self.timers.remove(at)


class Clock:
    def getCurrentWatermarkInMs(self):
        return 0


def test_keys_of_a_group_share_state_calls():
    handle = Handle()
    processor = TtlDedupProcessor(1_000, ["userId", "offset"])
    processor.init(handle)
    rows = [Row(userId=f"user-{n}", timestamp=None, t_us=5_000 + n, partition=0, offset=n) for n in range(100)]
    out = list(processor.handleInputRows((True, 7), iter(rows), Clock()))
    assert [r["offset"] for r in out] == list(range(100))
    assert list(processor.handleInputRows((True, 7), iter(rows), Clock())) == []
    assert sum(state.calls for state in handle.states.values()) == 3
    assert handle.timers == {1_005}


def test_a_group_is_one_cell_of_state():
    """Its keys keep their exact timestamps, null or beyond what a float holds."""
    handle = Handle()
    processor = TtlDedupProcessor(1_000, ["offset"])
    processor.init(handle)
    times = [None, 2**60 + 1, 2**60 + 2, None]
    rows = [Row(userId=f"user-{n // 3}", timestamp=time, t_us=5_000, partition=0, offset=n) for n, time in enumerate(times)]
    assert [r["offset"] for r in processor.handleInputRows((True, 7), iter(rows), Clock())] == [0, 1, 2, 3]
    (cell,) = handle.states["emitted"].value
    assert isinstance(cell, bytes)
    assert processor._load() == {(row["userId"], row["timestamp"]): 5_000 for row in rows}
