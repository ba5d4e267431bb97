"""Keyed stream state: each key's events in time order, replayed from the earliest change on.

An event may arrive late by any time.  It takes its place, and only what comes
after it is decided again.  A key's events are kept in chunks of an hour, each
with the state it starts from and the one it leaves, so a batch reads and writes
the newest chunks of the keys it names, however long their history is; a late
event reads back as far as its own time.  Replaying stops as soon as a chunk
leaves the state that it left before.

Changed outcomes are emitted with a version that grows with every change of the
key, so the last version of an event is its outcome.  An event that arrives
again changes nothing.
"""

from __future__ import annotations

import json
import sys
from collections import deque
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Executors may not have this package installed, so its functions are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR = 3_600_000_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: What a stream of events must hold beside its keys.  ``rank`` and ``id`` name an
#: event and order those of one time, ``at`` (in microseconds), ``opening`` is the
#: state before a key's first event, and of two rows of an event the greater
#: ``revision`` holds.
EVENT_COLUMNS = ["rank", "id", "at", "op", "amount", "opening", "revision", "info"]
OUTCOME_COLUMNS = "rank int, id bigint, at bigint, info string, outcome int, after bigint, version bigint"


class _Event:
    """A stored event: what arrived, and the outcome emitted last."""
    __slots__ = ("after", "amount", "at", "id", "info", "op", "outcome", "rank", "revision")

    def __init__(self, at, rank, event_id, op, amount, revision, info, outcome=None, after=None):
        self.at, self.rank, self.id, self.op, self.amount = at, rank, event_id, op, amount
        self.revision, self.info, self.outcome, self.after = revision, info, outcome, after

    def row(self) -> list:
        return [self.at, self.rank, self.id, self.op, self.amount, self.revision, self.info, self.outcome, self.after]


class _Chunk:
    def __init__(self, previous: int | None = None, opening: list | None = None, closing: list | None = None, events: list | None = None):
        self.previous, self.opening, self.closing = previous, opening, closing
        self.events = [_Event(*e) for e in events or []]

    def merge(self, new: list[_Event]) -> bool:
        """Adds events; whether that changed anything."""
        held, changed = {(e.rank, e.id): e for e in self.events}, False
        for event in new:
            old = held.get((event.rank, event.id))
            if old is None or event.revision > old.revision:
                if old is not None:
                    event.outcome, event.after = old.outcome, old.after
                held[event.rank, event.id], changed = event, True
        self.events = sorted(held.values(), key=lambda e: (e.at, e.rank, e.id))
        return changed

    def text(self) -> str:
        return json.dumps([self.previous, self.opening, self.closing, [e.row() for e in self.events]])


class Timeline(StatefulProcessor):
    """Subclasses say what a key starts from and how a chunk's events are decided."""

    def __init__(self, keys: list[str]):
        self.names = [*keys, *(c.split(" ")[0] for c in OUTCOME_COLUMNS.split(", "))]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "chunk bigint, version bigint")
        self.chunks = handle.getMapState("chunks", "chunk bigint", "content string")

    def close(self) -> None:
        pass

    def start(self, opening: int | None) -> list:
        raise NotImplementedError

    def replay(self, state: list, events: list[_Event], before: Iterator[_Chunk]) -> list:
        """Sets the outcomes of a chunk's events and returns the state after them.
        ``before`` gives the earlier chunks, the nearest first."""
        raise NotImplementedError

    def _back(self, chunk: int | None, loaded: dict[int, _Chunk]) -> Iterator[_Chunk]:
        while chunk is not None:
            if chunk not in loaded:
                loaded[chunk] = _Chunk(*json.loads(self.chunks.getValue((chunk,))[0]))
            yield loaded[chunk]
            chunk = loaded[chunk].previous

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new: dict[int, list[_Event]] = {}
        opening = None
        for row in rows:
            new.setdefault(row.at // HOUR, []).append(_Event(row.at, row.rank, row.id, row.op, row.amount, row.revision, row.info))
            opening = row.opening
        newest, version = self.newest.get() if self.newest.exists() else (None, 0)
        loaded: dict[int, _Chunk] = {}
        at, touched = newest, []
        for chunk in self._back(newest, loaded):
            touched.append(at)
            if at <= min(new):
                break
            at = chunk.previous
        version, outcome = version + 1, Row(*self.names)
        numbers = sorted({*touched, *new})
        first = loaded.get(numbers[0])
        state, previous = (first.opening, first.previous) if first else (self.start(opening), None)
        for number in numbers:
            chunk = loaded.setdefault(number, _Chunk())
            changed = chunk.merge(new.get(number, []))
            moved = chunk.previous != previous
            chunk.previous = previous
            if changed or chunk.opening != state:
                told = [(e.outcome, e.after) for e in chunk.events]
                chunk.opening = state
                chunk.closing = self.replay(state, chunk.events, self._back(previous, loaded))
                for event, old in zip(chunk.events, told, strict=True):
                    if event.outcome is not None and (event.outcome, event.after) != old:
                        yield outcome(*key, event.rank, event.id, event.at, event.info, event.outcome, event.after, version)
                moved = True
            if moved:
                self.chunks.updateValue((number,), (chunk.text(),))
            state, previous = chunk.closing, number
        self.newest.update((numbers[-1], version))


class Balances(Timeline):
    """Takes each amount when the balance covers it.  The outcome is 1 if it was
    taken, else 0, with the balance after it; ``op`` 0 refuses beforehand, and
    without an opening balance the key is unknown and everything refused."""

    def start(self, opening: int | None) -> list:
        return [opening]

    def replay(self, state: list, events: list[_Event], before: Iterator[_Chunk]) -> list:
        balance = state[0]
        for event in events:
            event.outcome = int(bool(event.op) and balance is not None and balance >= event.amount)
            balance = balance - event.amount if event.outcome else balance
            event.after = balance
        return [balance]


class Queues(Timeline):
    """Hands things that were put in (``rank`` 0) to takers (``rank`` 1), first in
    first out.  A taker's outcome is 1 with the time of what it got, or 0 on an
    empty queue.  ``op`` 0 says that a thing was withdrawn and never put in.

    The state counts things put in and taken, so the queue's own contents are
    never copied: what a taker gets is found in the chunk that holds it.  A
    checksum of all that was put in tells queues of one length apart."""

    def start(self, opening: int | None) -> list:
        return [0, 0, 0]

    def replay(self, state: list, events: list[_Event], before: Iterator[_Chunk]) -> list:
        put, taken, checksum = state
        waiting: deque[int] = deque()
        if put > taken and any(e.rank for e in events):
            for chunk in before:
                waiting.extendleft(e.at for e in reversed(chunk.events) if not e.rank and e.op)
                if len(waiting) >= put - taken:
                    break
            while len(waiting) > put - taken:
                waiting.popleft()
        for event in events:
            if event.rank:
                event.outcome, event.after = (1, waiting.popleft()) if waiting else (0, None)
                taken += event.outcome
            elif event.op:
                waiting.append(event.at)
                put, checksum = put + 1, (checksum * 1_000_003 + event.at * 31 + event.id) % (2**61 - 1)
        return [put, taken, checksum]


def decided(events: DataFrame, keys: list[str], timeline: type[Timeline]) -> DataFrame:
    """The changed outcomes of a stream of events (``keys`` and EVENT_COLUMNS)."""
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in events.schema.fields if f.name in keys)
    events = events.select(*keys, *EVENT_COLUMNS)
    return events.groupBy(*keys).transformWithState(timeline(keys), f"{types}, {OUTCOME_COLUMNS}", "Update", "None")
