"""Keyed stream state against plain replays of the whole history, with events made up for the tests and arriving in any order."""

import json
import random
from types import SimpleNamespace

from vitrine.streaming.payments import Claims
from vitrine.streaming.timeline import HOUR, Balances, Queues


class _State:
    """A key's state in memory; counts the chunks read."""

    def __init__(self):
        self.value, self.entries, self.reads = None, {}, 0

    def getValueState(self, name, schema):  # what Spark's handle offers
        return SimpleNamespace(exists=lambda: self.value is not None, get=lambda: self.value, update=lambda x: setattr(self, "value", x))

    def getMapState(self, name, key, value):
        def read(k):
            self.reads += 1
            return self.entries[k]

        return SimpleNamespace(getValue=read, updateValue=self.entries.__setitem__)


def _event(at, event_id, rank=0, op=1, amount=0, opening=0, revision=0):
    return SimpleNamespace(at=at, id=event_id, rank=rank, op=op, amount=amount, opening=opening, revision=revision, info=None)


def _run(timeline, batches):
    """The last version of every outcome, after checking that versions grow."""
    state, out = _State(), {}
    timeline.init(state)
    for batch in batches:
        for row in timeline.handleInputRows(("k",), iter(batch), None):
            assert row.version > out.get(row.id, (0, 0, 0))[2]
            out[row.id] = (row.outcome, row.after, row.version)
    return {i: x[:2] for i, x in out.items()}, state


def _dealt(rnd, events):
    """The events in random order, some twice, in batches of random size."""
    events = events + rnd.sample(events, len(events) // 5)
    rnd.shuffle(events)
    while events:
        n = rnd.randint(1, 7)
        yield events[:n]
        events = events[n:]


def test_balances_equal_serial_admission():
    for seed in range(150):
        rnd = random.Random(seed)
        opening = rnd.choice([None, 0, 60, 200])
        events = [_event(rnd.randint(0, 12) * HOUR // 2, i, op=int(rnd.random() < 0.9), amount=rnd.randint(0, 50), opening=opening) for i in range(rnd.randint(1, 25))]
        balance, want = opening, {}
        for e in sorted(events, key=lambda e: (e.at, e.id)):
            taken = bool(e.op) and balance is not None and balance >= e.amount
            balance = balance - e.amount if taken else balance
            want[e.id] = (int(taken), balance)
        assert _run(Balances(["key"]), _dealt(rnd, events))[0] == want


def test_queues_equal_serial_matching():
    for seed in range(300):
        rnd = random.Random(seed)
        events = [_event(rnd.randint(0, 16) * HOUR // 3, i, rank=int(rnd.random() < 0.5)) for i in range(rnd.randint(1, 30))]
        # Some commands are withdrawn, or put in after all, by a later revision.
        changed = [_event(e.at, e.id, op=rnd.randint(0, 1), revision=1) for e in events if not e.rank and rnd.random() < 0.4]
        final = {e.id: e for e in events + changed}
        waiting, want = [], {}
        for e in sorted(final.values(), key=lambda e: (e.at, e.rank, e.id)):
            if e.rank:
                want[e.id] = (1, waiting.pop(0)) if waiting else (0, None)
            elif e.op:
                waiting.append(e.at)
        assert _run(Queues(["key"]), _dealt(rnd, events + changed))[0] == want


def test_work_of_a_batch_does_not_grow_with_history():
    timeline, state = Queues(["key"]), _State()
    timeline.init(state)
    for hour in range(500):
        state.reads = 0
        told = list(timeline.handleInputRows(("k",), iter([_event(hour * HOUR, 2 * hour), _event(hour * HOUR + 5, 2 * hour + 1, rank=1)]), None))
        assert len(told) == 1 and told[0].after == hour * HOUR and state.reads <= 1
    assert max(len(json.loads(text[0])[3]) for text in state.entries.values()) == 2


def test_earliest_notified_payment_holds_its_claim():
    for seed in range(60):
        rnd = random.Random(seed)
        notes = [SimpleNamespace(payment_id=f"p{rnd.randint(0, 4)}", at=rnd.randint(0, 9), request_id=i, info="x") for i in range(rnd.randint(1, 12))]
        state, claims, out = _State(), Claims(), {}
        claims.init(state)
        for batch in _dealt(rnd, notes):
            out |= {row.payment_id: (row.at, row.request_id, row.first) for row in claims.handleInputRows(("order 1",), iter(batch), None)}
        earliest = {p: min((n.at, n.request_id) for n in notes if n.payment_id == p) for p in {n.payment_id for n in notes}}
        assert out == {p: (*at, at == min(earliest.values())) for p, at in earliest.items()}
