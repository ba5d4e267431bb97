"""Periodic runs against a plain search of every period, on small rows made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import periodic
from vitrine.llm.text import words_of


def _smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:-q])


def _plain_runs(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(24, 3 * q) and _smallest_period(words[start:start + length]) == q:
                    found.append((start, length, q))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts():
    rnd = random.Random(11)
    texts = [None, "", " \n", "one", "ha " * 23, "ha " * 24, "é　ß\t" * 40, "a b a a b a b a " * 9]
    for _ in range(150):
        words = []
        for _ in range(rnd.randint(1, 5)):
            part = rnd.choices("abcd"[:rnd.randint(1, 4)], k=rnd.randint(1, 45))
            words += part * rnd.randint(1, 6)
            words = words[:-1] if rnd.random() < 0.3 else words
        texts.append(rnd.choice([" ", "\n", " \t "]).join(words))
    # The inner period lies in every part of the outer one, so each narrow window repeats too soon.
    texts.append(" ".join((["a"] * 20 + ["b"] + ["a"] * 21 + ["b"]) * 4))
    return texts


def test_runs_equal_plain_search():
    texts = _texts()
    words = words_of(pa.array(texts))
    want = [(i, *run) for i, text in enumerate(texts) for run in _plain_runs((text or "").replace("　", "_").split())]
    assert periodic.find_runs(words).tolist() == [list(run) for run in want] and len(want) > 150


def test_digests_follow_runs(spark):
    texts = _texts()
    table = spark.createDataFrame([(i if i % 9 else None, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start long")
    want = []
    for i, text in enumerate(texts):
        words = (text or "").replace("　", "_").split()
        runs = _plain_runs(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone).replace("_", "　")
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        want.append((i if i % 9 else None, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                     hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()))
    got = [tuple(r) for r in periodic.run_digests(table.repartition(3)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert periodic.run_digests(table.limit(0)).count() == 0


@pytest.mark.parametrize("period", [1, 16, 17, 700, 33_333])
def test_long_periods_are_found(period):
    part = [f"w{k}" for k in range(period)]
    text = " ".join(["before", *(part * (100_000 // period + 1))[:100_000], "after"])
    runs = periodic.find_runs(words_of(pa.array(["x y", text])))
    assert runs.tolist() == [[1, 1, 100_000, period]]
    assert runs.dtype == np.int64
