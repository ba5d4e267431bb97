"""Finds periodic runs: stretches of words that repeat themselves with one period.

A run has at least ``LEAST`` words and three periods, so it agrees with itself,
moved by its period, over at least ``WIDTH`` words, and over more than twice its
period.  Windows of that many words are therefore seeds: the next place of every
window of a run lies exactly one period on.  Windows of ``WIDTH`` words find the
periods up to ``WIDTH``, and each doubling of their width finds periods twice as
long, so texts of any length are searched whole.  A seed is extended along its
lag, and seeds that an earlier extension of that lag has passed are left out.

Null texts and texts without words have no runs.  Every row is judged by itself,
so repeated rows and null ids get the same answers as others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import Words, mix, pieces, words_of

#: Least words and periods of a run, and the overlap with itself that they guarantee (a power of two).
LEAST, REPEATS, WIDTH = 24, 3, 16
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _seeds(ids: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lags and places where a window's next equal one in its text is a lag on
    that the window's width stands for; by lag and place, without those that
    directly follow another one."""
    count = words.count
    stop = np.repeat(words.first[1:], count)
    held = mix(ids + np.repeat(np.arange(len(count), dtype=np.uint64), count) * _PAIR)  # equal inside a text only
    width, below, lags, places = 1, 0, [], []
    while width < WIDTH:
        held[:-width] = mix(held[:-width] * _PAIR + held[width:])
        width *= 2
    at = np.flatnonzero(np.arange(len(ids)) + width <= stop)
    while len(at):
        at = at[np.argsort(held[at], kind="stable")]
        same = held[at[1:]] == held[at[:-1]]
        lag = (at[1:] - at[:-1])[same]
        fits = (lag > below) & (lag <= width)
        lags.append(lag[fits])
        places.append(at[:-1][same][fits])
        # A window twice as wide can only repeat where both of its halves do.
        again = np.zeros(len(ids), bool)
        again[at[:-1][same]] = again[at[1:][same]] = True
        at = np.flatnonzero(again)
        at = at[at + 2 * width <= stop[at]]
        at = at[again[at + width]]
        held[at] = mix(held[at] * _PAIR + held[at + width])
        width, below = 2 * width, width
    lag, place = np.concatenate([*lags, np.empty(0, int)]), np.concatenate([*places, np.empty(0, int)])
    order = np.lexsort((place, lag))
    lag, place = lag[order], place[order]
    follows = np.zeros(len(lag), bool)
    follows[1:] = (lag[1:] == lag[:-1]) & (place[1:] == place[:-1] + 1)
    return lag[~follows], place[~follows]


def _agrees_until(ids: np.ndarray, place: int, lag: int, stop: int) -> int:
    """The first word from ``place`` on that differs from the one ``lag`` words later."""
    step = 64
    while place + lag < stop:
        end = min(place + step, stop - lag)
        differ = ids[place:end] != ids[place + lag:end + lag]
        if differ.any():
            return place + int(differ.argmax())
        place, step = end, 2 * step
    return place


def find_runs(words: Words) -> np.ndarray:
    """Text, start, length and period of all runs, in this order; starts count from the text's first word."""
    ids, furthest, found = words.hashes(), {}, []
    if not len(ids):
        return np.empty((0, 4), np.int64)
    lags, places = _seeds(ids, words)
    texts = np.searchsorted(words.first, places, "right") - 1
    for lag, place, text in zip(lags.tolist(), places.tolist(), texts.tolist(), strict=True):
        if place < furthest.get(lag, 0):
            continue
        furthest[lag] = _agrees_until(ids, place, lag, int(words.first[text + 1]))
        length = furthest[lag] + lag - place
        if length >= max(LEAST, REPEATS * lag):
            found.append((text, place - int(words.first[text]), length, lag))
    return np.array(sorted(found, key=lambda run: (run[0], run[1], run[3])), np.int64).reshape(-1, 4)


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by blanks."""
    text = np.repeat(np.arange(len(words.count)), words.count)[kept]
    begin, size = words.begin[kept], (words.end - words.begin)[kept]
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    ends = np.cumsum(size + ~last)
    data = np.full(ends[-1] if len(ends) else 0, ord(" "), np.uint8)
    begins = ends - size - ~last
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    data[inside + np.repeat(begins, size)] = words.data[inside + np.repeat(begin, size)]
    offsets = np.concatenate(([0], ends))[np.searchsorted(text, np.arange(len(words.count) + 1))]
    return pa.LargeStringArray.from_buffers(len(words.count), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words, by start and period),
    and ``collapsed``: the words joined by blanks, of every run only what its
    first period holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = words_of(batch["text"])
            text, start, length, period = find_runs(words).T
            change = np.zeros(len(words.begin) + 1, np.int64)
            np.add.at(change, words.first[text] + start + period, 1)
            np.add.at(change, words.first[text] + start + length, -1)
            at = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(at), runs), _joined(words, np.cumsum(change)[:-1] == 0)],
                                             ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most periods in its length,
    and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"] / r["period"], -r["start"], -r["period"], r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return (periodic_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
