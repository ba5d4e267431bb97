"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Words and word windows get 64-bit polynomial hashes
from prefix sums, so no Python loop runs per word.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(BLANKS)] = False
#: Bytes of letters: A-Z, a-z and all that are not ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Odd bases, so that their powers can be inverted modulo 2**64.
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 2**64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            full = np.full(max(n, 1 << 16), 1, np.uint64)
            self.tables = []
            for b in self.bases:
                full[1:] = b
                self.tables.append(np.cumprod(full, dtype=np.uint64))
        return [t[:n] for t in self.tables]


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _spans(values: np.ndarray, powers: _Powers, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every span, independent of its place."""
    forward, back = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * forward[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    data: np.ndarray   #: bytes of all texts, one after another
    begin: np.ndarray  #: first byte of each word
    end: np.ndarray    #: byte after each word
    first: np.ndarray  #: first word of each text, then the number of words
    at: np.ndarray     #: first byte of each text, then the number of bytes

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.spans(self.begin, self.end)

    def spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each ``begin`` to its ``end``."""
        return _spans(_BYTE_VALUE[self.data], _BYTES, begin, end)

    def windows(self, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words inside a text, in text order,
        and the first run of each text, then the number of runs.  With
        ``short``, a text of fewer words (but at least one) gives one run."""
        n = self.count
        runs = np.maximum(n - width + 1, np.minimum(n, 1) if short else 0)
        first = np.concatenate(([0], np.cumsum(runs)))
        start = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], runs)
        end = np.minimum(start + width, np.repeat(self.first[1:], runs))
        return _spans(self.hashes(), _WORDS, start, end), first


def words_of(texts: pa.Array, lower: bool = False, inside: np.ndarray = _IS_WORD) -> Words:
    """Words of an Arrow string array; ``lower`` turns A-Z into a-z first, and
    ``inside`` tells for each byte whether it belongs to a word."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw is not None and len(at) else np.empty(0, np.uint8)
    at = at - at[0] if len(at) else np.zeros(1, np.int64)
    if lower:
        data = _LOWER[data]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(data, none, none, *[np.zeros(len(texts) + 1, np.int64)] * 2)
    word = inside[data]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    before[at[:-1][at[:-1] < len(data)]] = False
    after[at[1:] - 1] = False  # for an empty first text this is the last byte, which ends a word anyway
    begin, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    return Words(data, begin, end, np.searchsorted(begin, at), at)


def minima(runs: np.ndarray, first: np.ndarray, functions: int) -> np.ndarray:
    """MinHash: the smallest value of every universal hash function over each
    text's runs; the largest number where a text has none."""
    number = np.arange(1, 2 * functions + 1, dtype=np.uint64)
    factors, shifts = np.split((mix(number) >> np.uint64(32)).astype(np.uint32), 2)
    runs = (runs >> np.uint64(32)).astype(np.uint32)
    full = np.flatnonzero(np.diff(first))
    found = np.full((len(first) - 1, functions), 2**32 - 1, np.uint32)
    if len(full):
        held = np.empty_like(runs)
        for k in range(functions):
            np.multiply(runs, factors[k] | np.uint32(1), out=held)
            np.add(held, shifts[k], out=held)
            found[full, k] = np.minimum.reduceat(held, first[full])
    return found


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, so that the
    arrays made from a batch stay small; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = batch.column(column).cast(pa.large_binary())
        size = np.frombuffer(size.buffers()[1], np.int64)[size.offset:size.offset + len(size) + 1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(size, size[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
