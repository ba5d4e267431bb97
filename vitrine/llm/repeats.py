"""Removes passages that an earlier document, or an earlier place, already has.

A word goes if it lies in a window of 20 words that also starts earlier: in a
document with a smaller doc_id, or before in the same one.  Every row is a
document: rows with one doc_id are ordered by a hash of their text, and a null
doc_id comes before all others.

1. Every window is known by its key phrase, the one of its runs of eight words
   with the smallest hash.  Key phrases are counted over all documents, and
   those that recur can belong to recurring passages.
2. Documents are dealt into shards.  Each shard compiles the recurring phrases
   that its documents hold into an Aho-Corasick automaton over words, and streams
   its documents through it to locate every occurrence.
3. Windows with a located key phrase are compared: first inside the shard, then,
   for those that are first there, among all windows of the same key phrase.

Rows with the same doc_id and text are searched once; all but one of them then
lose every window.  Null texts have no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.text import mix, pieces, words_of

WINDOW, PHRASE = 20, 8
#: Documents of a shard, on average.
SHARD = 1000
NULL_ID = -(1 << 63)


def _lowest(phrases: np.ndarray, first: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest phrase value of each window, and the last place that has it.
    ``first`` bounds the phrases of each text, and ``windows`` its windows."""
    runs = np.diff(windows)
    start = np.arange(windows[-1]) + np.repeat(first[:-1] - windows[:-1], runs)
    low, place = phrases[start], start.copy()
    for j in range(1, WINDOW - PHRASE + 1):
        new = phrases[start + j]
        np.copyto(place, start + j, where=new <= low)
        np.minimum(low, new, out=low)
    return low, place


def _runs(*parts: np.ndarray) -> np.ndarray:
    """Bounds of the stretches in which no part changes."""
    change = np.ones(len(parts[0]) + 1, bool)
    change[1:-1] = np.any([p[1:] != p[:-1] for p in parts], axis=0)
    return np.flatnonzero(change)


def _key_phrases(docs: DataFrame) -> DataFrame:
    """Key phrases, and where they stand: twice the shard, plus one if the
    shard has more than one place of it.  One number keeps the rows the same for
    those who need the shard and those who count, so Spark shuffles them once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = words_of(batch["text"])
            phrases, first = words.windows(PHRASE)
            windows = np.concatenate(([0], np.cumsum(np.maximum(words.count - WINDOW + 1, 0))))
            low, place = _lowest(phrases, first, windows)
            shard = np.repeat(batch["shard"].to_numpy(), np.diff(windows))
            again = _runs(place)[:-1]  # a phrase that is key to neighbouring windows counts once where it stands
            low, shard = low[again], shard[again]
            _, chosen, n = np.unique(mix(low + shard.astype(np.uint64)), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(low[chosen].view(np.int64)), pa.array(2 * shard[chosen].astype(np.int64) + (n > 1))],
                                             ["phrase", "held"])

    return docs.select("shard", "text").mapInArrow(run, "phrase long, held long")


def _locate(words: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places at which the phrases that begin at ``starts`` occur in the texts."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for phrase in words[starts[:, None] + np.arange(PHRASE)].tolist():
        automaton.add_word(tuple(phrase))
    automaton.make_automaton()
    found = [a + end for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
             for end, _ in automaton.iter(tuple(words[a:b].tolist()))]
    return np.array(found, np.int64) - (PHRASE - 1)


def _later(windows: np.ndarray) -> np.ndarray:
    """Whether an equal window comes before."""
    later = np.ones(len(windows), bool)
    later[np.unique(windows, return_index=True)[1]] = False
    return later


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each stretch of values."""
    data = np.ascontiguousarray(values).tobytes()
    step = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * step).astype(np.int32)), pa.py_buffer(data)])


_FOUND = pa.schema([("phrase", pa.int64()), ("doc_id", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("windows", pa.binary())])


def _search_shard(docs: pa.Table, recurring: pa.Table) -> pa.Table:
    """Windows of a shard that can recur.  Those that start earlier in the shard
    are settled: their rows have the start -1 and hold their places."""
    if not docs.num_rows or not recurring.num_rows:
        return _FOUND.empty_table()
    keys = np.rec.fromarrays([docs["doc_id"].fill_null(NULL_ID).to_numpy(), docs["content"].to_numpy()], names="doc_id,content")
    keys, rows = np.unique(keys, return_index=True)
    docs = docs.take(pa.array(rows))  # in order, so that windows come in order too
    words = words_of(docs["text"])
    phrases, first = words.windows(PHRASE)
    known = np.isin(phrases, recurring["phrase"].to_numpy().view(np.uint64))
    place = np.arange(len(phrases)) + np.repeat(words.first[:-1] - first[:-1], np.diff(first))
    _, chosen = np.unique(phrases[known], return_index=True)
    _, ids = np.unique(words.hashes(), return_inverse=True)
    located = np.zeros(len(ids), bool)
    located[_locate(ids, words.first, place[known][chosen])] = True

    windows, bounds = words.windows(WINDOW)
    low, key = _lowest(phrases, first, bounds)
    open_ = located[place[key]]
    doc = np.repeat(np.arange(len(keys)), np.diff(bounds))[open_]
    start = (np.arange(len(low)) - np.repeat(bounds[:-1], np.diff(bounds)))[open_].astype(np.int32)
    windows, low = windows[open_], low[open_].view(np.int64)
    later = _later(windows)
    if not len(later):
        return _FOUND.empty_table()
    tables = []
    if later.any():
        at = _runs(doc[later])
        own = keys[doc[later][at[:-1]]]
        tables.append(pa.table([pa.array(own["doc_id"] ^ own["content"]), pa.array(own["doc_id"]), pa.array(own["content"]),
                                pa.array(np.full(len(own), -1, np.int32)), _packed(start[later], at)], schema=_FOUND))
    doc, start, windows, low = doc[~later], start[~later], windows[~later], low[~later]
    at = _runs(doc, low, start - np.arange(len(start)))
    # With the key phrase, 48 bits of a window's hash tell it from the others.
    short = windows.view(np.uint8).reshape(-1, 8)[:, :6]
    own = keys[doc[at[:-1]]]
    tables.append(pa.table([pa.array(low[at[:-1]]), pa.array(own["doc_id"]), pa.array(own["content"]), pa.array(start[at[:-1]]),
                            _packed(short, at)], schema=_FOUND))
    return pa.concat_tables(tables)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of windows that start earlier elsewhere; rows come by phrase, document and start."""
    held = [np.empty(0, np.int64), np.empty(0, np.uint64)]
    for batch in batches:
        settled = np.asarray(batch["start"]) == -1
        if settled.any():
            yield batch.filter(pa.array(settled)).select(["doc_id", "content", "windows"]).rename_columns(["doc_id", "content", "starts"])
            batch = batch.filter(pa.array(~settled))
        if not batch.num_rows:
            continue
        data = np.frombuffer(b"".join(batch["windows"].to_pylist()), np.uint8).reshape(-1, 6)
        windows = np.zeros((len(data), 8), np.uint8)
        windows[:, :6] = data
        n = np.array([len(x) // 6 for x in batch["windows"].to_pylist()])
        phrase, doc, content = (np.repeat(batch[c].to_numpy(), n) for c in ("phrase", "doc_id", "content"))
        start = (np.repeat(batch["start"].to_numpy() - (np.cumsum(n) - n), n) + np.arange(n.sum())).astype(np.int32)
        old = len(held[0])
        phrase, windows = (np.concatenate(x) for x in zip(held, (phrase, windows.view(np.uint64)[:, 0]), strict=True))
        later = _later(mix(windows + mix(phrase.view(np.uint64))))
        # The first windows of the last phrase are compared with the next rows too.
        held = [x[~later & (phrase == phrase[-1])] for x in (phrase, windows)]
        doc, content, start = (x[later[old:]] for x in (doc, content, start))
        if len(doc):
            at = _runs(doc, content)
            yield pa.RecordBatch.from_arrays([pa.array(doc[at[:-1]]), pa.array(content[at[:-1]]), _packed(start, at)], ["doc_id", "content", "starts"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id, ``content`` (a hash of the text) and ``repeats``: starts of the
    text's windows that also start earlier, as lists of 32-bit integers."""
    shards = max(1, -(-docs.count() // SHARD))
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("content"))
    docs = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "content"), F.lit(shards)).cast("int"))
    phrases = _key_phrases(docs).repartition("phrase")
    often = phrases.groupBy("phrase").agg(F.sum(F.col("held") % 2 + 1).alias("times")).where("times > 1").select("phrase")
    recurring = phrases.join(often, "phrase").select((F.col("held") / 2).cast("int").alias("shard"), "phrase")
    found = docs.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
        _search_shard, "phrase long, doc_id long, content long, start int, windows binary")
    places = found.repartition("phrase").sortWithinPartitions("phrase", "doc_id", "content", "start").mapInArrow(
        _compare, "doc_id long, content long, starts binary")
    return places.groupBy("doc_id", "content").agg(F.collect_list("starts").alias("repeats"))


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Adds ``repeats``, and ``again``: whether the row repeats another one's doc_id and text.
    The columns of ``docs`` are called c0, c1 and so on, so none can clash with these."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    doc_id, text = (names[docs.columns.index(c)] for c in ("doc_id", "text"))
    keyed = docs.toDF(*names).withColumns({"doc_id": F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_ID)), "content": F.xxhash64(text)})
    # Without an order of its own, the window takes the rows as the join leaves them.
    before = Window.partitionBy("doc_id", "content").rowsBetween(Window.unboundedPreceding, -1)
    found = keyed.join(repeated_windows(docs), ["doc_id", "content"], "left").withColumn("again", F.count(F.lit(1)).over(before) > 0)
    return found.select(*names, "repeats", "again")


def _removed(n_words: int, repeats: list[bytes] | None, again: bool) -> np.ndarray:
    """Which words of a text lie in a repeated window."""
    if again:
        return np.full(n_words, n_words >= WINDOW)
    change = np.zeros(n_words + 1, np.int64)
    if repeats:
        start = np.frombuffer(b"".join(repeats), np.int32)
        np.add.at(change, start, 1)
        np.add.at(change, start + WINDOW, -1)
    return np.cumsum(change)[:-1] > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, without the repeated words and the
    white space after them; n_chars, if there, is the new length."""
    names = docs.columns
    text = f"c{names.index('text')}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            words, texts = words_of(batch[text]), batch[text].to_pylist()
            for k, (repeats, again) in enumerate(zip(batch["repeats"].to_pylist(), batch["again"].to_pylist(), strict=True)):
                a, b = words.first[k:k + 2]
                if repeats or (again and b > a):
                    gone = _removed(b - a, repeats, again)
                    begin = np.append(words.begin[a:b], words.at[k + 1])
                    kept = np.ones(words.at[k + 1] - words.at[k], bool)
                    at = _runs(gone)
                    for x, y in zip(at[:-1], at[1:], strict=True):
                        kept[begin[x] - words.at[k]:begin[y] - words.at[k]] = not gone[x]
                    texts[k] = words.data[words.at[k]:words.at[k + 1]][kept].tobytes().decode()
            new = {"text": pa.array(texts, pa.string())}
            if "n_chars" in names:
                new["n_chars"] = pa.array([None if t is None else len(t) for t in texts], batch[f"c{names.index('n_chars')}"].type)
            yield pa.RecordBatch.from_arrays([new.get(c, batch[i]) for i, c in enumerate(names)], names)

    return _with_repeats(docs).mapInArrow(run, docs.schema)


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many are removed, and the digest of the others joined by blanks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "c1"):
            rows = []
            texts = batch["c1"].cast(pa.binary()).to_pylist()
            for text, repeats, again in zip(texts, batch["repeats"].to_pylist(), batch["again"].to_pylist(), strict=True):
                words = (text or b"").split()
                gone = _removed(len(words), repeats, again) if repeats or again else np.zeros(1, bool)
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if repeats or again else words
                rows.append((len(words), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch["c0"], *map(pa.array, zip(*rows, strict=True))],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return _with_repeats(docs).mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from all documents."""
    return removal_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
