"""Tells the language of texts from averaged embeddings of their subwords.

Subwords are runs of three to five bytes of a word in lower case, its borders
included.  A text is the average of its subwords' hashed embeddings, and a
linear softmax over it gives a probability for each language.  Both are trained
by stochastic gradient descent on a bounded sample, spread evenly over the
languages.  A part of the sample is kept out of it to calibrate the
probabilities, and to find the one below which an answer is better rejected.

A text that is null or has no letter is undetermined (``und``), with score 0; so
are all texts when nothing could be learned.  Rows without a language or an id
are never learned from.  Every row is scored by itself, repeated rows alike.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import LETTERS, pieces, words_of

BITS, SIZE, WIDTHS = 16, 8, (3, 4, 5)
#: Most documents that the classifier learns from, and most languages, by their documents.
ROWS, LANGUAGES = 3000, 200
#: Share of right answers that those above the rejection bound have.
PRECISION = 0.99
#: Bytes of text whose subwords are looked up at once.
BLOCK = 1 << 20
UNKNOWN = "und"


def _subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of subwords, in blocks in text order, and the first of each text, then their number."""
    blank, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    padded = pc.binary_join_element_wise(blank, texts.cast(pa.large_string()).fill_null(""), blank, none)
    held = words_of(padded, lower=True, inside=LETTERS)
    letter = LETTERS[held.data]
    data = np.where(letter, held.data, 32).astype(np.uint32)
    for start in range(0, len(data), BLOCK):
        byte, inner = data[start:start + BLOCK + max(WIDTHS) - 1], letter[start:start + BLOCK + max(WIDTHS) - 1]
        for width in WIDTHS:
            n = min(BLOCK, len(byte) - width + 1)
            if n <= 0:
                continue
            # Texts begin and end with a blank, so no run of letters crosses from one to the next.
            whole, value = np.ones(n, bool), np.full(n, width, np.uint32)
            for k in range(width):
                value = (value ^ byte[k:k + n]) * np.uint32(0x01000193)
                if 0 < k < width - 1:
                    whole &= inner[k:k + n]
            at = np.flatnonzero(whole)
            value = value[at]
            yield (value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS), np.searchsorted(at, held.at - start)


@dataclass
class Classifier:
    languages: list[str]
    subwords: np.ndarray   #: embedding of each hash
    output: np.ndarray     #: weights of the embedding's parts by language, then the constants
    sharpness: float = 1.0
    least: float = 0.0     #: probability below which an answer is rejected

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros((len(texts), SIZE)), np.zeros((len(texts), 1))
        for hashes, first in _subwords(texts):
            full = np.flatnonzero(np.diff(first))
            if len(full):
                total[full] += np.add.reduceat(self.subwords[hashes], first[full], axis=0)
                count[full, 0] += np.diff(first)[full]
        return _softmax((total / np.maximum(count, 1) @ self.output[:-1] + self.output[-1]) * self.sharpness)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


@dataclass
class _Group:
    """Documents of one gradient step: their subwords by hash, each with its document and share of it."""
    hashes: np.ndarray
    first: np.ndarray
    doc: np.ndarray
    share: np.ndarray
    label: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray) -> _Group:
        hashes = np.concatenate([h for h, _ in rows])
        order = np.argsort(hashes, kind="stable")
        doc = np.repeat(np.arange(len(rows)), [len(h) for h, _ in rows])[order]
        hashes, first = np.unique(hashes[order], return_index=True)
        return cls(hashes, first, doc, np.concatenate([s for _, s in rows])[order], label)

    def averages(self, subwords: np.ndarray) -> np.ndarray:
        each = np.repeat(subwords[self.hashes], np.diff(np.append(self.first, len(self.doc))), axis=0) * self.share[:, None]
        return np.stack([np.bincount(self.doc, part, len(self.label)) for part in each.T], 1)


def _learn(rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, languages: list[str], rounds: int, rate: float) -> Classifier:
    """Gradient steps over groups of documents, with a step size per parameter."""
    rng = np.random.default_rng(7)
    model = Classifier(languages, rng.normal(0, 0.1, (1 << BITS, SIZE)).astype(np.float32), rng.normal(0, 0.1, (SIZE + 1, len(languages))))
    groups = [_Group.of([rows[i] for i in part], label[part]) for part in np.array_split(rng.permutation(len(rows)), -(-len(rows) // 32))]
    past = np.full_like(model.subwords, 1e-8), np.full_like(model.output, 1e-8)
    for _ in range(rounds):
        for k in rng.permutation(len(groups)):
            group = groups[k]
            average = np.append(group.averages(model.subwords), np.ones((len(group.label), 1)), 1)
            error = _softmax(average @ model.output)
            error[np.arange(len(error)), group.label] -= 1
            error /= len(error)
            back = (error @ model.output[:-1].T).astype(np.float32)
            change = np.add.reduceat(back[group.doc] * group.share[:, None], group.first, axis=0)
            past[0][group.hashes] += change**2
            model.subwords[group.hashes] -= rate * change / np.sqrt(past[0][group.hashes])
            change = average.T @ error
            past[1][:] += change**2
            model.output -= rate * change / np.sqrt(past[1])
    return model


def _calibrate(model: Classifier, rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray) -> None:
    """Sets the sharpness that makes the right answers likeliest, and the least
    probability above which answers are right as often as asked."""
    average = np.stack([share @ model.subwords[hashes] for hashes, share in rows])
    raw = average @ model.output[:-1] + model.output[-1]
    own = np.arange(len(label)), label
    model.sharpness = float(max(np.geomspace(0.05, 20, 60), key=lambda x: np.log(np.maximum(_softmax(raw * x)[own], 1e-12)).sum()))
    found = _softmax(raw * model.sharpness)
    order = np.argsort(-found.max(1), kind="stable")
    right = np.cumsum((found.argmax(1) == label)[order]) / np.arange(1, len(label) + 1)
    enough = np.flatnonzero(right >= PRECISION)
    model.least = 0.0 if right[-1] >= PRECISION else float(found.max(1)[order[enough[-1]]]) if len(enough) else 1.0


def _train(found: pa.Table, rounds: int, rate: float) -> Classifier | None:
    languages = sorted(set(found["lang"].to_pylist()))
    if not languages:
        return None
    label = np.array([languages.index(x) for x in found["lang"].to_pylist()])
    rows = [(np.frombuffer(h, np.uint16), np.frombuffer(s, np.float32)) for h, s in zip(found["hashes"].to_pylist(), found["shares"].to_pylist(), strict=True)]
    kept_out = np.arange(len(rows)) % 5 == 4  # the rows are in an order that says nothing about them
    model = _learn([r for r, out in zip(rows, kept_out, strict=True) if not out], label[~kept_out], languages, rounds, rate)
    if kept_out.any():
        _calibrate(model, [r for r, out in zip(rows, kept_out, strict=True) if out], label[kept_out])
    return model


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different subwords and their shares of it, of bounded size for any text."""
    for batch in batches:
        hashes, shares = [], []
        for k in range(batch.num_rows):
            count = np.zeros(1 << BITS, np.int64)
            for found, _ in _subwords(batch["text"].slice(k, 1)):
                count += np.bincount(found, minlength=1 << BITS)
            seen = np.flatnonzero(count)
            hashes.append(seen.astype(np.uint16).tobytes())
            shares.append((count[seen] / max(1, count.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch["place"], batch["lang"], pa.array(hashes, pa.binary()), pa.array(shares, pa.binary())],
                                         ["place", "lang", "hashes", "shares"])


def train(docs: DataFrame, rows: int = ROWS, rounds: int = 6, rate: float = 0.1) -> Classifier | None:
    """Learns ``lang`` from about ``rows`` documents, as many of each language as
    there are; None without any.  The sample is drawn where the documents are
    read, and only its subword counts go to the one task that learns."""
    docs = docs.where("lang is not null and doc_id is not null")
    counts = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not counts:
        return None
    # At most LANGUAGES entries.
    chance = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], rows / len(counts) / r["count"])])
    place = F.xxhash64("doc_id")
    drawn = docs.where((F.pmod(place, F.lit(1 << 30)) / (1 << 30)) < chance[F.col("lang")]).where(F.col("text").rlike(r"\p{L}"))
    drawn = drawn.select(place.alias("place"), "lang", "text").mapInArrow(_counted, "place long, lang string, hashes binary, shares binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(_train(pa.Table.from_batches(held), rounds, rate) if held else None)]})

    # The limit holds the bound even where one id is repeated without end.
    found = drawn.orderBy("place", "hashes").limit(2 * rows).repartition(1).sortWithinPartitions("place", "hashes").mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0][0]) if found else None


def identify(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """doc_id, ``lang_pred``, ``score``, its probability, and ``rejected``: whether that is too low to rely on."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in pieces(batches, "text"):
            known = np.asarray(batch["letters"]) & (own is not None)
            names, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if known.any():
                found = own.probabilities(batch["text"].filter(pa.array(known)))
                names[known], score[known] = np.array(own.languages, object)[found.argmax(1)], found.max(1)
            rejected = ~known | (score < (own.least if own else 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")


def held_out() -> Column:
    """A fifth of the documents is kept out of training, and so are those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The languages of all documents, by a classifier that saw four fifths of them at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
