"""Toxicity scores from a small convolutional classifier trained in numpy.

A text is its words in lower case, letters only.  A word's embedding is the sum
of those of its hash and of its first four and six bytes, so that other endings
of a known word count too.  Embeddings pass filters one, two and three words wide; the strongest answer of each filter over
the whole text goes into a logistic output, which is calibrated on rows kept
out of training.  Each language gets its own threshold for rejecting texts,
but language is no input of the score.

Null and empty texts are scored like any text without words.  Without labels of
both classes every score is the same.  A null or unseen language takes the common threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.labelled import calibrate, fit, sigmoid
from vitrine.llm.text import LETTERS, mix, pieces, words_of

BITS, SIZE, FILTERS, WIDTHS = 18, 8, 12, (1, 2, 3)
#: Bytes of a word that get an embedding, beside the whole word.
STEMS = (4, 6)
#: Standard errors by which a word must lean to one class to start with a lean of its own.
SURE = 2.5
#: Most labelled documents that the classifier learns from.
ROWS = 6000
PADDING = 1 << BITS
#: Least toxic rows of a language for a threshold of its own.
LEAST = 20


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three hashes per word, with padding after each text, and the first place of each text."""
    words = words_of(texts, lower=True, inside=LETTERS)
    gap = max(WIDTHS)
    first = words.first + gap * np.arange(len(texts) + 1)
    ids = np.full((first[-1] + gap, 1 + len(STEMS)), PADDING, np.int32)
    place = np.arange(len(words.begin)) + np.repeat(gap * np.arange(len(texts)), words.count)
    ids[place, 0] = words.hashes() >> np.uint64(64 - BITS)
    for k, stem in enumerate(STEMS, 1):
        found = words.spans(words.begin, np.minimum(words.end, words.begin + stem))
        ids[place, k] = mix(found + np.uint64(k)) >> np.uint64(64 - BITS)
    return ids, first


def _all_ids(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """word_ids of a whole table, made in pieces to save memory."""
    parts = [word_ids(batch["text"]) for batch in pieces(found.to_batches(), "text")]
    size = np.cumsum([0, *(first[-1] for _, first in parts)])
    first = [first[:-1] + at for (_, first), at in zip(parts, size, strict=False)]
    tail = np.full((max(WIDTHS), 1 + len(STEMS)), PADDING, np.int32)
    return np.concatenate([*(ids[:first[-1]] for ids, first in parts), tail]), np.concatenate([*first, size[-1:]])


@dataclass
class Classifier:
    words: np.ndarray            #: embedding of each hash; that of padding is zero
    filters: list[np.ndarray]    #: per width: width x SIZE x FILTERS
    shifts: list[np.ndarray]
    output: np.ndarray           #: weight of each filter, then the constant
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str | None, float] | None = None

    def embed(self, ids: np.ndarray) -> np.ndarray:
        return sum(self.words[column] for column in ids.T)

    def answers(self, held: np.ndarray, width: int) -> np.ndarray:
        """What the filters of a width give at every place but the last ones."""
        k, n = WIDTHS.index(width), len(held) - max(WIDTHS) + 1
        total = held[:n] @ self.filters[k][0]
        for j in range(1, width):
            total += held[j:n + j] @ self.filters[k][j]
        return np.maximum(total + self.shifts[k], 0, out=total)

    def raw(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        ids, first = word_ids(texts)
        held = self.embed(ids)
        pooled = [np.maximum.reduceat(self.answers(held, w), first[:-1], axis=0) for w in WIDTHS]
        return (np.concatenate(pooled, 1) @ self.output[:-1] + self.output[-1]).astype(float)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return sigmoid(self.raw(texts) * self.scale[0] + self.scale[1])


def _start(ids: np.ndarray, first: np.ndarray, label: np.ndarray) -> Classifier:
    """Small random values; the first part of a word's embedding says how surely it goes with toxic texts."""
    rng = np.random.default_rng(5)
    seen = np.zeros((2, PADDING + 1))
    for a, b, y in zip(first[:-1], first[1:], label, strict=True):
        seen[y, np.unique(ids[a:b])] += 1
    of = np.bincount(label, minlength=2)[:, None] + 1
    odds = np.log((seen[1] + 0.5) / (of[1] - seen[1] + 0.5)) - np.log((seen[0] + 0.5) / (of[0] - seen[0] + 0.5))
    words = rng.normal(0, 0.02, (PADDING + 1, SIZE)).astype(np.float32)
    sure = odds / np.sqrt((1 / (seen + 0.5)).sum(0))
    words[:, 0] = np.sign(sure) * np.maximum(np.abs(sure) - SURE, 0)
    words[PADDING] = 0
    filters = [rng.normal(0, 0.2, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.3
    output = np.append(np.full(len(WIDTHS) * FILTERS, 0.1), -1).astype(np.float32)
    return Classifier(words, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS], output)


def _learn(model: Classifier, ids: np.ndarray, first: np.ndarray, label: np.ndarray, rounds: int, rate: float) -> None:
    """Gradient steps with a step size per parameter.  Pooling passes the error
    on to the words of the strongest place only."""
    rng = np.random.default_rng(6)
    held = [model.words, *model.filters, *model.shifts, model.output]
    past = [np.full_like(x, 0.1) for x in held]

    def step(k: int, change: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        past[k][rows] += change**2
        held[k][rows] -= rate * change / np.sqrt(past[k][rows])

    for _ in range(rounds):
        for group in np.array_split(rng.permutation(len(label)), -(-len(label) // 32)):
            parts = [ids[first[i]:first[i + 1]] for i in group]
            own = np.concatenate([*parts, np.full((max(WIDTHS), 1 + len(STEMS)), PADDING, np.int32)])
            embedded = model.embed(own)
            starts = np.cumsum([0, *map(len, parts)])
            pooled, places = [], []
            for w in WIDTHS:
                got = model.answers(embedded, w)
                at = np.stack([a + got[a:b].argmax(0) for a, b in zip(starts[:-1], starts[1:], strict=True)])
                places.append(at)
                pooled.append(np.take_along_axis(got, at, 0))
            features = np.concatenate(pooled, 1)
            error = (sigmoid(features @ model.output[:-1] + model.output[-1]) - label[group]).astype(np.float32) / len(group)
            back = error[:, None] * model.output[:-1] * (features > 0)
            words, changes = [], []
            for k, w in enumerate(WIDTHS):
                own_back = back[:, k * FILTERS:(k + 1) * FILTERS]
                change = np.empty_like(model.filters[k])
                for j in range(w):
                    at = own[places[k] + j]
                    change[j] = np.einsum("df,dfs->sf", own_back, embedded[places[k] + j])
                    for part in range(at.shape[-1]):
                        words.append(at[..., part].ravel())
                        changes.append((own_back[..., None] * model.filters[k][j].T).reshape(-1, SIZE))
                step(1 + k, change + 1e-4 * model.filters[k])
                step(1 + len(WIDTHS) + k, own_back.sum(0))
            step(len(held) - 1, np.append(features.T @ error, error.sum()) + 1e-4 * model.output)
            rows, place = np.unique(np.concatenate(words), return_inverse=True)
            total = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(total, place, np.concatenate(changes))
            step(0, total * (rows != PADDING)[:, None], rows)


def _best_threshold(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the gap at which rejecting gives the best F1."""
    order = np.argsort(-score, kind="stable")
    score, hit, all_ = score[order], np.cumsum((weight * label)[order]), np.cumsum(weight[order])
    f1 = 2 * hit / (all_ + (weight * label).sum())
    last = np.append(score[1:] < score[:-1], True)
    k = int(np.argmax(np.where(last, f1, -1)))
    return float((score[k] + (score[k + 1] if k + 1 < len(score) else 0)) / 2)


def train(docs: DataFrame, labels: DataFrame, rows: int = ROWS, rounds: int = 8, rate: float = 0.05) -> Classifier:
    """Learns ``labels.toxic`` from at most ``rows`` documents, half of them toxic if there are enough."""
    return fit(docs, labels, "toxic", rows, lambda found: _train(found, rounds, rate))


def _train(found: pa.Table, rounds: int, rate: float) -> Classifier:
    label, weight = found["label"].to_numpy().astype(int), found["weight"].to_numpy()
    ids, first = _all_ids(found)
    if len(np.unique(label)) < 2:
        model = _start(ids, first, label)
        model.output[:] = 0
        return model
    kept_out = np.arange(len(label)) % 4 == 0  # for calibration; the rows are in random order
    if len(np.unique(label[kept_out])) < 2 or len(np.unique(label[~kept_out])) < 2:
        kept_out[:] = True
    own = np.flatnonzero(~kept_out) if not kept_out.all() else np.arange(len(label))
    ids, first = _all_ids(found.take(pa.array(own)))
    model = _start(ids, first, label[own])
    _learn(model, ids, first, label[own], rounds, rate)
    rest = found.filter(pa.array(kept_out))
    raw = np.concatenate([model.raw(batch["text"]) for batch in pieces(rest.to_batches(), "text")])
    label, weight = label[kept_out], weight[kept_out]
    model.scale = calibrate(raw, label, weight)
    score, lang = model.score(rest["text"]), np.array(rest["lang"].to_pylist(), object)
    model.thresholds = {None: _best_threshold(score, label, weight)}
    for name in {x for x in lang if x is not None}:
        if label[lang == name].sum() >= LEAST and (label[lang == name] == 0).any():
            model.thresholds[name] = _best_threshold(score[lang == name], label[lang == name], weight[lang == name])
    return model


def _scored(docs: DataFrame, model: Classifier, keep: bool) -> DataFrame:
    """The rows that are not rejected, or else doc_id, score and whether the text is rejected."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, bounds = sent.value, sent.value.thresholds or {None: 2.0}
        for batch in pieces(batches, "text"):
            score = own.score(batch["text"])
            rejected = score >= np.array([bounds.get(x, bounds[None]) for x in batch["lang"].to_pylist()])
            if keep:
                yield batch.filter(pa.array(~rejected))
            else:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array(rejected)], ["doc_id", "score", "rejected"])

    if keep:
        return docs.mapInArrow(run, docs.schema)
    docs = docs.select("doc_id", "text", "lang")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, rejected boolean")


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id, score, and ``rejected`` by the threshold of the document's language."""
    return _scored(docs, model, keep=False)


def drop_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    return _scored(docs, model, keep=True)


def fold(doc_id: str = "doc_id") -> Column:
    """A third of the documents, number 1 of 0 to 2, is held out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores all documents with a classifier that saw two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs, labels.where(fold() != 1))
    return score_toxicity(docs, model).select(
        "doc_id", (fold() == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "rejected")
