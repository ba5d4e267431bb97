"""Quality rules: counts of words, symbols and repeats, and a learned verdict.

The verdict is a logistic regression over hashed words, word pairs and runs of
four bytes, trained on labelled rows and calibrated to probabilities.  Texts are
scored in Arrow batches, against fixed thresholds.

Null texts are empty; a text without words fails.  Without labels of both
classes only the rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.labelled import calibrate, fit, sigmoid
from vitrine.llm.text import BLANKS, Words, mix, pieces, words_of

#: Bits of the hashed features, of each of the three kinds.
BITS = 18
KINDS = 3
#: Most labelled documents that the regression learns from.
ROWS = 3000
#: Least words of a document, largest share of repeated words, and least probability of good quality.
LEAST_WORDS, MOST_REPEATED, LEAST_QUALITY = 50, 0.5, 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # the first byte of each character
_WORD_CHARACTER = _CHARACTER.copy()
_WORD_CHARACTER[list(BLANKS)] = False


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each bound and the next."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


def _seen(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each hash occurs in its own text, and whether it is the first one there."""
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, place, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    new = np.zeros(len(keys), bool)
    new[first] = True
    return counts[place], new


def count_rules(words: Words) -> dict[str, np.ndarray]:
    """The counts that the rules use, per text."""
    texts = len(words.at) - 1
    # Lines end at line feeds and at the end of their text.
    feeds = np.flatnonzero(words.data == 10)
    ends = np.sort(np.concatenate((feeds, words.at[1:])))
    begins = np.concatenate(([0], np.sort(np.concatenate((feeds + 1, words.at[1:])))[:-1])) if texts else ends
    line_of = np.minimum(np.searchsorted(words.at, begins, "right") - 1, texts - 1)
    held = np.searchsorted(words.begin, ends) > np.searchsorted(words.begin, begins)
    begins, ends, line_of = begins[held], ends[held], line_of[held]
    _, new = _seen(words.spans(begins, ends), line_of)
    runs, first = words.windows(3)
    run_of = np.repeat(np.arange(texts), np.diff(first))
    times, _ = _seen(runs, run_of)
    start = (np.arange(len(runs)) + np.repeat(words.first[:-1] - first[:-1], np.diff(first)))[times > 1]
    repeated = np.zeros(len(words.begin), bool)
    for j in range(3):
        repeated[start + j] = True
    return {"n_words": words.count, "word_chars": _sums(_WORD_CHARACTER[words.data], words.at),
            "n_symbols": _sums(_SYMBOL[words.data], words.at),
            "n_dup_lines": np.bincount(line_of[~new], minlength=texts), "n_repeat_words": _sums(repeated, words.first)}


def features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind: hashed features of all texts, and the first of each text, then their number."""
    shift = np.uint64(64 - BITS)
    kinds = [((words.hashes() >> shift).astype(np.int32), words.first)]
    pairs, first = words.windows(2)
    kinds.append(((pairs >> shift).astype(np.int32), first))
    data = words.data.astype(np.uint32)
    runs = np.zeros(len(data), np.uint32)
    for j in range(4):
        runs[:len(data) - j] |= data[j:] << np.uint32(8 * j)
    # Runs that begin in the last bytes of a text reach into the next one; they get the place of no feature.
    size = np.diff(words.at)
    tail = (words.at[1:, None] - np.arange(1, 4))[size[:, None] >= np.arange(1, 4)]
    runs = ((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int32)
    runs[tail] = 1 << BITS
    kinds.append((runs, words.at))
    return kinds


@dataclass
class Regression:
    weights: np.ndarray  #: per kind, a weight for each hash and zero for no feature
    constant: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)
    trained: bool = False

    def raw(self, kinds: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Sum over the kinds of the mean weight of a text's features."""
        total = self.constant
        for weight, (ids, first) in zip(self.weights, kinds, strict=True):
            total = total + _sums(weight[ids].astype(float), first) / np.maximum(np.diff(first), 1)
        return total

    def score(self, words: Words) -> np.ndarray:
        return sigmoid(self.raw(features(words)) * self.scale[0] + self.scale[1])


def _parts(found: pa.Table) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Features of a table, in pieces to save memory."""
    return [features(words_of(batch["text"])) for batch in pieces(found.to_batches(), "text")]


def _raw(model: Regression, parts: list[list[tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
    return np.concatenate([model.raw(kinds) for kinds in parts])


def train(docs: DataFrame, labels: DataFrame, rows: int = ROWS, rounds: int = 60, rate: float = 0.5) -> Regression:
    """Learns ``labels.quality`` from at most ``rows`` documents by steps of adaptive size."""
    return fit(docs, labels, "quality", rows, lambda found: _train(found, rounds, rate))


def _train(found: pa.Table, rounds: int, rate: float) -> Regression:
    label, weight = found["label"].to_numpy().astype(int), found["weight"].to_numpy()
    model = Regression(np.zeros((KINDS, (1 << BITS) + 1), np.float32))
    kept_out = np.arange(len(label)) % 4 == 0  # for calibration; the rows are in random order
    if len(np.unique(label[kept_out])) < 2 or len(np.unique(label[~kept_out])) < 2:
        return model
    parts = _parts(found.filter(pa.array(~kept_out)))
    goal = label[~kept_out]
    share = np.where(goal == 1, 0.5 / goal.mean(), 0.5 / (1 - goal.mean())) / len(goal)
    past = np.full_like(model.weights, 1e-8)
    for _ in range(rounds):
        error = share * (sigmoid(_raw(model, parts)) - goal)
        slope, done = np.zeros(model.weights.shape), 0
        for kinds in parts:
            texts = len(kinds[0][1]) - 1
            for k, (ids, first) in enumerate(kinds):
                size = np.diff(first)
                slope[k] += np.bincount(ids, np.repeat(error[done:done + texts] / np.maximum(size, 1), size), minlength=(1 << BITS) + 1)
            done += texts
        past += slope**2
        model.constant -= rate * error.sum()
        model.weights -= rate * slope / np.sqrt(past)
        model.weights[:, -1] = 0
    model.scale = calibrate(_raw(model, _parts(found.filter(pa.array(kept_out)))), label[kept_out], weight[kept_out])
    model.trained = True
    return model


def apply_rules(docs: DataFrame, model: Regression) -> DataFrame:
    """Per document: the counts, the probability of good quality, whether the rules fail it, and whether it is kept."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in pieces(batches, "text"):
            words = words_of(batch["text"])
            counts = count_rules(words)
            quality = own.score(words) if own.trained else np.ones(batch.num_rows)
            failed = (counts["n_words"] < LEAST_WORDS) | (counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
            columns = {k: pa.array(v.astype(np.int64)) for k, v in counts.items()}
            columns |= {"base_failed": pa.array(failed), "kept": pa.array(~failed & (quality >= LEAST_QUALITY)), "quality": pa.array(quality)}
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns.values()], ["doc_id", *columns])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
                                "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, quality double")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the rules to all documents, after learning from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return apply_rules(docs, train(docs, labels))
