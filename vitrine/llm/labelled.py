"""Labelled rows for classifiers, and the calibration of their scores."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


Model = TypeVar("Model")
_COLUMNS = pa.schema([("text", pa.string()), ("lang", pa.string()), ("label", pa.int32()), ("weight", pa.float64())])


def fit(docs: DataFrame, labels: DataFrame, label: str, rows: int, learn: Callable[[pa.Table], Model]) -> Model:
    """What ``learn`` makes, in one task, of at most ``rows`` labelled documents.

    Half of them come from each class where there are enough, in an order that
    says nothing about them.  The table has text, lang, label, and how many
    labelled documents of its class a row stands for.  Null labels are left out."""
    order, chosen = F.xxhash64("doc_id"), []
    for value, n in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect():
        part = labels.where(F.col(label) == value).orderBy(order, "doc_id").limit(rows // 2)
        chosen.append(part.select(F.col("doc_id").alias("_id"), F.lit(value).cast("int").alias("label"),
                                  F.lit(max(1.0, n / (rows // 2))).alias("weight")))
    if not chosen:
        return learn(_COLUMNS.empty_table())
    # At most ``rows`` ids, so they can be sent to every task.
    found = docs.select("doc_id", "text", "lang").join(F.broadcast(reduce(DataFrame.unionAll, chosen)), F.col("doc_id") == F.col("_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch.select(_COLUMNS.names).cast(_COLUMNS) for batch in batches]
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(learn(pa.Table.from_batches(held, _COLUMNS)))]})

    # All tasks look for the chosen documents, and one gets what they found.
    found = found.repartition(1).sortWithinPartitions(order, "doc_id").select(*_COLUMNS.names)
    return pickle.loads(found.mapInArrow(run, "model binary").collect()[0][0])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(raw: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities: Platt's method,
    with targets a little inside 0 and 1, fitted by Newton steps."""
    if len(np.unique(label)) < 2:
        return 1.0, 0.0
    n = np.array([(label == 0).sum(), (label == 1).sum()])
    goal = np.where(label == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    middle, spread = float(raw.mean()), float(raw.std()) or 1.0
    x = np.stack([(raw - middle) / spread, np.ones_like(raw)], 1)
    weight = weight / weight.sum()

    def loss(fit: np.ndarray) -> float:
        z = x @ fit
        return float(weight @ (np.logaddexp(0, z) - goal * z) + 1e-4 * fit[0] ** 2)

    fit = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ fit)
        slope = x.T @ (weight * (p - goal)) + [2e-4 * fit[0], 0]
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([2e-4, 1e-9])
        step = np.linalg.solve(bend, slope)
        while loss(fit - step) > loss(fit) and np.abs(step).max() > 1e-9:
            step = step / 2
        fit = fit - step
    return float(fit[0] / spread), float(fit[1] - fit[0] * middle / spread)
