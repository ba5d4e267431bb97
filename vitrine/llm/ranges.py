"""Rows dealt into ranges of an integer key, the same way in every evaluation."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most ranges; more rows make the ranges longer.  Tables of one row per range stay small enough to broadcast.
MOST = 10_000


def with_range(df: DataFrame, key: str, rows: int, name: str) -> DataFrame:
    """Adds ``name``: the number of the range of ``key`` that holds the row,
    ascending with the key (null first), with about ``rows`` rows in each."""
    n = min(MOST, -(-df.count() // rows))
    cuts = df.approxQuantile(key, [i / n for i in range(1, n)], 0.25 / n) if n > 1 else []
    if not cuts:
        return df.withColumn(name, F.lit(0))
    place = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    cut = Bucketizer(splits=splits, inputCol=f"{name}_key", outputCol=f"{name}_cut")
    dealt = cut.transform(df.withColumn(f"{name}_key", place))
    return dealt.withColumn(name, F.col(f"{name}_cut").cast("int")).drop(f"{name}_key", f"{name}_cut")
