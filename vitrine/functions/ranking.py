"""Row positions and per-key ranks that stay parallel when one key is hot.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every
row of a key to one task.  When one site or resident holds a large share of
the rows, ``positions_within`` first cuts each key into ordered chunks (for
example one hour of activity), counts the chunks with a map-side combined
aggregate, turns those counts into starting offsets over the small chunk
table, and numbers rows inside each chunk.  The result equals the plain
window, with the heavy key spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.lineage import cut

# Chunk value for rows whose ordering time is null and sorts first.
_FIRST = -(2 ** 62)
# Chunk value for rows whose ordering time is null and sorts last.
_LAST = 2 ** 62


def time_chunk(ts: Column, descending: bool, nulls_first: bool,
               seconds: int = 3600) -> Column:
    """An integer chunk of an ordering timestamp that ascends in the row order."""
    raw = F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))
    val = -raw if descending else raw
    return F.when(ts.isNull(), F.lit(_FIRST if nulls_first else _LAST)).otherwise(val).cast("bigint")


def positions_within(df: DataFrame, keys: list[str], order: list[Column], chunk: Column,
                     name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``keys`` by ``order``.

    ``chunk`` must ascend (not strictly) along ``order`` inside a key; rows are
    numbered inside each (key, chunk) and shifted by the row count of the
    key's earlier chunks.
    """
    # One column that is never null, even where a key is: rows stay where they were numbered when offsets are joined.
    marked = df.withColumn("_part", F.struct(*keys, chunk.alias("_chunk")))
    counts = marked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*[f"_part.{k}" for k in keys]).orderBy("_part._chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = marked.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    return (numbered.join(offsets, "_part").withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_part", "_off", "_local"))


def top_k_within(df: DataFrame, keys: list[str], order: list[Column], k: int,
                 name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within ``keys`` by ``order``.  Spark plans the filter on
    the rank as a per-partition top-k before the shuffle, so a hot key sends
    at most k rows per map task."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, rank).where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """1-based position of every row by ``order`` over the whole frame.

    The rows are range-partitioned on the order, numbered inside each range,
    and shifted by the sizes of the earlier ranges (a small table of one row
    per range), so no single task receives every row.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: another evaluation would sample other range bounds.
    ranged = cut(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = ranged.withColumn("_local", local)
    sizes = numbered.groupBy("_part").agg(F.max("_local").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_off")
