import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shop_frames import ts
from vitrine.functions.ranking import global_position, positions_within, time_chunk


def test_chunked_positions_equal_plain_window(spark):
    rng = random.Random(11)
    rows = []
    for i in range(500):
        key = 1 if rng.random() < 0.6 else rng.choice([None, 2, 3, 4, 5])  # one hot key, some null
        when = None if rng.random() < 0.05 else ts(2025, 6, rng.randint(1, 28), rng.randint(0, 23))
        rows.append((i, key, when))
    df = spark.createDataFrame(rows, "id bigint, k bigint, t timestamp")
    order = [F.col("t").desc_nulls_first(), F.col("id").desc()]
    got = positions_within(df, ["k"], order, time_chunk(F.col("t"), descending=True, nulls_first=True))
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert {(r.id, r.position) for r in got.collect()} == {(r.id, r.position) for r in want.collect()}


def test_numbered_rows_are_shuffled_once(spark):
    df = spark.createDataFrame([(1, None, ts(2025, 6, 1), "a")], "id bigint, k bigint, t timestamp, other string")
    got = positions_within(df, ["k"], [F.col("t"), F.col("id")], time_chunk(F.col("t"), descending=False, nulls_first=True))
    # The rows once; their counts by chunk, by key, and by chunk again.
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4


def test_global_position_equals_sort(spark):
    rows = [(i, f"n{i % 37:02d}") for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, name string")
    got = global_position(df, [F.col("name"), F.col("id")], partitions=5)
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert {(r.id, r.position) for r in got.collect()} == {(r[0], i + 1) for i, r in enumerate(want)}


def test_global_position_numbers_large_tables_once(spark):
    df = spark.range(400_000).select("id", F.xxhash64("id").alias("h"), F.sha1(F.col("id").cast("string")).alias("other"))
    got = global_position(df, [F.col("h"), F.col("id")], partitions=16)
    n, low, high = got.where("other is not null").agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert (n, low, high) == (400_000, 1, 400_000)
