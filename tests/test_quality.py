import duckdb

from shop_frames import shop_of, ts


def test_appended_rows_get_new_ids_and_defaults(spark, tmp_path):
    from pyspark.sql import functions as F
    from vitrine.sources.sinks import append_rows, write_tables
    shop = shop_of(spark, user_tickets=[{"id": 40, "user_id": 1, "message": "old"}])
    new = spark.createDataFrame([(7, 2, "oi"), (9, 3, "olá")], "req bigint, user_id bigint, message string")
    table, added = append_rows("user_tickets", shop.user_tickets, new, F.col("req"),
                               defaults={"is_read": F.lit(False)})
    rows = {r.id: r for r in table.collect()}
    assert set(rows) == {40, 48, 50} and rows[48].is_read is False and rows[40].message == "old"
    write_tables({"user_tickets": table}, str(tmp_path / "snap"))
    assert spark.read.parquet(str(tmp_path / "snap" / "user_tickets.parquet")).count() == 3
