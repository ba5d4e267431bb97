import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shop_frames import shop_of, ts
from vitrine.functions.prices import psychological_price
from vitrine.operators import catalog, sales


def test_reprice_examples(spark):
    values = ["10.24", "10.25", "10.74", "10.75", "0.10", None]
    df = spark.createDataFrame([(None if v is None else D(v),) for v in values], "p decimal(10,2)")
    got = [r.n for r in df.select(psychological_price(F.col("p")).alias("n")).collect()]
    assert got == [D("9.99"), D("10.49"), D("10.49"), D("10.99"), D("-0.01"), D("0.00")]


def test_promo_price_and_effective_price(spark):
    products = [{"id": 1, "name": "A", "purchase_price": D("3.00"), "sale_price": D("5.00"),
                 "promotional_price": D("4.00"), "promotion_start_date": ts(2025, 6, 1),
                 "promotion_end_date": ts(2025, 6, 30, 2)},
                {"id": 2, "name": "B", "purchase_price": D("3.00"), "sale_price": D("5.00"),
                 "promotion_start_date": ts(2025, 6, 1)},
                {"id": 3, "name": "C", "purchase_price": D("0.00"), "sale_price": D("5.00"),
                 "promotion_start_date": ts(2025, 6, 1), "promotion_end_date": ts(2025, 7, 1)}]
    shop = shop_of(spark, products=products)
    promo = {r.id: r.promotional_price for r in catalog.derive_promo_prices(spark, shop).collect()}
    assert promo == {1: D("3.30"), 2: None, 3: None}
    eff = {r.id: (r.sale_price, r.original_price, r.is_on_sale) for r in catalog.effective_prices(spark, shop).collect()}
    assert eff == {1: (D("4.00"), D("5.00"), True), 2: (D("5.00"), None, False), 3: (D("5.00"), None, False)}
    active = {r.id for r in catalog.active_promotions(spark, shop).collect()}
    assert active == {1, 3}


def test_seller_lists(spark):
    names = {"A": 9, "B": 2, "C": 2, "D": 2, "E": 2, "F": 0}
    products = [{"id": i, "name": n, "purchase_price": D("1.00"), "sale_price": D("2.00")}
                for i, n in enumerate(names, start=1)]
    inventory = [{"id": i, "product_id": i, "condo_id": 1, "quantity": 5} for i in range(1, 7)]
    orders, items = [], []
    for i, (n, units) in enumerate(names.items(), start=1):
        if units:
            orders.append({"id": i, "user_id": 1, "condo_id": 1, "total_amount": D("1"), "status": "paid",
                           "created_at": ts(2025, 6, 20)})
            items.append({"id": i, "order_id": i, "product_id": i, "quantity": units,
                          "price_at_purchase": D("2.00")})
    shop = shop_of(spark, products=products, inventory=inventory, shop_orders=orders, order_items=items)
    pick = lambda f: [r.name for r in sorted(f(spark, shop).collect(), key=lambda r: r.rank)]
    assert pick(sales.top_sellers) == ["A", "B", "C"]
    assert pick(sales.low_sellers) == ["C", "D", "E"]
    assert pick(sales.promotion_suggestions) == ["F", "B", "C"]
