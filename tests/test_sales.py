import json
from decimal import Decimal as D

import duckdb

from shop_frames import shop_of, ts
from vitrine.operators import sales
from vitrine.plans import export
from vitrine.sources.tables import Shop


def small_shop(spark):
    return shop_of(
        spark,
        condominiums=[{"id": 1, "name": "Alfa", "syndic_profit_percentage": D("10.00")},
                      {"id": 2, "name": "Beta"},
                      {"id": 3, "name": "Gama", "syndic_profit_percentage": None}],
        products=[{"id": 10, "name": "Suco", "purchase_price": D("3.00"), "sale_price": D("5.00")},
                  {"id": 11, "name": "Bolo", "purchase_price": D("4.50"), "sale_price": D("6.00")}],
        users=[{"id": 7, "name": "Ana", "cpf": "1", "email": "a@x.io", "wallet_balance": D("0")}],
        shop_orders=[
            {"id": 100, "user_id": 7, "condo_id": 1, "total_amount": D("14.00"), "status": "paid",
             "created_at": ts(2025, 6, 29, 12)},
            {"id": 101, "user_id": 7, "condo_id": 1, "total_amount": D("99.00"), "status": "pending",
             "created_at": ts(2025, 6, 29, 13)},
            {"id": 102, "user_id": 7, "condo_id": 3, "total_amount": D("0.00"), "status": "paid",
             "created_at": ts(2025, 6, 29, 14)},
        ],
        order_items=[
            {"id": 1, "order_id": 100, "product_id": 10, "quantity": 2, "price_at_purchase": D("5.00")},
            {"id": 2, "order_id": 100, "product_id": 11, "quantity": 1, "price_at_purchase": D("4.00")},
            {"id": 3, "order_id": 101, "product_id": 10, "quantity": 9, "price_at_purchase": D("5.00")},
            # a line whose product no longer exists is left out
            {"id": 4, "order_id": 100, "product_id": 99, "quantity": 1, "price_at_purchase": D("1.00")},
        ],
    )


def test_profit_report_worked_example(spark):
    rows = {r.id: r for r in sales.profit_report(spark, small_shop(spark)).collect()}
    a = rows[1]
    assert (a.gross_revenue, a.cost_of_goods_sold, a.net_revenue) == (D("14.00"), D("10.50"), D("3.50"))
    assert a.syndic_commission == D("0.350000")
    assert rows[2].gross_revenue == 0 and rows[2].syndic_commission == 0
    assert rows[3].net_revenue == 0 and rows[3].syndic_commission == 0


def test_sales_summary_counts_headers_once(spark):
    rows = {r.condo_id: r for r in sales.sales_summary(spark, small_shop(spark)).collect()}
    assert rows[1].total_revenue == D("14.00") and rows[1].total_orders == 1
    assert rows[1].total_net_profit == D("3.50")
    assert rows[3].total_orders == 1 and rows[3].total_net_profit == 0
    assert rows[2].total_orders == 0


def test_sales_log_drops_orders_without_lines(spark):
    rows = sales.sales_log(spark, small_shop(spark)).collect()
    assert [r.id for r in rows] == [100]
    assert [i.product_name for i in rows[0].items] == ["Suco", "Bolo"]
    assert rows[0].position == 1 and rows[0].page == 1


def test_sales_log_with_missing_sites_and_times_and_repeated_rows(spark):
    user = {"id": 1, "name": "Ana", "cpf": "1", "email": "a@example.com", "wallet_balance": D(0)}
    orders = [{"id": n, "user_id": buyer, "condo_id": site, "total_amount": D(2), "status": "paid", "created_at": when}
              for n, buyer, site, when in ((1, 1, 7, ts(2025, 7, 1)), (2, 1, 7, None), (3, 1, None, None), (4, None, 7, None), (5, 9, 7, None), (6, 1, 7, ts(2025, 7, 2)))]
    lines = [{"id": n, "order_id": n, "product_id": 1, "quantity": 1, "price_at_purchase": D(2)} for n in range(1, 7)]
    shop = shop_of(spark, users=[user] * 2, shop_orders=[*orders, orders[0]], order_items=lines,
                   products=[{"id": 1, "name": "Suco", "purchase_price": D(1), "sale_price": D(2)}])
    got = sorted((r.id, r.condo_id, r.position) for r in sales.sales_log(spark, shop).collect() for _ in r["items"])
    # A buyer stored twice gives an order twice at its place; an order stored twice takes two places.
    assert got[-2:] == [(6, 7, 2)] * 2 and got[:-2] == [(1, 7, 3)] * 2 + [(1, 7, 4)] * 2 + [(2, 7, 1)] * 2 + [(3, None, 1)] * 2


def _duck(data_dir, sf):
    con = duckdb.connect()
    for t in ["condominiums", "shop_orders", "order_items", "products", "users"]:
        con.execute(f"create view {t} as select * from '{data_dir}/{sf}/{t}.parquet'")
    return con


def test_profit_report_matches_sql(spark, data_dir):
    got = sorted(tuple(r) for r in sales.profit_report(spark, f"{data_dir}/sf0.01").collect())
    want = sorted(tuple(r) for r in _duck(data_dir, "sf0.01").execute(sales.PROFIT_REPORT_SQL).fetchall())
    assert got == want


def test_sales_summary_matches_sql(spark, data_dir):
    got = sorted(tuple(r) for r in sales.sales_summary(spark, f"{data_dir}/sf0.01").collect())
    want = sorted(tuple(r) for r in _duck(data_dir, "sf0.01").execute(sales.SALES_SUMMARY_SQL).fetchall())
    assert got == want


def test_daily_sales_is_zero_filled(spark):
    rows = sorted(sales.daily_sales(spark, small_shop(spark)).collect(), key=lambda r: r.position)
    assert [r.label for r in rows] == ["23/06", "24/06", "25/06", "26/06", "27/06", "28/06", "29/06"]
    assert rows[-1].revenue == D("14.00") and rows[0].revenue == 0


def test_today_and_growth(spark):
    shop = small_shop(spark)
    t = sales.today_sales(spark, shop).collect()[0]
    assert (t.revenue_today, t.orders_today) == (D("14.00"), 2)
    g = sales.user_growth(spark, shop).collect()[0]
    assert g.total_users == 1


def test_sales_reports_of_chosen_sites_times_and_pages(spark, data_dir):
    shop = Shop(spark, path=f"{data_dir}/sf0.001")
    whole = sales.sales_log(spark, shop).collect()
    site = max({r.condo_id for r in whole}, key=lambda c: sum(r.condo_id == c for r in whole))
    since, until = ts(2025, 3, 1), ts(2025, 5, 1)
    chosen = [r for r in whole if r.condo_id == site and since <= r.created_at <= until]
    chosen.sort(key=lambda r: r.position)
    got = sorted(sales.sales_log(spark, shop, [site], since, until, page=2, page_size=7).collect(), key=lambda r: r.position)
    assert [r.id for r in got] == [r.id for r in chosen[7:14]] and [r.position for r in got] == list(range(8, 15))
    (total,) = sales.sales_summary(spark, shop, [site], since, until).collect()
    orders = shop.shop_orders.where(f"condo_id = {site} and status = 'paid'").collect()
    amounts = [r.total_amount for r in orders if r.created_at and since <= r.created_at <= until]
    assert (total.condo_id, total.total_orders, total.total_revenue) == (site, len(amounts), sum(amounts))


def test_report_holds_every_page(spark, data_dir):
    shop = Shop(spark, path=f"{data_dir}/sf0.001")
    documents = export.export_report(spark, shop).collect()
    log = {(r.condo_id, r.page): [] for r in documents if r.kind == "sales"}
    for r in documents:
        if r.kind == "sales":
            held = json.loads(r.document)
            assert held["pagination"]["current_page"] == r.page <= held["pagination"]["total_pages"] and len(held["log"]) <= 10
            log[r.condo_id, r.page] = [x["id"] for x in held["log"]]
    want = {}
    for r in sorted(sales.sales_log(spark, shop).collect(), key=lambda r: r.position):
        want.setdefault((r.condo_id, r.page), []).append(r.id)
    assert log == want
    sites = [json.loads(r.document) for r in documents if r.kind == "site"]
    assert len(sites) == shop.condominiums.count() and any(s["stock"]["insights"]["top_sellers"] for s in sites)
    assert [json.loads(r.document)["chart"][-1]["label"] for r in documents if r.kind == "dashboard"] == ["29/06"]
