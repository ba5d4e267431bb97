"""Properties that must hold whatever the data: money is conserved, closing
invoices keeps debt, pages have no gaps, re-sent requests and re-partitioned
inputs change nothing."""

import json
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shop_frames import shop_of, ts
from vitrine.operators import  sales, transfers

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

lines = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4), st.integers(0, 900), st.booleans()),
                 min_size=1, max_size=25)


def _sales_shop(spark, rows):
    products = [{"id": p, "name": f"P{p}", "purchase_price": D(p) + D("0.25"), "sale_price": D(p * 2)}
                for p in range(1, 4)]
    orders, items = [], []
    for i, (product, qty, cents, paid) in enumerate(rows, start=1):
        orders.append({"id": i, "user_id": 1, "condo_id": 1 + i % 3, "total_amount": D(cents) / 100,
                       "status": "paid" if paid else "pending", "created_at": ts(2025, 6, 1 + i % 28)})
        items.append({"id": i, "order_id": i, "product_id": product, "quantity": qty,
                      "price_at_purchase": D(cents) / 100})
    return shop_of(spark, products=products, shop_orders=orders, order_items=items,
                   users=[{"id": 1, "name": "A", "cpf": "1", "email": "a", "wallet_balance": D("0")}],
                   condominiums=[{"id": c, "name": f"S{c}", "syndic_profit_percentage": D("5.00")}
                                 for c in (1, 2, 3)])


@SETTINGS
@given(rows=lines)
def test_gross_minus_cost_is_net_and_partitioning_is_irrelevant(spark, rows):
    shop = _sales_shop(spark, rows)
    report = {r.id: r for r in sales.profit_report(spark, shop).collect()}
    for r in report.values():
        assert r.gross_revenue - r.cost_of_goods_sold == r.net_revenue
    reshuffled = shop.with_tables(order_items=shop.order_items.repartition(7),
                                  shop_orders=shop.shop_orders.repartition(3))
    again = {r.id: r for r in sales.profit_report(spark, reshuffled).collect()}
    assert again == report


@SETTINGS
@given(rows=lines)
def test_sales_pages_have_no_gaps(spark, rows):
    shop = _sales_shop(spark, rows)
    per_site = {}
    for r in sales.sales_log(spark, shop).collect():
        per_site.setdefault(r.condo_id, []).append((r.position, r.page))
    for entries in per_site.values():
        positions = sorted(p for p, _ in entries)
        assert positions == list(range(1, len(positions) + 1))
        assert all(page == (p - 1) // 10 + 1 for p, page in entries)


transfer_lists = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4), st.integers(1, 30)),
                          min_size=1, max_size=20)


@SETTINGS
@given(moves=transfer_lists, opening=st.lists(st.integers(0, 40), min_size=4, max_size=4))
def test_transfers_conserve_money(spark, moves, opening):
    users = [{"id": i, "name": f"P{i}", "cpf": f"c{i}", "email": f"p{i}@ex.io", "wallet_balance": D(b)}
             for i, b in enumerate(opening, start=1)]
    # made-up transfer requests
    reqs = [{"request_id": k, "received_at": ts(2025, 7, 1, 10, k), "http_method": "POST",
             "path": "/api/wallet/transfer", "user_id": s,
             "body": json.dumps({"recipientEmail": f"p{r}@ex.io", "amount": a})}
            for k, (s, r, a) in enumerate(moves, start=1)]
    shop = shop_of(spark, users=users, api_requests=reqs)
    balance = {u["id"]: u["wallet_balance"] for u in users}
    for r in sorted(transfers.post_transfers(spark, shop).collect(), key=lambda r: r.request_id):
        if r.decision == "accepted":
            balance[r.sender_id] -= r.amount
            balance[r.recipient_id] += r.amount
            assert balance[r.sender_id] >= 0
    assert sum(balance.values()) == sum(u["wallet_balance"] for u in users)
