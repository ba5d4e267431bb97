"""Ledger views and promotions, worked out by hand (people, orders and products are made up for the tests)."""

from decimal import Decimal as D

from shop_frames import shop_of, ts
from vitrine.operators import catalog, wallet


def _ledger_shop(spark):
    def row(i, user, kind, order, day):
        return {"id": i, "user_id": user, "type": kind, "amount": D("5"), "related_order_id": order, "created_at": ts(2025, 6, day)}

    return shop_of(
        spark,
        wallet_transactions=[row(1, 1, "purchase", 50, 1), row(2, 1, "deposit", None, 3), row(3, 1, "credit_purchase", 51, 2),
                             row(4, 2, "purchase", 50, 1), row(5, 2, "purchase", 99, 1), row(6, 2, "deposit", 50, 1)],
        shop_orders=[{"id": i, "user_id": 1, "condo_id": 1, "total_amount": D("5"), "status": "paid"} for i in (50, 51)],
        order_items=[{"id": 8, "order_id": 50, "product_id": 4, "quantity": 2, "price_at_purchase": D("1")},
                     {"id": 7, "order_id": 50, "product_id": 6, "quantity": 1, "price_at_purchase": D("3")}],
        products=[{"id": 4, "name": "Suco", "purchase_price": D("1"), "sale_price": D("1")}])


def test_history_nests_items_under_purchases(spark):
    got = {(r.user_id, r.position): (r.id, r["items"] if r["items"] is None else [(x.product_name, x.quantity) for x in r["items"]])
           for r in wallet.user_history(spark, _ledger_shop(spark)).collect()}
    items = [(None, 1), ("Suco", 2)]
    assert got == {(1, 1): (2, None), (1, 2): (3, []), (1, 3): (1, items), (2, 1): (6, None), (2, 2): (5, []), (2, 3): (4, items)}


def test_receipts_tell_whose_order_it_was(spark):
    got = {r.id: (r.user_id, r.item_count, r.order_owner_matches) for r in wallet.transaction_receipts(spark, _ledger_shop(spark)).collect()}
    assert got == {1: (1, 2, True), 2: (1, None, None), 3: (1, 0, True), 4: (2, 2, False), 5: (2, 0, None), 6: (2, None, False)}


def test_promotions_rotate_once_a_day(spark):
    now, price = ts(2025, 6, 30, 2), {"purchase_price": D("1"), "sale_price": D("2")}
    products = [{"id": i, "name": f"P{i}", **price} for i in range(1, 9)]
    products[0] |= {"promotion_start_date": ts(2025, 6, 1), "promotion_end_date": ts(2025, 6, 2), "promotional_price": D("1.50")}
    products[1] |= {"promotion_start_date": ts(2025, 6, 29), "promotion_end_date": ts(2025, 7, 9)}
    stock = [{"id": i, "product_id": i, "condo_id": 1, "quantity": 0 if i > 6 else 3} for i in range(1, 9)]
    shop = shop_of(spark, products=products, inventory=stock + [{"id": 20, "product_id": 3, "condo_id": 2, "quantity": 1}])
    picks = [[r.product_id for r in sorted(catalog.pick_promotions(spark, shop, seed).collect())] for seed in (1, 1, 2, 3, 4)]
    assert picks[0] == picks[1] and len({tuple(p) for p in picks}) > 1
    assert all(len(set(p)) == 3 and set(p) <= {3, 4, 5, 6} for p in picks)
    rows = {r.id: r for r in catalog.rotate_promotions(spark, shop, as_of=now).collect()}
    new = {i for i, r in rows.items() if r.action == "picked"}
    assert len(rows) == 8 and len(new) == 3 and new <= {1, 3, 4, 5, 6}
    assert all((rows[i].promotion_start_date, rows[i].promotion_end_date) == (now, ts(2025, 7, 1, 2)) for i in new)
    assert rows[1].promotional_price == D("1.50") and (1 in new or (rows[1].action, rows[1].promotion_end_date) == ("cleared", None))
    assert (rows[2].action, rows[2].promotion_end_date) == ("unchanged", ts(2025, 7, 9))
