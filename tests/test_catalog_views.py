import json
from decimal import Decimal as D

from shop_frames import shop_of, ts
from vitrine.operators import catalog, intake


def _p(i, name, category=None, **kw):
    row = {"id": i, "name": name, "purchase_price": D("1.00"), "sale_price": D("3.00"), "category": category}
    row.update(kw)
    return row


def test_search_is_case_insensitive_accent_sensitive_and_ranked(spark):
    products = [_p(1, "Refri Cola"), _p(2, "REFRIGERANTE"), _p(3, "Água"), _p(4, "refri zero"), _p(5, "R_fri"),
                _p(6, "Refri 100%")]
    inventory = [{"id": i, "product_id": i, "condo_id": 1, "quantity": 0 if i == 4 else 2} for i in range(1, 7)]
    shop = shop_of(spark, products=products, inventory=inventory)
    got = [(r.rank, r.name) for r in sorted(catalog.search_products(spark, shop, q="refri").collect(),
                                            key=lambda r: r.rank)]
    assert got == [(1, "REFRIGERANTE"), (2, "Refri 100%"), (3, "Refri Cola")]
    wild = {r.name for r in catalog.search_products(spark, shop, q="r_fri").collect()}
    assert wild == {"REFRIGERANTE", "R_fri", "Refri 100%", "Refri Cola"}
    assert {r.name for r in catalog.search_products(spark, shop, q="agua").collect()} == set()


def test_catalog_groups_keep_raw_categories(spark):
    promo = {"promotional_price": D("2.00"), "promotion_start_date": ts(2025, 6, 1),
             "promotion_end_date": ts(2025, 7, 1)}
    products = [_p(1, "B", "Bebidas"), _p(2, "A", "Bebidas"), _p(3, "C", "Bebidas", **promo), _p(4, "D", "bebidas "),
                _p(5, "E", None), _p(6, "F", ""), _p(7, "G", "Outros")]
    inventory = [{"id": i, "product_id": i, "condo_id": 1, "quantity": -1 if i == 2 else 0} for i in range(1, 8)]
    shop = shop_of(spark, products=products, inventory=inventory)
    rows = catalog.catalog_by_category(spark, shop).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.category_group, []).append((r.position, r.name))
    assert sorted(groups["Bebidas"]) == [(1, "C"), (2, "A"), (3, "B")]
    assert groups["bebidas "] == [(1, "D")]
    assert sorted(groups["Outros"]) == [(1, "F"), (2, "G"), (3, "E")]


def test_cart_texts_are_cut_as_the_checkout_cuts_them(spark):
    long_name = "Produto " + "x" * 300
    # made-up checkout request
    body = {"items": [{"id": 1, "name": long_name, "quantity": 2, "sale_price": 1.5},
                      {"id": 2, "name": "Suco", "quantity": 1, "sale_price": 4}],
            "condoId": 9, "fridgeId": "F"}
    req = {"request_id": 1, "received_at": ts(2025, 7, 1), "http_method": "POST",
           "path": "/api/orders/pay-with-wallet", "user_id": 1, "body": json.dumps(body)}
    (row,) = intake.cart_summaries(spark, shop_of(spark, api_requests=[req])).collect()
    assert row.total == D("7.00")
    assert len(row.ledger_text) == len("Compra ") + 255 and row.ledger_text.endswith("...")
    assert row.charge_text.startswith("[Condomínio] 2x Produto ") and len(row.charge_text) == 255
