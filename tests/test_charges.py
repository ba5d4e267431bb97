"""Charges, card orders and door openings, worked out by hand (people, carts and payments are made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal as D

from shop_frames import shop_of, ts
from vitrine.operators import charges


def _card(rid, minute, items):
    body = {"items": items, "condoId": 3, "fridgeId": "F3", "user": {"id": 1, "email": "a@ex.io", "cpf": "1"}, "token": "t", "payment_method_id": "visa"}
    return {"request_id": rid, "received_at": ts(2025, 7, 1, 12, minute), "http_method": "POST", "path": "/api/orders/create-card", "user_id": 1, "body": json.dumps(body)}


def test_one_answer_pays_one_card_order(spark):
    items = [{"id": 4, "name": "Suco", "quantity": 2, "sale_price": 3.5}, {"id": 5, "name": "Bolo", "quantity": 1, "sale_price": 1}]
    answer = {"payment_id": "g1", "status": "approved", "answered_at": ts(2025, 7, 3)}
    shop = shop_of(spark, api_requests=[_card(1, 1, items), _card(2, 2, items), _card(3, 3, items), _card(3, 3, items)],
                   card_outcomes=[{"request_id": 2, **answer}, {"request_id": 2, **answer}, {"request_id": 3, "payment_id": "g2", "status": "rejected"},
                                  {"request_id": 9, "payment_id": "g3", "status": "approved"}],
                   shop_orders=[{"id": 70, "user_id": 1, "condo_id": 3, "total_amount": D("1"), "status": "paid"}],
                   inventory=[{"id": 1, "product_id": 4, "condo_id": 3, "quantity": 10}], unlock_commands=[{"id": 8, "fridge_id": "F1"}])
    got = {r.request_id: (r.decision, r.payment_id, r.total) for r in charges.card_orders(spark, shop).collect()}
    assert got == {1: ("discarded", None, D("8.00")), 2: ("paid", "g1", D("8.00")), 3: ("discarded", "g2", D("8.00"))}
    tables = charges.card_effects(shop)
    (order,) = tables["shop_orders"].where("id > 70").collect()
    assert (order.status, order.payment_method, order.payment_gateway_id, order.total_amount, order.fridge_id) == ("paid", "card", "g1", D("8.00"), "F3")
    assert {(r.order_id, r.product_id, r.quantity) for r in tables["order_items"].collect()} == {(order.id, 4, 2), (order.id, 5, 1)}
    assert [r.quantity for r in tables["inventory"].collect()] == [8]
    assert sorted(r.fridge_id for r in tables["unlock_commands"].collect()) == ["F1", "F3"]


def test_invoice_charge_has_the_interest_of_its_day(spark):
    def ask(rid, user, *when):
        return {"request_id": rid, "received_at": ts(2025, 7, *when), "http_method": "POST", "path": "/api/credit/pay-invoice", "user_id": user}

    user = {"cpf": "1", "email": "e", "name": "Ana Paula Reis", "wallet_balance": D("0")}
    shop = shop_of(spark, users=[{"id": 1, "credit_used": D("20"), **user}, {"id": 2, **user}],
                   credit_invoices=[{"id": 1, "user_id": 1, "amount": D("100"), "due_date": dt.date(2025, 6, 30), "status": "late"},
                                    {"id": 2, "user_id": 1, "amount": D("40"), "due_date": dt.date(2025, 7, 4), "status": "open"},
                                    {"id": 3, "user_id": 1, "amount": D("7"), "due_date": dt.date(2025, 1, 1), "status": "paid"},
                                    {"id": 4, "user_id": 1, "amount": D("10"), "status": "open"}],
                   # 01:00 UTC is still the day before at the shop.
                   api_requests=[ask(1, 1, 1, 12), ask(2, 1, 6, 12), ask(3, 1, 1, 1), ask(4, 2, 6, 12), ask(5, 99, 6, 12)])
    got = {r.request_id: (r.amount, r.payer_first_name, r.payer_last_name) for r in charges.payment_requests(spark, shop).collect()}
    # 170 owed and 17 fee; 2.5 a day since 30 June, and 1 a day since 4 July.
    assert {i: x[0] for i, x in got.items()} == {1: D("189.50"), 2: D("204.00"), 3: D("187.00")} and got[1][1:] == ("Ana", "Paula Reis")
