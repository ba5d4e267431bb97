"""Changes made by approved payments, worked out by hand (all people, payments
and requests here are made up for the tests)."""

import json
from decimal import Decimal as D

import pytest
from shop_frames import shop_of, ts
from vitrine.operators import effects


def _hook(rid, minute, payment_id):
    return {"request_id": rid, "received_at": ts(2025, 7, 1, 12, minute), "http_method": "POST", "path": "/api/webhooks/mercadopago",
            "body": json.dumps({"type": "payment", "data": {"id": payment_id}})}


def _pay(pid, ref, amount="10.00"):
    return {"payment_id": pid, "status": "approved", "external_reference": ref, "transaction_amount": amount and D(amount), "date_created": ts(2025, 7, 1)}


@pytest.fixture(scope="module")
def shop(spark):
    user = {"name": "P", "email": "e", "credit_used": D("30")}
    return shop_of(
        spark,
        api_requests=[_hook(9, 1, "dep"), _hook(2, 2, "dep"), _hook(3, 3, "inv"), _hook(4, 4, "late"), _hook(5, 5, "order"),
                      _hook(6, 6, "again"), _hook(7, 7, "none"), _hook(8, 8, "nobody")],
        gateway_payments=[_pay("dep", "wallet_deposit_1_5"), _pay("dep", "wallet_deposit_1_5"), _pay("inv", "credit_invoice_2_5", "1.00"),
                          _pay("late", "credit_invoice_2_6"), _pay("order", "50"), _pay("again", "50"), _pay("none", "wallet_deposit_1_6", None),
                          _pay("nobody", "wallet_deposit_77_6")],
        users=[{"id": 1, "cpf": "a", "wallet_balance": D("5"), **user}, {"id": 2, "cpf": "b", "wallet_balance": D("7"), **user}],
        credit_invoices=[{"id": 1, "user_id": 2, "amount": D("20"), "status": "open"}, {"id": 2, "user_id": 2, "amount": D("9"), "status": "late"},
                         {"id": 3, "user_id": 2, "amount": D("4"), "status": "paid"}, {"id": 4, "user_id": 1, "amount": D("3"), "status": "open"}],
        shop_orders=[{"id": 50, "user_id": 1, "condo_id": 3, "total_amount": D("8"), "status": "pending", "fridge_id": "F3"}],
        order_items=[{"id": 1, "order_id": 50, "product_id": 4, "quantity": 2, "price_at_purchase": D("2")},
                     {"id": 2, "order_id": 50, "product_id": 4, "quantity": 1, "price_at_purchase": D("2")},
                     {"id": 3, "order_id": 50, "product_id": 6, "quantity": 1, "price_at_purchase": D("2")}],
        inventory=[{"id": 11, "product_id": 4, "condo_id": 3, "quantity": 2}, {"id": 12, "product_id": 4, "condo_id": 9, "quantity": 2}],
        unlock_commands=[{"id": 5, "fridge_id": "F1"}])


def test_each_payment_makes_its_changes_once(spark, shop):
    got = {(r.payment_id, r.change, r.target_id): (r.amount, r.fridge_id, r.created_at.minute) for r in effects.payment_effects(spark, shop).collect()}
    ten = D("10.00")
    assert got == {
        ("dep", "wallet", 1): (ten, None, 1), ("dep", "ledger", 1): (ten, None, 1), ("dep", "ticket", 1): (None, None, 1),
        ("inv", "credit", 2): (None, None, 3), ("inv", "ticket", 2): (None, None, 3), ("inv", "invoice", 1): (D("20.00"), None, 3),
        ("inv", "invoice", 2): (D("9.00"), None, 3), ("late", "credit", 2): (None, None, 4), ("late", "ticket", 2): (None, None, 4),
        ("order", "order", 50): (None, None, 5), ("order", "unlock", 50): (None, "F3", 5), ("order", "stock", 11): (D("3.00"), None, 5)}


def test_tables_change_once_over_two_runs(spark, shop):
    tables = effects.apply_changes(shop, effects.changes_of(effects.payment_decisions(shop), shop))
    users = {r.id: (r.wallet_balance, r.credit_used) for r in tables["users"].collect()}
    assert users == {1: (D("15.00"), D("30.00")), 2: (D("7.00"), D("0.00"))}
    assert {r.id: (r.status, r.related_payment_ref) for r in tables["credit_invoices"].collect()} == {
        1: ("paid", "inv"), 2: ("paid", "inv"), 3: ("paid", None), 4: ("open", None)}
    assert [(r.status, r.payment_gateway_id) for r in tables["shop_orders"].collect()] == [("paid", "order")]
    assert {r.id: r.quantity for r in tables["inventory"].collect()} == {11: -1, 12: 2}
    assert [(r.user_id, r.type, r.amount, r.payment_gateway_id) for r in tables["wallet_transactions"].collect()] == [(1, "deposit", D("10.00"), "dep")]
    assert sorted((r.user_id, "R$ 10.00" in r.message) for r in tables["user_tickets"].collect()) == [(1, True), (2, False), (2, False)]
    assert sorted(r.fridge_id for r in tables["unlock_commands"].collect()) == ["F1", "F3"]
    after = shop.with_tables(**{name: df for name, df in tables.items() if name != "applied_payments"})
    assert effects.payment_effects(spark, after, tables["applied_payments"]).count() == 0
