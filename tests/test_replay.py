"""The replay of a request log publishes tables that agree with each other
(all people, payments and requests are made up for the tests)."""

import json
from decimal import Decimal as D

from shop_frames import shop_of, ts
from vitrine.operators import intake, stock
from vitrine.operators.transfers import post_transfers
from vitrine.plans.replay import replay_tables
from vitrine.sources import requests


def _req(rid, path, body, user=None, admin=None, method="POST"):
    return {"request_id": rid, "received_at": ts(2025, 7, 1, 10 + rid // 3600, rid // 60 % 60, rid % 60), "user_id": user,
            "admin_id": admin, "http_method": method, "path": path, "body": json.dumps(body)}


def _user(i, balance, **kw):
    return {"id": i, "name": f"Pessoa {i}", "cpf": f"c{i}", "email": f"p{i}@ex.io", "wallet_balance": D(balance)} | kw


def _transfer(rid, sender, recipient, amount):
    return _req(rid, "/api/wallet/transfer", {"recipientEmail": f"p{recipient}@ex.io", "amount": amount}, user=sender)


def _cart(rid, user, price, lines=1):
    items = [{"id": 1, "name": "Suco", "quantity": 1, "sale_price": price}] * lines
    return _req(rid, "/api/orders/pay-with-wallet", {"items": items, "condoId": 1, "fridgeId": "F1"}, user=user)


def test_money_orders_and_unlocks_follow_one_set_of_decisions(spark):
    shop = shop_of(
        spark, users=[_user(1, "0.00"), _user(2, "5.00"), _user(3, "0.00")],
        condominiums=[{"id": 1, "name": "Alfa"}], products=[{"id": 1, "name": "Suco"}],
        inventory=[{"id": 1, "condo_id": 1, "product_id": 1, "quantity": 5}],
        shop_orders=[{"id": 100, "user_id": 3, "condo_id": 1, "total_amount": D("3"), "status": "pending",
                      "payment_method": "pix", "fridge_id": "F2"}],
        gateway_payments=[{"payment_id": "p1", "status": "approved", "external_reference": "100",
                           "transaction_amount": D("3.00")}],
        api_requests=[_req(1, "/api/admin/users/1/add-balance", {"amount": "10", "reason": "x"}, admin=1),
                      _cart(2, 1, 8), _cart(3, 1, 8), _transfer(4, 2, 3, 5), _transfer(5, 3, 1, 4),
                      _req(6, "/api/webhooks/mercadopago", {"type": "payment", "data": {"id": "p1"}})])
    out = replay_tables(shop)
    # 5.00 stored and 10.00 deposited, less 8.00 spent
    assert {u.id: u.wallet_balance for u in out["users"].collect()} == {1: D("6.00"), 2: D("0.00"), 3: D("1.00")}
    ledger = out["wallet_transactions"].collect()
    assert len({r.id for r in ledger}) == len(ledger)
    assert sorted((r.user_id, r.type, r.amount) for r in ledger) == [
        (1, "deposit", D("10.00")), (1, "purchase", D("8.00")), (1, "transfer_in", D("4.00")),
        (2, "transfer_out", D("5.00")), (3, "transfer_in", D("5.00")), (3, "transfer_out", D("4.00"))]
    orders = {o.id: (o.status, o.payment_method) for o in out["shop_orders"].collect()}
    (bought,) = {r.related_order_id for r in ledger} - {None}
    assert orders == {100: ("paid", "pix"), bought: ("paid", "wallet")}
    assert [r.order_id for r in out["order_items"].collect()] == [bought]
    assert [r.quantity for r in out["inventory"].collect()] == [4]
    assert sorted(r.fridge_id for r in out["unlock_commands"].collect()) == ["F1", "F2"]


def test_lines_of_long_carts_have_ids_of_their_own(spark):
    shop = shop_of(spark, users=[_user(1, "9999.00")], condominiums=[{"id": 1, "name": "Alfa"}],
                   products=[{"id": 1, "name": "Suco"}], api_requests=[_cart(1, 1, 1, lines=1500), _cart(2, 1, 1, lines=1500)])
    items = replay_tables(shop)["order_items"]
    assert items.count() == items.select("id").distinct().count() == 3000


def test_money_passed_on_many_times(spark):
    # every transfer can only be paid with what the one before it brought
    shop = shop_of(spark, users=[_user(1, "5.00"), _user(2, "0.00")],
                   api_requests=[_transfer(k, 1 + (k + 1) % 2, 1 + k % 2, 5) for k in range(1, 13)])
    assert {r.decision for r in post_transfers(spark, shop).collect()} == {"accepted"}


def test_large_catalogs_are_paired_with_every_site(spark, monkeypatch):
    shop = shop_of(spark, condominiums=[{"id": i, "name": f"S{i}"} for i in range(3)],
                   products=[{"id": i, "name": f"P{i}"} for i in range(5)])
    small = sorted(map(tuple, stock.inventory_by_site(spark, shop).collect()))
    monkeypatch.setattr(stock, "MAX_BROADCAST_CATALOG", 2)
    assert sorted(map(tuple, stock.inventory_by_site(spark, shop).collect())) == small
    assert len(small) == 15


def test_request_bodies_are_checked_once_for_all_tables(spark, monkeypatch):
    checked, check = [], requests.body_status

    def counted(body):
        checked.append(body)
        return check(body)

    monkeypatch.setattr(requests, "body_status", counted)
    monkeypatch.setattr(intake, "body_status", counted)
    shop = shop_of(spark, users=[_user(1, "9.00")], condominiums=[{"id": 1, "name": "Alfa"}], products=[{"id": 1, "name": "Suco"}],
                   api_requests=[_cart(1, 1, 2), _cart(1, 1, 2), _cart(2, 1, 3)])
    out = replay_tables(shop)
    assert [u.wallet_balance for u in out["users"].collect()] == [D("4.00")]
    assert out["api_requests"].count() == 3  # the log itself keeps its copies
    assert len(checked) == 1
