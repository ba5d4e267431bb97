"""Change jobs over small hand-built request logs (all requests, payments and
people here are made up for the tests)."""

import json
import random
from decimal import Decimal as D

import pytest
from shop_frames import shop_of, ts
from vitrine.operators import admin, intake, tickets


def _req(rid, method, path, minute, body=None, user=None, admin_id=None, query=None):
    return {"request_id": rid, "received_at": ts(2025, 7, 1, 12, minute), "http_method": method, "path": path,
            "user_id": user, "admin_id": admin_id, "query": query,
            "body": body if body is None or isinstance(body, str) else json.dumps(body)}


def _user(i, **kw):
    row = {"id": i, "name": f"P {i}", "cpf": f"c{i}", "email": f"p{i}@ex.io", "wallet_balance": D("0")}
    row.update(kw)
    return row


def test_deposit_rules_by_channel(spark):
    reqs = [_req(1, "POST", "/api/wallet/deposit", 1, {"amount": 0.5}, user=1),
            _req(2, "POST", "/api/wallet/deposit", 2, {"amount": "20"}, user=1),
            _req(3, "POST", "/api/wallet/deposit-card", 3, {"amount": 5, "token": "", "cardholderName": "A",
                                                             "cardholderCpf": "1"}, user=1),
            _req(4, "POST", "/api/admin/users/7/add-balance", 4, {"amount": "-10.005", "reason": "x"}, admin_id=1),
            _req(5, "POST", "/api/admin/users/7/add-balance", 5, {"amount": "0"}, admin_id=1),
            _req(6, "POST", "/api/admin/users/7/add-balance", 6, '{"amount": "1', admin_id=1),
            _req(7, "POST", "/api/wallet/deposit", 7, {"amount": "dez"}, user=1)]
    got = {r.request_id: (r.channel, r.user_id, r.amount, r.reason)
           for r in intake.validate_deposits(spark, shop_of(spark, api_requests=reqs)).collect()}
    assert got == {1: ("pix", 1, D("0.50"), "bad_amount"), 2: ("pix", 1, D("20.00"), None),
                   3: ("card", 1, D("5.00"), "missing_card"), 4: ("admin", 7, D("-10.01"), None),
                   5: ("admin", 7, D("0.00"), "bad_amount"), 6: ("admin", 7, None, "bad_json"),
                   7: ("pix", 1, None, "bad_amount")}


def _hook(rid, minute, payment_id=None, query=None, body=None):
    b = body if body is not None else {"type": "payment", "data": {"id": payment_id}}
    return _req(rid, "POST", "/api/webhooks/mercadopago", minute, b, query=query)


def _pay(pid, ref, amount="10.00", status="approved"):
    return {"payment_id": pid, "status": status, "external_reference": ref, "transaction_amount": D(amount),
            "date_created": ts(2025, 7, 1)}


def test_site_edits_and_deletions(spark):
    edit = {"name": "Novo", "address": None, "syndic_contact": "", "syndic_profit_percentage": "7.5",
            "fridge_id": "F9"}
    reqs = [_req(1, "PUT", "/api/admin/condominiums/1", 1, {"name": "Velho"}),
            _req(2, "PUT", "/api/admin/condominiums/1", 2, edit),
            _req(3, "PUT", "/api/admin/condominiums/5", 3, edit),
            _req(4, "DELETE", "/api/admin/condominiums/2", 4), _req(5, "DELETE", "/api/admin/condominiums/2", 5),
            _req(6, "DELETE", "/api/admin/condominiums/1", 6), _req(7, "DELETE", "/api/admin/condominiums/8", 7)]
    shop = shop_of(spark, api_requests=reqs,
                   condominiums=[{"id": 1, "name": "A", "address": "Rua 1", "syndic_name": "S"},
                                 {"id": 2, "name": "B"}],
                   users=[_user(1, condo_id=1)],
                   inventory=[{"id": 1, "product_id": 1, "condo_id": 2, "quantity": 1},
                              {"id": 2, "product_id": 2, "condo_id": 2, "quantity": 1}])
    sites = {r.id: r for r in admin.upsert_sites(spark, shop).collect()}
    a = sites[1]
    assert a.edited and a.name == "Novo" and a.address is None and a.syndic_name is None
    assert a.syndic_contact == "" and a.syndic_profit_percentage == D("7.50") and a.fridge_id == "F9"
    assert not sites[2].edited and sites[2].name == "B"
    got = {r.request_id: (r.outcome, r.inventory_rows_removed) for r in admin.delete_sites(spark, shop).collect()}
    assert got == {4: ("deleted", 2), 5: ("unknown", 0), 6: ("in_use", 0), 7: ("unknown", 0)}


def test_stock_counts_last_one_wins(spark):
    reqs = [_req(1, "POST", "/api/admin/inventory", 1, {"condo_id": 1, "product_id": 1, "quantity": 5}),
            _req(2, "POST", "/api/admin/inventory", 2, {"condo_id": 1, "product_id": 1, "quantity": 7}),
            _req(3, "POST", "/api/admin/inventory", 3, {"condo_id": 1, "product_id": 2, "quantity": "3"}),
            _req(4, "POST", "/api/admin/inventory", 4, {"condo_id": 1, "product_id": 9, "quantity": 3}),
            _req(5, "POST", "/api/admin/inventory", 5, {"condo_id": 1, "product_id": 2, "quantity": 1.5})]
    shop = shop_of(spark, api_requests=reqs, condominiums=[{"id": 1, "name": "A"}],
                   products=[{"id": p, "name": f"P{p}", "purchase_price": D("1"), "sale_price": D("2")}
                             for p in (1, 2, 3)],
                   inventory=[{"id": 1, "product_id": 1, "condo_id": 1, "quantity": 0, "last_updated": ts(2025, 1, 1)},
                              {"id": 2, "product_id": 3, "condo_id": 1, "quantity": 4, "last_updated": ts(2025, 1, 1)}])
    got = {(r.condo_id, r.product_id): (r.quantity, r.source, r.last_updated)
           for r in admin.upsert_inventory(spark, shop).collect()}
    assert got == {(1, 1): (7, "updated", ts(2025, 1, 1)), (1, 2): (3, "inserted", ts(2025, 7, 1, 12, 3)),
                   (1, 3): (4, "unchanged", ts(2025, 1, 1))}


def test_ticket_reads_and_deletes(spark):
    reqs = [_req(1, "POST", "/api/user/tickets/1/read", 1, user=5), _req(2, "POST", "/api/user/tickets/1/read", 2, user=5),
            _req(3, "POST", "/api/user/tickets/2/read", 3, user=6),  # not the owner
            _req(4, "DELETE", "/api/admin/tickets/3", 4, admin_id=1)]
    shop = shop_of(spark, api_requests=reqs,
                   user_tickets=[{"id": 1, "user_id": 5, "is_read": True, "read_at": ts(2025, 6, 1)},
                                 {"id": 2, "user_id": 5, "is_read": False}, {"id": 3, "user_id": 5, "is_read": None}])
    got = {r.id: (r.is_read, r.read_at, r.changed) for r in tickets.apply_ticket_events(spark, shop).collect()}
    assert got == {1: (True, ts(2025, 7, 1, 12, 2), True), 2: (False, None, False)}


def test_toggles_and_withdrawals(spark):
    reqs = [_req(1, "POST", "/api/admin/users/1/toggle-status", 1), _req(2, "POST", "/api/admin/users/2/toggle-status", 2),
            _req(3, "POST", "/api/admin/users/2/toggle-status", 3), _req(4, "POST", "/api/admin/users/3/toggle-status", 4),
            _req(5, "POST", "/api/admin/users/9/toggle-status", 5),
            _req(6, "POST", "/api/admin/central-cashier/withdraw", 6, {"amount": "-20", "type": "net_profit"}),
            _req(7, "POST", "/api/admin/central-cashier/withdraw", 7, {"amount": 0, "type": "net_profit"}),
            _req(8, "POST", "/api/admin/central-cashier/withdraw", 8, {"amount": "5", "type": "Net_profit"})]
    shop = shop_of(spark, api_requests=reqs, users=[_user(1, is_active=None), _user(2, is_active=True),
                                                    _user(3, is_active=True)])
    got = {r.user_id: (r.toggles, r.is_active_after) for r in admin.toggle_users(spark, shop).collect()}
    assert got == {1: (1, True), 2: (2, True), 3: (1, False)}
    w = {r.request_id: r.decision for r in admin.record_withdrawals(spark, shop).collect()}
    assert w == {6: "accepted", 7: "bad_amount", 8: "bad_type"}


def test_lookups_by_each_key(spark):
    from vitrine.operators.residents import lookup_users_by
    users = shop_of(spark, users=[_user(1, is_active=None), _user(2, is_active=True)]).users
    keys = spark.createDataFrame([("c1",), ("c2",), ("C1",)], "cpf string")
    got = {r.cpf: (r.found, r.blocked) for r in lookup_users_by(users, keys, "cpf").collect()}
    assert got == {"c1": (True, True), "c2": (True, False), "C1": (False, None)}
    emails = spark.createDataFrame([("p2@ex.io",), ("P2@ex.io",)], "email string")
    got = {r.email: (r.found, r.id) for r in lookup_users_by(users, emails, "email").collect()}
    assert got == {"p2@ex.io": (True, 2), "P2@ex.io": (False, None)}


def test_bodies_are_read_whole_and_items_must_be_a_list(spark):
    cart = {"items": [{"id": 1, "quantity": 2, "sale_price": 3}], "condoId": 1, "fridgeId": "F"}
    text = json.dumps(cart)
    bodies = [text, text + " \n", text + " more", text + "}", text + "]", text + ", {}", text + ', "a": 1',
              json.dumps(cart | {"items": json.dumps(cart["items"])}), json.dumps(cart | {"items": {"id": 1}})]
    reqs = [_req(k, "POST", "/api/orders/pay-with-wallet", k, body, user=1) for k, body in enumerate(bodies)]
    got = {r.request_id: (r.reject_reason, r.product_id, r.quantity)
           for r in intake.ingest_carts(spark, shop_of(spark, api_requests=reqs)).collect()}
    read, bad, none = (None, 1, 2), ("bad_json", None, None), ("no_items", None, None)
    assert got == dict(enumerate([read, read, bad, bad, bad, bad, bad, none, none]))
