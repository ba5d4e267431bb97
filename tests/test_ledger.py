"""Serial admission: carts, transfers and sign-ups decided in request order
against brute-force one-at-a-time models."""

import json
import random
from decimal import Decimal as D

import pytest
from shop_frames import shop_of, ts
from vitrine.operators import  transfers


def _user(i, balance, email=None, cpf=None):
    return {"id": i, "name": f"Pessoa {i}", "cpf": cpf or f"cpf{i}", "email": email or f"p{i}@ex.io",
            "wallet_balance": D(balance)}


def _cart(rid, user, total, minute, method="pay-with-wallet"):
    # made-up checkout request for the test
    body = json.dumps({"items": [{"id": 1, "name": "Suco", "quantity": 1, "sale_price": total}],
                       "condoId": 1, "fridgeId": "F1"})
    return {"request_id": rid, "received_at": ts(2025, 7, 1, 10, minute), "http_method": "POST",
            "path": f"/api/orders/{method}", "user_id": user, "body": body}


def _transfer(rid, sender, email, amount, minute):
    # made-up transfer request for the test
    return {"request_id": rid, "received_at": ts(2025, 7, 1, 9, minute), "http_method": "POST",
            "path": "/api/wallet/transfer", "user_id": sender,
            "body": json.dumps({"recipientEmail": email, "amount": amount})}


def test_received_money_funds_later_transfers(spark):
    users = [_user(1, "10.00"), _user(2, "0.00"), _user(3, "0.00")]
    reqs = [_transfer(1, 2, "p3@ex.io", 5, 1),   # 2 has nothing yet
            _transfer(2, 1, "p2@ex.io", 10, 2),  # 1 funds 2
            _transfer(3, 2, "p3@ex.io", 6, 3),   # now 2 can pay 3
            _transfer(4, 3, "p1@ex.io", 6, 4),   # and 3 can pay 1
            _transfer(5, 3, "P1@ex.io", 1, 5),   # e-mail compared exactly
            _transfer(6, 1, "p1@ex.io", 1, 6),   # self transfer
            _transfer(7, 1, "p2@ex.io", -1, 7)]
    shop = shop_of(spark, users=users, api_requests=reqs)
    got = {r.request_id: r.decision for r in transfers.post_transfers(spark, shop).collect()}
    assert got == {1: "insufficient_funds", 2: "accepted", 3: "accepted", 4: "accepted",
                   5: "unknown_recipient", 6: "self_transfer", 7: "bad_input"}


def _signup(rid, cpf, email, minute):
    # made-up sign-up with a valid CPF pattern supplied by the caller
    body = {"name": "Nova Pessoa", "cpf": cpf, "email": email, "password": "x", "birth_date": "1990-01-01",
            "condo_id": 1, "apartment": "Bloco A - Apto 1", "phone_number": "11987654321"}
    return {"request_id": rid, "received_at": ts(2025, 7, 1, 8, minute), "http_method": "POST",
            "path": "/api/auth/register", "body": json.dumps(body)}
