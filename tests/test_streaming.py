"""Streaming jobs equal their batch forms, across micro-batches and a restart."""

import json
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
from shop_frames import shop_of, ts
from vitrine.sources.tables import FEED_SCHEMAS, TABLE_SCHEMAS
from vitrine.streaming import payments as payment_stream


def _split_log(src, dest, parts):
    """Cut the request log into files in arrival order, as a shipper would."""
    t = pq.read_table(f"{src}/api_requests.parquet")
    n = t.num_rows
    os.makedirs(dest)
    bounds = [i * n // parts for i in range(parts + 1)]
    return [(f"{dest}/api_requests-{i:03d}.parquet", t.slice(bounds[i], bounds[i + 1] - bounds[i]))
            for i in range(parts)]


def test_split_stream_counts_each_request_once(spark, data_dir):
    from vitrine.operators import intake
    from vitrine.streaming import requests as split_stream
    src = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="run-")
    files = _split_log(src, f"{work}/log", 3)
    pq.write_table(files[0][1], files[0][0])
    split_stream.run_split_stream(spark, f"{work}/log", f"{work}/out")
    for path, part in files[1:]:
        pq.write_table(part, path)
    # the shipper re-sends the first file's rows under a new name
    pq.write_table(files[0][1], f"{work}/log/api_requests-999.parquet")
    split_stream.run_split_stream(spark, f"{work}/log", f"{work}/out")
    got = split_stream.split_requests(spark, f"{work}/out")
    assert got.count() == got.select("request_id").distinct().count()
    want = intake.split_request_log(spark, src)
    assert {tuple(r) for r in got.select(*want.columns).collect()} == {tuple(r) for r in want.collect()}


def _stored(spark, **tables):
    """A folder of small tables as Spark writes them: each a folder of part files."""
    folder, shop = tempfile.mkdtemp(prefix="run-"), shop_of(spark, **tables)
    for name in TABLE_SCHEMAS | FEED_SCHEMAS:
        shop.table(name).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _request(request_id, method, path, body=None, **columns):
    return {"request_id": request_id, "received_at": ts(2025, 7, 1, 9, request_id), "http_method": method, "path": path, "body": body} | columns


def _cart(request_id, price):
    body = json.dumps({"items": [{"id": 1, "name": "Suco", "quantity": 1, "sale_price": price}], "condoId": 1, "fridgeId": "F1"})
    return _request(request_id, "POST", "/api/orders/pay-with-wallet", body, user_id=1)


# Made up for these tests.
SITE = {"condominiums": [{"id": 1, "name": "A", "fridge_id": "F1"}], "products": [{"id": 1, "name": "Suco", "purchase_price": Decimal(1), "sale_price": Decimal(6)}],
        "users": [{"id": 1, "name": "Ana", "cpf": "1", "email": "a@example.com", "condo_id": 1, "wallet_balance": Decimal(10), "is_active": True}]}


def test_payment_stream_reads_a_log_stored_as_part_files(spark):
    notice = json.dumps({"type": "payment", "data": {"id": "7"}})
    payment = {"payment_id": "7", "status": "approved", "external_reference": "wallet_deposit_1_0", "transaction_amount": Decimal(5), "date_created": ts(2025, 7, 1)}
    folder = _stored(spark, **SITE, gateway_payments=[payment], api_requests=[_request(n, "POST", "/api/webhooks/mercadopago", notice) for n in (1, 2)])
    assert [tuple(r) for r in payment_stream.stream_payments(spark, folder).collect()] == [("7", "deposit", "applied")]


def test_payment_stream_decides_once_with_missing_references_and_repeated_rows(spark):
    notices = [_request(n, "POST", "/api/webhooks/mercadopago", json.dumps({"type": "payment", "data": {"id": str(n)}})) for n in range(1, 7)]
    references = [None, "wallet_deposit_1_0", "wallet_deposit_9_0", "5", "5", "6"]
    gateway = [{"payment_id": str(n), "status": "approved", "external_reference": reference, "transaction_amount": Decimal(5), "date_created": ts(2025, 7, 1)}
               for n, reference in enumerate(references, 1)]
    order = {"id": 5, "user_id": 1, "condo_id": 1, "total_amount": Decimal(5), "status": "pending", "fridge_id": "F1"}
    folder = _stored(spark, condominiums=SITE["condominiums"], users=SITE["users"] * 2, shop_orders=[order] * 2, gateway_payments=gateway * 2, api_requests=notices * 2)
    assert sorted(tuple(r) for r in payment_stream.stream_payments(spark, folder).collect()) == [
        ("1", "reject", "null_reference"), ("2", "deposit", "applied"), ("3", "deposit", "unknown_user"),
        ("4", "order", "settled"), ("5", "order", "already_paid"), ("6", "order", "unknown_order")]
