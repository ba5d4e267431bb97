import json
import re

from pyspark.sql import functions as F

from shop_frames import shop_of, ts
from vitrine.operators import intake
from vitrine.sources.requests import route_of, target_of


def _cpf_model(c):
    c = re.sub(r"[^\d]+", "", c)
    if len(c) != 11 or re.fullmatch(r"(\d)\1+", c):
        return False
    for n in (9, 10):
        s = sum(int(c[i]) * (n + 1 - i) for i in range(n))
        if s * 10 % 11 % 10 != int(c[n]):
            return False
    return True


def test_routes_and_targets(spark):
    paths = [("GET", "/api/fridge/poll-unlock/%20gld-0000001", "GET /api/fridge/poll-unlock/:id", " gld-0000001"),
             ("POST", "/api/admin/users/42/add-balance", "POST /api/admin/users/:id/add-balance", "42"),
             ("POST", "/api/admin/fridges/GLD-7/unlock", "POST /api/admin/fridges/:id/unlock", "GLD-7"),
             ("POST", "/api/wallet/deposit", "POST /api/wallet/deposit", None)]
    df = spark.createDataFrame([(m, p) for m, p, _, _ in paths], "m string, p string")
    out = df.select("p", route_of(F.col("m"), F.col("p")).alias("r"), target_of(F.col("p")).alias("t")).collect()
    assert {(r.p, r.r, r.t) for r in out} == {(p, r, t) for _, p, r, t in paths}


def test_bad_bodies_become_rejects(spark):
    from vitrine.operators import intake
    # made-up request bodies, some deliberately broken
    bodies = [(1, '{"items": [], "condoId": 1, "fridgeId": "F"}', "pay-with-wallet"),
              (2, '{"items": [{"id": 1', "pay-with-wallet"),
              (3, None, "create-pix"),
              (4, '{"items": [{"id": 1, "name": "x", "quantity": 1, "sale_price": 2}], "condoId": 0, "fridgeId": "F"}',
               "pay-with-credit"),
              (5, '{"items": [{"id": 1, "name": "x", "quantity": 1, "sale_price": 2}], "condoId": 1, "fridgeId": ""}',
               "pay-with-credit"),
              (6, json.dumps({"items": [{"id": 1, "quantity": 1, "sale_price": 2}], "condoId": 1, "fridgeId": "F",
                              "user": {"cpf": ""}}), "create-pix"),
              (7, json.dumps({"items": [], "condoId": 1, "fridgeId": "F", "user": {"cpf": "1"}, "token": "t"}),
               "create-card"),
              (8, json.dumps({"items": [], "condoId": 1, "fridgeId": "F", "user": {"cpf": "1"}, "token": "t",
                              "payment_method_id": "visa"}), "create-card"),
              (9, json.dumps({"items": "x", "condoId": 1, "fridgeId": "F"}), "pay-with-wallet")]
    reqs = [{"request_id": i, "received_at": ts(2025, 7, 1), "http_method": "POST",
             "path": f"/api/orders/{p}", "user_id": 1, "body": b} for i, b, p in bodies]
    rows = intake.ingest_carts(spark, shop_of(spark, api_requests=reqs)).collect()
    got = {r.request_id: r.reject_reason for r in rows}
    assert got == {1: "no_items", 2: "bad_json", 3: "bad_json", 4: "no_site", 5: "no_fridge", 6: "no_cpf",
                   7: "no_token", 8: None, 9: "no_items"}
    assert [r.pos for r in rows if r.request_id == 8] == [None]


def test_numbers_out_of_range_reject_one_cart_only(spark):
    # Made-up carts: one has a quantity and a price that no column holds.
    big = '{"items":[{"id":1,"name":"a","quantity":99999999999,"sale_price":1e12}],"condoId":1,"fridgeId":"F"}'
    fine = '{"items":[{"id":1,"name":"a","quantity":1,"sale_price":2}],"condoId":1,"fridgeId":"F"}'
    log = [dict(request_id=i, received_at=ts(2025, 7, 1), http_method="POST", path="/api/orders/pay-with-wallet", user_id=1, body=b)
           for i, b in enumerate([big, fine])]
    shop = shop_of(spark, api_requests=log)
    carts = {r.request_id: r for r in intake.accepted_carts(shop).collect()}
    assert carts[0].bad_item and not carts[1].bad_item
