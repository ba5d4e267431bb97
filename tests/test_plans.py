"""Plan checks: facts never go through a single task, no nested-loop or
cartesian joins, and no Python outside the balance fold."""

import json
from decimal import Decimal as D

import pytest
from shop_frames import shop_of, ts

from vitrine.operators import effects, sales, wallet
from vitrine.plans import export
from vitrine.sources.tables import Shop
from vitrine.streaming import payments as payment_stream

FACT_QUERIES = {
    "profit_report": sales.profit_report,
    "sales_log": sales.sales_log,
    "sales_summary": sales.sales_summary,
    "inventory_analysis": sales.inventory_analysis,
    "wallet_statement": wallet.wallet_statement,
    "user_history": wallet.user_history,
    "recent_activity": wallet.recent_activity,
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(FACT_QUERIES))
def test_fact_plans_stay_parallel_and_jvm_side(spark, data_dir, name):
    plan = _plan(FACT_QUERIES[name](spark, f"{data_dir}/sf0.01"))
    for bad in ("SinglePartition", "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_request_filters_reach_the_scan(spark, data_dir):
    from vitrine.operators import intake
    df = intake.route_payments(spark, f"{data_dir}/sf0.01")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(path,/api/webhooks/mercadopago)" in text


def test_few_payments_are_applied_without_shuffling_whole_tables(spark, data_dir):
    shop = Shop.at(spark, f"{data_dir}/sf0.01")
    columns = "payment_id string, route string, user_id bigint, order_id bigint, amount decimal(10,2), reject_reason string, received_at timestamp, " \
              "request_id bigint, first boolean, version bigint"
    claims = spark.createDataFrame([("7", "order", None, 5, D(5), None, ts(2025, 7, 1), 1, True, 1)], columns).persist()
    claims.count()
    decisions = payment_stream._outcomes(claims, shop)
    assert _plan(decisions).count("LeftSemi, BuildRight") == 2  # residents and orders
    decisions = decisions.persist()
    decisions.count()
    assert "LeftSemi, BuildRight" in _plan(effects.changes_of(decisions, shop))  # order lines
    decisions.unpersist()
    claims.unpersist()


def test_report_pages_are_dealt_once_to_as_many_tasks_as_orders_ask_for(spark, monkeypatch):
    monkeypatch.setattr(export, "TASK_ORDERS", 2)
    monkeypatch.setattr(sales, "TASK_LINES", 1)
    shop = shop_of(spark, condominiums=[{"id": 1, "name": "A"}], products=[{"id": 1, "name": "Suco", "purchase_price": D(1), "sale_price": D(2)}],
                   users=[{"id": 1, "name": "Ana", "cpf": "1", "email": "a@example.com", "wallet_balance": D(0)}],
                   shop_orders=[{"id": n, "user_id": 1, "condo_id": 1, "total_amount": D(2), "status": "paid", "created_at": ts(2025, 7, 1, 9, n)} for n in range(12)],
                   order_items=[{"id": n, "order_id": n, "product_id": 1, "quantity": 1, "price_at_purchase": D(2)} for n in range(12)])
    pages = export.page_documents(shop)
    plan = _plan(pages)
    assert "page#" in plan and ", 7), REPARTITION_BY_NUM" in plan and ", 13), REPARTITION_BY_NUM" in plan
    documents = {r.page: json.loads(r.document) for r in pages.collect()}
    assert [[order["id"] for order in documents[page]["log"]] for page in (1, 2)] == [[*range(11, 1, -1)], [1, 0]]
    assert documents[2]["pagination"] == {"total_items": 12, "total_pages": 2, "current_page": 2, "limit": 10}
