"""What approved payments change: one row per change, and the tables after them.

A deposit raises a balance, an invoice payment clears a resident's credit and
invoices, and an order's payment settles it, takes its lines from stock and
opens its fridge.  The same changes are made from a whole log at once and from
a stream's decisions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.lineage import cut
from vitrine.functions.shape import conform
from vitrine.operators.intake import INGEST_PAYMENTS_SQL, ROUTE_PAYMENTS_SQL, routed_payments
from vitrine.operators.notices import fill_template
from vitrine.operators.payments import (DEPOSIT_MESSAGE, INVOICE_PAID_MESSAGE, PROCESS_PAYMENT_LOG_SQL, SETTLE_INVOICES_SQL,
                                        invoice_payments, payment_outcomes)
from vitrine.sources.sinks import append_rows
from vitrine.sources.tables import Shop

CHANGE_COLUMNS = "payment_id string, change string, target_id bigint, amount decimal(14,2), fridge_id string, created_at timestamp"
# What a decision must say for its changes to be derived.
DECISION_COLUMNS = ("payment_id string, route string, outcome string, user_id bigint, order_id bigint, amount decimal(10,2), "
                    "settles boolean, request_id bigint, received_at timestamp")
# Ledger description of a confirmed PIX deposit.
DEPOSIT_DESCRIPTION = "Depósito via PIX"


# Every change that the log's approved payments make, stated in SQL.
PAYMENT_EFFECTS_SQL = """
with n as (
  select payment_id, min(received_at) created_at from (""" + INGEST_PAYMENTS_SQL + """) where status = 'approved' group by 1),
p as (
  select r.*, n.created_at from (""" + ROUTE_PAYMENTS_SQL + """) r
  join (""" + PROCESS_PAYMENT_LOG_SQL + """) o using (payment_id) join n using (payment_id)
  where o.outcome in ('applied', 'settled')),
lines as (
  select p.payment_id, v.id, sum(i.quantity) n, any_value(p.created_at) created_at
  from p join shop_orders s on s.id = p.order_id join order_items i on i.order_id = s.id
  join inventory v on v.condo_id = s.condo_id and v.product_id = i.product_id group by all)
select payment_id, c.change, user_id target_id, cast(case when c.change <> 'ticket' then amount end as decimal(14,2)) amount,
       cast(null as varchar) fridge_id, created_at
from p, (values ('wallet'), ('ledger'), ('ticket')) c(change) where route = 'deposit'
union all
select payment_id, c.change, user_id, null, null, created_at
from p, (values ('credit'), ('ticket')) c(change) where route = 'invoice'
union all
select i.related_payment_ref, 'invoice', i.invoice_id, (select amount from credit_invoices x where x.id = i.invoice_id), null, i.paid_at
from (""" + SETTLE_INVOICES_SQL + """) i
union all
select payment_id, c.change, order_id, null, case when c.change = 'unlock' then s.fridge_id end, p.created_at
from p join shop_orders s on s.id = p.order_id, (values ('order'), ('unlock')) c(change) where route = 'order'
union all
select payment_id, 'stock', id, n, null, created_at from lines
"""


def payment_decisions(shop: Shop, applied: DataFrame | None = None) -> DataFrame:
    """The outcome of every approved notified payment with what it names;
    ``settles`` marks the invoice payment that pays a resident's invoices.
    Payments in ``applied`` (payment_id) are left out."""
    routed = routed_payments(shop)
    if applied is not None:
        routed = routed.join(applied.select("payment_id"), "payment_id", "left_anti")
    routed = cut(routed)
    settling = invoice_payments(routed, shop.users).where("settles").select("payment_id", "settles")
    return conform(payment_outcomes(routed, shop.users, shop.shop_orders).join(settling, "payment_id", "left"), DECISION_COLUMNS)


def changes_of(decisions: DataFrame, shop: Shop) -> DataFrame:
    """One row per change that the applied and settled payments make, with the
    id of the request that notified them first."""
    def rows(of: DataFrame, changes: list[str], target: str, amount: Column | None = None, fridge: Column | None = None) -> DataFrame:
        return of.withColumn("change", F.explode(F.array(*map(F.lit, changes)))).select(
            "payment_id", "change", F.col(target).alias("target_id"),
            (F.lit(None) if amount is None else amount).cast("decimal(14,2)").alias("amount"),
            (F.lit(None) if fridge is None else fridge).cast("string").alias("fridge_id"),
            F.col("received_at").alias("created_at"), "request_id")

    done = decisions.where(F.col("outcome").isin("applied", "settled"))
    deposits, invoices, paid = (done.where(F.col("route") == route) for route in ("deposit", "invoice", "order"))
    pending = shop.credit_invoices.where(F.col("status").isin("open", "late")).select(
        F.col("id").alias("invoice_id"), "user_id", F.col("amount").alias("owed"))
    orders = shop.shop_orders.select(F.col("id").alias("order_id"), "condo_id", "fridge_id")
    settled = paid.join(orders, "order_id")
    # Lines of other orders are dropped before any shuffle if the paid orders' ids are few enough to broadcast.
    lines = shop.order_items.select("order_id", "product_id", "quantity").join(paid.select("order_id"), "order_id", "left_semi")
    sold = (settled.join(lines, "order_id")
            .groupBy("payment_id", "request_id", "received_at", "condo_id", "product_id").agg(F.sum("quantity").alias("units")))
    stock = shop.inventory.select(F.col("id").alias("stock_id"), "condo_id", "product_id")
    change = F.col("change")
    return reduce(DataFrame.unionByName, [
        rows(deposits, ["wallet", "ledger", "ticket"], "user_id", F.when(change != "ticket", F.col("amount"))),
        rows(invoices, ["credit", "ticket"], "user_id"),
        rows(invoices.where("settles").join(pending, "user_id"), ["invoice"], "invoice_id", F.col("owed")),
        rows(settled, ["order", "unlock"], "order_id", fridge=F.when(change == "unlock", F.col("fridge_id"))),
        rows(sold.join(stock, ["condo_id", "product_id"]), ["stock"], "stock_id", F.col("units")),
    ])


def apply_changes(shop: Shop, changes: DataFrame, deposit: str = DEPOSIT_MESSAGE,
                  invoice_paid: str = INVOICE_PAID_MESSAGE) -> dict[str, DataFrame]:
    """The shop's tables after the changes, and ``applied_payments``, the ids of
    the payments behind them.  A later run that is given these tables and ids
    changes nothing for the same payments."""
    def of(change: str) -> DataFrame:
        return changes.where(F.col("change") == change)

    balance = of("wallet").groupBy(F.col("target_id").alias("id")).agg(F.sum("amount").alias("_more"))
    cleared = of("credit").select(F.col("target_id").alias("id"), F.lit(True).alias("_cleared")).distinct()
    users = (shop.users.join(balance, "id", "left").join(cleared, "id", "left")
             .withColumn("wallet_balance", (F.col("wallet_balance") + F.coalesce("_more", F.lit(0))).cast("decimal(10,2)"))
             .withColumn("credit_used", F.when(F.col("_cleared"), F.lit(0)).otherwise(F.col("credit_used")).cast("decimal(10,2)")))
    paid = of("invoice").select(F.col("target_id").alias("id"), F.col("payment_id").alias("_payment"), F.col("created_at").alias("_at"))
    invoices = (shop.credit_invoices.join(paid, "id", "left")
                .withColumn("status", F.when(F.col("_at").isNotNull(), F.lit("paid")).otherwise(F.col("status")))
                .withColumn("paid_at", F.coalesce("_at", "paid_at"))
                .withColumn("related_payment_ref", F.coalesce("_payment", "related_payment_ref")))
    settled = of("order").select(F.col("target_id").alias("id"), F.col("payment_id").alias("_payment"))
    orders = (shop.shop_orders.join(settled, "id", "left")
              .withColumn("status", F.when(F.col("_payment").isNotNull(), F.lit("paid")).otherwise(F.col("status")))
              .withColumn("payment_gateway_id", F.coalesce("_payment", "payment_gateway_id")))
    taken = of("stock").groupBy(F.col("target_id").alias("id")).agg(F.sum("amount").alias("_taken"))
    inventory = shop.inventory.join(taken, "id", "left").withColumn(
        "quantity", (F.col("quantity") - F.coalesce("_taken", F.lit(0))).cast("int"))
    entries = of("ledger").select("request_id", F.col("target_id").alias("user_id"), F.lit("deposit").alias("type"), "amount",
                                  F.lit(DEPOSIT_DESCRIPTION).alias("description"), F.col("payment_id").alias("payment_gateway_id"), "created_at")
    amounts = of("wallet").select("payment_id", F.col("amount").cast("decimal(12,2)").cast("string").alias("_amount"))
    notices = (of("ticket").drop("amount").join(amounts, "payment_id", "left")
               .select("request_id", F.col("target_id").alias("user_id"), "created_at",
                       F.coalesce(fill_template(deposit, amount=F.col("_amount")), F.lit(invoice_paid)).alias("message")))
    commands = of("unlock").select("request_id", "fridge_id", "created_at")
    tables = {"users": users, "credit_invoices": invoices, "shop_orders": orders, "inventory": inventory}
    tables = {name: df.select(*shop.table(name).columns) for name, df in tables.items()}
    by_request = F.col("request_id")
    return tables | {
        "wallet_transactions": append_rows("wallet_transactions", shop.wallet_transactions, entries, by_request)[0],
        "user_tickets": append_rows("user_tickets", shop.user_tickets, notices, by_request, {"is_read": F.lit(False)})[0],
        "unlock_commands": append_rows("unlock_commands", shop.unlock_commands, commands, by_request)[0],
        "applied_payments": changes.select("payment_id").distinct(),
    }


def payment_effects(spark: SparkSession, source, applied: DataFrame | None = None) -> DataFrame:
    """Every change that the log's approved payments make to balances, ledger,
    credit, invoices, orders, stock, unlock queue and notifications, each
    payment applied once.  ``applied`` (payment_id) lists payments that an
    earlier run applied."""
    shop = Shop.at(spark, source)
    return conform(changes_of(cut(payment_decisions(shop, applied)), shop), CHANGE_COLUMNS)
