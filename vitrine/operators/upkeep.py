"""Jobs for the people who keep the shops running: what to deliver, which
fridges stay shut, and which payments the books have wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ranking import positions_within, time_chunk
from vitrine.functions.shape import conform
from vitrine.functions.timez import moment, ts_lit
from vitrine.operators.devices import RECORD_DOOR_OPENINGS_SQL, door_openings
from vitrine.operators.quality import distinct_payments
from vitrine.operators.sales import paid_orders
from vitrine.sources.tables import Shop

# When the books were closed: the moment of the database snapshot.
BOOKS_CLOSED = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)

# Units to bring so that stock lasts a week at the last 30 days' rate of sale, stated in SQL.
RESTOCK_PLAN_SQL = """
with sold as (
  select o.condo_id, i.product_id, sum(i.quantity) n from order_items i join shop_orders o on o.id = i.order_id
  where o.status = 'paid' and o.created_at >= timestamptz '2025-05-31 02:00:00+00' group by all),
held as (select condo_id, product_id, sum(quantity) n from inventory group by all),
pairs as (
  select coalesce(s.condo_id, h.condo_id) condo_id, coalesce(s.product_id, h.product_id) product_id,
         coalesce(s.n, 0) units_sold, coalesce(h.n, 0) stock
  from sold s full join held h on s.condo_id = h.condo_id and s.product_id = h.product_id),
plan as (
  select x.*, p.purchase_price,
         cast(ceil(cast(x.units_sold * 7 as double) / 30) as bigint) + coalesce(p.critical_stock_level, 0) - greatest(x.stock, 0) bring
  from pairs x join products p on p.id = x.product_id where x.condo_id in (select id from condominiums))
select condo_id, product_id, cast(units_sold as bigint) units_sold, cast(stock as bigint) stock, cast(bring as bigint) units_to_bring,
       cast(bring * purchase_price as decimal(22,2)) as cost
from plan where bring > 0
"""

# Runs of at least three orders that didn't open their fridge's door, stated in SQL.
DOOR_OUTAGES_SQL = """
with o as (
  select s.*, d.door_opened_at is not null as opened_now, row_number() over w k,
         sum(cast(d.door_opened_at is not null as int)) over w as run, lead(s.created_at) over w as following
  from shop_orders s join (""" + RECORD_DOOR_OPENINGS_SQL + """) d using (id)
  where s.status = 'paid' and s.created_at is not null and coalesce(s.fridge_id, '') <> ''
  window w as (partition by s.fridge_id order by s.created_at, s.id))
select arg_min(id, k) first_order_id, fridge_id, min(created_at) started_at,
       nullif(max_by(coalesce(following, timestamptz 'infinity'), k), timestamptz 'infinity') ended_at, count(*) order_count, count(distinct user_id) residents, cast(sum(total_amount) as decimal(22,2)) amount
from o where not opened_now group by fridge_id, run having count(*) >= 3
"""

# The provider's payments against orders, deposits and invoices, stated in SQL.
PAYMENT_RECONCILIATION_SQL = """
with b as (
  select payment_gateway_id payment_id, total_amount amount, true money from shop_orders where status = 'paid'
  union all
  select payment_gateway_id, amount, true from wallet_transactions where type = 'deposit'
  union all
  select related_payment_ref, null, false from (select distinct related_payment_ref, user_id from credit_invoices where status = 'paid')),
g as (select distinct on (payment_id) * from gateway_payments),
j as (
  select b.payment_id, count(*) bookings, sum(amount) booked_amount,
         bool_or(money and (amount is distinct from g.transaction_amount or amount is null)) differs
  from b left join g using (payment_id) where b.payment_id is not null group by 1)
select coalesce(j.payment_id, g.payment_id) payment_id, g.status gateway_status, g.transaction_amount gateway_amount,
       coalesce(j.bookings, 0) bookings, cast(j.booked_amount as decimal(22,2)) booked_amount,
       case when g.payment_id is null then 'unknown_payment' when g.status <> 'approved' then 'not_approved'
            when j.bookings is null and g.date_approved >= timestamptz '2025-06-30 00:00:00+00' then 'after_books'
            when j.bookings is null and starts_with(g.external_reference, 'credit_invoice_') then 'credit_payment'
            when j.bookings is null then 'not_booked' when j.bookings > 1 then 'booked_twice'
            when j.differs then 'amount_differs' else 'matched' end finding
from j full join g on g.payment_id = j.payment_id where j.payment_id is not null or g.status = 'approved'
"""


def restock_plan(spark: SparkSession, source, as_of=None, days: int = 30, cover_days: int = 7) -> DataFrame:
    """Per site and product, the units to bring so that stock stays above its
    critical level for ``cover_days`` at the rate of the last ``days``."""
    shop, pair = Shop.at(spark, source), ["condo_id", "product_id"]
    orders = paid_orders(shop, since=moment(as_of) - dt.timedelta(days=days)).select(F.col("id").alias("order_id"), "condo_id")
    sold = shop.order_items.join(orders, "order_id").groupBy(*pair).agg(F.sum("quantity").alias("units_sold"))
    held = shop.inventory.groupBy(*pair).agg(F.sum("quantity").alias("stock"))
    products = shop.products.select(F.col("id").alias("product_id"), "purchase_price", "critical_stock_level")
    pairs = (sold.join(held, pair, "full").fillna(0, ["units_sold", "stock"]).join(products, "product_id")
             .join(shop.condominiums.select(F.col("id").alias("condo_id")), "condo_id", "left_semi"))
    target = F.ceil(F.col("units_sold") * cover_days / days) + F.coalesce("critical_stock_level", F.lit(0))
    out = (pairs.withColumn("units_to_bring", target - F.greatest("stock", F.lit(0))).where("units_to_bring > 0")
           .withColumn("cost", F.col("units_to_bring") * F.col("purchase_price")))
    return conform(out, "condo_id bigint, product_id bigint, units_sold bigint, stock bigint, units_to_bring bigint, cost decimal(22,2)")


def door_outages(spark: SparkSession, source, min_orders: int = 3) -> DataFrame:
    """Times when a fridge took money but its door stayed shut for at least
    ``min_orders`` orders in a row, with the orders, residents and money concerned.

    An order's place among all orders, less its place among those that stayed
    shut, is the number of openings before it: the same for a whole outage.  Both
    places are found without gathering a busy fridge in one task."""
    shop = Shop.at(spark, source)
    orders = door_openings(shop.shop_orders, shop.door_openings).where(
        (F.col("status") == "paid") & F.col("created_at").isNotNull() & (F.col("fridge_id") != ""))

    def placed(rows: DataFrame, name: str) -> DataFrame:
        return positions_within(rows, ["fridge_id"], [F.col("created_at"), F.col("id")],
                                time_chunk(F.col("created_at"), descending=False, nulls_first=False), name=name)

    orders = placed(orders.select("id", "fridge_id", "user_id", "total_amount", "created_at", "door_opened_at"), "place")
    shut = placed(orders.where("door_opened_at is null"), "shut").withColumn("openings", F.col("place") - F.col("shut"))
    outages = shut.groupBy("fridge_id", "openings").agg(
        F.min_by("id", "place").alias("first_order_id"), F.min("created_at").alias("started_at"), (F.max("place") + 1).alias("place"),
        F.count(F.lit(1)).alias("order_count"), F.countDistinct("user_id").alias("residents"), F.sum("total_amount").alias("amount"))
    after = orders.select("fridge_id", "place", F.col("created_at").alias("ended_at"))
    out = outages.where(F.col("order_count") >= min_orders).join(after, ["fridge_id", "place"], "left")
    return conform(out, "first_order_id bigint, fridge_id string, started_at timestamp, ended_at timestamp, order_count bigint, "
                        "residents bigint, amount decimal(22,2)")


def payment_reconciliation(spark: SparkSession, source, as_of: dt.datetime = BOOKS_CLOSED) -> DataFrame:
    """The provider's export against the books at ``as_of``: for each payment
    that is booked or approved, its bookings and what is wrong with them."""
    shop = Shop.at(spark, source)

    def booked(rows: DataFrame, payment: str, amount: str | None) -> DataFrame:
        return rows.select(F.col(payment).alias("payment_id"), F.lit(amount is not None).alias("money"),
                           (F.col(amount) if amount else F.lit(None)).cast("decimal(10,2)").alias("amount")).where("payment_id is not null")

    # Invoices that one resident paid together are one booking.
    invoices = shop.credit_invoices.where("status = 'paid'").select("related_payment_ref", "user_id").distinct()
    bookings = (booked(paid_orders(shop), "payment_gateway_id", "total_amount")
                .unionByName(booked(shop.wallet_transactions.where("type = 'deposit'"), "payment_gateway_id", "amount"))
                .unionByName(booked(invoices, "related_payment_ref", None)))
    per_payment = bookings.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("amount").alias("booked_amount"), F.min("amount").alias("_least"), F.max("amount").alias("_most"),
        F.count_if("money").alias("_money"), F.count("amount").alias("_amounts"))
    payments = distinct_payments(shop).select("payment_id", F.col("status").alias("gateway_status"), F.col("transaction_amount").alias("gateway_amount"),
                                              "external_reference", "date_approved")
    out = per_payment.join(payments, "payment_id", "full").fillna(0, ["bookings"]).where("bookings > 0 or gateway_status = 'approved'")
    agrees = (F.col("_money") == 0) | ((F.col("_amounts") == F.col("_money")) & (F.col("_least") == F.col("gateway_amount"))
                                       & (F.col("_most") == F.col("gateway_amount")))
    open_ = F.col("bookings") == 0
    finding = (F.when(F.col("gateway_status").isNull(), "unknown_payment").when(F.col("gateway_status") != "approved", "not_approved")
               .when(open_ & (F.col("date_approved") >= ts_lit(moment(as_of))), "after_books")
               .when(open_ & F.col("external_reference").startswith("credit_invoice_"), "credit_payment").when(open_, "not_booked")
               .when(F.col("bookings") > 1, "booked_twice").when(agrees, "matched").otherwise("amount_differs"))
    return conform(out.withColumn("finding", finding), "payment_id string, gateway_status string, gateway_amount decimal(10,2), bookings bigint, "
                                                       "booked_amount decimal(22,2), finding string")
