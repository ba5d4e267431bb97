"""Wallet ledger views: activity, statements, histories and receipts.

The ledger stores every amount as a positive number; ``type`` gives the
direction (admin corrections are negative deposits).  ``credit_purchase``
rows sit in the ledger but move store credit, not the wallet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ranking import positions_within, time_chunk, top_k_within
from vitrine.functions.shape import conform
from vitrine.sources.tables import Shop

PAGE_SIZE = 10
# Ledger description shown for wallet purchases in the activity feed.
PURCHASE_LABEL = "Compra"
# Leading text of the description of an outgoing transfer; the recipient's name follows.
TRANSFER_OUT_PREFIX = "Transferência enviada para "

ITEMS_TYPE = ("array<struct<quantity:int,price_at_purchase:decimal(10,2),product_name:string,"
              "product_id:bigint>>")


# Stored balance against the ledger's net, stated in SQL.
WALLET_RECONCILIATION_SQL = """
with net as (
  select user_id, sum(case when type in ('deposit', 'transfer_in') then amount
                           when type in ('purchase', 'transfer_out') then -amount else 0 end) n
  from wallet_transactions group by user_id)
select u.id user_id, u.wallet_balance, cast(coalesce(n.n, 0) as decimal(20,2)) ledger_net,
       cast(u.wallet_balance - coalesce(n.n, 0) as decimal(21,2)) difference,
       u.wallet_balance - coalesce(n.n, 0) <> 0 mismatch
from users u left join net n on n.user_id = u.id
"""

# History row counts, invoice-payment rows counted twice, stated in SQL.
HISTORY_TOTALS_SQL = """
select u.id user_id,
       cast((select count(*) + count(*) filter (where type = 'invoice_payment')
             from wallet_transactions w where w.user_id = u.id) as bigint) total_rows
from users u
"""

# The five latest ledger rows per resident with signed amounts, stated in SQL.
RECENT_ACTIVITY_SQL = """
select user_id, cast(rank as int) rank, id, type, signed_amount, description, created_at from (
  select user_id, row_number() over (partition by user_id order by created_at desc nulls first, id desc) rank,
         id, type, case when type in ('purchase', 'transfer_out') then -amount else amount end signed_amount,
         case when type = 'purchase' then 'Compra' else description end description, created_at
  from wallet_transactions) where rank <= 5
"""

# Outgoing transfers matched to the resident named in the description, stated in SQL.
TRANSFER_RECIPIENTS_SQL = """
with t as (
  select id, case when starts_with(description, 'Transferência enviada para ')
                  then substr(description, 28) else description end recipient_name
  from wallet_transactions where type = 'transfer_out'),
namesakes as (select name, count(*) n, min(id) first_id from users group by name)
select t.id, t.recipient_name, coalesce(n.n, 0) match_count, n.first_id recipient_id, u.email,
       c.name condominium_name
from t left join namesakes n on n.name = t.recipient_name
left join users u on u.id = n.first_id left join condominiums c on c.id = u.condo_id
"""


# Ledger statements with wallet-purchase item counts, stated in SQL.
WALLET_STATEMENT_SQL = """
with q as (select order_id, sum(quantity) n from order_items group by order_id)
select w.user_id, row_number() over (partition by w.user_id order by w.created_at desc nulls first, w.id desc) position,
       (row_number() over (partition by w.user_id order by w.created_at desc nulls first, w.id desc) - 1) // 10 + 1 page,
       w.id, w.type, w.amount, w.description, w.created_at,
       cast(case when w.type = 'purchase' then q.n end as bigint) items_quantity
from wallet_transactions w left join q on q.order_id = w.related_order_id
"""


def _newest_first():
    return [F.col("created_at").desc_nulls_first(), F.col("id").desc()]


def _newest_chunk():
    return time_chunk(F.col("created_at"), descending=True, nulls_first=True)


def recent_activity(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Each resident's ``k`` latest ledger rows with signed amounts as the app
    shows them: purchases and outgoing transfers negative, everything else
    (credit purchases included) positive."""
    shop = Shop.at(spark, source)
    led = shop.wallet_transactions
    out = (top_k_within(led, ["user_id"], _newest_first(), k)
           .withColumn("signed_amount", F.when(F.col("type").isin("purchase", "transfer_out"),
                                               -F.col("amount")).otherwise(F.col("amount")))
           .withColumn("description", F.when(F.col("type") == "purchase", F.lit(PURCHASE_LABEL))
                       .otherwise(F.col("description"))))
    return conform(out, "user_id bigint, rank int, id bigint, type string, signed_amount decimal(10,2), "
                        "description string, created_at timestamp")


def history_totals(spark: SparkSession, source) -> DataFrame:
    """Per resident, the history row count the app shows: ledger rows plus the
    invoice-payment rows once more (the app's union counts those twice)."""
    shop = Shop.at(spark, source)
    led = shop.wallet_transactions
    both = led.select("user_id").unionAll(
        led.where(F.col("type") == "invoice_payment").select("user_id"))
    counts = both.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_rows"))
    users = shop.users.select(F.col("id").alias("user_id"))
    out = users.join(counts, "user_id", "left").fillna(0, ["total_rows"])
    return conform(out, "user_id bigint, total_rows bigint")


def wallet_statement(spark: SparkSession, source) -> DataFrame:
    """Every resident's ledger, newest first, paged by ten, with the number of
    items bought for wallet purchases."""
    shop = Shop.at(spark, source)
    qty = shop.order_items.groupBy("order_id").agg(F.sum("quantity").alias("_qty"))
    # Ledger rows are numbered before anything is joined to them.
    led = positions_within(shop.wallet_transactions, ["user_id"], _newest_first(), _newest_chunk())
    out = (led.join(qty, led.related_order_id == qty.order_id, "left")
           .withColumn("items_quantity", F.when(F.col("type") == "purchase", F.col("_qty"))))
    out = out.withColumn("page", F.floor((F.col("position") - 1) / PAGE_SIZE) + 1)
    return conform(out, "user_id bigint, position bigint, page bigint, id bigint, type string, "
                        "amount decimal(10,2), description string, created_at timestamp, "
                        "items_quantity bigint")


def order_item_lists(shop: Shop) -> DataFrame:
    """Per order, its lines in line-id order with the product's name."""
    products = shop.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    lines = shop.order_items.join(products, "product_id", "left")
    nested = lines.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("id").alias("line_id"), "quantity", "price_at_purchase", "product_name",
        "product_id"))).alias("_lines"))
    return nested.select("order_id", F.transform("_lines", lambda l: F.struct(
        l["quantity"].alias("quantity"), l["price_at_purchase"].alias("price_at_purchase"),
        l["product_name"].alias("product_name"), l["product_id"].alias("product_id"))).alias("_items"))


def ledger_with_items(shop: Shop, led: DataFrame | None = None) -> DataFrame:
    """Ledger rows (or those of ``led``) with ``items``: the related order's lines for wallet and
    credit purchases (empty when the order has none), null otherwise."""
    led = shop.wallet_transactions if led is None else led
    nested = order_item_lists(shop)
    has_items = F.col("type").isin("purchase", "credit_purchase") & F.col("related_order_id").isNotNull()
    out = led.join(nested, led.related_order_id == nested.order_id, "left")
    empty = F.array().cast(ITEMS_TYPE)
    return out.withColumn("items", F.when(has_items, F.coalesce(F.col("_items"), empty))).drop(
        "_items", "order_id")


def user_history(spark: SparkSession, source) -> DataFrame:
    """Every resident's ledger history, newest first, with purchased items
    nested under wallet and credit purchases."""
    shop = Shop.at(spark, source)
    numbered = positions_within(shop.wallet_transactions, ["user_id"], _newest_first(), _newest_chunk())
    out = ledger_with_items(shop, numbered)
    return conform(out, "user_id bigint, position bigint, id bigint, type string, amount decimal(10,2), "
                        f"created_at timestamp, items {ITEMS_TYPE}")


def transaction_receipts(spark: SparkSession, source) -> DataFrame:
    """A receipt per ledger row: owner, amount, nested items, their count, and
    whether the related order belongs to the same resident."""
    shop = Shop.at(spark, source)
    owners = shop.shop_orders.select(F.col("id").alias("_oid"), F.col("user_id").alias("_owner"))
    led = ledger_with_items(shop)
    out = (led.join(owners, led.related_order_id == owners._oid, "left")
           .withColumn("order_owner_matches",
                       F.when(F.col("_oid").isNotNull(), F.col("_owner") == F.col("user_id")))
           .withColumn("item_count", F.when(F.col("items").isNotNull(), F.size("items"))))
    return conform(out, f"id bigint, user_id bigint, type string, amount decimal(10,2), items {ITEMS_TYPE}, "
                        "item_count int, order_owner_matches boolean")


def transfer_recipients(spark: SparkSession, source) -> DataFrame:
    """For each outgoing transfer, the recipient's name recovered from the
    description and the resident of that exact name with the smallest id
    (with the number of namesakes), their email and site name."""
    shop = Shop.at(spark, source)
    prefix_len = len(TRANSFER_OUT_PREFIX)
    outs = (shop.wallet_transactions.where(F.col("type") == "transfer_out")
            .select("id", F.when(F.col("description").startswith(TRANSFER_OUT_PREFIX),
                                 F.expr(f"substring(description, {prefix_len + 1})"))
                    .otherwise(F.col("description")).alias("recipient_name")))
    sites = shop.condominiums.select(F.col("id").alias("_cid"), F.col("name").alias("condominium_name"))
    by_name = (shop.users.groupBy("name")
               .agg(F.count(F.lit(1)).alias("match_count"),
                    F.min_by(F.struct(F.col("id").alias("recipient_id"), "email", "condo_id"),
                             F.col("id")).alias("_u")))
    out = (outs.join(by_name, outs.recipient_name == by_name.name, "left")
           .select("id", "recipient_name", F.coalesce("match_count", F.lit(0)).alias("match_count"),
                   F.col("_u.recipient_id").alias("recipient_id"), F.col("_u.email").alias("email"),
                   F.col("_u.condo_id").alias("_cond")))
    out = out.join(sites, out._cond == sites._cid, "left")
    return conform(out, "id bigint, recipient_name string, match_count bigint, recipient_id bigint, "
                        "email string, condominium_name string")


def ledger_net(ledger: DataFrame) -> DataFrame:
    """Per resident, the wallet movement the ledger records: deposits and
    incoming transfers minus purchases and outgoing transfers."""
    signed = (F.when(F.col("type").isin("deposit", "transfer_in"), F.col("amount"))
              .when(F.col("type").isin("purchase", "transfer_out"), -F.col("amount"))
              .otherwise(F.lit(0)))
    return ledger.groupBy("user_id").agg(F.sum(signed).alias("ledger_net"))


def wallet_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Each resident's stored wallet balance against the net of their ledger."""
    shop = Shop.at(spark, source)
    users = shop.users.select(F.col("id").alias("user_id"), "wallet_balance")
    out = (users.join(ledger_net(shop.wallet_transactions), "user_id", "left")
           .withColumn("ledger_net", F.coalesce("ledger_net", F.lit(0)))
           .withColumn("difference", F.col("wallet_balance") - F.col("ledger_net"))
           .withColumn("mismatch", F.col("difference") != 0))
    return conform(out, "user_id bigint, wallet_balance decimal(10,2), ledger_net decimal(20,2), "
                        "difference decimal(21,2), mismatch boolean")
