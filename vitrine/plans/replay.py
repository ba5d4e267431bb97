"""Replay a week of requests against the snapshot and publish new snapshots
of every table.

The change jobs are applied subject by subject, each on the result of the
previous: admin site and product edits and deletions, stock counts, the
serial wallet replay (deposits, wallet carts and transfers), the orders,
lines, stock and unlock commands of the carts it accepted, payment settlement
(orders, invoices), ledger rows, sign-ups and profile changes, block toggles,
ticket events and new tickets, and finally the unlock queue after the week's
polls.  A balance changes by exactly what its new ledger rows say.  The log is
parsed once for all of them.  Tables are written to a new folder; inputs are
never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ids import max_id, new_ids
from vitrine.functions.lineage import cut
from vitrine.functions.ranking import global_position
from vitrine.operators import admin, checkout, devices, intake, notices, payments, signup, tickets, transfers
from vitrine.operators.checkout import LEDGER_SLOTS
from vitrine.operators.effects import DEPOSIT_DESCRIPTION
from vitrine.operators.intake import routed_payments
from vitrine.operators.wallet import TRANSFER_OUT_PREFIX, ledger_net
from vitrine.sources.requests import parsed_log
from vitrine.sources.sinks import write_tables
from vitrine.sources.tables import TABLE_SCHEMAS, Shop, schema_of
from vitrine.streaming.common import work_folder

# Ledger description of an incoming transfer; the sender's name follows.
TRANSFER_IN_PREFIX = "Transferência recebida de "
# Ledger description of an admin deposit; the reason follows, or else this default.
ADMIN_DEPOSIT_PREFIX = "Crédito administrativo: "
ADMIN_DEPOSIT_DEFAULT = "Adicionado pelo administrador"


def _declared(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema_of(table).fields])


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written once, for several readers.  Unlike a checkpoint, files let
    each reader take the columns it needs and tell the optimizer their size."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_log_read(shop: Shop, folder: str) -> Shop:
    """The shop with its request log parsed, and with the carts, payments, deposits
    and transfers in it, so that no change job reads them from the raw log again."""
    # Each job wants a few routes; sorted files let it skip the others.
    shop = shop.with_ready(parsed_log=_stored(parsed_log(shop).sortWithinPartitions("http_method", "path"), folder, "parsed_log"))
    steps = {"cart_lines": intake.cart_lines, "routed_payments": routed_payments,
             "deposit_requests": intake.deposit_requests, "transfer_requests": transfers.transfer_requests}
    return shop.with_ready(**{name: _stored(step(shop), folder, name) for name, step in steps.items()})


def replay_tables(shop: Shop) -> dict[str, DataFrame]:
    """New snapshots of all tables after the week's requests."""
    out: dict[str, DataFrame] = {}
    work = work_folder(shop.spark, "replay")
    shop = with_log_read(shop, work)
    gone = admin.deletion_snapshot(shop)
    sites = admin.sites_snapshot(shop).join(gone["condominiums"].select("id"), "id", "left_semi")
    products = admin.products_snapshot(shop).join(gone["products"].select("id"), "id", "left_semi")
    out["condominiums"] = _stored(_declared(sites, "condominiums"), work, "condominiums")
    out["products"] = _stored(_declared(products, "products"), work, "products")

    counted = _stored(admin.inventory_after_counts(shop), work, "counted")
    inv_base = max_id(shop.inventory)
    inserted = global_position(counted.where(F.col("id").isNull()), [F.col("condo_id"), F.col("product_id")])
    counted = counted.where(F.col("id").isNotNull()).unionByName(
        inserted.withColumn("id", F.lit(inv_base) + F.col("position")).drop("position"))
    counted = (counted.join(out["condominiums"].select(F.col("id").alias("condo_id")), "condo_id", "left_semi")
               .join(out["products"].select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    counted = _stored(_declared(counted, "inventory"), work, "inventory")

    # One set of decisions stands behind balances, ledger, orders, stock and unlock commands.
    replay = cut(transfers.apply_wallet_events(shop.spark, shop).where(F.col("decision") == "accepted"))
    effects = checkout.checkout_effects(shop.with_tables(inventory=counted),
                                        replay.where(F.col("kind") == "cart").select("request_id"))
    routed = routed_payments(shop)
    settle = _stored(payments.order_settlements(routed, effects["shop_orders"]).where(F.col("outcome") == "settled"), work, "settled")
    settled_ids = settle.select(F.col("order_id").alias("id"), F.col("payment_id").alias("_gw"))
    orders = (effects["shop_orders"].join(settled_ids, "id", "left")
              .withColumn("status", F.when(F.col("_gw").isNotNull(), F.lit("paid")).otherwise(F.col("status")))
              .withColumn("payment_gateway_id", F.coalesce("_gw", "payment_gateway_id")))
    out["shop_orders"] = _declared(orders, "shop_orders")
    out["order_items"] = _declared(effects["order_items"], "order_items")
    sold = (effects["order_items"].join(settled_ids.select(F.col("id").alias("order_id")), "order_id", "left_semi")
            .join(effects["shop_orders"].select(F.col("id").alias("order_id"), "condo_id"), "order_id"))
    out["inventory"] = _declared(checkout.deplete(effects["inventory"], checkout.sold_quantities(sold)), "inventory")

    led_base = max_id(shop.wallet_transactions)
    deposits = payments.applied_deposits(shop)
    dep_rows = deposits.select(
        new_ids(led_base, F.col("request_id"), LEDGER_SLOTS, 1).alias("id"), "user_id",
        F.lit("deposit").alias("type"),
        F.col("amount").cast("decimal(10,2)").alias("amount"), F.lit(None).cast("bigint").alias("related_order_id"),
        F.when(F.col("channel") == "pix", F.lit(DEPOSIT_DESCRIPTION))
        .otherwise(F.concat(F.lit(ADMIN_DEPOSIT_PREFIX), F.coalesce(F.nullif(F.col("note"), F.lit("")), F.lit(ADMIN_DEPOSIT_DEFAULT))))
        .alias("description"),
        F.col("payment_id").alias("payment_gateway_id"), F.col("received_at").alias("created_at"))
    accepted_moves = replay.where(F.col("kind") == "transfer").select("request_id")
    moved = transfers.transfer_requests(shop).join(accepted_moves, "request_id")
    names = shop.users.select(F.col("id").alias("_uid"), F.col("name").alias("_name"))
    legs = (moved.join(names.withColumnRenamed("_uid", "recipient_id").withColumnRenamed("_name", "_to"),
                       "recipient_id")
            .join(names.withColumnRenamed("_uid", "sender_id").withColumnRenamed("_name", "_from"), "sender_id"))
    out_rows = legs.select(new_ids(led_base, F.col("request_id"), LEDGER_SLOTS, 2).alias("id"),
                           F.col("sender_id").alias("user_id"),
                           F.lit("transfer_out").alias("type"), F.col("amount").cast("decimal(10,2)").alias("amount"),
                           F.lit(None).cast("bigint").alias("related_order_id"),
                           F.concat(F.lit(TRANSFER_OUT_PREFIX), F.col("_to")).alias("description"),
                           F.lit(None).cast("string").alias("payment_gateway_id"),
                           F.col("received_at").alias("created_at"))
    in_rows = legs.select(new_ids(led_base, F.col("request_id"), LEDGER_SLOTS, 3).alias("id"),
                          F.col("recipient_id").alias("user_id"),
                          F.lit("transfer_in").alias("type"), F.col("amount").cast("decimal(10,2)").alias("amount"),
                          F.lit(None).cast("bigint").alias("related_order_id"),
                          F.concat(F.lit(TRANSFER_IN_PREFIX), F.col("_from")).alias("description"),
                          F.lit(None).cast("string").alias("payment_gateway_id"),
                          F.col("received_at").alias("created_at"))
    purchases = effects["wallet_transactions"].where(F.col("id") > led_base)
    entries = _declared(purchases, "wallet_transactions")
    for rows in (dep_rows, out_rows, in_rows):
        entries = entries.unionByName(_declared(rows, "wallet_transactions"))
    entries = cut(entries)
    out["wallet_transactions"] = _declared(shop.wallet_transactions, "wallet_transactions").unionByName(entries)

    users = signup.users_after_changes(shop)
    toggled = admin.toggled_users(shop).select(F.col("user_id").alias("id"), "is_active_after")
    users = (users.join(toggled, "id", "left")
             .withColumn("is_active", F.when(F.col("is_active_after").isNotNull(), F.col("is_active_after"))
                         .otherwise(F.col("is_active"))))
    moved_money = ledger_net(entries).select(F.col("user_id").alias("id"), F.col("ledger_net").alias("_net"))
    credit_after = effects["users"].select("id", F.col("credit_used").alias("_credit"))
    payers = (payments.invoice_payments(routed, shop.users).where(F.col("settles"))
              .select(F.col("user_id").alias("id"), F.lit(True).alias("_paid")))
    users = (users.join(moved_money, "id", "left")
             .join(credit_after, "id", "left").join(payers, "id", "left")
             .withColumn("wallet_balance", F.when(F.col("_net").isNull(), F.col("wallet_balance"))
                         .otherwise(F.coalesce("wallet_balance", F.lit(0)) + F.col("_net")))
             .withColumn("credit_used", F.when(F.col("_paid"), F.lit(0)).otherwise(F.col("_credit"))))
    decisions = cut(signup.registration_decisions(shop))
    newcomers = signup.new_residents(shop, decisions).drop("source_request_id")
    out["users"] = _declared(users, "users").unionByName(_declared(newcomers, "users"))

    paid = payments.settled_invoices(routed, shop.users, shop.credit_invoices).select(
        F.col("invoice_id").alias("id"), F.col("paid_at").alias("_at"), F.col("related_payment_ref").alias("_ref"))
    invoices = (shop.credit_invoices.join(paid, "id", "left")
                .withColumn("status", F.when(F.col("_at").isNotNull(), F.lit("paid")).otherwise(F.col("status")))
                .withColumn("paid_at", F.coalesce("_at", "paid_at"))
                .withColumn("related_payment_ref", F.coalesce("_ref", "related_payment_ref")))
    out["credit_invoices"] = _declared(invoices, "credit_invoices")

    ticket_base = max_id(shop.user_tickets)
    kinds = F.when(F.col("kind") == "admin", 0).when(F.col("kind") == "welcome", 1) \
        .when(F.col("kind") == "deposit", 2).otherwise(3)
    fresh = notices.new_tickets(shop, decisions=decisions).select(
        new_ids(ticket_base, F.col("source_request_id"), 4, kinds).alias("id"), "user_id", "sent_by_admin_id",
        "message", "is_read", F.lit(None).cast("timestamp").alias("read_at"), "created_at")
    out["user_tickets"] = (_declared(tickets.ticket_events_applied(shop), "user_tickets")
                           .unionByName(_declared(fresh, "user_tickets")))
    # A settled PIX order opens its fridge when its payment is notified.
    opened = settle.select(new_ids(max_id(shop.unlock_commands), F.col("request_id")).alias("id"),
                           F.col("_fridge").alias("fridge_id"), F.col("received_at").alias("created_at"))
    commands = _stored(effects["unlock_commands"].unionByName(opened), work, "commands")
    _, pending = devices.match_polls(commands, devices.poll_requests(shop))
    out["unlock_commands"] = _declared(pending, "unlock_commands")
    out["gateway_payments"] = shop.gateway_payments
    out["api_requests"] = shop.api_requests
    return out


def apply_request_log(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Replay the week's requests, write new snapshots of all tables under a
    new folder, and report rows per table before and after."""
    shop = Shop.at(spark, source)
    target = out or work_folder(spark, "snapshot")
    tables = replay_tables(shop)
    write_tables(tables, target)
    fresh = Shop(spark, path=target)
    parts = [shop.table(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows_before"))
             .join(fresh.table(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows_after")),
                   "table_name")
             for n in TABLE_SCHEMAS]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.withColumn("folder", F.lit(target))
