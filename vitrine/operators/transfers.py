"""Wallet-to-wallet transfers and the combined serial replay of every
wallet-moving request of the log (deposits, wallet checkouts, transfers).

Both run on ``settle_transfers``: a per-account serial fold repeated until
the accepted transfers stop changing, which equals applying the requests
one at a time in (received_at, request_id) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.shape import conform
from vitrine.operators.intake import accepted_carts, deposit_requests, routed_payments
from vitrine.operators.ledger import CREDIT, DEBIT, REJECT, cents, settle_transfers
from vitrine.sources.requests import blank, field, number, requests
from vitrine.sources.tables import Shop

def transfer_requests(shop: Shop) -> DataFrame:
    """Transfer requests with sender, recipient and the first rule they break
    before any balance check (null when only the balance can reject them)."""
    ready = shop.ready("transfer_requests")
    if ready is not None:
        return ready
    reqs = requests(shop, "POST", r"^/api/wallet/transfer$")
    email = F.when(F.col("body_ok"), field("recipientEmail"))
    raw = F.when(F.col("body_ok"), number(field("amount")))
    users = shop.users.select(F.col("id").alias("_sid"))
    recipients = shop.users.select(F.col("email").alias("_email"), F.col("id").alias("recipient_id"))
    out = (reqs.select("request_id", "received_at", F.col("user_id").alias("sender_id"),
                       email.alias("_email"), raw.alias("_raw"), "body_ok")
           .join(users, F.col("sender_id") == F.col("_sid"), "left")
           .join(recipients, "_email", "left"))
    pre = (F.when(~F.col("body_ok"), F.lit("bad_json"))
           .when(blank(F.col("_email")) | F.round(F.col("_raw"), 2).try_cast("decimal(12,2)").isNull() | (F.col("_raw") <= 0), F.lit("bad_input"))
           .when(F.col("_sid").isNull(), F.lit("unknown_sender"))
           .when(F.col("recipient_id").isNull(), F.lit("unknown_recipient"))
           .when(F.col("recipient_id") == F.col("sender_id"), F.lit("self_transfer")))
    return (out.withColumn("pre_reason", pre)
            .withColumn("amount", F.round(F.col("_raw"), 2).try_cast("decimal(12,2)"))
            .drop("_sid", "_raw", "_email"))


def _opening(shop: Shop) -> DataFrame:
    return shop.users.select(F.col("id").alias("account"), cents(F.col("wallet_balance")).alias("opening_cents"))


def _no_events(shop: Shop) -> DataFrame:
    return shop.spark.createDataFrame(
        [], "event_id bigint, account bigint, ts timestamp, seq bigint, op string, cents bigint")


def _known_sender_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers whose sender exists: these take part in the fold (as a
    rejection when a rule failed), so their balance is known."""
    known = transfers.where(F.col("pre_reason").isNull() | (F.col("pre_reason") != "unknown_sender"))
    known = known.where(F.col("sender_id").isNotNull())
    return known.select(
        F.col("request_id").alias("event_id"), F.col("sender_id").alias("sender"),
        F.col("recipient_id").alias("recipient"), F.col("received_at").alias("ts"),
        F.col("request_id").alias("seq"), cents(F.coalesce("amount", F.lit(0))).alias("cents"),
        F.col("pre_reason").isNull().alias("ok"))


def _transfer_decision() -> F.Column:
    return (F.when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
            .when(F.col("accepted"), F.lit("accepted"))
            .otherwise(F.lit("insufficient_funds")))


def post_transfers(spark: SparkSession, source) -> DataFrame:
    """Wallet-to-wallet transfers decided one at a time in request order:
    money received can fund the recipient's later transfers."""
    shop = Shop.at(spark, source)
    transfers = transfer_requests(shop)
    folded = settle_transfers(_no_events(shop), _known_sender_transfers(transfers), _opening(shop))
    out = (transfers.join(folded.select(F.col("event_id").alias("request_id"), "accepted"), "request_id", "left")
           .withColumn("decision", _transfer_decision()))
    return conform(out, "request_id bigint, sender_id bigint, recipient_id bigint, amount decimal(12,2), "
                        "decision string")


def apply_wallet_events(spark: SparkSession, source) -> DataFrame:
    """Every wallet-moving request of the log replayed in one serial order:
    deposits always apply for known residents, wallet carts need a covering
    balance, transfers follow the transfer rules; each with the balance after."""
    shop = Shop.at(spark, source)
    users = shop.users.select(F.col("id").alias("user_id"))
    deposits = _deposit_candidates(shop)
    carts = accepted_carts(shop, ["wallet"])
    transfers = transfer_requests(shop)
    dep_events = deposits.join(users, "user_id", "left_semi").select(
        F.col("request_id").alias("event_id"), F.col("user_id").alias("account"),
        F.col("received_at").alias("ts"), F.col("request_id").alias("seq"),
        F.when(F.col("reason").isNull(), F.lit(CREDIT)).otherwise(F.lit(REJECT)).alias("op"),
        cents(F.coalesce("amount", F.lit(0))).alias("cents"))
    cart_events = carts.select(
        F.col("request_id").alias("event_id"), F.col("user_id").alias("account"),
        F.col("received_at").alias("ts"), F.col("request_id").alias("seq"),
        F.when(F.col("bad_item"), F.lit(REJECT)).otherwise(F.lit(DEBIT)).alias("op"),
        cents(F.col("total")).alias("cents"))
    folded = settle_transfers(dep_events.unionByName(cart_events), _known_sender_transfers(transfers),
                              _opening(shop)).select(
        F.col("event_id").alias("request_id"), "accepted", "cents_after")
    dep_rows = (deposits.join(folded, "request_id", "left")
                .select("request_id", F.lit("deposit").alias("kind"), "user_id", "cents_after",
                        F.when(F.col("cents_after").isNull(), F.lit("unknown_user"))
                        .when(F.col("reason").isNotNull(), F.col("reason"))
                        .otherwise(F.lit("applied")).alias("decision")))
    cart_rows = (carts.join(folded, "request_id", "left")
                 .select("request_id", F.lit("cart").alias("kind"), "user_id", "cents_after",
                         F.when(F.col("cents_after").isNull(), F.lit("unknown_user"))
                         .when(F.col("bad_item"), F.lit("bad_item"))
                         .when(F.col("accepted"), F.lit("accepted"))
                         .otherwise(F.lit("insufficient_funds")).alias("decision")))
    transfer_rows = (transfers.join(folded, "request_id", "left")
                     .select("request_id", F.lit("transfer").alias("kind"),
                             F.col("sender_id").alias("user_id"), "cents_after",
                             _transfer_decision().alias("decision")))
    out = (dep_rows.unionByName(cart_rows).unionByName(transfer_rows)
           .withColumn("balance_after", (F.col("cents_after") / F.lit(100)).cast("decimal(14,2)")))
    return conform(out, "request_id bigint, kind string, user_id bigint, decision string, "
                        "balance_after decimal(14,2)")


def _deposit_candidates(shop: Shop) -> DataFrame:
    """Admin balance changes accepted by validation and approved PIX deposits
    (at their earliest notification), with a reason when one cannot apply."""
    admin = (deposit_requests(shop).where((F.col("channel") == "admin") & F.col("reason").isNull())
             .select("request_id", "received_at", "user_id", "amount", F.lit(None).cast("string").alias("reason")))
    pix = (routed_payments(shop).where(F.col("route") == "deposit")
           .select("request_id", "received_at", "user_id", F.col("amount").cast("decimal(12,2)"),
                   F.when(~F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit("bad_amount")).alias("reason")))
    return admin.unionByName(pix)
