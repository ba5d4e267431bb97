"""Continuous webhook processing: every approved payment applied once as it is notified.

An order is settled by the payment notified first, and so are a resident's
invoices.  The payments that name one order or resident are its stream state, so
a notification that arrives late, by any time, can still win; what the earlier
winner had changed is then taken back.  Each micro-batch writes the decisions it
changed and what they change in the shop's tables.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from vitrine.functions.shape import conform
from vitrine.operators.effects import CHANGE_COLUMNS, DECISION_COLUMNS, changes_of
from vitrine.operators.intake import classified_payments, notifications
from vitrine.sources.tables import Shop
from vitrine.streaming.common import latest, request_log_stream, run_stream, work_folder, write_part

# Executors may not have this package installed, so its functions are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = "payment_id string, route string, outcome string"
_CLAIM = "claimed string, payment_id string, at bigint, request_id bigint, info string, first boolean, version bigint"


class Claims(StatefulProcessor):
    """Keeps each payment's earliest notification, and tells which payment of a
    key was notified first."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.claims = handle.getValueState("claims", "version bigint, content string")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        version, text = self.claims.get() or (0, "{}")
        held = json.loads(text)
        told = {payment: tuple(claim) for payment, claim in held.items()}
        for row in rows:
            claim = held.get(row.payment_id)
            if claim is None or (row.at, row.request_id) < (claim[0], claim[1]):
                held[row.payment_id] = [row.at, row.request_id, row.info, False]
        first = min(held, key=lambda payment: held[payment][:2])
        outcome = Row(*(c.split(" ")[0] for c in _CLAIM.split(", ")))
        for payment, claim in held.items():
            claim[3] = payment == first
            if told.get(payment) != tuple(claim):
                yield outcome(key[0], payment, *claim, version + 1)
        self.claims.update((version + 1, json.dumps(held)))


def payment_claims(shop: Shop) -> DataFrame:
    """Changed decisions on the payments that a stream of requests notifies."""
    notes = classified_payments(notifications(shop, distinct=False).where(F.col("status") == "approved"))
    # Orders and residents are claimed by payments; other payments stand alone.
    claimed = F.when(F.col("route") == "order", F.concat(F.lit("order "), F.col("order_id").cast("string"))) \
        .when(F.col("route") == "invoice", F.concat(F.lit("resident "), F.col("user_id").cast("string"))) \
        .otherwise(F.concat(F.lit("payment "), F.col("payment_id")))
    info = "route string, user_id bigint, order_id bigint, amount decimal(10,2), reject_reason string"
    notes = notes.select(claimed.alias("claimed"), "payment_id", F.unix_micros("received_at").alias("at"), "request_id",
                         F.to_json(F.struct(*[c.split(" ")[0] for c in info.split(", ")])).alias("info"))
    claims = notes.groupBy("claimed").transformWithState(Claims(), _CLAIM, "Update", "None")
    return claims.select("payment_id", F.from_json("info", info).alias("_info"), F.timestamp_micros("at").alias("received_at"),
                         "request_id", "first", "version").select("*", "_info.*").drop("_info")


def _outcomes(claims: DataFrame, shop: Shop) -> DataFrame:
    """The claims of a micro-batch with their outcome against the snapshot."""
    # A batch names few residents and orders: only those take part in the joins.
    users = shop.users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user")).join(claims.select("user_id"), "user_id", "left_semi")
    orders = (shop.shop_orders.select(F.col("id").alias("order_id"), "status", "fridge_id", F.lit(True).alias("_order"))
              .join(claims.select("order_id"), "order_id", "left_semi"))
    outcome = (F.when(F.col("route") == "reject", F.col("reject_reason"))
               .when(F.col("route") == "order",
                     F.when(F.col("_order").isNull(), "unknown_order").when(F.coalesce("fridge_id", F.lit("")) == "", "no_fridge")
                     .when((F.col("status") == "paid") | ~F.col("first"), "already_paid").otherwise("settled"))
               .when(F.col("_user").isNull(), "unknown_user")
               .when((F.col("route") == "deposit") & ~F.coalesce(F.col("amount") > 0, F.lit(False)), "bad_amount").otherwise("applied"))
    out = claims.join(users, "user_id", "left").join(orders, "order_id", "left").withColumn("outcome", outcome)
    settles = (F.col("route") == "invoice") & F.col("first")
    return out.withColumn("settles", settles).select(*[c.split(" ")[0] for c in DECISION_COLUMNS.split(", ")], "version")


def run_payment_stream(spark: SparkSession, source, log_folder: str | None = None, out: str | None = None,
                       pattern: str = "api_requests*.parquet", files_per_batch: int | None = 1) -> str:
    """Consume what the request log holds; returns the output folder.  Another
    run with the same folder goes on where this one ended."""
    shop = Shop.at(spark, source)
    out = out or work_folder(spark, "payment-stream")

    def write(claims: DataFrame, number: int) -> None:
        claims = claims.persist()
        claims.count()  # once they are kept, joins are planned by their true size
        decisions = _outcomes(claims, shop).persist()
        write_part(decisions, f"{out}/results", number)
        versions = decisions.select("payment_id", "version")
        write_part(changes_of(decisions, shop).join(versions, "payment_id"), f"{out}/changes", number)
        decisions.unpersist()
        claims.unpersist()

    log = request_log_stream(spark, log_folder or shop.path, pattern, files_per_batch)
    run_stream(payment_claims(shop.with_tables(api_requests=log)), out, write)
    return out


def stream_results(spark: SparkSession, out: str) -> DataFrame:
    """Each payment's decision as it stands."""
    return latest(spark, out, "payment_id", schema=DECISION_COLUMNS)


def stream_changes(spark: SparkSession, out: str) -> DataFrame:
    """What the decisions that stand change in the shop's tables, for
    ``effects.apply_changes``; changes of decisions taken back are left out."""
    standing = latest(spark, out, "payment_id", keep_version=True).select("payment_id", "version")
    return spark.read.parquet(f"{out}/changes").join(standing, ["payment_id", "version"], "left_semi").select(
        *[c.split(" ")[0] for c in CHANGE_COLUMNS.split(", ")], "request_id")


def stream_payments(spark: SparkSession, source) -> DataFrame:
    """Continuous webhook job run over the whole request log as a stream:
    one row per approved, routed payment with its route and outcome."""
    return conform(stream_results(spark, run_payment_stream(spark, source, files_per_batch=None)), RESULT_SCHEMA)
