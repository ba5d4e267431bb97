"""Gateway charges and card orders.

``payment_requests`` builds the charge each checkout or deposit request
would send to the payment provider: amount, description, method, payer
identity (digits-only CPF; first name and the rest as last name, or the
first name again) and the external reference the provider echoes back.
``card_orders`` keeps the card checkouts the provider approved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ids import max_id, new_ids
from vitrine.functions.lineage import cut
from vitrine.functions.shape import conform
from vitrine.functions.timez import DEFAULT_TZ
from vitrine.operators.checkout import deplete, order_rows, sold_quantities
from vitrine.operators.credit import totals_to_pay
from vitrine.operators.intake import INGEST_CARTS_SQL, accepted_carts, cart_lines, cart_texts, deposit_requests
from vitrine.sources.requests import field, requests
from vitrine.sources.sinks import append_rows
from vitrine.sources.tables import Shop

# Charge descriptions of wallet deposits and invoice payments (neutral wording).
DEPOSIT_DESCRIPTION = "Depósito na carteira"
INVOICE_DESCRIPTION = "Pagamento de fatura"
# Card brand sent with card deposits; the provider infers the real one from the token.
CARD_DEPOSIT_METHOD = "master"

CHARGE_COLUMNS = ("request_id bigint, kind string, amount decimal(12,2), description string, "
                  "payment_method string, payer_email string, payer_first_name string, "
                  "payer_last_name string, payer_cpf string, external_reference string")


def first_name(name: Column) -> Column:
    return F.split(name, " ")[0]


def last_name(name: Column) -> Column:
    parts = F.split(name, " ")
    rest = F.array_join(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))), " ")
    return F.when(F.size(parts) > 1, F.nullif(rest, F.lit(""))).otherwise(F.lit(None)).cast("string")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _checkout_charges(shop: Shop) -> DataFrame:
    carts = accepted_carts(shop, ["pix", "card"])
    lines = cart_lines(shop).where(F.col("reject_reason").isNull() & F.col("method").isin("pix", "card"))
    texts = cart_texts(lines, shop.condominiums).select("request_id", "charge_text")
    reqs = (requests(shop, "POST", r"^/api/orders/create-(pix|card)$")
            .select("request_id", field("user.email").alias("_email"), field("user.name").alias("_name"),
                    field("user.cpf").alias("_cpf"), field("payment_method_id").alias("_pm")))
    base = max_id(shop.shop_orders)
    out = carts.join(texts, "request_id", "left").join(reqs, "request_id", "left")
    pix = F.col("method") == "pix"
    name = F.col("_name")
    return out.select(
        "request_id", F.concat(F.col("method"), F.lit("_order")).alias("kind"), F.col("total").alias("amount"),
        F.coalesce(F.col("charge_text"), F.lit("")).alias("description"),
        F.when(pix, F.lit("pix")).otherwise(F.col("_pm")).alias("payment_method"),
        F.col("_email").alias("payer_email"),
        F.when(pix, first_name(name)).alias("payer_first_name"),
        F.when(pix, F.coalesce(last_name(name), first_name(name))).alias("payer_last_name"),
        digits(F.col("_cpf")).alias("payer_cpf"),
        new_ids(base, F.col("request_id")).cast("string").alias("external_reference"))


def _deposit_charges(shop: Shop) -> DataFrame:
    deps = deposit_requests(shop).where(F.col("reason").isNull() & F.col("channel").isin("pix", "card"))
    card_fields = (requests(shop, "POST", r"^/api/wallet/deposit-card$")
                   .select("request_id", field("cardholderName").alias("_holder"),
                           field("cardholderCpf").alias("_holder_cpf")))
    users = shop.users.select(F.col("id").alias("user_id"), F.col("email").alias("_email"),
                              F.col("name").alias("_uname"), F.col("cpf").alias("_ucpf"))
    out = deps.join(users, "user_id").join(card_fields, "request_id", "left")
    pix = F.col("channel") == "pix"
    amount_text = F.col("amount").cast("decimal(12,2)").cast("string")
    ref = F.concat(F.lit("wallet_deposit_"), F.col("user_id").cast("string"), F.lit("_"),
                   F.unix_millis(F.col("received_at")).cast("string"))
    return out.select(
        "request_id", F.concat(F.col("channel"), F.lit("_deposit")).alias("kind"), "amount",
        F.when(pix, F.concat(F.lit(DEPOSIT_DESCRIPTION + " - R$ "), amount_text))
        .otherwise(F.lit(DEPOSIT_DESCRIPTION)).alias("description"),
        F.when(pix, F.lit("pix")).otherwise(F.lit(CARD_DEPOSIT_METHOD)).alias("payment_method"),
        F.col("_email").alias("payer_email"),
        F.when(pix, first_name(F.col("_uname"))).otherwise(first_name(F.col("_holder"))).alias("payer_first_name"),
        F.when(pix, F.lit(None)).otherwise(F.coalesce(last_name(F.col("_holder")), first_name(F.col("_holder"))))
        .cast("string").alias("payer_last_name"),
        F.when(pix, digits(F.col("_ucpf"))).otherwise(digits(F.col("_holder_cpf"))).alias("payer_cpf"),
        F.when(pix, ref).alias("external_reference"))


def _invoice_charges(shop: Shop, tz: str) -> DataFrame:
    reqs = requests(shop, "POST", r"^/api/credit/pay-invoice$").select("request_id", "received_at", "user_id")
    totals = totals_to_pay(shop, reqs, tz).select("request_id", "total_to_pay")
    users = shop.users.select(F.col("id").alias("user_id"), "email", "name", "cpf")
    out = reqs.join(totals, "request_id").join(users, "user_id").where(F.col("total_to_pay") > 0)
    ref = F.concat(F.lit("credit_invoice_"), F.col("user_id").cast("string"), F.lit("_"),
                   F.unix_millis(F.col("received_at")).cast("string"))
    return out.select("request_id", F.lit("invoice").alias("kind"),
                      F.round("total_to_pay", 2).alias("amount"), F.lit(INVOICE_DESCRIPTION).alias("description"),
                      F.lit("pix").alias("payment_method"), F.col("email").alias("payer_email"),
                      first_name(F.col("name")).alias("payer_first_name"),
                      F.coalesce(last_name(F.col("name")), first_name(F.col("name"))).alias("payer_last_name"),
                      digits(F.col("cpf")).alias("payer_cpf"), ref.alias("external_reference"))


def payment_requests(spark: SparkSession, source, tz: str = DEFAULT_TZ) -> DataFrame:
    """The charge each PIX or card checkout, deposit request or invoice
    payment sends to the payment provider."""
    shop = Shop.at(spark, source)
    out = (_checkout_charges(shop).unionByName(_deposit_charges(shop))
           .unionByName(conform(_invoice_charges(shop, tz), CHARGE_COLUMNS)))
    return conform(out, CHARGE_COLUMNS)


# Card checkouts with the provider's answer (order ids left out), stated in SQL.
CARD_ORDERS_SQL = """
with lines as (""" + INGEST_CARTS_SQL + """),
carts as (
  select request_id, any_value(user_id) user_id, any_value(condo_id) condo_id, any_value(fridge_id) fridge_id,
         cast(coalesce(sum(sale_price * quantity), 0) as decimal(12,2)) total
  from lines where method = 'card' and reject_reason is null group by request_id),
answers as (select distinct request_id, payment_id, status from card_outcomes)
select c.*, a.payment_id, a.status, case when a.status = 'approved' then 'paid' else 'discarded' end decision
from carts c left join answers a using (request_id)
"""


def card_order_frame(shop: Shop) -> DataFrame:
    """Card carts with the provider's answer; one without an answer is discarded."""
    answers = shop.card_outcomes.dropDuplicates(["request_id"]).select("request_id", "payment_id", "status")
    paid = F.coalesce(F.col("status") == "approved", F.lit(False))
    return (accepted_carts(shop, ["card"]).join(answers, "request_id", "left")
            .withColumn("decision", F.when(paid, F.lit("paid")).otherwise(F.lit("discarded")))
            .withColumn("order_id", F.when(paid, new_ids(max_id(shop.shop_orders), F.col("request_id")))))


def card_effects(shop: Shop) -> dict[str, DataFrame]:
    """Orders, lines, stock and unlock queue after the paid card checkouts."""
    paid = cut(card_order_frame(shop).where("decision = 'paid'"))
    lines = cut(cart_lines(shop).where("reject_reason is null and pos is not null").join(paid.select("request_id"), "request_id", "left_semi"))
    stride = (lines.agg(F.max("pos")).first()[0] or 0) + 1
    new = order_rows(paid, lines, max_id(shop.shop_orders), max_id(shop.order_items), stride=stride, status="paid", method="card")
    payments = paid.select(F.col("order_id").alias("id"), F.col("payment_id").alias("payment_gateway_id"))
    orders = new["shop_orders"].drop("payment_gateway_id").join(payments, "id")
    commands = paid.select("request_id", "fridge_id", F.col("received_at").alias("created_at"))
    return {
        "shop_orders": shop.shop_orders.unionByName(orders),
        "order_items": shop.order_items.unionByName(new["order_items"]),
        "inventory": deplete(shop.inventory, sold_quantities(lines)).select(*shop.inventory.columns),
        "unlock_commands": append_rows("unlock_commands", shop.unlock_commands, commands, F.col("request_id"))[0],
    }


def card_orders(spark: SparkSession, source) -> DataFrame:
    """Card checkouts with the provider's answer: approved ones become paid
    orders (``card_effects`` makes them, with stock and unlock commands); the
    rest are discarded."""
    return conform(card_order_frame(Shop.at(spark, source)),
                   "request_id bigint, user_id bigint, condo_id bigint, fridge_id string, "
                   "total decimal(12,2), payment_id string, status string, decision string, order_id bigint")
