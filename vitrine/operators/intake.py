"""Turning the raw request log into typed inputs: request split, checkout
carts, payment notifications, sign-ups and deposit requests.

Every job picks one route's requests (a pushed-down filter), drops the
shipper's copies by ``request_id``, and parses JSON bodies with built-in
JSON functions.  Malformed bodies become reject rows with a reason, never
exceptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.rules import (apartment_is_valid, cpf_is_valid, email_is_valid,
                                     phone_is_valid)
from vitrine.functions.shape import conform
from vitrine.operators.quality import distinct_payments, reference_user
from vitrine.sources.requests import (blank, body_status, falsy, field, number, requests,
                                      route_of, target_of)
from vitrine.sources.tables import Shop

SPLIT_COLUMNS = ("request_id bigint, received_at timestamp, route string, target string, "
                 "user_id bigint, admin_id bigint, body_status string")


# Payment notifications with the gateway's record, stated in SQL.
INGEST_PAYMENTS_SQL = """
with h as (
  select distinct on (request_id) request_id, received_at, query,
         case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end b
  from api_requests where http_method = 'POST' and path = '/api/webhooks/mercadopago'),
n as (
  select request_id, received_at,
         case when coalesce(json_extract_string(b, '$.type'), '') <> '' then json_extract_string(b, '$.type')
              else query['type'] end type,
         case when coalesce(json_extract_string(b, '$.data.id'), '') <> '' then json_extract_string(b, '$.data.id')
              else query['data.id'] end payment_id
  from h),
g as (select distinct on (payment_id) * from gateway_payments)
select n.request_id, n.received_at, n.payment_id, g.payment_id is not null found, g.status,
       g.external_reference, g.transaction_amount
from n left join g on g.payment_id = n.payment_id
where n.type = 'payment' and coalesce(n.payment_id, '') <> ''
"""

# Site and fridge pairs named by checkouts, stated in SQL.
VALIDATE_FRIDGE_PAIRS_SQL = """
with r as (
  select distinct on (request_id) request_id, body from api_requests
  where http_method = 'POST' and path in ('/api/orders/pay-with-wallet', '/api/orders/create-pix',
                                          '/api/orders/create-card', '/api/orders/pay-with-credit')),
v as (
  select request_id, case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false)
                          then body end b
  from r),
f as (
  select request_id, json_extract_string(b, '$.condoId') c, json_extract_string(b, '$.fridgeId') fridge_id
  from v where b is not null)
select request_id,
       case when regexp_full_match(c, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            then cast(try_cast(c as decimal(20,4)) as bigint) end condo_id,
       fridge_id,
       exists (select 1 from condominiums s where s.id = condo_id and s.fridge_id = f.fridge_id) valid
from f where c is not null and coalesce(fridge_id, '') <> ''
"""

# Sign-up claims compared with stored residents, stated in SQL.
REGISTRATION_CONFLICTS_SQL = """
with r as (
  select distinct on (request_id) request_id, json_extract_string(case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end, '$.cpf') cpf,
         json_extract_string(case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end, '$.email') email
  from api_requests where http_method = 'POST' and path = '/api/auth/register'
    and coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false))
select request_id, exists (select 1 from users u where u.cpf = r.cpf) cpf_taken,
       exists (select 1 from users u where u.email = r.email) email_taken
from r
"""

# Identity claims matched on raw CPF and birth date, stated in SQL.
MATCH_IDENTITIES_SQL = """
with r as (
  select distinct on (request_id) request_id, json_extract_string(case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end, '$.cpf') cpf,
         json_extract_string(case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end, '$.birth_date') birth
  from api_requests where http_method = 'POST' and path = '/api/auth/register'
    and coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false))
select r.request_id, u.id is not null matched, u.id user_id
from r left join users u on u.cpf = r.cpf and strftime(u.birth_date, '%Y-%m-%d') = r.birth
"""

# Profile edits asking for another resident's e-mail, stated in SQL.
EMAIL_CONFLICTS_SQL = """
with r as (
  select distinct on (request_id) request_id, user_id, json_extract_string(case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end, '$.email') email
  from api_requests where http_method = 'PUT' and path = '/api/auth/me'
    and coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false))
select r.request_id, r.user_id, r.email, u.id owner_id
from r join users u on u.email = r.email and u.id is distinct from r.user_id
"""


# Approved payments classified by reference at their earliest notification, stated in SQL.
ROUTE_PAYMENTS_SQL = """
with n as (""" + INGEST_PAYMENTS_SQL + """),
f as (select distinct on (payment_id) * from n where status = 'approved' order by payment_id, received_at, request_id),
k as (
  select payment_id, transaction_amount amount, external_reference ref,
         case when external_reference is null then 'reject'
              when starts_with(external_reference, 'credit_invoice_') then 'invoice'
              when starts_with(external_reference, 'wallet_deposit_') then 'deposit' else 'order' end kind
  from f),
i as (
  select *, case when kind in ('invoice', 'deposit') then try_cast(split_part(ref, '_', 3) as bigint) end user_id,
         case when kind = 'order' then try_cast(ref as bigint) end order_id
  from k)
select payment_id,
       case when kind = 'reject' or (kind in ('invoice', 'deposit') and user_id is null)
                 or (kind = 'order' and order_id is null) then 'reject' else kind end route,
       user_id, order_id, amount,
       case when ref is null then 'null_reference'
            when (kind in ('invoice', 'deposit') and user_id is null) or (kind = 'order' and order_id is null)
            then 'bad_id' end reject_reason
from i
"""

# Deposit requests of every channel checked, stated in SQL.
VALIDATE_DEPOSITS_SQL = """
with r as (
  select distinct on (request_id) request_id, path, user_id,
         case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end b
  from api_requests
  where http_method = 'POST' and (path in ('/api/wallet/deposit', '/api/wallet/deposit-card')
                                  or regexp_full_match(path, '/api/admin/users/[^/]+/add-balance'))),
c as (
  select request_id, b,
         case when path = '/api/wallet/deposit' then 'pix' when path = '/api/wallet/deposit-card' then 'card'
              else 'admin' end channel,
         case when path like '/api/admin/%' then try_cast(split_part(path, '/', 5) as bigint) else user_id end uid,
         json_extract_string(b, '$.amount') a
  from r),
n as (
  select *, case when regexp_full_match(a, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 then try_cast(a as decimal(20,4)) end amt from c)
select request_id, channel, uid user_id, cast(round(amt, 2) as decimal(12,2)) amount,
       case when b is null then 'bad_json'
            when amt is null or (channel = 'pix' and amt < 1) or (channel = 'card' and amt <= 0)
                 or (channel = 'admin' and amt = 0) then 'bad_amount'
            when channel = 'card' and (coalesce(json_extract_string(b, '$.token'), '') = ''
                 or coalesce(json_extract_string(b, '$.cardholderName'), '') = ''
                 or coalesce(json_extract_string(b, '$.cardholderCpf'), '') = '') then 'missing_card' end reason
from n
"""


# The request log split by route with the decoded path target, stated in SQL.
SPLIT_REQUEST_LOG_SQL = """
with r as (select distinct on (request_id) * from api_requests),
s as (
  select *, string_split(path, '/') segs,
         case when regexp_matches(path, '^/api/(fridge/poll-unlock|admin/fridges)/') then 5
              else list_position(list_transform(string_split(path, '/'), lambda x: regexp_full_match(x, '[0-9]+')), true)
         end idx
  from r)
select request_id, received_at,
       http_method || ' ' || case when idx > 0 then array_to_string(
           list_transform(list_zip(segs, range(1, len(segs) + 1)), lambda z: case when z[2] = idx then ':id' else z[1] end),
           '/') else path end route,
       case when idx > 0 then url_decode(segs[idx]) end target,
       user_id, admin_id,
       case when body is null then 'none'
            when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then 'ok'
            else 'bad_json' end body_status
from s
"""


# Checkout requests as cart lines or one reject row, stated in SQL.
INGEST_CARTS_SQL = """
with r as (
  select distinct on (request_id) request_id, user_id, path,
         case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end b
  from api_requests
  where http_method = 'POST' and path in ('/api/orders/pay-with-wallet', '/api/orders/create-pix',
                                          '/api/orders/create-card', '/api/orders/pay-with-credit')),
c as (
  select request_id, user_id, b,
         case path when '/api/orders/pay-with-wallet' then 'wallet' when '/api/orders/create-pix' then 'pix'
                   when '/api/orders/create-card' then 'card' else 'credit' end method,
         json_extract(b, '$.items') items, json_extract_string(b, '$.condoId') condo, json_extract_string(b, '$.fridgeId') fridge
  from r),
v as (
  select *,
         case when b is null then 'bad_json'
              when items is null or json_type(items) <> 'ARRAY' or (json_array_length(items) = 0 and method <> 'card')
                then 'no_items'
              when condo is null or condo = '' or condo = 'false'
                   or try_cast(case when regexp_full_match(condo, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                    then condo end as double) = 0 then 'no_site'
              when coalesce(fridge, '') = '' then 'no_fridge'
              when method in ('pix', 'card') and (coalesce(json_extract_string(b, '$.user'), '') = ''
                   or coalesce(json_extract_string(b, '$.user.cpf'), '') = '') then 'no_cpf'
              when method = 'card' and (coalesce(json_extract_string(b, '$.token'), '') = ''
                   or coalesce(json_extract_string(b, '$.payment_method_id'), '') = '') then 'no_token' end reason,
         case when regexp_full_match(condo, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              then cast(trunc(cast(condo as decimal(20,4))) as bigint) end condo_id
  from c),
lines as (
  select v.request_id, v.user_id, v.method, v.condo_id, v.fridge fridge_id, cast(t.i as int) pos,
         json_extract_string(v.items, '$[' || t.i || '].id') pid, json_extract_string(v.items, '$[' || t.i || '].name') pname,
         json_extract_string(v.items, '$[' || t.i || '].quantity') q, json_extract_string(v.items, '$[' || t.i || '].sale_price') p
  from v, range(cast(json_array_length(v.items) as bigint)) t(i) where v.reason is null),
num as (select '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' re)
select request_id, user_id, method, condo_id, fridge_id, pos,
       case when regexp_full_match(pid, re) then cast(trunc(cast(pid as decimal(20,4))) as bigint) end product_id,
       pname product_name,
       case when regexp_full_match(q, re) then cast(trunc(cast(q as decimal(20,4))) as int) end quantity,
       case when regexp_full_match(p, re) then cast(cast(p as decimal(20,4)) as decimal(10,2)) end sale_price,
       cast(null as varchar) reject_reason
from lines, num
union all
select request_id, user_id, method, condo_id, fridge fridge_id, cast(null as int), cast(null as bigint),
       cast(null as varchar), cast(null as int), cast(null as decimal(10,2)), reason
from v where reason is not null or (method = 'card' and json_array_length(items) = 0)
"""


# Totals and descriptions of accepted carts with lines, stated in SQL.
CART_SUMMARIES_SQL = """
with lines as (""" + INGEST_CARTS_SQL + """),
c as (
  select l.request_id, any_value(l.condo_id) condo_id, sum(sale_price * quantity) total,
         string_agg(coalesce(product_name, ''), ', ' order by pos) names,
         string_agg(coalesce(cast(quantity as varchar), 'null') || 'x ' || coalesce(product_name, ''), ', '
                    order by pos) summary
  from lines l where reject_reason is null and pos is not null group by l.request_id)
select request_id, cast(total as decimal(12,2)) total,
       'Compra ' || case when length(names) > 255 then left(names, 252) || '...' else names end ledger_text,
       left('[' || coalesce((select name from condominiums s where s.id = c.condo_id), 'Condomínio') || '] ' || summary,
            255) charge_text
from c
"""


def split_frame(log: DataFrame) -> DataFrame:
    """One typed row per distinct request: route template, path target and
    body validity (the raw body is kept for quarantine)."""
    return (log.dropDuplicates(["request_id"])
            .withColumn("route", route_of(F.col("http_method"), F.col("path")))
            .withColumn("target", target_of(F.col("path")))
            .withColumn("body_status", body_status(F.col("body"))))


def split_request_log(spark: SparkSession, source) -> DataFrame:
    """The request log as one typed row per distinct request: route with its
    variable segment replaced by ':id', the decoded segment, and body status."""
    shop = Shop.at(spark, source)
    return conform(split_frame(shop.api_requests), SPLIT_COLUMNS)


def write_split_log(spark: SparkSession, source, out_dir: str) -> None:
    """Write the split log partitioned by route under ``out_dir/requests`` and
    the bad-JSON bodies, raw, under ``out_dir/quarantine`` (both must be new)."""
    shop = Shop.at(spark, source)
    split = split_frame(shop.api_requests)
    (split.select(*[c.split(" ")[0] for c in SPLIT_COLUMNS.split(", ")], "body")
     .write.mode("errorifexists").partitionBy("route").parquet(f"{out_dir}/requests"))
    (split.where(F.col("body_status") == "bad_json")
     .select("request_id", "received_at", "route", "body")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))


# Checkout routes and the payment method each one uses.
CHECKOUT_ROUTES = {
    "/api/orders/pay-with-wallet": "wallet",
    "/api/orders/create-pix": "pix",
    "/api/orders/create-card": "card",
    "/api/orders/pay-with-credit": "credit",
}

CART_COLUMNS = ("request_id bigint, user_id bigint, method string, condo_id bigint, fridge_id string, "
                "pos int, product_id bigint, product_name string, quantity int, "
                "sale_price decimal(10,2), reject_reason string")


def checkout_requests(shop: Shop, distinct: bool = True) -> DataFrame:
    """Distinct checkout requests (or all, for a stream) with their payment method."""
    paths = list(CHECKOUT_ROUTES)
    method = F.lit(None).cast("string")
    for p, m in CHECKOUT_ROUTES.items():
        method = F.when(F.col("path") == p, F.lit(m)).otherwise(method)
    checkouts = (F.col("http_method") == "POST") & F.col("path").isin(*paths)
    ready = shop.ready("parsed_log") if distinct else None
    if ready is not None:
        return ready.where(checkouts).drop("target").withColumn("method", method)
    picked = shop.api_requests.where(checkouts)
    return ((picked.dropDuplicates(["request_id"]) if distinct else picked)
            .withColumn("method", method)
            .withColumn("body_ok", body_status(F.col("body")) == "ok"))


def _cart_items() -> Column:
    """JSON texts of a cart's items; null unless they are a JSON list."""
    return F.from_json("body", "items array<string>")["items"]


def cart_reject_reason(method: Column) -> Column:
    """First failed checkout rule of a request, or null."""
    items = _cart_items()
    no_items = items.isNull() | ((F.size(items) == 0) & (method != "card"))
    no_cpf = (method.isin("pix", "card")
              & (blank(field("user")) | blank(field("user.cpf"))))
    no_token = (method == "card") & (blank(field("token")) | blank(field("payment_method_id")))
    return (F.when(~F.col("body_ok"), F.lit("bad_json"))
            .when(no_items, F.lit("no_items"))
            .when(falsy(field("condoId")), F.lit("no_site"))
            .when(blank(field("fridgeId")), F.lit("no_fridge"))
            .when(no_cpf, F.lit("no_cpf"))
            .when(no_token, F.lit("no_token")))


def cart_lines(shop: Shop) -> DataFrame:
    """Checkout requests as typed cart lines: one row per item (pos from 0)
    for accepted carts, one row with the reason for rejected carts, and one
    row with no item for an accepted empty card cart.  Also carries
    ``received_at`` for ordering."""
    ready = shop.ready("cart_lines")
    if ready is not None:
        return ready
    reqs = checkout_requests(shop).withColumn("reject_reason", cart_reject_reason(F.col("method")))
    items = F.when(F.col("reject_reason").isNull(), _cart_items())
    exploded = reqs.select(
        "request_id", "received_at", "user_id", "method", "reject_reason",
        number(field("condoId")).try_cast("bigint").alias("condo_id"),
        field("fridgeId").alias("fridge_id"),
        F.posexplode_outer(items).alias("pos", "_item"))
    item = F.col("_item")
    return (exploded
            .withColumn("product_id", number(F.get_json_object(item, "$.id")).try_cast("bigint"))
            .withColumn("product_name", F.get_json_object(item, "$.name"))
            .withColumn("quantity", number(F.get_json_object(item, "$.quantity")).try_cast("int"))
            .withColumn("sale_price", number(F.get_json_object(item, "$.sale_price")).try_cast("decimal(10,2)"))
            .drop("_item"))


def ingest_carts(spark: SparkSession, source) -> DataFrame:
    """Checkout requests as typed cart lines, or one reject row per cart with
    the first failed rule."""
    shop = Shop.at(spark, source)
    return conform(cart_lines(shop), CART_COLUMNS)


def accepted_carts(shop: Shop, methods: list[str] | None = None) -> DataFrame:
    """Per accepted cart: header fields, total, line count and a ``bad_item``
    flag (a line lacking quantity or price)."""
    lines = cart_lines(shop).where(F.col("reject_reason").isNull())
    if methods:
        lines = lines.where(F.col("method").isin(*methods))
    return (lines.groupBy("request_id", "received_at", "user_id", "method", "condo_id", "fridge_id")
            .agg(F.coalesce(F.sum(F.col("sale_price") * F.col("quantity")), F.lit(0))
                 .try_cast("decimal(12,2)").alias("total"),
                 F.count("pos").alias("line_count"),
                 F.max(F.col("pos").isNotNull() & (F.col("quantity").isNull()
                                                    | F.col("sale_price").isNull())).alias("bad_item"))
            .withColumn("bad_item", F.col("bad_item") | F.col("total").isNull()))


def streamed_carts(shop: Shop, methods: list[str]) -> DataFrame:
    """``accepted_carts`` without line counts, for a request log that is a
    stream: each request is summed up by itself, copies included."""
    def value(item: Column, name: str, kind: str) -> Column:
        return number(F.get_json_object(item, f"$.{name}")).try_cast(kind)

    carts = checkout_requests(shop, distinct=False).where(F.col("method").isin(*methods))
    carts = carts.where(cart_reject_reason(F.col("method")).isNull()).withColumn("_lines", F.transform(_cart_items(), lambda item: F.struct(
        value(item, "quantity", "int").alias("quantity"), value(item, "sale_price", "decimal(10,2)").alias("price"))))
    total = F.aggregate("_lines", F.lit(0).cast("decimal(38,2)"), lambda done, x: (
        done + F.coalesce(x["price"] * x["quantity"], F.lit(0))).cast("decimal(38,2)")).try_cast("decimal(12,2)")
    bad = F.exists("_lines", lambda x: x["quantity"].isNull() | x["price"].isNull())
    return carts.select("request_id", "received_at", "user_id", "method", number(field("condoId")).try_cast("bigint").alias("condo_id"),
                        field("fridgeId").alias("fridge_id"), total.alias("total"), (bad | total.isNull()).alias("bad_item"))


# Longest ledger and gateway description the shop stores.
MAX_TEXT = 255
# Site label used in charge descriptions when the cart names no known site.
DEFAULT_SITE_LABEL = "Condomínio"
# Ledger description of a wallet or credit purchase: this prefix and the item names.
PURCHASE_PREFIX = "Compra "


def cart_texts(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Per cart with lines: total, ledger description and charge description."""
    per_cart = (lines.where(F.col("pos").isNotNull())
                .groupBy("request_id", "condo_id")
                .agg(F.sum(F.col("sale_price") * F.col("quantity")).alias("total"),
                     F.sort_array(F.collect_list(F.struct("pos", "product_name", "quantity"))).alias("_l")))
    names = F.array_join(F.transform("_l", lambda l: F.coalesce(l["product_name"], F.lit(""))), ", ")
    names = F.when(F.length(names) > MAX_TEXT, F.concat(F.substring(names, 1, MAX_TEXT - 3), F.lit("...")))\
        .otherwise(names)
    summary = F.array_join(F.transform("_l", lambda l: F.concat(
        F.coalesce(l["quantity"].cast("string"), F.lit("null")), F.lit("x "),
        F.coalesce(l["product_name"], F.lit("")))), ", ")
    s = sites.select(F.col("id").alias("condo_id"), F.col("name").alias("_site"))
    out = per_cart.join(s, "condo_id", "left")
    charge = F.concat(F.lit("["), F.coalesce(F.col("_site"), F.lit(DEFAULT_SITE_LABEL)), F.lit("] "), summary)
    return out.select("request_id", "condo_id", "total",
                      F.concat(F.lit(PURCHASE_PREFIX), names).alias("ledger_text"),
                      F.substring(charge, 1, MAX_TEXT).alias("charge_text"))


def cart_summaries(spark: SparkSession, source) -> DataFrame:
    """Per accepted cart with lines: total, wallet-ledger description and
    gateway charge description, as the checkout writes them."""
    shop = Shop.at(spark, source)
    lines = cart_lines(shop).where(F.col("reject_reason").isNull())
    return conform(cart_texts(lines, shop.condominiums),
                   "request_id bigint, total decimal(12,2), ledger_text string, charge_text string")


def validate_fridge_pairs(spark: SparkSession, source) -> DataFrame:
    """Checkout requests naming a site and a fridge: does that pair exist?"""
    shop = Shop.at(spark, source)
    reqs = (checkout_requests(shop).where(F.col("body_ok"))
            .select("request_id", field("condoId").alias("_condo"), field("fridgeId").alias("fridge_id"))
            .where(F.col("_condo").isNotNull() & ~blank(F.col("fridge_id")))
            .withColumn("condo_id", number(F.col("_condo")).cast("bigint")))
    pairs = shop.condominiums.select(F.col("id").alias("condo_id"), "fridge_id", F.lit(True).alias("_hit"))
    out = (reqs.join(pairs, ["condo_id", "fridge_id"], "left")
           .withColumn("valid", F.coalesce("_hit", F.lit(False))))
    return conform(out, "request_id bigint, condo_id bigint, fridge_id string, valid boolean")


def notifications(shop: Shop, distinct: bool = True) -> DataFrame:
    """Payment notifications from webhook requests with the gateway's status,
    reference and amount (one row per notification, or per copy of one)."""
    hooks = requests(shop, "POST", r"^/api/webhooks/mercadopago$", distinct)
    body_type = F.when(F.col("body_ok"), field("type"))
    body_id = F.when(F.col("body_ok"), field("data.id"))
    kind = F.when(~blank(body_type), body_type).otherwise(F.col("query")["type"])
    pid = F.when(~blank(body_id), body_id).otherwise(F.col("query")["data.id"])
    notes = (hooks.select("request_id", "received_at", kind.alias("type"), pid.alias("payment_id"))
             .where((F.col("type") == "payment") & ~blank(F.col("payment_id"))))
    pays = distinct_payments(shop).select("payment_id", "status", "external_reference",
                                          "transaction_amount", F.lit(True).alias("_found"))
    return (notes.join(pays, "payment_id", "left")
            .withColumn("found", F.coalesce("_found", F.lit(False))).drop("_found"))


def ingest_payments(spark: SparkSession, source) -> DataFrame:
    """Payment notifications extracted from webhook requests (body first, URL
    parameters as fallback) with the gateway's status, reference and amount."""
    shop = Shop.at(spark, source)
    return conform(notifications(shop), "request_id bigint, received_at timestamp, payment_id string, "
                                        "found boolean, status string, external_reference string, "
                                        "transaction_amount decimal(10,2)")


ROUTE_COLUMNS = ("payment_id string, route string, user_id bigint, order_id bigint, "
                 "amount decimal(10,2), reject_reason string")


def routed_payments(shop: Shop) -> DataFrame:
    """Approved notified payments, one per payment at its earliest
    notification (``received_at``, ``request_id``), classified by reference."""
    ready = shop.ready("routed_payments")
    if ready is not None:
        return ready
    return route_payments_of(notifications(shop).where(F.col("status") == "approved"))


def route_payments_of(approved: DataFrame) -> DataFrame:
    """Classify approved notifications (one row per notification) into one
    row per payment at its earliest notification."""
    first = (approved.groupBy("payment_id")
             .agg(F.min_by(F.struct("received_at", "request_id", "external_reference",
                                    "transaction_amount"),
                           F.struct("received_at", "request_id")).alias("_n"))
             .select("payment_id", "_n.*"))
    return classified_payments(first)


def classified_payments(notes: DataFrame) -> DataFrame:
    """Each notification with the route of its payment and what it names."""
    ref = F.col("external_reference")
    kind = (F.when(ref.isNull(), F.lit("reject"))
            .when(ref.startswith("credit_invoice_"), F.lit("invoice"))
            .when(ref.startswith("wallet_deposit_"), F.lit("deposit"))
            .otherwise(F.lit("order")))
    out = (notes.withColumn("_kind", kind)
           .withColumn("user_id", F.when(F.col("_kind").isin("invoice", "deposit"), reference_user(ref)))
           .withColumn("order_id", F.when(F.col("_kind") == "order", ref.try_cast("bigint"))))
    bad = (((F.col("_kind").isin("invoice", "deposit")) & F.col("user_id").isNull())
           | ((F.col("_kind") == "order") & F.col("order_id").isNull()))
    return (out
            .withColumn("reject_reason", F.when(ref.isNull(), F.lit("null_reference"))
                        .when(bad, F.lit("bad_id")))
            .withColumn("route", F.when(F.col("reject_reason").isNotNull(), F.lit("reject"))
                        .otherwise(F.col("_kind")))
            .withColumn("amount", F.col("transaction_amount"))
            .drop("_kind"))


def route_payments(spark: SparkSession, source) -> DataFrame:
    """Each approved notified payment classified by its reference as invoice
    payment, wallet deposit or order settlement, with the user or order it names."""
    shop = Shop.at(spark, source)
    return conform(routed_payments(shop), ROUTE_COLUMNS)


REGISTER_FIELDS = ["name", "cpf", "email", "password", "birth_date", "condo_id", "apartment",
                   "phone_number"]


def registrations(shop: Shop) -> DataFrame:
    """Distinct sign-up requests with their body fields and first failed rule."""
    reqs = requests(shop, "POST", r"^/api/auth/register$")
    cols = {f: F.when(F.col("body_ok"), field(f)) for f in REGISTER_FIELDS}
    missing = None
    for f in REGISTER_FIELDS:
        cond = falsy(cols[f])
        missing = cond if missing is None else (missing | cond)
    reason = (F.when(~F.col("body_ok"), F.lit("bad_json"))
              .when(missing, F.lit("missing_field"))
              .when(~cpf_is_valid(cols["cpf"]), F.lit("cpf"))
              .when(~email_is_valid(cols["email"]), F.lit("email"))
              .when(~phone_is_valid(cols["phone_number"]), F.lit("phone"))
              .when(~apartment_is_valid(cols["apartment"]), F.lit("apartment")))
    return reqs.select("request_id", "received_at", *[c.alias(f) for f, c in cols.items()],
                       reason.alias("reason"), "body_ok")


def validate_registrations(spark: SparkSession, source) -> DataFrame:
    """Each sign-up request labelled with its first failed rule, or null when valid."""
    shop = Shop.at(spark, source)
    return conform(registrations(shop), "request_id bigint, cpf string, email string, reason string")


def registration_conflicts(spark: SparkSession, source) -> DataFrame:
    """Sign-up requests whose raw CPF or e-mail is already stored."""
    shop = Shop.at(spark, source)
    regs = registrations(shop).where(F.col("body_ok")).select("request_id", "cpf", "email")
    cpfs = shop.users.select(F.col("cpf"), F.lit(True).alias("cpf_taken")).dropDuplicates(["cpf"])
    emails = shop.users.select(F.col("email"), F.lit(True).alias("email_taken")).dropDuplicates(["email"])
    out = (regs.join(cpfs, "cpf", "left").join(emails, "email", "left")
           .fillna(False, ["cpf_taken", "email_taken"]))
    return conform(out, "request_id bigint, cpf_taken boolean, email_taken boolean")


def email_conflicts(spark: SparkSession, source) -> DataFrame:
    """Self-service profile edits asking for an e-mail another resident holds."""
    shop = Shop.at(spark, source)
    edits = (requests(shop, "PUT", r"^/api/auth/me$").where(F.col("body_ok"))
             .select("request_id", "user_id", field("email").alias("email")))
    owners = shop.users.select(F.col("email"), F.col("id").alias("owner_id"))
    out = edits.join(owners, "email").where(F.col("owner_id") != F.col("user_id"))
    return conform(out, "request_id bigint, user_id bigint, email string, owner_id bigint")


def match_identities(spark: SparkSession, source) -> DataFrame:
    """Sign-up identity claims matched to residents by raw CPF and birth date."""
    shop = Shop.at(spark, source)
    claims = (registrations(shop).where(F.col("body_ok"))
              .select("request_id", "cpf", F.col("birth_date").alias("_birth")))
    users = shop.users.select("cpf", F.date_format("birth_date", "yyyy-MM-dd").alias("_birth"),
                              F.col("id").alias("user_id"))
    out = (claims.join(users, ["cpf", "_birth"], "left")
           .withColumn("matched", F.col("user_id").isNotNull()))
    return conform(out, "request_id bigint, matched boolean, user_id bigint")


# Deposit request routes and their channel.
DEPOSIT_CHANNELS = {
    r"^/api/wallet/deposit$": "pix",
    r"^/api/wallet/deposit-card$": "card",
    r"^/api/admin/users/[^/]+/add-balance$": "admin",
}


def deposit_requests(shop: Shop) -> DataFrame:
    """Deposit requests of every channel with amount and reject reason."""
    ready = shop.ready("deposit_requests")
    if ready is not None:
        return ready
    parts = []
    for pattern, channel in DEPOSIT_CHANNELS.items():
        r = requests(shop, "POST", pattern)
        user = (number(F.col("target")).cast("bigint") if channel == "admin" else F.col("user_id"))
        parts.append(r.select("request_id", "received_at", F.lit(channel).alias("channel"),
                              user.alias("user_id"), "body_ok", "body", "admin_id"))
    reqs = parts[0].unionByName(parts[1]).unionByName(parts[2])
    amount = F.when(F.col("body_ok"), number(field("amount")))
    ch = F.col("channel")
    bad_amount = (amount.isNull()
                  | ((ch == "pix") & (amount < 1))
                  | ((ch == "card") & (amount <= 0))
                  | ((ch == "admin") & (amount == 0))
                  | F.round(amount, 2).try_cast("decimal(12,2)").isNull())
    missing_card = (ch == "card") & (blank(field("token")) | blank(field("cardholderName"))
                                     | blank(field("cardholderCpf")))
    reason = (F.when(~F.col("body_ok"), F.lit("bad_json"))
              .when(bad_amount, F.lit("bad_amount"))
              .when(missing_card, F.lit("missing_card")))
    return reqs.select("request_id", "received_at", "channel", "user_id", "admin_id",
                       F.round(amount, 2).try_cast("decimal(12,2)").alias("amount"),
                       reason.alias("reason"),
                       F.when(F.col("body_ok"), field("reason")).alias("note"))


def validate_deposits(spark: SparkSession, source) -> DataFrame:
    """Each wallet deposit request checked against its channel's rule: the
    reject reason, or null with the accepted amount."""
    shop = Shop.at(spark, source)
    return conform(deposit_requests(shop), "request_id bigint, channel string, user_id bigint, "
                                           "amount decimal(12,2), reason string")
