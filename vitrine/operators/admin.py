"""Admin change jobs: site and product edits and deletions, stock counts,
resident block toggles and central-cashier withdrawals.

Each job takes the current snapshot and the week's admin requests and
returns the decisions; ``*_snapshot`` functions return the new tables.
Edits bind every field, so a field left out becomes null: the latest edit
is chosen whole per key with ``max_by`` rather than merged field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.prices import cost_plus_ten
from vitrine.functions.ranking import global_position
from vitrine.functions.shape import conform
from vitrine.operators.sales import paid_lines
from vitrine.sources.requests import field, number, requests
from vitrine.sources.tables import Shop

SITE_FIELDS = {
    "name": "string", "address": "string", "syndic_name": "string", "syndic_contact": "string",
    "syndic_profit_percentage": "decimal(5,2)", "initial_investment": "decimal(10,2)",
    "monthly_fixed_cost": "decimal(10,2)", "fridge_id": "string",
}

PRODUCT_FIELDS = {
    "name": "string", "description": "string", "image_url": "string",
    "purchase_price": "decimal(10,2)", "sale_price": "decimal(10,2)", "critical_stock_level": "int",
    "category": "string", "promotion_start_date": "timestamp", "promotion_end_date": "timestamp",
}


# Withdrawal requests validated, stated in SQL.
RECORD_WITHDRAWALS_SQL = """
with r as (
  select distinct on (request_id) request_id, received_at,
         coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) ok, body
  from api_requests where http_method = 'POST' and path = '/api/admin/central-cashier/withdraw'),
v as (select request_id, received_at, ok, case when ok then body end b from r),
f as (
  select request_id, received_at, ok, json_extract_string(b, '$.amount') a, json_extract_string(b, '$.type') t,
         json_extract_string(b, '$.reason') reason
  from v),
n as (
  select *, case when regexp_full_match(a, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 then try_cast(a as decimal(20,4)) end amt from f)
select request_id, cast(round(amt, 2) as decimal(12,2)) amount, t type, reason, received_at created_at,
       case when not ok then 'bad_json' when amt is null or amt = 0 then 'bad_amount'
            when t is null or t not in ('net_profit', 'cost_of_goods') then 'bad_type' else 'accepted' end decision
from n
"""

# Block toggles per resident, stated in SQL.
TOGGLE_USERS_SQL = """
with t as (
  select try_cast(split_part(path, '/', 5) as bigint) user_id, count(*) toggles
  from (select distinct on (request_id) * from api_requests
        where http_method = 'POST' and regexp_full_match(path, '/api/admin/users/[^/]+/toggle-status'))
  group by 1)
select u.id user_id, t.toggles,
       case when t.toggles % 2 = 1 then not coalesce(u.is_active, false) else u.is_active end is_active_after
from users u join t on t.user_id = u.id
"""


# The cashier position over all paid sales and accepted withdrawals, stated in SQL.
CASHIER_SUMMARY_SQL = """
with s as (
  select coalesce(sum(i.quantity * (i.price_at_purchase - p.purchase_price)), 0) m,
         coalesce(sum(i.quantity * p.purchase_price), 0) c
  from order_items i join shop_orders o on o.id = i.order_id and o.status = 'paid'
  join products p on p.id = i.product_id),
w as (
  select coalesce(sum(case when type = 'net_profit' then amount end), 0) wp,
         coalesce(sum(case when type = 'cost_of_goods' then amount end), 0) wc
  from (""" + RECORD_WITHDRAWALS_SQL + """) where decision = 'accepted')
select cast(m - wp as decimal(24,2)) net_profit, cast(c - wc as decimal(24,2)) cost_of_goods from s, w
"""


# Stock after the latest valid admin count per (site, product), stated in SQL.
UPSERT_INVENTORY_SQL = """
with r as (
  select distinct on (request_id) request_id, received_at,
         case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end b
  from api_requests where http_method = 'POST' and path = '/api/admin/inventory'),
c as (
  select request_id, received_at,
         case when regexp_full_match(json_extract_string(b, '$.condo_id'), '[+-]?[0-9]+')
              then try_cast(json_extract_string(b, '$.condo_id') as bigint) end condo_id,
         case when regexp_full_match(json_extract_string(b, '$.product_id'), '[+-]?[0-9]+')
              then try_cast(json_extract_string(b, '$.product_id') as bigint) end product_id,
         case when regexp_full_match(json_extract_string(b, '$.quantity'), '[+-]?[0-9]+')
              then try_cast(json_extract_string(b, '$.quantity') as int) end quantity
  from r),
valid as (
  select * from c where quantity is not null and condo_id in (select id from condominiums)
    and product_id in (select id from products)),
win as (select distinct on (condo_id, product_id) * from valid
        order by condo_id, product_id, received_at desc, request_id desc)
select coalesce(v.condo_id, w.condo_id) condo_id, coalesce(v.product_id, w.product_id) product_id,
       coalesce(w.quantity, v.quantity) quantity,
       case when v.id is null then 'inserted' when w.request_id is not null then 'updated' else 'unchanged' end source,
       case when v.id is null then w.received_at else v.last_updated end last_updated
from inventory v full join win w on w.condo_id = v.condo_id and w.product_id = v.product_id
"""

# Product deletions in request order, stated in SQL.
DELETE_PRODUCTS_SQL = """
with d as (
  select distinct on (request_id) request_id, received_at, try_cast(split_part(path, '/', 5) as bigint) product_id
  from api_requests where http_method = 'DELETE' and regexp_full_match(path, '/api/admin/products/[^/]+')),
r as (select *, row_number() over (partition by product_id order by received_at, request_id) k from d)
select request_id, product_id,
       case when product_id not in (select id from products) or product_id is null then 'unknown'
            when product_id in (select product_id from order_items) then 'in_use'
            when k = 1 then 'deleted' else 'unknown' end outcome,
       case when product_id in (select id from products) and product_id not in (select product_id from order_items)
                 and k = 1 then (select count(*) from inventory v where v.product_id = r.product_id)
            else 0 end inventory_rows_removed
from r
"""

# Site deletions in request order, stated in SQL.
DELETE_SITES_SQL = """
with d as (
  select distinct on (request_id) request_id, received_at, try_cast(split_part(path, '/', 5) as bigint) condo_id
  from api_requests where http_method = 'DELETE' and regexp_full_match(path, '/api/admin/condominiums/[^/]+')),
r as (select *, row_number() over (partition by condo_id order by received_at, request_id) k from d),
used as (select condo_id from users where condo_id is not null union select condo_id from shop_orders)
select request_id, condo_id,
       case when condo_id not in (select id from condominiums) or condo_id is null then 'unknown'
            when condo_id in (select condo_id from used) then 'in_use'
            when k = 1 then 'deleted' else 'unknown' end outcome,
       case when condo_id in (select id from condominiums) and condo_id not in (select condo_id from used)
                 and k = 1 then (select count(*) from inventory v where v.condo_id = r.condo_id)
            else 0 end inventory_rows_removed
from r
"""


# Accepted withdrawals, newest first, stated in SQL.
WITHDRAWAL_HISTORY_SQL = """
select row_number() over (order by created_at desc, request_id desc) position, request_id, amount, type, reason,
       created_at
from (""" + RECORD_WITHDRAWALS_SQL + """) where decision = 'accepted'
"""


# Sites after the latest admin edit per site, stated in SQL.
UPSERT_SITES_SQL = """
with r as (
  select distinct on (request_id) request_id, received_at, try_cast(split_part(path, '/', 5) as bigint) id,
         case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end b
  from api_requests where http_method = 'PUT' and regexp_full_match(path, '/api/admin/condominiums/[^/]+')),
e as (select distinct on (id) * from r where b is not null and id is not null
      order by id, received_at desc, request_id desc),
num as (select '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' re)
select s.id, e.id is not null edited,
       case when e.id is null then s.name else json_extract_string(b, '$.name') end name,
       case when e.id is null then s.address else json_extract_string(b, '$.address') end address,
       case when e.id is null then s.syndic_name else json_extract_string(b, '$.syndic_name') end syndic_name,
       case when e.id is null then s.syndic_contact else json_extract_string(b, '$.syndic_contact') end syndic_contact,
       case when e.id is null then s.syndic_profit_percentage
            when regexp_full_match(json_extract_string(b, '$.syndic_profit_percentage'), re)
            then cast(cast(json_extract_string(b, '$.syndic_profit_percentage') as decimal(20,4)) as decimal(5,2))
       end syndic_profit_percentage,
       case when e.id is null then s.initial_investment
            when regexp_full_match(json_extract_string(b, '$.initial_investment'), re)
            then cast(cast(json_extract_string(b, '$.initial_investment') as decimal(20,4)) as decimal(10,2))
       end initial_investment,
       case when e.id is null then s.monthly_fixed_cost
            when regexp_full_match(json_extract_string(b, '$.monthly_fixed_cost'), re)
            then cast(cast(json_extract_string(b, '$.monthly_fixed_cost') as decimal(20,4)) as decimal(10,2))
       end monthly_fixed_cost,
       case when e.id is null then s.fridge_id else json_extract_string(b, '$.fridge_id') end fridge_id
from condominiums s left join e on e.id = s.id, num
"""


# Products after the latest admin edit per product, with cost-plus-ten promotional prices, stated in SQL.
UPSERT_PRODUCTS_SQL = """
with r as (
  select distinct on (request_id) request_id, received_at, try_cast(split_part(path, '/', 5) as bigint) id,
         case when coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false) then body end b
  from api_requests where http_method = 'PUT' and regexp_full_match(path, '/api/admin/products/[^/]+')),
e as (select distinct on (id) * from r where b is not null and id is not null
      order by id, received_at desc, request_id desc),
num as (select '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' re),
n as (
  select p.id, e.id is not null edited, p.promotional_price old_promo,
         case when e.id is null then p.name else json_extract_string(b, '$.name') end name,
         case when e.id is null then p.purchase_price
              when regexp_full_match(json_extract_string(b, '$.purchase_price'), re)
              then cast(cast(json_extract_string(b, '$.purchase_price') as decimal(20,4)) as decimal(10,2)) end purchase_price,
         case when e.id is null then p.sale_price
              when regexp_full_match(json_extract_string(b, '$.sale_price'), re)
              then cast(cast(json_extract_string(b, '$.sale_price') as decimal(20,4)) as decimal(10,2)) end sale_price,
         case when e.id is null then p.critical_stock_level
              when regexp_full_match(json_extract_string(b, '$.critical_stock_level'), re)
              then cast(trunc(cast(json_extract_string(b, '$.critical_stock_level') as decimal(20,4))) as int)
         end critical_stock_level,
         case when e.id is null then p.category else json_extract_string(b, '$.category') end category,
         case when e.id is null then p.promotion_start_date
              else try_cast(nullif(json_extract_string(b, '$.promotion_start_date'), '') as timestamptz) end s,
         case when e.id is null then p.promotion_end_date
              else try_cast(nullif(json_extract_string(b, '$.promotion_end_date'), '') as timestamptz) end t
  from products p left join e on e.id = p.id, num)
select id, edited, name, purchase_price, sale_price, critical_stock_level, category, s promotion_start_date,
       t promotion_end_date,
       case when not edited then old_promo
            when purchase_price > 0 and s is not null and t is not null
            then cast(round(purchase_price * 1.10, 2) as decimal(10,2)) end promotional_price
from n
"""


def _typed_field(name: str, typ: str) -> Column:
    raw = field(name)
    if typ.startswith("decimal") or typ == "int":
        return number(raw).try_cast(typ)
    if typ == "timestamp":
        return F.when(raw != "", raw.try_cast("timestamp"))
    return raw


def latest_edits(reqs: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Per path id, the fields of the edit latest by (received_at, request_id)."""
    edits = reqs.where(F.col("body_ok")).select(
        number(F.col("target")).cast("bigint").alias("id"),
        F.struct("received_at", "request_id").alias("_at"),
        F.struct(*[_typed_field(n, t).alias(n) for n, t in fields.items()]).alias("_edit"))
    return (edits.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by("_edit", "_at").alias("_edit")))


def _apply_edits(table: DataFrame, edits: DataFrame, fields: dict[str, str]) -> DataFrame:
    out = table.join(edits, "id", "left").withColumn("edited", F.col("_edit").isNotNull())
    for n in fields:
        out = out.withColumn(n, F.when(F.col("edited"), F.col("_edit")[n]).otherwise(F.col(n)))
    return out.drop("_edit")


def sites_snapshot(shop: Shop) -> DataFrame:
    edits = latest_edits(requests(shop, "PUT", r"^/api/admin/condominiums/[^/]+$"), SITE_FIELDS)
    return _apply_edits(shop.condominiums, edits, SITE_FIELDS)


def upsert_sites(spark: SparkSession, source) -> DataFrame:
    """Sites after admin edits: the latest edit per site replaces all eight
    editable fields (omitted ones become null); unknown ids do nothing."""
    shop = Shop.at(spark, source)
    return conform(sites_snapshot(shop), "id bigint, edited boolean, name string, address string, "
                                         "syndic_name string, syndic_contact string, "
                                         "syndic_profit_percentage decimal(5,2), "
                                         "initial_investment decimal(10,2), "
                                         "monthly_fixed_cost decimal(10,2), fridge_id string")


def products_snapshot(shop: Shop) -> DataFrame:
    edits = latest_edits(requests(shop, "PUT", r"^/api/admin/products/[^/]+$"), PRODUCT_FIELDS)
    out = _apply_edits(shop.products, edits, PRODUCT_FIELDS)
    return out.withColumn("promotional_price", F.when(F.col("edited"), cost_plus_ten(
        F.col("purchase_price"), F.col("promotion_start_date"), F.col("promotion_end_date")))
        .otherwise(F.col("promotional_price")))


def upsert_products(spark: SparkSession, source) -> DataFrame:
    """Products after admin edits: the latest edit per product replaces every
    editable field and the promotional price is recomputed from cost."""
    shop = Shop.at(spark, source)
    return conform(products_snapshot(shop), "id bigint, edited boolean, name string, "
                                            "purchase_price decimal(10,2), sale_price decimal(10,2), "
                                            "critical_stock_level int, category string, "
                                            "promotion_start_date timestamp, promotion_end_date timestamp, "
                                            "promotional_price decimal(10,2)")


def _deletions(reqs: DataFrame, table: DataFrame, blockers: DataFrame, stock: DataFrame,
               stock_key: str) -> DataFrame:
    """Outcome per delete request: unknown (no such row, or deleted by an
    earlier request), in_use (a blocker refers to it) or deleted."""
    dels = reqs.select("request_id", "received_at", number(F.col("target")).cast("bigint").alias("key"))
    known = table.select(F.col("id").alias("key"), F.lit(True).alias("_known"))
    used = blockers.select(F.col("key")).distinct().withColumn("_used", F.lit(True))
    removed = stock.groupBy(F.col(stock_key).alias("key")).agg(F.count(F.lit(1)).alias("_rows"))
    first = F.row_number().over(Window.partitionBy("key").orderBy("received_at", "request_id"))
    out = (dels.join(known, "key", "left").join(used, "key", "left").join(removed, "key", "left")
           .withColumn("_first", first == 1))
    outcome = (F.when(F.col("_known").isNull(), F.lit("unknown"))
               .when(F.col("_used").isNotNull(), F.lit("in_use"))
               .when(F.col("_first"), F.lit("deleted"))
               .otherwise(F.lit("unknown")))
    return (out.withColumn("outcome", outcome)
            .withColumn("inventory_rows_removed",
                        F.when(F.col("outcome") == "deleted", F.coalesce("_rows", F.lit(0))).otherwise(0)))


def site_deletions(shop: Shop) -> DataFrame:
    reqs = requests(shop, "DELETE", r"^/api/admin/condominiums/[^/]+$")
    blockers = (shop.users.select(F.col("condo_id").alias("key"))
                .unionByName(shop.shop_orders.select(F.col("condo_id").alias("key"))))
    return _deletions(reqs, shop.condominiums, blockers, shop.inventory, "condo_id")


def delete_sites(spark: SparkSession, source) -> DataFrame:
    """Admin site deletions in request order, refused for sites any resident
    or order refers to; deleted sites lose their stock rows."""
    shop = Shop.at(spark, source)
    out = site_deletions(shop).withColumnRenamed("key", "condo_id")
    return conform(out, "request_id bigint, condo_id bigint, outcome string, inventory_rows_removed bigint")


def product_deletions(shop: Shop) -> DataFrame:
    reqs = requests(shop, "DELETE", r"^/api/admin/products/[^/]+$")
    blockers = shop.order_items.select(F.col("product_id").alias("key"))
    return _deletions(reqs, shop.products, blockers, shop.inventory, "product_id")


def delete_products(spark: SparkSession, source) -> DataFrame:
    """Admin product deletions in request order, refused for products any
    order line refers to; deleted products lose their stock rows."""
    shop = Shop.at(spark, source)
    out = product_deletions(shop).withColumnRenamed("key", "product_id")
    return conform(out, "request_id bigint, product_id bigint, outcome string, inventory_rows_removed bigint")


def deletion_snapshot(shop: Shop) -> dict[str, DataFrame]:
    """Sites, products and stock without the deleted rows."""
    gone_sites = site_deletions(shop).where(F.col("outcome") == "deleted").select(F.col("key").alias("id"))
    gone_products = product_deletions(shop).where(F.col("outcome") == "deleted").select(
        F.col("key").alias("id"))
    inv = (shop.inventory
           .join(gone_sites.withColumnRenamed("id", "condo_id"), "condo_id", "left_anti")
           .join(gone_products.withColumnRenamed("id", "product_id"), "product_id", "left_anti"))
    return {"condominiums": shop.condominiums.join(gone_sites, "id", "left_anti"),
            "products": shop.products.join(gone_products, "id", "left_anti"),
            "inventory": inv.select(*shop.inventory.columns)}


INTEGER_TEXT = r"^[+-]?[0-9]+$"


def stock_counts(shop: Shop) -> DataFrame:
    """Admin stock counts with the reason a count is invalid (null when valid)."""
    reqs = requests(shop, "POST", r"^/api/admin/inventory$")
    as_int = lambda c: F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))
    counts = reqs.select("request_id", "received_at", "body_ok",
                         as_int(field("condo_id")).alias("condo_id"),
                         as_int(field("product_id")).alias("product_id"),
                         as_int(field("quantity")).try_cast("int").alias("quantity"))
    sites = shop.condominiums.select(F.col("id").alias("condo_id"), F.lit(True).alias("_site"))
    prods = shop.products.select(F.col("id").alias("product_id"), F.lit(True).alias("_prod"))
    out = counts.join(sites, "condo_id", "left").join(prods, "product_id", "left")
    reason = (F.when(~F.col("body_ok"), F.lit("bad_json"))
              .when(F.col("condo_id").isNull() | F.col("product_id").isNull() | F.col("quantity").isNull(),
                    F.lit("bad_value"))
              .when(F.col("_site").isNull(), F.lit("unknown_site"))
              .when(F.col("_prod").isNull(), F.lit("unknown_product")))
    return out.withColumn("reason", reason).drop("_site", "_prod")


def inventory_after_counts(shop: Shop) -> DataFrame:
    counts = stock_counts(shop).where(F.col("reason").isNull())
    latest = (counts.groupBy("condo_id", "product_id")
              .agg(F.max_by(F.struct("quantity", "received_at"), F.struct("received_at", "request_id"))
                   .alias("_c")))
    inv = shop.inventory.select("id", "condo_id", "product_id", "quantity", "last_updated",
                                F.lit(True).alias("_stored"))
    out = inv.join(latest, ["condo_id", "product_id"], "full_outer")
    return (out
            .withColumn("source", F.when(F.col("_stored").isNull(), F.lit("inserted"))
                        .when(F.col("_c").isNotNull(), F.lit("updated")).otherwise(F.lit("unchanged")))
            .withColumn("quantity", F.coalesce(F.col("_c.quantity"), F.col("quantity")))
            .withColumn("last_updated", F.when(F.col("_stored").isNull(), F.col("_c.received_at"))
                        .otherwise(F.col("last_updated")))
            .drop("_c", "_stored"))


def upsert_inventory(spark: SparkSession, source) -> DataFrame:
    """Stock after admin counts: each valid count sets the absolute quantity
    of its (site, product), the last count winning; missing rows are inserted."""
    shop = Shop.at(spark, source)
    return conform(inventory_after_counts(shop), "condo_id bigint, product_id bigint, quantity int, "
                                                 "source string, last_updated timestamp")


def toggled_users(shop: Shop) -> DataFrame:
    reqs = requests(shop, "POST", r"^/api/admin/users/[^/]+/toggle-status$")
    toggles = (reqs.select(number(F.col("target")).cast("bigint").alias("user_id"))
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("toggles")))
    users = shop.users.select(F.col("id").alias("user_id"), "is_active")
    flipped = ~F.coalesce(F.col("is_active"), F.lit(False))
    return (users.join(toggles, "user_id")
            .withColumn("is_active_after",
                        F.when(F.col("toggles") % 2 == 1, flipped).otherwise(F.col("is_active"))))


def toggle_users(spark: SparkSession, source) -> DataFrame:
    """Residents after admin block/unblock toggles: an odd number of toggles
    flips the flag (null counts as inactive), an even number leaves it."""
    shop = Shop.at(spark, source)
    return conform(toggled_users(shop), "user_id bigint, toggles bigint, is_active_after boolean")


WITHDRAWAL_TYPES = ["net_profit", "cost_of_goods"]


def withdrawals(shop: Shop) -> DataFrame:
    reqs = requests(shop, "POST", r"^/api/admin/central-cashier/withdraw$")
    amount = F.when(F.col("body_ok"), number(field("amount")))
    kind = F.when(F.col("body_ok"), field("type"))
    decision = (F.when(~F.col("body_ok"), F.lit("bad_json"))
                .when(F.round(amount, 2).try_cast("decimal(12,2)").isNull() | (amount == 0), F.lit("bad_amount"))
                .when(~F.coalesce(kind.isin(*WITHDRAWAL_TYPES), F.lit(False)), F.lit("bad_type"))
                .otherwise(F.lit("accepted")))
    return reqs.select("request_id", F.round(amount, 2).try_cast("decimal(12,2)").alias("amount"),
                       kind.alias("type"), F.when(F.col("body_ok"), field("reason")).alias("reason"),
                       F.col("received_at").alias("created_at"), decision.alias("decision"))


def record_withdrawals(spark: SparkSession, source) -> DataFrame:
    """Central-cashier withdrawal requests validated: a non-zero amount (any
    sign) and one of the two withdrawal types."""
    shop = Shop.at(spark, source)
    return conform(withdrawals(shop), "request_id bigint, amount decimal(12,2), type string, reason string, "
                                      "created_at timestamp, decision string")


def withdrawal_history(spark: SparkSession, source) -> DataFrame:
    """All accepted withdrawals, newest first."""
    shop = Shop.at(spark, source)
    ok = withdrawals(shop).where(F.col("decision") == "accepted")
    out = global_position(ok, [F.col("created_at").desc(), F.col("request_id").desc()])
    return conform(out, "position bigint, request_id bigint, amount decimal(12,2), type string, "
                        "reason string, created_at timestamp")


def cashier_summary(spark: SparkSession, source) -> DataFrame:
    """Central cashier position: net profit and cost of goods of all paid
    sales, each minus the withdrawals recorded against it."""
    shop = Shop.at(spark, source)
    sales = paid_lines(shop).select(F.col("margin").alias("_m"), F.col("cost").alias("_c"))
    ok = withdrawals(shop).where(F.col("decision") == "accepted")
    taken = ok.select((-F.when(F.col("type") == "net_profit", F.col("amount")).otherwise(0)).alias("_m"),
                      (-F.when(F.col("type") == "cost_of_goods", F.col("amount")).otherwise(0)).alias("_c"))
    both = sales.unionByName(taken)
    out = both.agg(F.coalesce(F.sum("_m"), F.lit(0)).alias("net_profit"),
                   F.coalesce(F.sum("_c"), F.lit(0)).alias("cost_of_goods"))
    return conform(out, "net_profit decimal(24,2), cost_of_goods decimal(24,2)")
