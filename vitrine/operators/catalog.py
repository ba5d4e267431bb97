"""Catalog views and promotion jobs.

The catalog (``products``) is shared by all sites and does not grow with the
data; stock (``inventory``) grows with the number of sites.  Per-site views
join stock to the catalog, which Spark broadcasts because it is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.prices import (cost_plus_ten, effective_price_columns, psychological_price)
from vitrine.functions.ranking import global_position, top_k_within
from vitrine.functions.shape import conform
from vitrine.functions.timez import moment, ts_lit
from vitrine.sources.tables import Shop


# Prices as sold at 2025-06-30 02:00 UTC, stated in SQL.
EFFECTIVE_PRICES_SQL = """
with p as (
  select *, coalesce(promotional_price is not null and promotion_start_date <= timestamptz '2025-06-30 02:00:00+00'
                     and timestamptz '2025-06-30 02:00:00+00' <= promotion_end_date, false) s
  from products)
select id, name, case when s then promotional_price else sale_price end sale_price,
       case when s then sale_price end original_price, s is_on_sale,
       case when s then promotion_end_date end promotion_end_date
from p
"""

# Psychological repricing, stated in SQL.
REPRICE_CATALOG_SQL = """
select id, sale_price,
       cast(coalesce(case when sale_price - floor(sale_price) < 0.25 then floor(sale_price) - 0.01
                          when sale_price - floor(sale_price) < 0.75 then floor(sale_price) + 0.49
                          else floor(sale_price) + 0.99 end, 0) as decimal(11,2)) new_price
from products
"""


# Products inside their promotion window at 2025-06-30 02:00 UTC, stated in SQL.
ACTIVE_PROMOTIONS_SQL = """
select row_number() over (order by name, id) position, id, name, image_url, sale_price, promotional_price,
       promotion_end_date
from products
where promotion_start_date <= timestamptz '2025-06-30 02:00:00+00'
  and timestamptz '2025-06-30 02:00:00+00' <= promotion_end_date
"""

# Cost-plus-ten promotional prices, stated in SQL.
DERIVE_PROMO_PRICES_SQL = """
select id, purchase_price,
       case when purchase_price > 0 and promotion_start_date is not null and promotion_end_date is not null
            then cast(round(purchase_price * 1.10, 2) as decimal(10,2)) end promotional_price
from products
"""

# The whole catalog by name, stated in SQL.
LIST_PRODUCTS_SQL = """
select row_number() over (order by name, id) position, id, name, purchase_price, sale_price, promotional_price,
       category, critical_stock_level
from products
"""


# The stocked catalog per site grouped by raw category, stated in SQL.
CATALOG_BY_CATEGORY_SQL = """
with p as (
  select *, coalesce(promotional_price is not null and promotion_start_date <= timestamptz '2025-06-30 02:00:00+00'
                     and timestamptz '2025-06-30 02:00:00+00' <= promotion_end_date, false) s
  from products),
r as (
  select v.condo_id, case when p.category is null or p.category = '' then 'Outros' else p.category end g,
         p.category, v.product_id, p.name, v.quantity, p.s, p.sale_price, p.promotional_price
  from inventory v join p on p.id = v.product_id)
select condo_id, g category_group,
       row_number() over (partition by condo_id, g order by category nulls last, s desc, name, product_id) position,
       product_id, name, quantity, case when s then promotional_price else sale_price end sale_price,
       case when s then sale_price end original_price, s is_on_sale
from r
"""

# Up to five in-stock products per site whose name contains 'refri', stated in SQL.
SEARCH_PRODUCTS_SQL = """
with p as (
  select *, coalesce(promotional_price is not null and promotion_start_date <= timestamptz '2025-06-30 02:00:00+00'
                     and timestamptz '2025-06-30 02:00:00+00' <= promotion_end_date, false) s
  from products where name ilike '%refri%'),
r as (
  select v.condo_id, row_number() over (partition by v.condo_id order by p.name, p.id) rk, p.id product_id, p.name,
         p.image_url, case when s then promotional_price else sale_price end sale_price,
         case when s then sale_price end original_price, s is_on_sale
  from inventory v join p on p.id = v.product_id where v.quantity > 0)
select condo_id, cast(rk as int) rank, product_id, name, image_url, sale_price, original_price, is_on_sale
from r where rk <= 5
"""


def effective_prices(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Each product's price as sold at ``as_of``: the promotional price inside
    its window, else the list price, with the list price kept as
    original_price while on sale."""
    shop = Shop.at(spark, source)
    out = shop.products.select("id", "name", *effective_price_columns(ts_lit(moment(as_of))))
    return conform(out, "id bigint, name string, sale_price decimal(10,2), original_price decimal(10,2), "
                        "is_on_sale boolean, promotion_end_date timestamp")


def _like_pattern(q: str) -> str:
    # '%' and '_' keep their wildcard meaning; a backslash is taken literally.
    return "%" + q.replace("\\", "\\\\") + "%"


def search_products(spark: SparkSession, source, q: str = "refri", as_of=None,
                    k: int = 5) -> DataFrame:
    """Per site, up to ``k`` in-stock products whose name contains ``q`` ignoring
    case (accents matter), by name then id, with their current prices."""
    if not q:
        raise ValueError("search text must not be empty")
    shop = Shop.at(spark, source)
    prices = shop.products.where(F.col("name").ilike(_like_pattern(q))).select(
        F.col("id").alias("product_id"), "name", "image_url",
        *effective_price_columns(ts_lit(moment(as_of))))
    stock = shop.inventory.where(F.col("quantity") > 0).select("condo_id", "product_id")
    hits = stock.join(prices, "product_id")
    ranked = top_k_within(hits, ["condo_id"], [F.col("name"), F.col("product_id")], k)
    return conform(ranked, "condo_id bigint, rank int, product_id bigint, name string, image_url string, "
                           "sale_price decimal(10,2), original_price decimal(10,2), is_on_sale boolean")


def active_promotions(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Products whose promotion window contains ``as_of`` (a promotional price
    is not required), numbered by name then id."""
    shop = Shop.at(spark, source)
    at = ts_lit(moment(as_of))
    out = shop.products.where((F.col("promotion_start_date") <= at) & (at <= F.col("promotion_end_date")))
    out = global_position(out, [F.col("name"), F.col("id")])
    return conform(out, "position bigint, id bigint, name string, image_url string, "
                        "sale_price decimal(10,2), promotional_price decimal(10,2), "
                        "promotion_end_date timestamp")


def derive_promo_prices(spark: SparkSession, source) -> DataFrame:
    """Every product's promotional price recomputed as cost plus ten percent
    when it has a positive cost and a full promotion window, else null."""
    shop = Shop.at(spark, source)
    out = shop.products.withColumn("promotional_price", cost_plus_ten(
        F.col("purchase_price"), F.col("promotion_start_date"), F.col("promotion_end_date")))
    return conform(out, "id bigint, purchase_price decimal(10,2), promotional_price decimal(10,2)")


def reprice_catalog(spark: SparkSession, source) -> DataFrame:
    """Every product repriced to a psychological .49/.99 ending."""
    shop = Shop.at(spark, source)
    out = shop.products.withColumn("new_price", psychological_price(F.col("sale_price")))
    return conform(out, "id bigint, sale_price decimal(10,2), new_price decimal(11,2)")


def catalog_by_category(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per site, stocked products (even at zero or negative stock) grouped by
    raw category ('Outros' for none), on-sale items first, then by name."""
    shop = Shop.at(spark, source)
    products = shop.products.select(
        F.col("id").alias("product_id"), "name", "category",
        *effective_price_columns(ts_lit(moment(as_of))))
    rows = (shop.inventory.select("condo_id", "product_id", "quantity").join(products, "product_id")
            .withColumn("category_group",
                        F.when(F.col("category").isNull() | (F.col("category") == ""), F.lit("Outros"))
                        .otherwise(F.col("category"))))
    w = Window.partitionBy("condo_id", "category_group").orderBy(
        F.col("category").asc_nulls_last(), F.col("is_on_sale").desc(), F.col("name"), F.col("product_id"))
    out = rows.withColumn("position", F.row_number().over(w))
    return conform(out, "condo_id bigint, category_group string, position bigint, product_id bigint, "
                        "name string, quantity int, sale_price decimal(10,2), "
                        "original_price decimal(10,2), is_on_sale boolean")


def eligible_for_promotion(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products with no scheduled promotion that are in stock at some site."""
    stocked = inventory.where(F.col("quantity") > 0).select(F.col("product_id").alias("id"))
    return products.where(F.col("promotion_start_date").isNull()).join(stocked, "id", "left_semi")


def pick_from(products: DataFrame, inventory: DataFrame, seed: int, k: int) -> DataFrame:
    """``k`` eligible products ordered by a hash of (seed, id): repeatable for
    a seed, and any eligible product can come first for some seed."""
    picks = (eligible_for_promotion(products, inventory)
             .select(F.col("id").alias("product_id"),
                     F.xxhash64(F.lit(seed), F.col("id")).alias("_h"))
             .orderBy("_h", "product_id").limit(k))
    return picks.withColumn("rank", F.row_number().over(Window.orderBy("_h", "product_id"))).drop("_h")


def pick_promotions(spark: SparkSession, source, seed: int = 42, k: int = 3) -> DataFrame:
    """Pick ``k`` distinct in-stock products without a scheduled promotion,
    pseudo-randomly but repeatably for ``seed``."""
    shop = Shop.at(spark, source)
    return conform(pick_from(shop.products, shop.inventory, seed, k), "rank int, product_id bigint")


def rotated_products(shop: Shop, as_of=None, seed: int = 42, k: int = 3) -> DataFrame:
    """The whole product snapshot after the daily rotation, with an ``action``
    column: expired windows cleared, then ``k`` picks given a one-day window.
    Promotional prices are left untouched."""
    at_dt = moment(as_of)
    at = ts_lit(at_dt)
    expired = F.coalesce(F.col("promotion_end_date") <= at, F.lit(False))
    cleared = (shop.products
               .withColumn("_cleared", expired)
               .withColumn("promotion_start_date",
                           F.when(F.col("_cleared"), F.lit(None)).otherwise(F.col("promotion_start_date")))
               .withColumn("promotion_end_date",
                           F.when(F.col("_cleared"), F.lit(None)).otherwise(F.col("promotion_end_date"))))
    picks = pick_from(cleared, shop.inventory, seed, k).select(
        F.col("product_id").alias("id"), F.lit(True).alias("_picked"))
    end = ts_lit(at_dt + dt.timedelta(days=1))
    out = cleared.join(F.broadcast(picks), "id", "left")
    picked = F.coalesce(F.col("_picked"), F.lit(False))
    return (out
            .withColumn("action", F.when(picked, F.lit("picked"))
                        .when(F.col("_cleared"), F.lit("cleared")).otherwise(F.lit("unchanged")))
            .withColumn("promotion_start_date", F.when(picked, at).otherwise(F.col("promotion_start_date")))
            .withColumn("promotion_end_date", F.when(picked, end).otherwise(F.col("promotion_end_date")))
            .drop("_picked", "_cleared"))


def rotate_promotions(spark: SparkSession, source, as_of=None, seed: int = 42, k: int = 3) -> DataFrame:
    """Daily promotion rotation: one row per product with what happened to it
    and its promotion dates afterwards."""
    shop = Shop.at(spark, source)
    return conform(rotated_products(shop, as_of, seed, k),
                   "id bigint, action string, promotion_start_date timestamp, "
                   "promotion_end_date timestamp, promotional_price decimal(10,2)")


def list_products(spark: SparkSession, source) -> DataFrame:
    """The whole catalog by name, then id."""
    shop = Shop.at(spark, source)
    out = global_position(shop.products, [F.col("name"), F.col("id")])
    return conform(out, "position bigint, id bigint, name string, purchase_price decimal(10,2), "
                        "sale_price decimal(10,2), promotional_price decimal(10,2), category string, "
                        "critical_stock_level int")
