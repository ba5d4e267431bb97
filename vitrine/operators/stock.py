"""Stock views per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.ranking import global_position
from vitrine.functions.shape import conform
from vitrine.sources.tables import Shop

# Largest catalog that is sent to every task to be paired with the sites; a
# larger one is paired partition by partition.
MAX_BROADCAST_CATALOG = 200_000


# Stock rows at or below the critical level, numbered by site and product name, stated in SQL.
CRITICAL_STOCK_SQL = """
select v.id inventory_id, row_number() over (order by c.name, p.name, v.id) position, v.condo_id,
       c.name condo_name, v.product_id, p.name product_name, v.quantity, p.critical_stock_level
from inventory v join products p on p.id = v.product_id join condominiums c on c.id = v.condo_id
where v.quantity <= p.critical_stock_level
"""

# Every catalog product at every site with its stock, stated in SQL.
INVENTORY_BY_SITE_SQL = """
select s.id condo_id, p.id product_id, row_number() over (partition by s.id order by p.name, p.id) position,
       p.name, coalesce(v.quantity, 0) quantity
from condominiums s cross join products p
left join inventory v on v.condo_id = s.id and v.product_id = p.id
"""


# Positive stock at list price, stated in SQL.
IN_STOCK_PRODUCTS_SQL = """
select v.condo_id, v.product_id, p.name, p.description, p.image_url, p.sale_price, v.quantity
from inventory v join products p on p.id = v.product_id where v.quantity > 0
"""


def inventory_by_site(spark: SparkSession, source) -> DataFrame:
    """Every catalog product at every site with its stock quantity, zero where
    the site has no stock row; numbered per site by product name, then id."""
    shop = Shop.at(spark, source)
    catalog = shop.products.select(F.col("id").alias("product_id"), "name")
    small = catalog.count() <= MAX_BROADCAST_CATALOG
    sites = shop.condominiums.select(F.col("id").alias("condo_id"))
    pairs = sites.crossJoin(F.broadcast(catalog) if small else catalog.hint("shuffle_replicate_nl"))
    stock = shop.inventory.select("condo_id", "product_id", "quantity")
    out = (pairs.join(stock, ["condo_id", "product_id"], "left")
           .withColumn("quantity", F.coalesce("quantity", F.lit(0)))
           .withColumn("position", F.row_number().over(
               Window.partitionBy("condo_id").orderBy("name", "product_id"))))
    return conform(out, "condo_id bigint, product_id bigint, position bigint, name string, quantity int")


def critical_stock(spark: SparkSession, source) -> DataFrame:
    """Stock rows at or below their product's critical level, with site and
    product names, ordered by site name, product name and stock row id."""
    shop = Shop.at(spark, source)
    products = shop.products.select(F.col("id").alias("product_id"),
                                    F.col("name").alias("product_name"), "critical_stock_level")
    sites = shop.condominiums.select(F.col("id").alias("condo_id"), F.col("name").alias("condo_name"))
    rows = (shop.inventory.join(products, "product_id").join(sites, "condo_id")
            .where(F.col("quantity") <= F.col("critical_stock_level"))
            .withColumnRenamed("id", "inventory_id"))
    out = global_position(rows, [F.col("condo_name"), F.col("product_name"), F.col("inventory_id")])
    return conform(out, "inventory_id bigint, position bigint, condo_id bigint, condo_name string, "
                        "product_id bigint, product_name string, quantity int, critical_stock_level int")


def in_stock_products(spark: SparkSession, source) -> DataFrame:
    """Per site, products with positive stock at list price (no promotion applied)."""
    shop = Shop.at(spark, source)
    products = shop.products.select(F.col("id").alias("product_id"), "name", "description",
                                    "image_url", "sale_price")
    out = shop.inventory.where(F.col("quantity") > 0).join(products, "product_id")
    return conform(out, "condo_id bigint, product_id bigint, name string, description string, "
                        "image_url string, sale_price decimal(10,2), quantity int")
