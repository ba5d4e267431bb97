"""The admin's nested report documents.

There is one JSON document for each page of each site's sales log, one per site
with its sales summary and stock analysis, and one for the dashboard.  No list
in them is longer than a page or than the fixed catalog, so a site with a large
share of all sales is spread over its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.lineage import cut
from vitrine.functions.shape import conform
from vitrine.functions.timez import DEFAULT_TZ
from vitrine.operators import sales
from vitrine.sources.tables import Shop

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _lists(df: DataFrame, keys: list[str], name: str, order: str, cols: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(order, *cols))),
                    lambda r: F.struct(*[r[c].alias(c) for c in cols])).alias(name))


_PAGE = ["condo_id", "page"]
# Orders whose pages one task writes.
TASK_ORDERS = 100_000


def page_documents(shop: Shop) -> DataFrame:
    """Every page of every site's sales log, with its place among the pages."""
    log_cols = ["id", "total_amount", "payment_method", "created_at", "user_name", "user_cpf", "net_profit",
                "items"]
    # Orders are dealt to their pages once; the totals, a row per site, go to the finished pages.
    orders = sales.dealt(sales.sales_log(shop.spark, shop), _PAGE, shop.shop_orders, TASK_ORDERS)
    log = _lists(orders, _PAGE, "log", "position", log_cols)
    totals = sales.page_totals(shop.spark, shop).select("condo_id", F.col("paid_orders").alias("total_items"), F.col("sales_pages").alias("total_pages"))
    doc = F.struct(F.struct(F.col("condo_id").alias("id")).alias("site"), "log",
                   F.struct("total_items", "total_pages", F.col("page").alias("current_page"), F.lit(sales.PAGE_SIZE).alias("limit")).alias("pagination"))
    return log.join(F.broadcast(totals), "condo_id", "left").select(F.lit("sales").alias("kind"), *_PAGE, F.to_json(doc, JSON_OPTIONS).alias("document"))


def site_documents(shop: Shop, as_of=None) -> DataFrame:
    """Each site's sales summary and stock analysis."""
    spark, key = shop.spark, ["condo_id"]
    summary = sales.sales_summary(spark, shop).select(
        "condo_id", F.struct("total_revenue", "total_orders", "total_net_profit").alias("summary"))
    stock = cut(sales.inventory_analysis(spark, shop, as_of))
    analysis_cols = ["product_id", "name", "purchase_price", "sale_price", "current_stock", "total_cost_in_stock",
                     "potential_net_profit", "units_sold_last_30_days", "net_profit_last_30_days"]
    joined = (shop.condominiums.select(F.col("id").alias("condo_id"), "name").join(summary, "condo_id", "left")
              .join(_lists(stock, key, "analysis", "position", analysis_cols), "condo_id", "left"))
    insights = {"top_sellers": sales.top_sellers, "low_sellers": sales.low_sellers, "promotion_suggestions": sales.promotion_suggestions}
    for name, sellers in insights.items():
        picked = sellers(spark, shop, analysis=stock)
        joined = joined.join(_lists(picked, key, name, "rank", ["product_id", "name", "units_sold_last_30_days"]), "condo_id", "left")

    def some(name: str) -> Column:
        return F.coalesce(F.col(name), F.array()).alias(name)

    doc = F.struct(F.struct(F.col("condo_id").alias("id"), "name").alias("site"), "summary",
                   F.struct(some("analysis"), F.struct(*map(some, insights)).alias("insights")).alias("stock"))
    return joined.select(F.lit("site").alias("kind"), "condo_id", F.to_json(doc, JSON_OPTIONS).alias("document"))


def dashboard_document(shop: Shop, as_of=None, tz: str = DEFAULT_TZ) -> DataFrame:
    spark = shop.spark
    today = sales.today_sales(spark, shop, as_of, tz)
    growth = sales.user_growth(spark, shop, as_of, tz)
    days = sales.daily_sales(spark, shop, as_of, tz).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "label", "revenue"))),
                    lambda r: F.struct(r["label"].alias("label"), r["revenue"].alias("revenue"))).alias("chart"))
    parts = today.withColumn("_k", F.lit(1)).join(growth.withColumn("_k", F.lit(1)), "_k") \
        .join(days.withColumn("_k", F.lit(1)), "_k")
    doc = F.struct("revenue_today", "orders_today", "total_users", "new_users_today", "chart")
    return parts.select(F.lit("dashboard").alias("kind"), F.lit(None).cast("bigint").alias("condo_id"),
                        F.to_json(doc, JSON_OPTIONS).alias("document"))


def export_report(spark: SparkSession, source, as_of=None, tz: str = DEFAULT_TZ) -> DataFrame:
    """The admin's report documents: every page of every site's sales log, each
    site's summary and stock analysis with insights, and the dashboard."""
    shop = Shop.at(spark, source)
    out = page_documents(shop).unionByName(site_documents(shop, as_of).unionByName(dashboard_document(shop, as_of, tz)), allowMissingColumns=True)
    return conform(out, "kind string, condo_id bigint, page bigint, document string")


def write_report(documents: DataFrame, path: str) -> None:
    """Write the documents as JSON lines, in a folder per kind."""
    documents.select("kind", "document").write.mode("errorifexists").partitionBy("kind").text(path)
