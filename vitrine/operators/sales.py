"""Sales and profit reports over paid orders.

All reports start from the same two facts: order headers (``shop_orders``)
and order lines (``order_items``).  Lines are filtered to paid orders by a
join on ``order_id``; catalog attributes come from ``products``, a table that
does not grow with the data, so Spark broadcasts it and the hot product
(about a tenth of all lines) never skews a shuffle.  Aggregations are
map-side combined before the shuffle on the site key, which absorbs the few
sites that carry most of the sales.

Margin always uses the product's current cost:
``quantity * (price_at_purchase - purchase_price)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.lineage import cut
from vitrine.functions.ranking import positions_within, time_chunk, top_k_within
from vitrine.functions.shape import conform
from vitrine.functions.timez import (DEFAULT_TZ, local_date, local_midnight, local_today,
                                     moment, ts_lit)
from vitrine.sources.tables import Shop

PAGE_SIZE = 10

# The per-site profit report stated in SQL over the same tables.
PROFIT_REPORT_SQL = """
with lines as (
  select o.condo_id, i.quantity * i.price_at_purchase as revenue,
         i.quantity * p.purchase_price as cost,
         i.quantity * (i.price_at_purchase - p.purchase_price) as margin
  from order_items i join shop_orders o on o.id = i.order_id and o.status = 'paid'
  join products p on p.id = i.product_id),
per_site as (
  select condo_id, sum(revenue) g, sum(cost) c, sum(margin) n from lines group by condo_id)
select s.id, s.name, s.syndic_profit_percentage, s.initial_investment, s.monthly_fixed_cost,
       cast(coalesce(g, 0) as decimal(22,2)) gross_revenue,
       cast(coalesce(c, 0) as decimal(22,2)) cost_of_goods_sold,
       cast(coalesce(n, 0) as decimal(22,2)) net_revenue,
       cast(coalesce(coalesce(n, 0) * s.syndic_profit_percentage * 0.01, 0) as decimal(38,6)) syndic_commission
from condominiums s left join per_site ps on ps.condo_id = s.id
"""

# Per-site header revenue, paid order count and line profit, stated in SQL.
SALES_SUMMARY_SQL = """
with heads as (
  select condo_id, sum(total_amount) r, count(*) n from shop_orders where status = 'paid' group by condo_id),
profit as (
  select o.condo_id, sum(i.quantity * (i.price_at_purchase - p.purchase_price)) m
  from order_items i join shop_orders o on o.id = i.order_id and o.status = 'paid'
  join products p on p.id = i.product_id group by o.condo_id)
select s.id condo_id, cast(coalesce(r, 0) as decimal(22,2)) total_revenue, cast(coalesce(n, 0) as bigint) total_orders,
       cast(coalesce(m, 0) as decimal(22,2)) total_net_profit
from condominiums s left join heads h on h.condo_id = s.id left join profit p on p.condo_id = s.id
"""


# Residents per site, stated in SQL.
USERS_PER_SITE_SQL = """
select s.id, s.name, (select count(*) from users u where u.condo_id = s.id) user_count from condominiums s
"""

# Row and page counts behind the paged listings, stated in SQL.
PAGE_TOTALS_SQL = """
select s.id condo_id, p.n paid_orders, cast(ceil(p.n / 10) as bigint) sales_pages,
       u.n users, cast(ceil(u.n / 10) as bigint) user_pages
from condominiums s,
     lateral (select count(*) n from shop_orders o where o.condo_id = s.id and o.status = 'paid') p,
     lateral (select count(*) n from users x where x.condo_id = s.id) u
"""

# Stock analysis per stocked product over the 30 days before 2025-06-30 02:00 UTC, stated in SQL.
INVENTORY_ANALYSIS_SQL = """
with sold as (
  select o.condo_id, i.product_id, sum(i.quantity) units, sum(i.quantity * i.price_at_purchase) revenue
  from order_items i join shop_orders o on o.id = i.order_id
  where o.status = 'paid' and o.created_at >= timestamptz '2025-05-31 02:00:00+00'
  group by all)
select v.condo_id, v.product_id,
       row_number() over (partition by v.condo_id order by p.name, v.product_id) position,
       p.name, p.purchase_price, p.sale_price, v.quantity current_stock,
       cast(v.quantity * p.purchase_price as decimal(21,2)) total_cost_in_stock,
       cast(v.quantity * (p.sale_price - p.purchase_price) as decimal(21,2)) potential_net_profit,
       cast(coalesce(s.units, 0) as bigint) units_sold_last_30_days,
       cast(coalesce(s.revenue - s.units * p.purchase_price, 0) as decimal(22,2)) net_profit_last_30_days
from inventory v join products p on p.id = v.product_id
left join sold s on s.condo_id = v.condo_id and s.product_id = v.product_id
"""


# Paid revenue since local midnight of 2025-06-29 (São Paulo), stated in SQL.
TODAY_SALES_SQL = """
select cast(coalesce(sum(total_amount), 0) as decimal(22,2)) revenue_today, count(*) orders_today
from shop_orders where status = 'paid' and created_at >= timestamptz '2025-06-29 03:00:00+00'
"""

# Residents in total and since local midnight of 2025-06-29, stated in SQL.
USER_GROWTH_SQL = """
select count(*) total_users,
       sum(case when created_at >= timestamptz '2025-06-29 03:00:00+00' then 1 else 0 end) new_users_today
from users
"""

# Paid revenue per São Paulo day for the seven days ending 2025-06-29, stated in SQL.
DAILY_SALES_SQL = """
with days as (select cast(d as date) d, row_number() over (order by d) p
              from range(date '2025-06-23', date '2025-06-30', interval 1 day) t(d)),
rev as (select cast(timezone('America/Sao_Paulo', created_at) as date) d, sum(total_amount) r
        from shop_orders where status = 'paid' group by 1)
select cast(p as int) position, days.d as "day", strftime(days.d, '%d/%m') label,
       cast(coalesce(r, 0) as decimal(22,2)) revenue
from days left join rev on rev.d = days.d
"""

# The three best sellers of the 30 days before 2025-06-30 02:00 UTC per site, stated in SQL.
TOP_SELLERS_SQL = """
with sold as (
  select o.condo_id, i.product_id, sum(i.quantity) units
  from order_items i join shop_orders o on o.id = i.order_id
  where o.status = 'paid' and o.created_at >= timestamptz '2025-05-31 02:00:00+00' group by all),
a as (
  select v.condo_id, v.product_id, p.name, coalesce(s.units, 0) units
  from inventory v join products p on p.id = v.product_id
  left join sold s on s.condo_id = v.condo_id and s.product_id = v.product_id),
r as (select *, row_number() over (partition by condo_id order by units desc, name, product_id) rk from a)
select condo_id, cast(rk as int) rank, product_id, name, cast(units as bigint) units_sold_last_30_days
from r where rk <= 3
"""


# Stock rows with their 30-day sales, shared by the seller lists below.
_SELLERS_BASE = """
with sold as (
  select o.condo_id, i.product_id, sum(i.quantity) units
  from order_items i join shop_orders o on o.id = i.order_id
  where o.status = 'paid' and o.created_at >= timestamptz '2025-05-31 02:00:00+00' group by all),
a as (
  select v.condo_id, v.product_id, p.name, coalesce(s.units, 0) units
  from inventory v join products p on p.id = v.product_id
  left join sold s on s.condo_id = v.condo_id and s.product_id = v.product_id)
"""

# The three weakest products that still sold, listed best first, stated in SQL.
LOW_SELLERS_SQL = _SELLERS_BASE + """,
back as (select *, row_number() over (partition by condo_id order by units, name desc, product_id desc) b
         from a where units > 0),
kept as (select * from back where b <= 3)
select condo_id, cast(row_number() over (partition by condo_id order by units desc, name, product_id) as int) rank,
       product_id, name, cast(units as bigint) units_sold_last_30_days
from kept
"""

# The three slowest stocked products per site, stated in SQL.
PROMOTION_SUGGESTIONS_SQL = _SELLERS_BASE + """,
r as (select *, row_number() over (partition by condo_id order by units, name, product_id) rk from a)
select condo_id, cast(rk as int) rank, product_id, name, cast(units as bigint) units_sold_last_30_days
from r where rk <= 3
"""


def paid_orders(shop: Shop, sites: list[int] | None = None, since: dt.datetime | None = None,
                until: dt.datetime | None = None) -> DataFrame:
    """Paid orders, of some sites or between two moments (both included) if asked."""
    orders = shop.shop_orders.where(F.col("status") == "paid")
    if sites is not None:
        orders = orders.where(F.col("condo_id").isin(*sites))
    if since is not None:
        orders = orders.where(F.col("created_at") >= ts_lit(moment(since)))
    return orders if until is None else orders.where(F.col("created_at") <= ts_lit(moment(until)))


def paid_lines(shop: Shop, orders: DataFrame | None = None) -> DataFrame:
    """Lines of paid orders with the order's site and time, and the product's
    current cost and name; lines whose product is missing are left out."""
    orders = (paid_orders(shop) if orders is None else orders).select(
        F.col("id").alias("order_id"), "condo_id", "user_id", "created_at")
    products = shop.products.select(F.col("id").alias("product_id"), "purchase_price",
                                    F.col("name").alias("product_name"))
    return (shop.order_items
            .join(orders, "order_id")
            .join(products, "product_id")
            .withColumn("revenue", F.col("price_at_purchase") * F.col("quantity"))
            .withColumn("cost", F.col("purchase_price") * F.col("quantity"))
            .withColumn("margin", F.col("quantity") * (F.col("price_at_purchase") - F.col("purchase_price"))))


def profit_report(spark: SparkSession, source) -> DataFrame:
    """Per site: gross revenue, cost of goods, net revenue and syndic commission
    over all paid order lines; sites without sales report zeros.  Investment
    and fixed cost are copied, not subtracted."""
    shop = Shop.at(spark, source)
    per_site = (paid_lines(shop).groupBy("condo_id")
                .agg(F.sum("revenue").alias("gross"), F.sum("cost").alias("cogs"),
                     F.sum("margin").alias("net")))
    sites = shop.condominiums.select("id", "name", "syndic_profit_percentage",
                                     "initial_investment", "monthly_fixed_cost")
    zero = F.lit(0).cast("decimal(38,2)")
    out = (sites.join(per_site, sites.id == per_site.condo_id, "left")
           .withColumn("gross_revenue", F.coalesce("gross", zero))
           .withColumn("cost_of_goods_sold", F.coalesce("cogs", zero))
           .withColumn("net_revenue", F.coalesce("net", zero))
           .withColumn("syndic_commission",
                       F.coalesce(F.col("net_revenue") * F.col("syndic_profit_percentage") / F.lit(100),
                                  F.lit(0))))
    return conform(out, "id bigint, name string, syndic_profit_percentage decimal(5,2), "
                        "initial_investment decimal(10,2), monthly_fixed_cost decimal(10,2), "
                        "gross_revenue decimal(22,2), cost_of_goods_sold decimal(22,2), "
                        "net_revenue decimal(22,2), syndic_commission decimal(38,6)")


# Order lines that one task puts together; they fit its memory, so nothing is spilled.
TASK_LINES = 200_000


def dealt(df: DataFrame, keys: list[str], table: DataFrame, rows: int) -> DataFrame:
    """``df`` shuffled by ``keys``, to more tasks than the session's usual number if
    each would otherwise get more than its share for ``rows`` rows of ``table``."""
    tasks = 1 + table.count() // rows
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)


SALES_LOG_COLUMNS = (
    "id bigint, condo_id bigint, position bigint, page bigint, total_amount decimal(10,2), "
    "payment_method string, created_at timestamp, user_name string, user_cpf string, "
    "net_profit decimal(22,2), items array<struct<product_name:string,quantity:int,price:decimal(10,2)>>"
)


def sales_log(spark: SparkSession, source, sites: list[int] | None = None, since: dt.datetime | None = None,
              until: dt.datetime | None = None, page: int | None = None, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per site, every paid order of a known buyer with buyer name and CPF,
    net profit and its lines nested in line order; newest first, paged by ten.
    Orders without any line are left out.  ``sites``, ``since`` and ``until``
    choose orders before they are numbered, and ``page`` keeps one page per site."""
    shop = Shop.at(spark, source)
    buyers = shop.users.select(F.col("id").alias("user_id"))
    listed = shop.order_items.select(F.col("order_id").alias("id"), "product_id").join(
        shop.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    # Orders are numbered before names and lines are joined to them.  Numbering reads them twice, so they are chosen once.
    orders = cut(paid_orders(shop, sites, since, until).select("id", "condo_id", "user_id", "total_amount", "payment_method", "created_at")
                 .join(buyers, "user_id", "left_semi").join(listed.select("id"), "id", "left_semi"))
    order = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    # By the day: a site sells so little in an hour that there would be about as many chunks as orders.
    ranked = positions_within(orders, ["condo_id"], order,
                              time_chunk(F.col("created_at"), descending=True, nulls_first=True, seconds=86_400))
    ranked = ranked.withColumn("page", F.floor((F.col("position") - 1) / page_size) + 1)
    if page is not None:
        ranked = ranked.where(F.col("page") == page)
    products = shop.products.select(F.col("id").alias("product_id"), "purchase_price", F.col("name").alias("product_name"))
    line = F.struct(F.col("id").alias("line_id"), "product_name", "quantity", F.col("price_at_purchase").alias("price"))
    # Lines are shuffled as numbers, and get their names where their order is put together.
    lines = (dealt(shop.order_items, ["order_id"], shop.order_items, TASK_LINES).join(products, "product_id").groupBy("order_id")
             .agg(F.sum(F.col("quantity") * (F.col("price_at_purchase") - F.col("purchase_price"))).alias("net_profit"),
                  F.sort_array(F.collect_list(line)).alias("lines")))
    users = shop.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"), F.col("cpf").alias("user_cpf"))
    out = ranked.join(users, "user_id").join(lines, F.col("id") == F.col("order_id")).withColumn("items", F.transform("lines", lambda l: F.struct(
        l["product_name"].alias("product_name"), l["quantity"].alias("quantity"), l["price"].alias("price"))))
    return conform(out, SALES_LOG_COLUMNS)


def sales_summary(spark: SparkSession, source, sites: list[int] | None = None, since: dt.datetime | None = None,
                  until: dt.datetime | None = None) -> DataFrame:
    """Per site: revenue from paid order headers (orders without lines count),
    the number of paid orders and the net profit of their lines.  ``sites``,
    ``since`` and ``until`` choose sites and orders."""
    shop = Shop.at(spark, source)
    orders = paid_orders(shop, sites, since, until)
    headers = orders.groupBy("condo_id").agg(F.sum("total_amount").alias("total_revenue"), F.count(F.lit(1)).alias("total_orders"))
    profit = paid_lines(shop, orders).groupBy("condo_id").agg(F.sum("margin").alias("total_net_profit"))
    listed = shop.condominiums.select(F.col("id").alias("condo_id"))
    listed = listed if sites is None else listed.where(F.col("condo_id").isin(*sites))
    out = (listed.join(headers, "condo_id", "left").join(profit, "condo_id", "left")
           .fillna(0, ["total_orders"])
           .withColumn("total_revenue", F.coalesce("total_revenue", F.lit(0)))
           .withColumn("total_net_profit", F.coalesce("total_net_profit", F.lit(0))))
    return conform(out, "condo_id bigint, total_revenue decimal(22,2), total_orders bigint, "
                        "total_net_profit decimal(22,2)")


def page_totals(spark: SparkSession, source, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per site: paid orders and resident counts with the page counts of the
    paged sales and resident listings."""
    shop = Shop.at(spark, source)
    paid = paid_orders(shop).groupBy("condo_id").agg(F.count(F.lit(1)).alias("paid_orders"))
    users = (shop.users.where(F.col("condo_id").isNotNull()).groupBy("condo_id")
             .agg(F.count(F.lit(1)).alias("users")))
    sites = shop.condominiums.select(F.col("id").alias("condo_id"))
    out = (sites.join(paid, "condo_id", "left").join(users, "condo_id", "left")
           .fillna(0, ["paid_orders", "users"])
           .withColumn("sales_pages", F.ceil(F.col("paid_orders") / page_size))
           .withColumn("user_pages", F.ceil(F.col("users") / page_size)))
    return conform(out, "condo_id bigint, paid_orders bigint, sales_pages bigint, users bigint, "
                        "user_pages bigint")


def users_per_site(spark: SparkSession, source) -> DataFrame:
    """Residents registered at each site, blocked ones included; 0 for empty sites."""
    shop = Shop.at(spark, source)
    counts = shop.users.groupBy("condo_id").agg(F.count(F.lit(1)).alias("user_count"))
    sites = shop.condominiums.select("id", "name")
    out = (sites.join(counts, sites.id == counts.condo_id, "left")
           .withColumn("user_count", F.coalesce("user_count", F.lit(0))))
    return conform(out, "id bigint, name string, user_count bigint")


def today_sales(spark: SparkSession, source, as_of=None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Revenue and number of paid orders since local midnight of the reporting day."""
    shop = Shop.at(spark, source)
    start = local_midnight(local_today(as_of, tz), tz)
    out = (paid_orders(shop).where(F.col("created_at") >= ts_lit(start))
           .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue_today"),
                F.count(F.lit(1)).alias("orders_today")))
    return conform(out, "revenue_today decimal(22,2), orders_today bigint")


def user_growth(spark: SparkSession, source, as_of=None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Total residents and residents registered since local midnight of the
    reporting day (null when there are no residents at all)."""
    shop = Shop.at(spark, source)
    start = local_midnight(local_today(as_of, tz), tz)
    out = shop.users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum(F.when(F.col("created_at") >= ts_lit(start), 1).otherwise(0)).alias("new_users_today"))
    return conform(out, "total_users bigint, new_users_today bigint")


def daily_sales(spark: SparkSession, source, as_of=None, tz: str = DEFAULT_TZ,
                days: int = 7) -> DataFrame:
    """Paid revenue for each of the last ``days`` local days, zero-filled and
    labelled ``dd/MM``, oldest first."""
    shop = Shop.at(spark, source)
    today = local_today(as_of, tz)
    first = today - dt.timedelta(days=days - 1)
    revenue = (paid_orders(shop)
               .where(F.col("created_at") >= ts_lit(local_midnight(first, tz)))
               .withColumn("day", local_date(F.col("created_at"), tz))
               .groupBy("day").agg(F.sum("total_amount").alias("revenue")))
    spine = (spark.range(days).select(
        (F.col("id") + 1).cast("int").alias("position"),
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")))
    out = (spine.join(revenue, "day", "left")
           .withColumn("revenue", F.coalesce("revenue", F.lit(0)))
           .withColumn("label", F.date_format("day", "dd/MM")))
    return conform(out, "position int, day date, label string, revenue decimal(22,2)")


def inventory_analysis_frame(shop: Shop, as_of=None, days: int = 30) -> DataFrame:
    since = moment(as_of) - dt.timedelta(days=days)
    orders = (paid_orders(shop).where(F.col("created_at") >= ts_lit(since))
              .select(F.col("id").alias("order_id"), "condo_id"))
    sold = (shop.order_items.join(orders, "order_id")
            .groupBy("condo_id", "product_id")
            .agg(F.sum("quantity").alias("units"),
                 F.sum(F.col("price_at_purchase") * F.col("quantity")).alias("sold_revenue")))
    products = shop.products.select(F.col("id").alias("product_id"), "name", "purchase_price",
                                    "sale_price")
    stock = shop.inventory.join(products, "product_id")
    out = (stock.join(sold, ["condo_id", "product_id"], "left")
           .withColumn("current_stock", F.col("quantity"))
           .withColumn("total_cost_in_stock", F.col("quantity") * F.col("purchase_price"))
           .withColumn("potential_net_profit",
                       F.col("quantity") * (F.col("sale_price") - F.col("purchase_price")))
           .withColumn("units_sold_last_30_days", F.coalesce("units", F.lit(0)))
           .withColumn("net_profit_last_30_days", F.coalesce(
               F.col("sold_revenue") - F.col("purchase_price") * F.col("units"), F.lit(0))))
    w = F.row_number().over(Window.partitionBy("condo_id").orderBy("name", "product_id"))
    return out.withColumn("position", w)


INVENTORY_ANALYSIS_COLUMNS = (
    "condo_id bigint, product_id bigint, position bigint, name string, purchase_price decimal(10,2), "
    "sale_price decimal(10,2), current_stock int, total_cost_in_stock decimal(21,2), "
    "potential_net_profit decimal(21,2), units_sold_last_30_days bigint, "
    "net_profit_last_30_days decimal(22,2)"
)


def inventory_analysis(spark: SparkSession, source, as_of=None, days: int = 30) -> DataFrame:
    """Per stocked product and site: stock value, potential profit, and units
    sold and profit earned over the last ``days`` days."""
    shop = Shop.at(spark, source)
    return conform(inventory_analysis_frame(shop, as_of, days), INVENTORY_ANALYSIS_COLUMNS)


SELLER_COLUMNS = "condo_id bigint, rank int, product_id bigint, name string, units_sold_last_30_days bigint"


def top_sellers(spark: SparkSession, source, as_of=None, k: int = 3, analysis: DataFrame | None = None) -> DataFrame:
    """Per site, the ``k`` best-selling stocked products of the last 30 days
    (ties by name, then id; zero sellers can appear).  All seller lists take an
    ``analysis`` that is already there instead of making their own."""
    a = inventory_analysis(spark, source, as_of) if analysis is None else analysis
    order = [F.col("units_sold_last_30_days").desc(), F.col("name").asc(), F.col("product_id").asc()]
    return conform(top_k_within(a, ["condo_id"], order, k), SELLER_COLUMNS)


def low_sellers(spark: SparkSession, source, as_of=None, k: int = 3, analysis: DataFrame | None = None) -> DataFrame:
    """Per site, the last ``k`` rows of the best-seller order among products
    that sold at least one unit, listed in best-seller order."""
    a = inventory_analysis(spark, source, as_of) if analysis is None else analysis
    a = a.where(F.col("units_sold_last_30_days") > 0)
    reverse = [F.col("units_sold_last_30_days").asc(), F.col("name").desc(), F.col("product_id").desc()]
    kept = top_k_within(a, ["condo_id"], reverse, k, name="_back")
    forward = Window.partitionBy("condo_id").orderBy(
        F.col("units_sold_last_30_days").desc(), F.col("name").asc(), F.col("product_id").asc())
    return conform(kept.withColumn("rank", F.row_number().over(forward)), SELLER_COLUMNS)


def promotion_suggestions(spark: SparkSession, source, as_of=None, k: int = 3, analysis: DataFrame | None = None) -> DataFrame:
    """Per site, the ``k`` slowest stocked products of the last 30 days,
    zero sales and zero stock included: candidates for a promotion."""
    a = inventory_analysis(spark, source, as_of) if analysis is None else analysis
    order = [F.col("units_sold_last_30_days").asc(), F.col("name").asc(), F.col("product_id").asc()]
    return conform(top_k_within(a, ["condo_id"], order, k), SELLER_COLUMNS)
