"""Price rules of the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def on_sale(at: Column) -> Column:
    """True when the product has a promotional price and ``at`` lies inside its
    promotion window, both ends inclusive; a missing date means not on sale."""
    inside = (F.col("promotion_start_date") <= at) & (at <= F.col("promotion_end_date"))
    return F.coalesce(F.col("promotional_price").isNotNull() & inside, F.lit(False))


def effective_price_columns(at: Column) -> list[Column]:
    """sale_price, original_price, is_on_sale and promotion_end_date as the shop
    shows them at ``at``: the promotional price replaces the list price while on sale."""
    sale = on_sale(at)
    return [
        F.when(sale, F.col("promotional_price")).otherwise(F.col("sale_price")).alias("sale_price"),
        F.when(sale, F.col("sale_price")).alias("original_price"),
        sale.alias("is_on_sale"),
        F.when(sale, F.col("promotion_end_date")).alias("promotion_end_date"),
    ]


def cost_plus_ten(cost: Column, start: Column, end: Column) -> Column:
    """Promotional price derived from cost: cost x 1.10 rounded half up to cents,
    when the cost is positive and both promotion dates are given."""
    ok = (cost > 0) & start.isNotNull() & end.isNotNull()
    return F.when(ok, F.round(cost * F.lit(1.10).cast("decimal(3,2)"), 2)).cast("decimal(10,2)")


def psychological_price(price: Column) -> Column:
    """Reprice to a .49 or .99 ending: with n = floor(price) and f = price - n,
    f < .25 gives n - .01, f < .75 gives n + .49, else n + .99; null gives 0."""
    n = F.floor(price)
    f = price - n
    out = (F.when(f < F.lit(0.25).cast("decimal(3,2)"), n - F.lit(0.01).cast("decimal(3,2)"))
           .when(f < F.lit(0.75).cast("decimal(3,2)"), n + F.lit(0.49).cast("decimal(3,2)"))
           .otherwise(n + F.lit(0.99).cast("decimal(3,2)")))
    return F.coalesce(out.cast("decimal(11,2)"), F.lit(0).cast("decimal(11,2)"))
