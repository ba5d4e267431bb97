"""Resident, site and order lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ranking import global_position, positions_within
from vitrine.functions.shape import conform
from vitrine.sources.tables import Shop

PAGE_SIZE = 10


# Residents seen in the request log with their profile, stated in SQL.
LOOKUP_USERS_SQL = """
select s.user_id, u.id is not null found, u.name, u.email, u.condo_id, u.wallet_balance, u.credit_limit,
       u.credit_used, u.credit_due_day, case when u.id is null then null else not coalesce(u.is_active, false) end blocked
from (select distinct user_id from api_requests where user_id is not null) s left join users u on u.id = s.user_id
"""

# Each resident's site fridge or the reason there is none, stated in SQL.
RESOLVE_USER_FRIDGES_SQL = """
select u.id user_id, u.condo_id,
       case when c.id is not null and coalesce(c.fridge_id, '') <> '' then c.fridge_id end fridge_id,
       case when c.id is null then 'no_site' when coalesce(c.fridge_id, '') = '' then 'no_fridge' end reject_reason
from users u left join condominiums c on c.id = u.condo_id
"""


# Each site's residents numbered by name, stated in SQL.
USERS_PAGE_SQL = """
select id user_id, condo_id, row_number() over (partition by condo_id order by name, id) position,
       (row_number() over (partition by condo_id order by name, id) - 1) // 10 + 1 page,
       name, email, apartment, phone_number, wallet_balance, credit_limit, credit_used, credit_due_day, is_active
from users where condo_id is not null
"""

# All sites by name, stated in SQL.
LIST_SITES_SQL = """
select row_number() over (order by name, id) position, id, name, fridge_id from condominiums
"""

# Order status and door flag, stated in SQL.
ORDER_STATUSES_SQL = """
select id, user_id, status, door_opened_at is not null door_opened from shop_orders
"""


def lookup_users(spark: SparkSession, source) -> DataFrame:
    """Every resident id seen in the request log, enriched with profile,
    wallet and credit fields and a blocked flag (null is_active is blocked)."""
    shop = Shop.at(spark, source)
    seen = shop.api_requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    users = shop.users.select(F.col("id").alias("user_id"), "name", "email", "condo_id",
                              "wallet_balance", "credit_limit", "credit_used", "credit_due_day",
                              "is_active", F.lit(True).alias("_found"))
    out = (seen.join(users, "user_id", "left")
           .withColumn("found", F.coalesce("_found", F.lit(False)))
           .withColumn("blocked", F.when(F.col("found"), ~F.coalesce("is_active", F.lit(False)))))
    return conform(out, "user_id bigint, found boolean, name string, email string, condo_id bigint, "
                        "wallet_balance decimal(10,2), credit_limit decimal(10,2), "
                        "credit_used decimal(10,2), credit_due_day int, blocked boolean")


def order_statuses(spark: SparkSession, source) -> DataFrame:
    """Status of every order with its owner and whether the door was reported opened."""
    shop = Shop.at(spark, source)
    out = shop.shop_orders.withColumn("door_opened", F.col("door_opened_at").isNotNull())
    return conform(out, "id bigint, user_id bigint, status string, door_opened boolean")


def user_fridges(users: DataFrame, sites: DataFrame) -> DataFrame:
    """Each resident's site fridge, or the reason none can be found."""
    s = sites.select(F.col("id").alias("condo_id"), F.col("fridge_id").alias("_fridge"),
                     F.lit(True).alias("_site"))
    out = users.select(F.col("id").alias("user_id"), "condo_id").join(s, "condo_id", "left")
    reason = (F.when(F.col("_site").isNull(), F.lit("no_site"))
              .when(F.col("_fridge").isNull() | (F.col("_fridge") == ""), F.lit("no_fridge")))
    return (out.withColumn("reject_reason", reason)
            .withColumn("fridge_id", F.when(F.col("reject_reason").isNull(), F.col("_fridge"))))


def resolve_user_fridges(spark: SparkSession, source) -> DataFrame:
    """Each resident resolved to their site's fridge, with the reason when
    none can be found ('no_site' or 'no_fridge')."""
    shop = Shop.at(spark, source)
    return conform(user_fridges(shop.users, shop.condominiums),
                   "user_id bigint, condo_id bigint, fridge_id string, reject_reason string")


def users_page(spark: SparkSession, source) -> DataFrame:
    """Each site's residents by name (code point order), then id, paged by ten."""
    shop = Shop.at(spark, source)
    users = shop.users.where(F.col("condo_id").isNotNull()).withColumnRenamed("id", "user_id")
    # The first character's code point ascends with binary name order, so it
    # splits a large site into ordered chunks.
    ranked = positions_within(users, ["condo_id"], [F.col("name"), F.col("user_id")],
                              F.ascii(F.col("name")))
    ranked = ranked.withColumn("page", F.floor((F.col("position") - 1) / PAGE_SIZE) + 1)
    return conform(ranked, "user_id bigint, condo_id bigint, position bigint, page bigint, name string, "
                           "email string, apartment string, phone_number string, "
                           "wallet_balance decimal(10,2), credit_limit decimal(10,2), "
                           "credit_used decimal(10,2), credit_due_day int, is_active boolean")


def list_sites(spark: SparkSession, source) -> DataFrame:
    """All sites by name, then id, with their fridge id (the public site picker)."""
    shop = Shop.at(spark, source)
    out = global_position(shop.condominiums, [F.col("name"), F.col("id")])
    return conform(out, "position bigint, id bigint, name string, fridge_id string")


# Fields a lookup returns, by the key it uses.
LOOKUP_FIELDS = {
    "id": ["name", "email", "condo_id", "wallet_balance", "credit_limit", "credit_used", "credit_due_day"],
    "email": ["id", "name", "email"],
    "cpf": ["id", "name", "email", "condo_id", "is_active"],
}


def lookup_users_by(users: DataFrame, keys: DataFrame, by: str) -> DataFrame:
    """Bulk lookup of residents by ``id``, ``email`` or ``cpf`` (exact text):
    every row of ``keys`` (which has a column named ``by``) with ``found`` and
    the fields that lookup returns; by CPF also a ``blocked`` flag (a missing
    active flag counts as blocked)."""
    fields = [f for f in LOOKUP_FIELDS[by] if f != by]
    side = users.select(F.col(by).alias(by), *fields, F.lit(True).alias("_found"))
    if by != "id":
        side = side.dropDuplicates([by])
    out = keys.join(side, by, "left").withColumn("found", F.coalesce("_found", F.lit(False))).drop("_found")
    if by == "cpf":
        out = out.withColumn("blocked", F.when(F.col("found"), ~F.coalesce("is_active", F.lit(False))))
    return out


def recipient_lookups(spark: SparkSession, source) -> DataFrame:
    """Every distinct recipient e-mail named in the week's transfer requests,
    looked up exactly: whether a resident holds it, and who."""
    from vitrine.sources.requests import field, requests
    shop = Shop.at(spark, source)
    emails = (requests(shop, "POST", r"^/api/wallet/transfer$").where(F.col("body_ok"))
              .select(field("recipientEmail").alias("email")).where(F.col("email").isNotNull()).distinct())
    out = lookup_users_by(shop.users, emails, "email").withColumnRenamed("id", "user_id")
    return conform(out, "email string, found boolean, user_id bigint, name string")
