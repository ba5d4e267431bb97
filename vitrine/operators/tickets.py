"""Resident notifications: inboxes and unread counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ranking import positions_within, time_chunk
from vitrine.functions.shape import conform
from vitrine.functions.timez import moment, ts_lit
from vitrine.sources.tables import Shop


# Unread notifications per resident, stated in SQL.
UNREAD_COUNTS_SQL = """
select u.id user_id, (select count(*) from user_tickets t where t.user_id = u.id and t.is_read = false) unread
from users u
"""

# The resident inbox at 2025-06-30 02:00 UTC, stated in SQL.
USER_INBOX_SQL = """
select user_id, row_number() over (partition by user_id order by created_at desc nulls first, id desc) position,
       id, message, is_read, created_at
from user_tickets
where is_read = false or created_at > timestamptz '2025-06-29 02:00:00+00'
"""


# What an admin sees at 2025-06-30 02:00 UTC, stated in SQL.
ADMIN_INBOX_SQL = """
select user_id, row_number() over (partition by user_id order by created_at desc nulls first, id desc) position,
       id, message, is_read, read_at, created_at
from user_tickets
where is_read = false or read_at > timestamptz '2025-06-30 01:55:00+00'
"""


# Tickets after owners' read marks and admin deletions, stated in SQL.
APPLY_TICKET_EVENTS_SQL = """
with reads as (
  select distinct on (request_id) request_id, received_at, user_id reader,
         try_cast(split_part(path, '/', 5) as bigint) id
  from api_requests where http_method = 'POST' and regexp_full_match(path, '/api/user/tickets/[^/]+/read')),
gone as (
  select try_cast(split_part(path, '/', 5) as bigint) id from api_requests
  where http_method = 'DELETE' and regexp_full_match(path, '/api/admin/tickets/[^/]+')),
last_read as (
  select distinct on (r.id) r.id, r.received_at
  from reads r join user_tickets t on t.id = r.id and t.user_id = r.reader
  order by r.id, r.received_at desc, r.request_id desc)
select t.id, t.user_id, case when l.id is not null then true else t.is_read end is_read,
       case when l.id is not null then l.received_at else t.read_at end read_at, l.id is not null changed
from user_tickets t left join last_read l on l.id = t.id
where t.id not in (select id from gone where id is not null)
"""


def _by_user_newest(df: DataFrame) -> DataFrame:
    order = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    return positions_within(df, ["user_id"], order,
                            time_chunk(F.col("created_at"), descending=True, nulls_first=True, seconds=86400))


def user_inbox(spark: SparkSession, source, as_of=None, hours: int = 24) -> DataFrame:
    """Each resident's inbox: unread notifications plus those created in the
    last ``hours`` hours, newest first."""
    shop = Shop.at(spark, source)
    since = ts_lit(moment(as_of) - dt.timedelta(hours=hours))
    t = shop.user_tickets
    out = _by_user_newest(t.where((F.col("is_read") == F.lit(False)) | (F.col("created_at") > since)))
    return conform(out, "user_id bigint, position bigint, id bigint, message string, is_read boolean, "
                        "created_at timestamp")


def admin_inbox(spark: SparkSession, source, as_of=None, minutes: int = 5) -> DataFrame:
    """Per resident, the notifications an admin sees: unread ones plus those
    read in the last ``minutes`` minutes, newest first."""
    shop = Shop.at(spark, source)
    since = ts_lit(moment(as_of) - dt.timedelta(minutes=minutes))
    t = shop.user_tickets
    out = _by_user_newest(t.where((F.col("is_read") == F.lit(False)) | (F.col("read_at") > since)))
    return conform(out, "user_id bigint, position bigint, id bigint, message string, is_read boolean, "
                        "read_at timestamp, created_at timestamp")


def unread_counts(spark: SparkSession, source) -> DataFrame:
    """Unread notifications per resident, 0 when none."""
    shop = Shop.at(spark, source)
    counts = (shop.user_tickets.where(F.col("is_read") == F.lit(False)).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("unread")))
    out = shop.users.select(F.col("id").alias("user_id")).join(counts, "user_id", "left").fillna(0, ["unread"])
    return conform(out, "user_id bigint, unread bigint")


def ticket_events_applied(shop: Shop) -> DataFrame:
    """Tickets after owners' read marks (the latest applying read wins) and
    admin deletions, with ``changed`` telling whether a read applied."""
    from vitrine.sources.requests import number, requests
    reads = requests(shop, "POST", r"^/api/user/tickets/[^/]+/read$").select(
        number(F.col("target")).cast("bigint").alias("id"), F.col("user_id").alias("_reader"),
        "received_at", "request_id")
    deletes = requests(shop, "DELETE", r"^/api/admin/tickets/[^/]+$").select(
        number(F.col("target")).cast("bigint").alias("id")).distinct()
    owners = shop.user_tickets.select("id", "user_id")
    applying = (reads.join(owners, "id").where(F.col("_reader") == F.col("user_id"))
                .groupBy("id").agg(F.max_by("received_at", F.struct("received_at", "request_id"))
                                   .alias("_read_at")))
    out = (shop.user_tickets.join(deletes, "id", "left_anti").join(applying, "id", "left")
           .withColumn("changed", F.col("_read_at").isNotNull())
           .withColumn("is_read", F.when(F.col("changed"), F.lit(True)).otherwise(F.col("is_read")))
           .withColumn("read_at", F.when(F.col("changed"), F.col("_read_at")).otherwise(F.col("read_at")))
           .drop("_read_at"))
    return out


def apply_ticket_events(spark: SparkSession, source) -> DataFrame:
    """Notifications after read marks by their owners and admin deletions."""
    shop = Shop.at(spark, source)
    return conform(ticket_events_applied(shop),
                   "id bigint, user_id bigint, is_read boolean, read_at timestamp, changed boolean")
