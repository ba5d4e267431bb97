"""Reporting moments and local calendar days.

Jobs never read the clock: the reporting moment ``as_of`` is a parameter.
Day boundaries in the business time zone are computed once from ``as_of``
as literals, and per-row local dates use arithmetic that does not depend on
the Spark session time zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting moment used when a caller gives none: two hours after the
# snapshot closed (2025-06-30 00:00 UTC), i.e. late evening of 29 June local time.
DEFAULT_AS_OF = dt.datetime(2025, 6, 30, 2, 0, tzinfo=dt.timezone.utc)
# Business time zone of the shops.
DEFAULT_TZ = "America/Sao_Paulo"


def moment(as_of) -> dt.datetime:
    """``as_of`` as an aware UTC datetime (naive values and ISO text are UTC)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def ts_lit(value: dt.datetime) -> Column:
    """Timestamp literal for an aware datetime, independent of the session zone."""
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def local_today(as_of, tz: str = DEFAULT_TZ) -> dt.date:
    return moment(as_of).astimezone(ZoneInfo(tz)).date()


def local_midnight(day: dt.date, tz: str = DEFAULT_TZ) -> dt.datetime:
    """The instant local midnight starts ``day`` in ``tz``."""
    return dt.datetime.combine(day, dt.time(0), ZoneInfo(tz)).astimezone(dt.timezone.utc)


def local_date(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of an instant in ``tz``, whatever the session zone is."""
    shifted = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(86_400_000_000)).cast("int"))
