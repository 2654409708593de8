"""Timestamp parsing and calendar fields computed in UTC.

Calendar fields are derived from epoch microseconds, so they do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
)
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 date and time ('T' or space, optional fraction and offset).

    Text without an offset is taken as UTC; anything else gives NULL.
    """
    t = F.trim(text)
    zoned = F.when(t.rlike(HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    hours = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def weekday_name(d: Column) -> Column:
    """English full weekday name of a DATE."""
    names = F.array(*[F.lit(n) for n in (
        "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")])
    return F.element_at(names, F.dayofweek(d))


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def utc_month_start(ts: Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def utc_period_start(ts: Column, grain: str = "month") -> Column:
    """First UTC day of the ``day``, ``week``, ``month``, ``quarter`` or ``year`` holding ``ts``."""
    if grain == "day":
        return utc_date(ts)
    return F.trunc(utc_date(ts), grain)


def shift_days(ts: Column, days: Column | int) -> Column:
    """A timestamp moved by whole days (negative moves back)."""
    d = F.lit(days) if isinstance(days, int) else days
    return ts + F.make_dt_interval(days=d)
