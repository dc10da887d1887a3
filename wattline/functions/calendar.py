"""Calendar expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, of ``ts`` in UTC."""
    return F.pmod(F.floor(_epoch_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(_epoch_seconds(ts) / 86400).cast("int"))


def utc_day_of_week(ts: Column) -> Column:
    """Day of week of ``ts`` in UTC, Sunday = 1 through Saturday = 7."""
    # 1970-01-01 was a Thursday (5 in the Sunday = 1 numbering).
    return (F.pmod(F.floor(_epoch_seconds(ts) / 86400) + 4, F.lit(7)) + 1).cast("int")


def calendar_columns(ts: Column) -> list[Column]:
    """hour, day (of week), month and year of ``ts`` in UTC."""
    d = utc_date(ts)
    return [
        utc_hour(ts).alias("hour"),
        utc_day_of_week(ts).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
    ]
