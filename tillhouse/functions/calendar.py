"""Calendar fields derived from dates. Month and day names are English regardless of locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = "January February March April May June July August September October November December"
_DAYS = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"


def month_name(day: Column | str) -> Column:
    """Return the full month name. Spark's ``monthname`` returns an abbreviation."""
    return F.get(F.split(F.lit(_MONTHS), " "), F.month(day) - 1)


def day_name(day: Column | str) -> Column:
    """Return the full weekday name. Spark's ``dayname`` returns an abbreviation."""
    return F.get(F.split(F.lit(_DAYS), " "), F.dayofweek(day) - 1)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return F.trunc(day, "month").alias("month_start")


CALENDAR_FIELDS = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "month_name": month_name,
    "day": F.dayofmonth,
    "day_name": day_name,
    "day_of_week": F.dayofweek,
}


def calendar_fields(day: Column | str, *field_names: str) -> list[Column]:
    """Derive the given date dimension fields from a date, defaulting to all fields.

    The result is equivalent to joining ``dim_date``, without requiring a stored table.
    """
    return [
        CALENDAR_FIELDS[name](day).alias(name)
        for name in field_names or CALENDAR_FIELDS
    ]


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour. Unlike ``date_trunc``, this never uses the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` (timezone-naive), truncated toward zero."""
    return F.try_subtract(end, start).cast("long")
