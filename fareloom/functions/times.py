"""Date and time expressions for ``timestamp_ntz`` columns.

``date_format`` and ``date_trunc`` convert these values through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. The expressions here are independent of the session time zone and locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.numeric import as_column
from fareloom.functions.vectors import array_literal

# The fixed UTC offset that the models use for local time, and the time zone it approximates.
LOCAL_OFFSET_HOURS = -4
LOCAL_ZONE = "America/New_York"

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def shift_hours(timestamp: Column | str, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return as_column(timestamp) + F.expr(f"INTERVAL '{hours:d}' HOUR")


def utc_to_local(utc_timestamp: Column | str, timezone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``timezone``, accounting for daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_timestamp)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def day_of_week(timestamp: Column | str) -> Column:
    return array_literal(WEEKDAYS, "array<string>")[F.weekday(timestamp)]


def am_or_pm(hour: Column | str) -> Column:
    """Return 'am' before noon and 'pm' otherwise, including when the hour is null."""
    return F.when(as_column(hour) < 12, "am").otherwise("pm")


def start_of_hour(timestamp: Column | str) -> Column:
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.hour(timestamp) * F.expr("INTERVAL '1' HOUR")


def start_of_month(timestamp: Column | str) -> Column:
    return F.trunc(as_column(timestamp).cast("date"), "month")
