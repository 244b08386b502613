"""Date and time expressions. None casts via a zoned timestamp, so results are independent of the time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound for event time: earlier quotes are invalid, and no window starts before this date.
FIRST_DATE = datetime.date(1960, 1, 1)

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd``, returning null for any other format or an invalid date."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def format_year(day: Column | str) -> Column:
    """Format a date as ``yyyy``."""
    return F.year(day).cast("string")


def format_month(day: Column | str) -> Column:
    """Format a date as ``MM``."""
    return F.lpad(F.month(day).cast("string"), 2, "0")


def format_year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.concat(format_year(day), F.lit("-"), format_month(day))


def year_and_month(day: Column | str = "month_start") -> list[Column]:
    """Return the ``year`` and ``month`` string columns that label a monthly row."""
    return [format_year(day).alias("year"), format_month(day).alias("month")]


def epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    elapsed = timestamp_ntz - F.expr(EPOCH)
    seconds = elapsed.cast("long")
    return seconds * 1_000_000 + (
        (elapsed - seconds.cast("interval second")) * 1_000_000
    ).cast("long")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a zoned timestamp to a ``timestamp_ntz`` in UTC."""
    return F.expr(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        timestamp
    )
