"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """Parse trimmed ``YYYY-MM-DD`` text naming a real date in year 1 or later; else null."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    shaped = F.coalesce(text.rlike(ISO_DATE_PATTERN), F.lit(False))
    return F.when(shaped & (F.year(parsed) >= 1), parsed)


def month_start(date: Column | str) -> Column:
    """First day of the calendar month of a date."""
    col = F.col(date) if isinstance(date, str) else date
    return F.trunc(col, "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz")))
