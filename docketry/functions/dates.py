"""Strict date parsing and integer date keys.

The parsers validate the text with a regex and then cast it, instead of using a datetime pattern.
Invalid values therefore return null regardless of ANSI mode, parser policy and session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source offices use dd/MM/yyyy for dates and dd/MM/yyyy HH:mm for timestamps. Year 0000 is invalid.
_DATE_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} \d\d:\d\d"


def strict_date(text: Column | str) -> Column:
    """Parse a date in exactly ``dd/MM/yyyy`` format, or return null."""
    return F.when(
        _matches_pattern(text, _DATE_PATTERN), _to_iso_date(text).try_cast("date")
    )


def strict_stamp(text: Column | str) -> Column:
    """Parse a timestamp in exactly ``dd/MM/yyyy HH:mm`` format, or return null."""
    iso_timestamp = F.concat(_to_iso_date(text), F.substring(text, 11, 6))
    return F.when(
        _matches_pattern(text, _TIMESTAMP_PATTERN),
        iso_timestamp.try_cast("timestamp_ntz"),
    )


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"^{pattern}\z"))


def _to_iso_date(text: Column | str) -> Column:
    day = F.substring(text, 1, 2)
    month = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    return F.concat_ws("-", year, month, day)


def month_key(day: Column | str) -> Column:
    """Convert a date to an integer yyyymm key."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return month_key(day) * 100 + F.day(day)


def day_of_key(name: str) -> Column:
    """Convert a yyyymmdd key to a date, or null if it is not a valid eight-digit date."""
    year = f"int({name} div 10000)"
    month = f"int({name} div 100 % 100)"
    day = f"{name} % 100"
    # Offsetting from a fixed date never raises; an out-of-range day rolls into the next month.
    date_sql = f"add_months(DATE '2000-01-01', ({year} - 2000) * 12 + {month} - 1) + ({day} - 1)"
    return F.expr(
        f"CASE WHEN {name} BETWEEN 10000000 AND 99999999 AND {month} BETWEEN 1 AND 12 "
        f"AND day({date_sql}) = {day} THEN {date_sql} END"
    )


def date_literal(day: date) -> Column:
    """Build a DATE literal. ``lit`` would use the hybrid calendar, which skips days in 1582."""
    return F.expr(f"DATE '{day.isoformat()}'")


def time_literal(time: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would interpret it in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def is_in_timestamps(name: str, timestamps: Iterable[datetime]) -> Column:
    """Check whether the column matches any of the timezone-naive ``timestamps``."""
    return F.col(name).isin(*map(time_literal, timestamps))


def reverse_time_order_sql(time: str) -> str:
    """Return SQL for a numeric sort key that is larger for earlier values of ``time``."""
    return f"timestampdiff(MICROSECOND, {time}, TIMESTAMP_NTZ '2000-01-01')"
