"""Date and timestamp parsing and formatting, independent of the session time zone."""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.errors import ConfigError
from quayside.functions.text import replace, full_match

DATE_TOKEN = "YYYYMMDD"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_INSTANT_PATTERN = (
    _DATE_PATTERN + r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?Z"
)


def parse_business_date(value: date | str) -> date:
    """Parse a date or a strict YYYY-MM-DD string, raising ``ConfigError`` if it is invalid."""
    try:
        if re.fullmatch(_DATE_PATTERN, str(value)):
            return date.fromisoformat(str(value))
    except ValueError:
        pass
    raise ConfigError(
        f"the business date {value!r} is not a real date written YYYY-MM-DD"
    )


def date_range(start_date: date, end_date: date) -> list[date]:
    """List the calendar dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def date_array(dates: list[date]) -> Column:
    """Return the dates as a constant array column."""
    if not dates:
        return F.array().cast("array<date>")
    return F.split(F.lit(",".join(map(date.isoformat, dates))), ",").cast("array<date>")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a wall-clock time as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for invalid input."""
    return F.when(full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a strict YYYYMMDD date, returning null for invalid input."""
    iso_date = F.regexp_replace(text, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    return F.when(full_match(text, r"(?!0000)\d{8}"), iso_date.try_cast("date"))


def parse_iso_instant(text: Column) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS[.fraction]Z as UTC, truncated to microseconds. Returns null for invalid input."""
    return F.when(
        full_match(text, ISO_INSTANT_PATTERN),
        F.substring_index(text, "Z", 1).try_cast("timestamp_ntz"),
    )


def compact_date(date_col: Column) -> Column:
    """Format a date as YYYYMMDD."""
    return replace(date_col.cast("string"), "-", "")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS, with six fractional digits unless they are all zero."""
    text = timestamp.cast("string")
    return F.rpad(text, F.when(text.contains("."), 26).otherwise(F.length(text)), "0")


def format_date(date_col: Column, date_format: Column) -> Column:
    """Format a date with a job's pattern of YYYY, MM, M, DD and D tokens. A null pattern defaults to YYYYMMDD."""
    formatted = F.coalesce(date_format, F.lit(DATE_TOKEN))
    iso_date = date_col.cast("string")
    for token, value in (
        ("YYYY", F.substring(iso_date, 1, 4)),
        ("MM", F.substring(iso_date, 6, 2)),
        ("M", F.month(date_col).cast("string")),
        ("DD", F.substring(iso_date, 9, 2)),
        ("D", F.dayofmonth(date_col).cast("string")),
    ):
        formatted = replace(formatted, token, value)
    return formatted


def date_parts(date_col: Column) -> dict[str, Column]:
    """Split a date into string components for names and paths. ``ptn_yyyy_be`` is the Buddhist-era year."""
    iso_date = date_col.cast("string")
    return {
        "ptn_yyyy": F.substring(iso_date, 1, 4),
        "ptn_mm": F.substring(iso_date, 6, 2),
        "ptn_dd": F.substring(iso_date, 9, 2),
        "ptn_qtr": F.lpad(F.quarter(date_col).cast("string"), 2, "0"),
        "ptn_yyyy_be": (F.year(date_col) + 543).cast("string"),
    }


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values, as a decimal."""
    return (end - start).cast("decimal(24,6)")
