"""Helpers for dates, timestamps and yyyyMMdd date keys, all independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_to_date, when

from starloom.functions.text import extract_full_match

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_TIME = "[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


@dataclass(frozen=True)
class DateFormat:
    """A date string format.

    `shape` is a regex that must match the whole string. Its first capture group is parsed with the
    Spark datetime `pattern`, or as ISO 8601 if no pattern is given.
    """

    name: str
    shape: str
    pattern: str | None = None

    def parse(self, text: Column | str) -> Column:
        """Parse `text` as TIMESTAMP_NTZ, returning null for a format mismatch or an invalid date."""
        matched_text = extract_full_match(text, self.shape)
        if self.pattern is None:
            return matched_text.try_cast("timestamp_ntz")
        return try_to_date(matched_text, self.pattern).cast("timestamp_ntz")


ISO = DateFormat("iso", f"({_ISO_DATE}(?:{_TIME})?)(?:(?<=:[0-9]{{2}}){_OFFSET})?")
US = DateFormat("us", f"([0-9]{{2}}/[0-9]{{2}}/{_YEAR})", "MM/dd/yyyy")
COMPACT = DateFormat("compact", f"({_YEAR}[0-9]{{4}})", "yyyyMMdd")


def parse_iso_date(text: Column | str) -> Column:
    """Parse the date part of an ISO date or timestamp, ignoring any offset. Return null if invalid."""
    return extract_full_match(text, f"({_ISO_DATE})(?:{_TIME}{_OFFSET}?)?").try_cast(
        "date"
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, following the warehouse convention."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_utc_timestamp_ntz(timestamp: datetime | Column) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC. A Column is returned unchanged."""
    if isinstance(timestamp, Column):
        return timestamp
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def to_date_key(day: date) -> int:
    """Convert a Python date to a yyyyMMdd key."""
    return day.year * 10000 + day.month * 100 + day.day


def date_key(column: str) -> Column:
    """Convert a date or timestamp `column` to a yyyyMMdd key."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def _split_date_key(column: str) -> tuple[str, str, str]:
    return (
        f"int({column} DIV 10000)",
        f"int({column} DIV 100 % 100)",
        f"int({column} % 100)",
    )


def is_valid_date_key(column: str) -> Column:
    """Check whether the yyyyMMdd key in `column` is a valid calendar date."""
    year, month, day = _split_date_key(column)
    leap_day = f"int({year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0))"
    month_length = (
        f"if({month} = 2, 28 + {leap_day}, if({month} IN (4, 6, 9, 11), 30, 31))"
    )
    return expr(
        f"{column} >= 10101 AND {column} <= 99991231 AND {month} >= 1 AND {month} <= 12"
        f" AND {day} >= 1 AND {day} <= {month_length}"
    )


def extract_date_key_fields(column: str) -> dict[str, Column]:
    """Extract `year`, `month` and `date` from a yyyyMMdd key. `date` is null if the key is invalid."""
    year, month, day = _split_date_key(column)
    return {
        "year": expr(year),
        "month": expr(month),
        "date": when(
            is_valid_date_key(column), expr(f"make_date({year}, {month}, {day})")
        ),
    }


def month_name(column: str) -> Column:
    """Return the full English name for the month number in `column`."""
    return expr(f"date_format(make_date(2000, {column}, 15), 'MMMM')")
