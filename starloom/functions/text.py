"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    ifnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
)

# All 29 Unicode whitespace characters; U+3000 is the highest. `F.trim` only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_PADDING_PATTERN = (
    "[" + "".join(f"\\u{ord(character):04x}" for character in WHITESPACE) + "]*+"
)


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from `text`."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase `text`. Used for storing emails and comparing names."""
    return lower(strip_text(text))


def text_or_empty(text: Column | str) -> Column:
    """Replace null `text` with an empty string."""
    return ifnull(text, lit(""))


def text_or_unknown(text: Column | str) -> Column:
    """Replace null or empty `text` with 'Unknown'."""
    return ifnull(nullif(text, lit("")), lit("Unknown"))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9 from `text`."""
    return regexp_replace(text, "[^0-9]+", "")


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the regex `pattern` matches all of `text`, ignoring surrounding whitespace."""
    return regexp_like(text, lit(rf"\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z"))


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of `pattern` on a full match (see `is_full_match`), otherwise ''."""
    return regexp_extract(
        text, rf"\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z", 1
    )
