"""Strict parsing of numeric strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    ifnull,
    isnotnull,
    isnull,
    lit,
    nanvl,
    regexp_like,
    when,
)

from starloom.functions.text import is_full_match, extract_full_match

# A plain cast is too lenient: it also accepts '2f', '1d', 'NaN' and hexadecimal floats.
_NUMBER_PATTERN = r"([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)"
_PLAIN_NUMBER_PATTERN = r"\A[0-9]++\.?+[0-9]*+\z"
_INTEGER_PATTERN = r"([+-]?+[0-9]++)"

# Types that can be inferred from text, ordered from narrowest to widest.
TEXT_TYPES = ("empty", "bigint", "double", "string")


def to_number(text: Column | str, default: float | None = None) -> Column:
    """Parse trimmed `text` in decimal notation as a finite double, falling back to `default`."""
    text = col(text) if isinstance(text, str) else text
    is_plain = regexp_like(text, lit(_PLAIN_NUMBER_PATTERN))
    number = (
        when(is_plain, text)
        .otherwise(extract_full_match(text, _NUMBER_PATTERN))
        .try_cast("double")
    )
    # Modulo infinity preserves finite values and turns infinite ones into NaN. An explicit infinity
    # check would reference the expression twice, making Spark parse it twice.
    return ifnull(nanvl(number % math.inf, lit(None)), lit(default))


def to_integer(text: Column | str) -> Column:
    """Parse trimmed `text` (digits with an optional sign) as a 64-bit integer, or return null."""
    return when(
        is_full_match(text, _INTEGER_PATTERN),
        extract_full_match(text, _INTEGER_PATTERN).try_cast("bigint"),
    )


def infer_type_rank(text: Column | str) -> Column:
    """Return the index in `TEXT_TYPES` of the narrowest type that can represent `text`."""
    empty, bigint, double, string = range(len(TEXT_TYPES))
    return (
        when(isnull(text), empty)
        .when(~is_full_match(text, _NUMBER_PATTERN), string)
        .when(regexp_like(text, lit(r"\A[0-9]{1,18}\z")), bigint)
        .when(isnotnull(to_integer(text)), bigint)
        .when(isnotnull(to_number(text)), double)
        .otherwise(string)
    )


def is_integral(column: str) -> Column:
    """Check whether the numeric `column` has no fractional part and fits in a BIGINT."""
    return expr(
        f"{column} = rint({column}) AND {column} >= -pow(2, 63) AND {column} < pow(2, 63)"
    )
