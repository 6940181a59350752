"""DuckDB SQL reference implementations of the scalar functions.

Each package has a `sql` module with reference queries for its jobs, written for clarity rather than
scale. The tests compare every job with its reference query. This module holds the shared expressions.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
ISO_DATE_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?)?"
)

LOAD_TIME = "TIMESTAMP '2026-01-01'"

CALENDAR = """(
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date,
           year(d)::INT AS year, month(d)::INT AS month
    FROM generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY) days(d))"""


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(text: str, default: str = "NULL") -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({strip_whitespace(text)} AS DOUBLE)"
    is_valid = f"regexp_full_match({strip_whitespace(text)}, '{pattern}') AND isfinite({value})"
    return f"(CASE WHEN {is_valid} THEN {value} ELSE {default} END)"


def whole(value: str) -> str:
    return f"({value} = floor({value}) AND try_cast({value} AS BIGINT) IS NOT NULL)"


def parse_iso_date(text: str) -> str:
    is_valid = f"regexp_full_match({strip_whitespace(text)}, '{ISO_DATE_PATTERN}') AND {strip_whitespace(text)} >= '0001'"
    return f"(CASE WHEN {is_valid} THEN try_cast(left({strip_whitespace(text)}, 10) AS DATE) END)"


def exact_sum(amount: str) -> str:
    return f"sum(CAST({amount} AS DECIMAL(24, 4)))"


def money_sum(amount: str) -> str:
    return f"{exact_sum(amount)}::DOUBLE"


def segment(spend: str) -> str:
    return f"""(CASE WHEN {spend} > 1000 THEN 'Platinum' WHEN {spend} > 500 THEN 'Gold'
                     WHEN {spend} > 100 THEN 'Silver' WHEN {spend} > 0 THEN 'Bronze' END)"""
