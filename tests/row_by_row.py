"""Plain-Python, row-by-row reference implementation of the parsing and dimension load rules."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from datetime import datetime

from starloom.model import Dimension

NULLS = {"", "NA", "N/A", "NULL", "null", "NaN"}
ORDER_COLUMNS = (
    "id customer_id product_id quantity unit_price order_date status note".split()
)
CUSTOMER_COLUMNS = "id name email phone address city state country postal_code".split()
PRODUCT_COLUMNS = "id name category subcategory brand price cost".split()


def number(value) -> float | None:
    stripped = str(value).strip()
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped, re.ASCII):
        return float(stripped) if math.isfinite(float(stripped)) else None
    return None


def text(value) -> str | None:
    return None if value is None else str(value)


def parse_strict_json(document: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(document, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def parse_csv_rows(file: dict) -> list[list[str]]:
    """Return the header and records of a CSV file, or an empty list if it is unreadable."""
    try:
        decoded = (file["content"] or b"").decode(file["encoding"] or "utf-8")
        source = io.StringIO(decoded.removeprefix("\ufeff"), newline="")
        return [line for line in csv.reader(source, strict=True) if line]
    except (UnicodeDecodeError, csv.Error):
        return []


def get_csv_field(record: list[str], index: int | None) -> str | None:
    has_value = index is not None and index < len(record) and record[index] not in NULLS
    return record[index] if has_value else None


def parse_csv_orders(file: dict) -> list[dict]:
    header, *records = parse_csv_rows(file) or [[]]
    indexes = {name: header.index(name) for name in header}
    indexes = {
        "id": indexes.get("order_id"),
        "status": indexes.get("order_status"),
    } | indexes
    return [
        {"file_id": file["file_id"], "position": position}
        | {name: get_csv_field(record, indexes.get(name)) for name in ORDER_COLUMNS}
        for position, record in enumerate(records)
        if len(record) <= len(header)
    ]


def parse_json_records(document: str | None) -> dict[int, dict] | None:
    """Return a JSON document's records keyed by position, or None if it is not valid tabular JSON."""
    parsed = parse_strict_json(document)
    if isinstance(parsed, list) and all(isinstance(record, dict) for record in parsed):
        return dict(enumerate(parsed))
    if not isinstance(parsed, dict):
        return None
    columns = list(parsed.values())
    if all(
        isinstance(cells, list) and len(cells) == len(columns[0]) for cells in columns
    ):
        return {
            position: dict(zip(parsed, cells))
            for position, cells in enumerate(zip(*columns))
        }
    if not all(isinstance(cells, dict) for cells in columns):
        return None
    indexes = {index for cells in columns for index in cells}
    if not all(re.fullmatch(r"-?\d+", index) for index in indexes):
        return None
    indexed_columns = {
        name: {int(index): cell for index, cell in parsed[name].items()}
        for name in parsed
    }
    return {
        index: {name: indexed_columns[name].get(index) for name in parsed}
        for index in map(int, indexes)
    }


def parse_json_products(file: dict) -> list[dict]:
    rows = []
    for position, record in sorted((parse_json_records(file["content"]) or {}).items()):
        record = {
            "id": record.get("product_id"),
            "name": record.get("product_name"),
        } | record
        values = {name: text(record.get(name)) for name in PRODUCT_COLUMNS}
        amounts = {name: number(record.get(name)) for name in ("price", "cost")}
        rows.append(
            {"file_id": file["file_id"], "position": position} | values | amounts
        )
    return rows


def parse_api_customers(response: dict) -> list[dict] | None:
    """Return the customers in an API response, or None if the request failed or the body is invalid."""
    records = parse_strict_json(response["body"])
    is_valid_body = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    if not is_valid_body or response["http_status"] not in range(200, 300):
        return None
    rows = []
    for position, record in enumerate(records):
        if isinstance(address := record.get("address"), dict):
            address_fields = {name: address.get(name) for name in CUSTOMER_COLUMNS[5:]}
            record = record | address_fields | {"address": address.get("street")}
        values = {name: text(record.get(name)) for name in CUSTOMER_COLUMNS}
        rows.append(
            {"response_id": response["response_id"], "position": position} | values
        )
    return rows


def clean_customer(raw: dict) -> dict:
    email = raw["email"] and raw["email"].strip().lower()
    base_fields = {
        "customer_id": raw["id"],
        "customer_name": raw["name"].strip(),
        "email": email,
    }
    return base_fields | {name: raw[name] or "" for name in CUSTOMER_COLUMNS[3:]}


def clean_product(raw: dict) -> dict:
    return (
        {"product_id": raw["id"], "product_name": raw["name"].strip()}
        | {name: raw[name] and raw[name].strip() for name in ("category", "brand")}
        | {name: raw[name] or 0.0 for name in ("price", "cost")}
        | {"subcategory": raw["subcategory"] or ""}
    )


def upsert_dimension_rows(
    dimension: Dimension,
    existing_rows: list[dict],
    batch: list[dict],
    load_time: datetime,
    keep_history: bool,
) -> list[tuple]:
    """Upsert each row of `batch` in order and return the dimension, leaving new surrogate keys null."""
    versions = [dict(row) for row in existing_rows]
    current_by_key = {
        row[dimension.business_key]: row for row in versions if row["is_current"]
    }
    for row in batch:
        old_row = current_by_key.get(row[dimension.business_key])
        if old_row and not keep_history:
            old_row.update(row, updated_at=load_time)
        elif not old_row or any(
            old_row[name] != row[name] for name in dimension.tracked
        ):
            if old_row:
                old_row.update(
                    is_current=False, end_date=load_time, updated_at=load_time
                )
            new_row = row | dict.fromkeys(
                ("effective_date", "created_at", "updated_at"), load_time
            )
            new_row.update(
                is_current=True, version=old_row["version"] + 1 if old_row else 1
            )
            versions.append(new_row)
            current_by_key[row[dimension.business_key]] = new_row
    return [tuple(row.get(name) for name in dimension.columns) for row in versions]
