"""REST ingestion in two steps: persist the raw responses, then parse records from them.

Repeating a request may return a different response, so responses are materialized before parsing.
Task retries, subsequent actions and later reruns therefore never call the service again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit, when
from pyspark.sql.types import StructType

from starloom.functions.dates import to_utc_timestamp_ntz, utc_now
from starloom.operators.columns import filter_without_pushdown
from starloom.operators.skew import ensure_parallelism
from starloom.sources.json_documents import (
    blank_strings,
    parse_document,
    read_documents,
)
from starloom.storage.checkpoints import materialize

# Takes a URL and returns the HTTP status and body, both None if no response was received.
Transport = Callable[[str], tuple[int | None, str | None]]

# Nested address fields mapped to their flattened column names.
_ADDRESS_FIELDS = {
    "street": "address",
    "city": "city",
    "state": "state",
    "country": "country",
    "postal_code": "postal_code",
}
CUSTOMER_RECORD = (
    "id STRING, name STRING, email STRING, phone STRING, address STRING,"
    " city STRING, state STRING, country STRING, postal_code STRING"
)

# SQL expression for the failure reason of a response that yielded no records.
PROBLEM = """CASE WHEN http_status IS NULL THEN 'no_answer'
                  WHEN http_status DIV 100 != 2 THEN 'http_error' ELSE 'bad_body' END"""


def http_transport(
    headers: Mapping[str, str] | None = None,
    timeout: float = 30,
    retries: int = 3,
    retry_delay: float = 5,
) -> Transport:
    """Build a GET transport that retries with linear backoff on network errors, HTTP 429 and 5xx."""

    # Closures are serialized by value, so the executors do not need this package installed.
    def get(url: str) -> tuple[int | None, str | None]:
        status = body = None
        for attempt in range(retries + 1):
            time.sleep(retry_delay * attempt)
            try:
                with urlopen(
                    Request(url, headers=dict(headers or {})), timeout=timeout
                ) as response:
                    return response.status or 200, response.read().decode(
                        "utf-8", "replace"
                    )
            except HTTPError as error:
                status, body = error.code, error.read().decode("utf-8", "replace")
                if status != 429 and status < 500:
                    break
            except (OSError, HTTPException):
                status = body = None
        return status, body

    return get


def plan_requests(
    spark: SparkSession,
    endpoint: str,
    parameter_sets: Iterable[Mapping[str, object]] = ({},),
) -> DataFrame:
    """Build one request row for `endpoint` per set of query parameters, such as one per page."""
    queries = [urlencode(parameters, doseq=True) for parameters in parameter_sets]
    requests_df = spark.createDataFrame(
        list(enumerate(queries)), "response_id BIGINT, params STRING"
    )
    return requests_df.withColumn("endpoint", lit(endpoint))


def record_responses(
    requests_df: DataFrame,
    base_url: str,
    transport: Transport | None = None,
    max_connections: int = 8,
) -> DataFrame:
    """Send the requests from the executors, at most `max_connections` at a time, and materialize the responses."""
    send = transport or http_transport()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for response_id, endpoint, params in batch.itertuples(index=False):
                status, body = send(
                    base_url + endpoint + (f"?{params}" if params else "")
                )
                yield pd.DataFrame([(response_id, endpoint, params, status, body)])

    responses_df = (
        requests_df.select("response_id", "endpoint", "params")
        .repartition(max_connections)
        .mapInPandas(
            fetch,
            "response_id BIGINT, endpoint STRING, params STRING, http_status INT, body STRING",
        )
    )
    return materialize(
        responses_df.withColumn("received_at", to_utc_timestamp_ntz(utc_now()))
    )


def parse_responses(
    responses_df: DataFrame, endpoint: str, record_schema: str
) -> DataFrame:
    """Parse the responses of `endpoint`, replacing `body` with `records`, which is null on failure.

    A successful response has a 2xx status and a body that is a complete JSON array of objects.
    A nested object in a string field is returned as JSON. For the rare body where a string value could
    be mistaken for such an object, `outlines` holds a copy of the records with their strings emptied.
    """
    schema = f"ARRAY<STRUCT<{record_schema}>>"
    parsed_body = parse_document("body", schema)
    has_json_like_string = col("body").rlike(r'"(\{|\\u007[bB])')
    return (
        ensure_parallelism(responses_df.where(col("endpoint") == endpoint))
        .withColumn("records", when(expr("http_status DIV 100 = 2"), parsed_body))
        .withColumn(
            "records", expr("if(forall(records, r -> r IS NOT NULL), records, NULL)")
        )
        .withColumn(
            "outlines",
            when(has_json_like_string, parse_document(blank_strings("body"), schema)),
        )
        .drop("body")
    )


def failed_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the failed responses in `parsed_df`, each with its status and `problem`."""
    return filter_without_pushdown(parsed_df, "records IS NULL").selectExpr(
        "response_id",
        "received_at",
        "endpoint",
        "params",
        "http_status",
        f"{PROBLEM} AS problem",
    )


def extract_response_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses to one row per record, with its response metadata, `position` and `outline`."""
    return (
        parsed_df.selectExpr(
            "response_id",
            "received_at",
            "outlines",
            "posexplode_outer(records) AS (position, record)",
        )
        .where("position IS NOT NULL")
        .selectExpr(
            "response_id",
            "received_at",
            "position",
            "record.*",
            "get(outlines, position) AS outline",
        )
    )


def flatten_addresses(customers: DataFrame) -> DataFrame:
    """Flatten `address` into the individual address columns where it is a JSON object."""
    is_object = expr("startswith(coalesce(outline.address, address), '{')")
    parts = from_json(
        "address", ", ".join(f"{field} STRING" for field in _ADDRESS_FIELDS)
    )
    flattened = {
        column: expr(f"nvl2(parts, parts.{field}, {column})")
        for field, column in _ADDRESS_FIELDS.items()
    }
    return (
        customers.withColumn("parts", when(is_object, parts))
        .withColumns(flattened)
        .drop("parts", "outline")
    )


def read_rest(
    spark: SparkSession,
    base_url: str,
    endpoint: str,
    parameter_sets: Iterable[Mapping[str, object]] = ({},),
    schema: StructType | str | None = None,
    order_column: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Call `endpoint` with each set of parameters and parse the records with `read_documents`.

    Raises if any request fails. To quarantine failures instead, use `record_responses` and
    `parse_responses`.
    """
    requests_df = plan_requests(spark, endpoint, parameter_sets)
    documents_df = record_responses(requests_df, base_url, transport).selectExpr(
        "response_id AS file_id",
        "concat(endpoint, '?', params) AS file_name",
        "http_status",
        "body AS content",
    )
    failure = (
        documents_df.where("http_status DIV 100 IS DISTINCT FROM 2")
        .drop("content")
        .first()
    )
    if failure:
        raise ConnectionError(
            f"GET {failure.file_name} ended with status {failure.http_status}"
        )
    return read_documents(documents_df, "file_id", schema, order_column)
