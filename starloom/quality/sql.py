"""DuckDB reference queries that the tests use to verify the data quality jobs."""

from __future__ import annotations

from starloom.functions.sql import CALENDAR, money_sum, strip_whitespace
from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, Dimension
from starloom.reports.sql import DATED_ORDERS
from starloom.sources.tables import FEED_NAMES
from starloom.transforms.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    ORDERS_WITH_KEYS,
    PARSED_ORDERS,
)


def _null_counts_sql(table: str, source_sql: str, columns: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS null_count,
               row_count = filled AS passed
        FROM (SELECT count(*) AS row_count, count(COLUMNS('^({columns})$')) FROM {source_sql})
        UNPIVOT (filled FOR column_name IN ({columns.replace("|", ", ")}))"""


CHECK_NOT_NULL = " UNION ALL ".join(
    [
        _null_counts_sql("dim_customer", CLEAN_CUSTOMERS, "customer_id|customer_name"),
        _null_counts_sql("dim_product", CLEAN_PRODUCTS, "product_id|product_name"),
        _null_counts_sql(
            "fact_order",
            ORDERS_WITH_KEYS,
            "order_id|customer_key|product_key|date_key|quantity|unit_price|total_amount",
        ),
    ]
)

CHECK_UNIQUE_ORDER_IDS = """
    SELECT order_id, count(order_key) AS stored_rows, count(feed_id) AS feed_rows,
           count(DISTINCT content) AS feed_variants, count(DISTINCT batch_id) AS batches
    FROM (SELECT order_id, order_key FROM fact_order
          UNION ALL BY NAME
          SELECT id AS order_id, feed_id, batch_id,
                 [customer_id, product_id, quantity, unit_price, order_date, status] AS content
          FROM order_feed)
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

APPROX_HOT_KEYS = """
    SELECT key_column, key_value, count(*) AS estimated_rows,
           (SELECT count(*) FROM order_feed) AS total_rows
    FROM order_feed UNPIVOT (key_value FOR key_column IN (customer_id, product_id))
    GROUP BY key_column, key_value HAVING count(*) * 100 >= (SELECT count(*) FROM order_feed)"""

# Exact values used to validate the approximate profile.
EXACT_FEED_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS table_name, column_name, count(*) AS row_count,
           count(*) - count(value) AS null_count,
           count(*) FILTER ({strip_whitespace("value")} = '') AS blank_count,
           count(*) FILTER ({strip_whitespace("value")} != value) AS padded_count,
           max(length(value))::INT AS max_length, count(DISTINCT value) AS distinct_values
    FROM (SELECT COLUMNS(lambda name: name NOT IN ('feed_id', 'batch_id', 'received_at')) FROM {feed})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY column_name"""
    for feed in FEED_NAMES
)

RESENT_ORDER_DRIFT = f"""
    SELECT order_id, feed_id, f.quantity AS stored_quantity, o.quantity AS feed_quantity,
           f.unit_price AS stored_unit_price, o.unit_price AS feed_unit_price,
           f.order_status AS stored_status, o.order_status AS feed_status
    FROM fact_order f JOIN {PARSED_ORDERS} o USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, feed_id DESC) = 1
        AND (stored_quantity != feed_quantity OR stored_unit_price != feed_unit_price
             OR stored_status IS DISTINCT FROM feed_status)"""

ORDER_ARRIVAL_LAG = f"""
    SELECT date_trunc('month', received_at)::DATE AS received_month,
           CASE WHEN days IS NULL THEN 'unreadable' WHEN days < 0 THEN 'future'
                WHEN days = 0 THEN 'same_day' WHEN days <= 7 THEN 'week'
                WHEN days <= 30 THEN 'month' ELSE 'older' END AS lag_band,
           count(*) AS total_orders, max(days)::INT AS max_lag_days
    FROM (SELECT received_at, received_at::DATE - order_day AS days
          FROM {PARSED_ORDERS} ANTI JOIN fact_order USING (order_id) WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, feed_id) = 1)
    GROUP BY ALL"""

FEED_VOLUME_MONITOR = " UNION ALL ".join(f"""(
    WITH counted AS (
        SELECT day::DATE AS day, count(received_at) AS row_count
        FROM (SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE,
                                            INTERVAL 1 DAY)) AS day FROM {feed})
        LEFT JOIN {feed} ON received_at::DATE = day GROUP BY 1)
    SELECT '{feed}' AS feed, *,
           (abs(row_count - usual_rows) > greatest(usual_rows / 2, 3 * sqrt(usual_rows + 1)))
               IS TRUE AS unusual
    FROM (SELECT *, (SELECT avg(row_count) FROM counted e WHERE c.day - e.day IN (7, 14, 21, 28))
                        AS usual_rows
          FROM counted c))""" for feed in FEED_NAMES)


def _normalize_id_sql(column: str) -> str:
    is_numeric = rf"regexp_full_match({strip_whitespace(column)}, '[0-9]+(\.0*)?')"
    digits = f"coalesce(nullif(ltrim(split_part({strip_whitespace(column)}, '.', 1), '0'), ''), '0')"
    return f"if({is_numeric}, {digits}, {strip_whitespace(column)})"


MANGLED_ID_REPAIRS = " UNION ALL ".join(
    f"""
    SELECT '{entity}_id' AS key_column, sent_id, min({entity}_id) AS stored_id, feed_rows
    FROM (SELECT {entity}_id AS sent_id, count(*) AS feed_rows
          FROM order_feed ANTI JOIN dim_{entity} USING ({entity}_id) GROUP BY 1)
    JOIN dim_{entity} ON is_current AND {_normalize_id_sql("sent_id")} = {_normalize_id_sql(f"{entity}_id")}
    GROUP BY sent_id, feed_rows HAVING count(*) = 1"""
    for entity in ("customer", "product")
)


def _history_audit_sql(dimension: Dimension) -> str:
    is_unchanged = " AND ".join(
        f"({name} IS NOT DISTINCT FROM lag({name}) OVER history)"
        for name in dimension.tracked
    )
    return f"""
        SELECT '{dimension.name}' AS dimension, business_id, version, problem
        FROM (SELECT {dimension.business_key} AS business_id, version,
                     version != lag(version, 1, 0) OVER history + 1 AS missing_version,
                     effective_date > lag(end_date) OVER history AS gap,
                     effective_date < lag(end_date) OVER history AS overlap,
                     end_date <= effective_date AS empty_period,
                     row_number() OVER history > 1 AND {is_unchanged} AS no_change
              FROM {dimension.name}
              WINDOW history AS (PARTITION BY {dimension.business_key} ORDER BY version))
        UNPIVOT (found FOR problem IN (missing_version, gap, overlap, empty_period, no_change))
        WHERE found"""


SCD_INTEGRITY_AUDIT = (
    f"{_history_audit_sql(DIM_CUSTOMER)} UNION ALL {_history_audit_sql(DIM_PRODUCT)}"
)

FACT_REFERENCE_AUDIT = f"""
    SELECT * FROM (
        SELECT order_id, customer_key, product_key, date_key, total_amount,
               customer_key NOT IN (SELECT customer_key FROM dim_customer) AS missing_customer,
               product_key NOT IN (SELECT product_key FROM dim_product) AS missing_product,
               date_key NOT IN (SELECT date_key FROM {CALENDAR}) AS missing_date
        FROM fact_order)
    WHERE missing_customer OR missing_product OR missing_date"""

_REFERENCE_STATE_TEMPLATE = (
    "CASE {} WHEN true THEN 'current' WHEN false THEN 'replaced' ELSE 'missing' END"
)

REPORT_RECONCILIATION = f"""
    SELECT *, customer_state = 'current' AND product_state = 'current' AND in_calendar
               AS in_sales_summary,
           customer_state = 'current' AS in_customer_analysis,
           product_state = 'current' AS in_product_performance
    FROM (SELECT {_REFERENCE_STATE_TEMPLATE.format("c.is_current")} AS customer_state,
                 {_REFERENCE_STATE_TEMPLATE.format("p.is_current")} AS product_state, date IS NOT NULL AS in_calendar,
                 count(*) AS total_orders, {money_sum("total_amount")} AS total_revenue
          FROM fact_order LEFT JOIN {CALENDAR} USING (date_key)
          LEFT JOIN dim_customer c USING (customer_key) LEFT JOIN dim_product p USING (product_key)
          GROUP BY ALL)"""


def _key_then(entity: str) -> str:
    return f"""(
        SELECT order_id,
               coalesce(arg_max(v.{entity}_key, v.version) FILTER (v.effective_date::DATE <= date),
                        arg_min(v.{entity}_key, v.version)) AS {entity}_key_then
        FROM {DATED_ORDERS} JOIN dim_{entity} USING ({entity}_key) JOIN dim_{entity} v USING ({entity}_id)
        GROUP BY order_id)"""


POINT_IN_TIME_KEYS = f"""
    SELECT order_id, customer_key, customer_key_then, product_key, product_key_then,
           coalesce(customer_key != customer_key_then, false)
               OR coalesce(product_key != product_key_then, false) AS differs
    FROM {DATED_ORDERS} LEFT JOIN {_key_then("customer")} USING (order_id)
    LEFT JOIN {_key_then("product")} USING (order_id)"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE people AS (
        SELECT customer_id, lower({strip_whitespace("email")}) AS email,
               regexp_replace(phone, '[^0-9]', '', 'g') AS phone
        FROM dim_customer WHERE is_current),
    links AS (
        SELECT a.customer_id AS here, b.customer_id AS there
        FROM people a JOIN people b USING (email) WHERE email LIKE '%@%'
        UNION
        SELECT a.customer_id, b.customer_id
        FROM people a JOIN people b USING (phone) WHERE length(phone) >= 7),
    reached(customer_id, here) AS (
        SELECT customer_id, customer_id FROM people
        UNION
        SELECT customer_id, there FROM reached JOIN links USING (here))
    SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1"""

# DuckDB measures edit distance in bytes, so re-encode each pair with one byte per character first.
_REENCODED_NAME = """array_to_string(
    [chr(list_position(list_distinct(list_sort(a.letters || b.letters)), letter)::INT)
     FOR letter IN {}.letters], '')"""

SIMILAR_CUSTOMER_PAIRS = f"""
    WITH people AS (
        SELECT *, regexp_extract_all(lower({strip_whitespace("customer_name")}), '(?s).') AS letters
        FROM dim_customer WHERE is_current AND postal_code != '' AND country != '')
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           levenshtein({_REENCODED_NAME.format("a")}, {_REENCODED_NAME.format("b")})::INT AS name_distance,
           coalesce(a.address = b.address AND a.address != '', false) AS same_address
    FROM people a JOIN people b USING (postal_code, country)
    WHERE a.customer_id < b.customer_id AND len(a.letters) > 0 AND len(b.letters) > 0
        AND name_distance <= 2"""
