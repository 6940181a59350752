"""DuckDB SQL reference implementations of the transform jobs, for comparison in tests."""

from __future__ import annotations

from starloom.functions.sql import (
    ISO_DATE_PATTERN,
    LOAD_TIME,
    parse_iso_date,
    number,
    strip_whitespace,
    whole,
)

CLEAN_CUSTOMERS = f"""(
    SELECT feed_id, received_at, id AS customer_id, {strip_whitespace("name")} AS customer_name,
           lower({strip_whitespace("email")}) AS email, coalesce(phone, '') AS phone,
           coalesce(address, '') AS address, coalesce(city, '') AS city,
           coalesce(state, '') AS state, coalesce(country, '') AS country,
           coalesce(postal_code, '') AS postal_code
    FROM customer_feed)"""

CLEAN_PRODUCTS = f"""(
    SELECT feed_id, received_at, id AS product_id, {strip_whitespace("name")} AS product_name,
           {strip_whitespace("category")} AS category, coalesce(subcategory, '') AS subcategory,
           {strip_whitespace("brand")} AS brand, {number("price", "0")} AS price,
           {number("cost", "0")} AS cost
    FROM product_feed)"""

PARSED_ORDERS = f"""(
    SELECT *, strftime(order_day, '%Y%m%d')::INT AS date_key,
           quantity * unit_price AS total_amount, {whole("quantity")} AS whole,
           order_id IS NOT NULL AND order_day IS NOT NULL AND {whole("quantity")} AS well_formed
    FROM (SELECT feed_id, batch_id, received_at, id AS order_id, customer_id, product_id,
                 {number("quantity", "1")} AS quantity, {number("unit_price", "0")} AS unit_price,
                 {parse_iso_date("order_date")} AS order_day, status AS order_status
          FROM order_feed))"""

ORDERS_WITH_KEYS = f"""(
    SELECT o.*, c.customer_key, p.product_key,
           coalesce(o.order_id IN (SELECT order_id FROM fact_order), false) AS stored
    FROM {PARSED_ORDERS} o
    LEFT JOIN dim_customer c ON c.is_current AND c.customer_id = o.customer_id
    LEFT JOIN dim_product p ON p.is_current AND p.product_id = o.product_id)"""

CHARGE_COLUMNS = """0::DOUBLE AS discount_amount, total_amount * 0.1::DOUBLE AS tax_amount,
             5::DOUBLE AS shipping_amount"""

_VERSION_COLUMNS = f"""{LOAD_TIME} AS effective_date, true AS is_current, 1 AS version,
              {LOAD_TIME} AS created_at, {LOAD_TIME} AS updated_at"""

TRANSFORM_CUSTOMERS = f"SELECT *, {_VERSION_COLUMNS} FROM {CLEAN_CUSTOMERS}"

TRANSFORM_PRODUCTS = f"SELECT *, {_VERSION_COLUMNS} FROM {CLEAN_PRODUCTS}"

TRANSFORM_ORDERS = f"""
    SELECT feed_id, order_id, customer_id, product_id, customer_key, product_key, date_key,
           quantity, unit_price, total_amount, {CHARGE_COLUMNS}, order_status, {LOAD_TIME} AS created_at
    FROM {ORDERS_WITH_KEYS} WHERE customer_key IS NOT NULL AND product_key IS NOT NULL"""

PARSE_ORDER_DATES = rf"""
    WITH written AS (SELECT DISTINCT feed_id, {strip_whitespace("order_date")} AS text FROM order_feed),
    tried AS (
        SELECT feed_id,
               CASE WHEN regexp_full_match(text, '{ISO_DATE_PATTERN}') THEN 'iso'
                    WHEN regexp_full_match(text, '\d\d/\d\d/\d{{4}}') THEN 'us'
                    WHEN regexp_full_match(text, '\d{{8}}') THEN 'compact' END AS shape,
               CASE shape WHEN 'iso' THEN try_cast(left(text, 19) AS TIMESTAMP)
                          WHEN 'us' THEN try_strptime(text, '%m/%d/%Y')
                          WHEN 'compact' THEN try_strptime(text, '%Y%m%d') END AS found
        FROM written)
    SELECT feed_id, if(year(found) > 0, shape, NULL) AS matched_format,
           if(year(found) > 0, found, NULL) AS order_time,
           strftime(order_time, '%Y%m%d')::INT AS date_key
    FROM tried"""

CUSTOM_TRANSFORM_STEP = f"""
    SELECT feed_id, customer_id, customer_name, email,
           if(email LIKE '%@%', string_split(email, '@')[-1], NULL) AS email_domain,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits
    FROM {CLEAN_CUSTOMERS}"""
