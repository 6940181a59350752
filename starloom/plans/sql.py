"""DuckDB SQL reference implementations of the load jobs, used to compute expected test results.

New surrogate keys can be any distinct values above the existing ones, so SQL cannot predict them.
Queries named `..._WITHOUT_KEYS` return null for those keys, and the tests validate them separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from starloom.functions.sql import CALENDAR, LOAD_TIME, money_sum
from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, Dimension
from starloom.quality.sql import MANGLED_ID_REPAIRS
from starloom.reports.sql import CURRENT_ORDERS, monthly_sales
from starloom.transforms.sql import (
    CHARGE_COLUMNS,
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    ORDERS_WITH_KEYS,
    PARSED_ORDERS,
)

_IS_FIRST_ARRIVAL = (
    "row_number() OVER (PARTITION BY order_id ORDER BY received_at, feed_id) = 1"
)
_IS_VALID_ORDER = "well_formed AND customer_key IS NOT NULL AND product_key IS NOT NULL"


def _valid_rows_sql(dimension: Dimension) -> str:
    cleaned_sql = CLEAN_CUSTOMERS if dimension is DIM_CUSTOMER else CLEAN_PRODUCTS
    return f"""(FROM {cleaned_sql}
        WHERE {dimension.business_key} IS NOT NULL AND {dimension.label} IS NOT NULL)"""


def _latest_rows_sql(dimension: Dimension) -> str:
    return f"""(FROM {_valid_rows_sql(dimension)} QUALIFY row_number() OVER (
        PARTITION BY {dimension.business_key} ORDER BY received_at DESC, feed_id DESC) = 1)"""


def scd2_history_sql(
    dimension: Dimension,
    load_time: str = LOAD_TIME,
    effective: str | None = None,
    stored: bool = True,
) -> str:
    """Build SQL for `dimension` after an SCD Type 2 load of its feed, with each row loaded at `load_time`."""
    window_spec = f"PARTITION BY {dimension.business_key} ORDER BY received_at NULLS FIRST, feed_id"
    change_condition = " OR ".join(
        f"({name} IS DISTINCT FROM lag({name}) OVER timeline)"
        for name in dimension.tracked
    )
    return f"""(
        WITH opened AS (
            FROM (FROM {dimension.name} WHERE is_current AND {stored}
                  UNION ALL BY NAME
                  SELECT *, {effective or load_time} AS effective_date, {load_time} AS created_at,
                         {load_time} AS updated_at
                  FROM {_valid_rows_sql(dimension)})
            WINDOW timeline AS ({window_spec}) QUALIFY row_number() OVER timeline = 1 OR {change_condition})
        FROM {dimension.name} WHERE NOT is_current AND {stored}
        UNION ALL BY NAME
        SELECT * EXCLUDE (feed_id, received_at) REPLACE (
            (coalesce(first(version) OVER timeline, 1) + row_number() OVER timeline - 1)::INT
                AS version,
            lead(effective_date) OVER timeline AS end_date,
            lead(effective_date) OVER timeline IS NULL AS is_current,
            coalesce(lead(created_at) OVER timeline, updated_at) AS updated_at)
        FROM opened WINDOW timeline AS ({window_spec}))"""


def _scd1_upsert_sql(dimension: Dimension, update_cols: Sequence[str]) -> str:
    business_key = dimension.business_key
    update_exprs = ", ".join(f"new.{name} AS {name}" for name in update_cols)
    return f"""
        WITH new AS (SELECT {business_key}, {", ".join(update_cols)} FROM {_latest_rows_sql(dimension)})
        FROM {dimension.name} WHERE NOT is_current OR {business_key} NOT IN (SELECT {business_key} FROM new)
        UNION ALL BY NAME
        SELECT old.* REPLACE ({update_exprs}, {LOAD_TIME} AS updated_at)
        FROM {dimension.name} old JOIN new USING ({business_key}) WHERE is_current
        UNION ALL BY NAME
        SELECT *, {LOAD_TIME} AS effective_date, true AS is_current, 1 AS version,
               {LOAD_TIME} AS created_at, {LOAD_TIME} AS updated_at
        FROM new ANTI JOIN {dimension.name} USING ({business_key})"""


def loaded_facts_sql(load_time: str = LOAD_TIME, stored: bool = True) -> str:
    """Build SQL for the facts inserted when each feed row is loaded by the run at `load_time`."""

    def current_versions_per_run_sql(dimension: Dimension) -> str:
        return f"""
            SELECT *, if({dimension.surrogate_key} IS NULL, created_at, TIMESTAMP '0001-01-01')
                AS since
            FROM {scd2_history_sql(dimension, load_time, stored=stored)}
            QUALIFY version = max(version) OVER (PARTITION BY {dimension.business_key}, since)"""

    return f"""(
        WITH customers AS ({current_versions_per_run_sql(DIM_CUSTOMER)}),
        products AS ({current_versions_per_run_sql(DIM_PRODUCT)}),
        orders AS (
            SELECT *, {load_time} AS run FROM {PARSED_ORDERS}
            WHERE well_formed AND order_id NOT IN (SELECT order_id FROM fact_order WHERE {stored}))
        SELECT order_id, o.customer_id, c.version AS customer_version, customer_name, o.product_id,
               p.version AS product_version, product_name, date_key, quantity::BIGINT AS quantity,
               unit_price, total_amount, {CHARGE_COLUMNS}, order_status, run AS created_at,
               c.is_current AND p.is_current AS still_current
        FROM orders o
        ASOF JOIN customers c ON o.customer_id = c.customer_id AND run >= c.since
        ASOF JOIN products p ON o.product_id = p.product_id AND run >= p.since
        QUALIFY {_IS_FIRST_ARRIVAL})"""


def appended_facts_sql(unseen: str = "NOT stored") -> str:
    """Build SQL for the facts appended by an order load that leaves the dimensions unchanged."""
    return f"""(
        SELECT NULL::BIGINT AS order_key, order_id, customer_key, product_key, date_key,
               quantity::BIGINT AS quantity, unit_price, total_amount, {CHARGE_COLUMNS}, order_status,
               {LOAD_TIME} AS created_at
        FROM {ORDERS_WITH_KEYS} WHERE {_IS_VALID_ORDER} AND {unseen} QUALIFY {_IS_FIRST_ARRIVAL})"""


TRACED = """order_id, customer_id, customer_version, product_id, product_version, date_key,
            quantity, total_amount"""

FULL_WAREHOUSE_LOAD = f"""
    SELECT * EXCLUDE (discount_amount, shipping_amount, created_at, still_current)
    FROM {loaded_facts_sql(stored=False)}"""

_HALF_YEARLY_RUN_TIME = (
    f"if(received_at < '2025-07-01', TIMESTAMP '2025-07-01', {LOAD_TIME})"
)

INCREMENTAL_WAREHOUSE_LOAD = f"""
    SELECT {TRACED}, created_at, still_current FROM {loaded_facts_sql(_HALF_YEARLY_RUN_TIME)}"""

SCHEDULED_DAILY_LOAD = f"""
    SELECT {TRACED}, created_at FROM {loaded_facts_sql("(received_at::DATE + 1)::TIMESTAMP")}"""

LOAD_THEN_SALES_SUMMARY = monthly_sales(
    f"{loaded_facts_sql(stored=False)} JOIN {CALENDAR} USING (date_key)"
)

STAGE_ROW_COUNTS = f"""
    SELECT entity, stage, row_count FROM (
        SELECT 'customers' AS entity, count(*) AS extracted, count(*) AS transformed,
               (SELECT count(*) FROM {scd2_history_sql(DIM_CUSTOMER, stored=False)}) AS loaded
        FROM customer_feed
        UNION ALL
        SELECT 'products', count(*), count(*),
               (SELECT count(*) FROM {scd2_history_sql(DIM_PRODUCT, stored=False)})
        FROM product_feed
        UNION ALL
        SELECT 'orders', count(*),
               count(*) FILTER (customer_id IN (SELECT customer_id FROM {_valid_rows_sql(DIM_CUSTOMER)})
                                AND product_id IN (SELECT product_id FROM {_valid_rows_sql(DIM_PRODUCT)})),
               (SELECT count(*) FROM {loaded_facts_sql(stored=False)})
        FROM order_feed)
    UNPIVOT (row_count FOR stage IN (extracted, transformed, loaded))"""

ORDER_FACT_LOAD_WITHOUT_KEYS = f"FROM fact_order UNION ALL FROM {appended_facts_sql()}"

CHOSEN_KEY_FACT_LOAD_WITHOUT_KEYS = f"""
    FROM fact_order UNION ALL FROM {appended_facts_sql()} ANTI JOIN fact_order USING (date_key)"""

CUSTOMER_SCD2_LOAD_WITHOUT_KEYS = f"FROM {scd2_history_sql(DIM_CUSTOMER)}"

PRODUCT_SCD2_LOAD_WITHOUT_KEYS = f"FROM {scd2_history_sql(DIM_PRODUCT)}"

CUSTOMER_SCD1_UPSERT_WITHOUT_KEYS = _scd1_upsert_sql(
    DIM_CUSTOMER, DIM_CUSTOMER.attributes
)

PRODUCT_SCD1_PARTIAL_UPSERT_WITHOUT_KEYS = _scd1_upsert_sql(
    DIM_PRODUCT, ["product_name", "cost"]
)

REBUILD_PRODUCT_HISTORY = f"""
    SELECT product_id, version, product_name, category, brand, price, effective_date, end_date,
           is_current
    FROM {scd2_history_sql(DIM_PRODUCT, effective="received_at", stored=False)}"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in DIM_CUSTOMER.attributes
)

DETECT_CUSTOMER_CHANGES = f"""
    SELECT customer_id, customer_key,
           CASE WHEN customer_key IS NULL THEN 'new'
                WHEN regexp_matches(changed, 'customer_name|email|phone|address') THEN 'tracked'
                WHEN changed != '' THEN 'untracked' ELSE 'unchanged' END AS change_type,
           if(customer_key IS NULL, NULL, changed) AS changed_columns
    FROM (SELECT customer_id, customer_key, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed
          FROM {_latest_rows_sql(DIM_CUSTOMER)} new
          LEFT JOIN (FROM dim_customer WHERE is_current) old USING (customer_id))"""

SALES_FACT_LOAD_WITHOUT_KEYS = f"""
    SELECT NULL::BIGINT AS sale_key, order_id AS sale_id, customer_key, product_key, date_key,
           quantity AS quantity_sold, unit_price, total_amount AS total_revenue,
           quantity * cost AS cost_of_goods, total_revenue - cost_of_goods AS gross_profit,
           gross_profit / nullif(total_revenue, 0) AS profit_margin, {LOAD_TIME} AS created_at
    FROM fact_order LEFT JOIN dim_product USING (product_key)"""

ASSIGN_SURROGATE_KEYS = f"""
    SELECT order_id, (SELECT coalesce(max(order_key), 0) FROM fact_order)
                     + row_number() OVER (ORDER BY received_at, feed_id) AS order_key
    FROM (FROM {PARSED_ORDERS} ANTI JOIN fact_order USING (order_id)
          WHERE order_id IS NOT NULL QUALIFY {_IS_FIRST_ARRIVAL})"""

ORDER_REJECTS = f"""
    WITH judged AS (
        SELECT DISTINCT feed_id, received_at, order_id,
               CASE WHEN order_id IS NULL THEN 'null_id' WHEN stored THEN 'already_stored'
                    WHEN order_day IS NULL THEN 'bad_date' WHEN NOT whole THEN 'bad_quantity'
                    WHEN customer_key IS NULL THEN 'unknown_customer'
                    WHEN product_key IS NULL THEN 'unknown_product' END AS fault
        FROM {ORDERS_WITH_KEYS})
    SELECT DISTINCT feed_id, batch_id, id, customer_id, product_id, quantity, order_date,
           coalesce(fault, 'repeated_id') AS reason
    FROM order_feed JOIN judged USING (feed_id)
    ANTI JOIN (FROM judged WHERE fault IS NULL QUALIFY {_IS_FIRST_ARRIVAL}) USING (feed_id)"""

ORDER_BATCH_GATE = f"""
    WITH marked AS (
        SELECT *, customer_key IS NOT NULL AND product_key IS NOT NULL AND NOT stored AS is_new,
               count(*) OVER (PARTITION BY batch_id, order_id, is_new) AS copies
        FROM {ORDERS_WITH_KEYS})
    SELECT *, bad_dates + null_ids + bad_quantities + repeated_ids = 0 AS accepted
    FROM (SELECT batch_id, count(*) AS total_rows, count(*) - count(order_day) AS bad_dates,
                 count(*) FILTER (is_new) AS new_rows,
                 count(*) FILTER (is_new AND order_id IS NULL) AS null_ids,
                 count(*) FILTER (is_new AND NOT whole) AS bad_quantities,
                 count(DISTINCT order_id) FILTER (is_new AND copies > 1) AS repeated_ids
          FROM marked GROUP BY batch_id)"""


def _first_seen_date_sql(dimension: Dimension) -> str:
    business_key = dimension.business_key
    return f"""CASE WHEN o.{business_key} IN (SELECT {business_key} FROM {dimension.name}) THEN DATE '0001-01-01'
        ELSE (SELECT min(received_at)::DATE FROM {_valid_rows_sql(dimension)} n WHERE n.{business_key} = o.{business_key}) END"""


RETRY_ORPHAN_ORDERS = f"""
    WITH arrivals AS (
        SELECT order_id, received_at::DATE AS parked_on,
               {_first_seen_date_sql(DIM_CUSTOMER)} AS customer_on, {_first_seen_date_sql(DIM_PRODUCT)} AS product_on
        FROM (FROM {ORDERS_WITH_KEYS} WHERE well_formed AND NOT stored QUALIFY {_IS_FIRST_ARRIVAL}) o),
    waits AS (
        SELECT *, coalesce(customer_on > parked_on, true) AS for_customer,
               coalesce(product_on > parked_on, true) AS for_product
        FROM arrivals)
    SELECT order_id, parked_on,
           if(for_customer, if(for_product, 'both', 'customer'), 'product') AS waiting_for,
           if(customer_on IS NULL OR product_on IS NULL, NULL, greatest(customer_on, product_on))
               AS released_on,
           (released_on - parked_on)::INT AS days_waited
    FROM waits WHERE for_customer OR for_product"""

ORDER_STATUS_MERGE = """
    SELECT order_key, order_id, total_amount, created_at,
           coalesce(status, f.order_status) AS order_status, f.order_status AS previous_status,
           coalesce(status, f.order_status) IS DISTINCT FROM f.order_status AS changed
    FROM fact_order f
    LEFT JOIN (SELECT id, last(status ORDER BY received_at, feed_id) AS status
               FROM order_feed WHERE status IS NOT NULL GROUP BY id) ON id = order_id"""

REFRESH_MONTHLY_SUMMARY = f"""
    SELECT year, month, count(*) AS total_orders, {money_sum("total_amount")} AS total_revenue,
           {money_sum("total_amount")} / count(*) AS avg_order_value,
           sum(quantity)::BIGINT AS total_quantity_sold,
           count(*) - count(order_key) AS added_orders,
           CASE count(order_key) WHEN 0 THEN 'new' WHEN count(*) THEN 'unchanged'
                ELSE 'restated' END AS month_state
    FROM (FROM {CURRENT_ORDERS} UNION ALL BY NAME
          FROM {appended_facts_sql()} JOIN {CALENDAR} USING (date_key))
    GROUP BY year, month"""

COLLAPSE_REDUNDANT_VERSIONS = """
    WITH compared AS (
        SELECT *, [customer_name, email, phone, address] AS tracked,
               tracked IS DISTINCT FROM lag(tracked) OVER history AS opens_run
        FROM dim_customer WINDOW history AS (PARTITION BY customer_id ORDER BY version)),
    runs AS (
        SELECT *, sum(opens_run::INT) OVER (PARTITION BY customer_id ORDER BY version) AS run,
               (SELECT count(*) FROM fact_order f WHERE f.customer_key = c.customer_key) AS facts
        FROM compared c)
    SELECT arg_min(customer_key, runs.version) AS customer_key, customer_id, run::INT AS version,
           arg_min(effective_date, runs.version) AS effective_date,
           arg_max_null(end_date, runs.version) AS end_date,
           arg_max(is_current, runs.version) AS is_current, count(*) AS merged_versions,
           sum(facts)::BIGINT AS fact_rows
    FROM runs GROUP BY customer_id, run"""

CREATE_STAR_SCHEMA = """
    SELECT * FROM (VALUES
        ('dim_customer', 16, 'customer_key', (SELECT count(*) FROM dim_customer)),
        ('dim_product', 14, 'product_key', (SELECT count(*) FROM dim_product)),
        ('dim_date', 11, 'date_key', 0),
        ('fact_order', 13, 'order_key', 0),
        ('fact_sales', 12, 'sale_key', 0)) tables(table_name, column_count, key_column, row_count)"""

TRUNCATE_AND_RELOAD_FACTS = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS row_count, 13 AS column_count,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce({money_sum("total_amount")}, 0) AS total_revenue
    FROM {facts_sql}"""
    for stage, facts_sql in (
        ("before", "fact_order"),
        ("emptied", "fact_order WHERE false"),
        ("reloaded", appended_facts_sql(unseen="true")),
    )
)

INFERRED_MEMBER_LOAD = f"""
    SELECT order_id, o.customer_id, coalesce(c.version, 0) AS customer_version, o.product_id,
           coalesce(p.version, 0) AS product_version, date_key, quantity::BIGINT AS quantity,
           total_amount, coalesce(customer_name, 'Unknown') AS customer_name,
           coalesce(product_name, 'Unknown') AS product_name
    FROM {ORDERS_WITH_KEYS} o
    LEFT JOIN dim_customer c USING (customer_key) LEFT JOIN dim_product p USING (product_key)
    WHERE well_formed AND NOT stored AND o.customer_id IS NOT NULL AND o.product_id IS NOT NULL
      AND NOT EXISTS (FROM ({MANGLED_ID_REPAIRS})
                      WHERE sent_id = if(key_column = 'customer_id', o.customer_id, o.product_id))
    QUALIFY {_IS_FIRST_ARRIVAL}"""

DATE_DIMENSION_LOAD = """
    WITH bounds AS (
        SELECT make_date(least(min(year(day)), 2020), 1, 1) AS first_day,
               make_date(greatest(max(year(day)), 2025), 12, 31) AS last_day
        FROM (SELECT try_strptime(printf('%08d', date_key), '%Y%m%d') AS day FROM fact_order))
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date, year(d)::INT AS year,
           quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
           day(d)::INT AS day, (isodow(d) - 1)::INT AS day_of_week, dayname(d) AS day_name,
           isodow(d) >= 6 AS is_weekend, false AS is_holiday
    FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d FROM bounds)"""

COMPACT_FACT_TABLE = "SELECT * FROM fact_order"


def _rewind_dimension_sql(dimension: Dimension) -> str:
    business_key = dimension.business_key
    return f"""
        SELECT '{dimension.name}' AS table_name, {dimension.surrogate_key} AS surrogate_key, {business_key} AS business_id,
               created_at, version, if(reopened, NULL, end_date) AS end_date, is_current OR reopened AS is_current,
               reopened
        FROM (SELECT *, NOT is_current AND version = max(version) OVER (PARTITION BY {business_key}) AS reopened
              FROM {dimension.name} WHERE created_at < '2024-07-01')"""


REWIND_WAREHOUSE = f"""
    {_rewind_dimension_sql(DIM_CUSTOMER)} UNION ALL {_rewind_dimension_sql(DIM_PRODUCT)} UNION ALL
    SELECT 'fact_order', order_key, order_id, created_at, NULL, NULL, NULL, false
    FROM fact_order WHERE created_at < '2024-07-01'"""
