"""DuckDB reference queries that the tests use to verify the report jobs."""

from __future__ import annotations

from starloom.functions.sql import (
    CALENDAR,
    exact_sum,
    money_sum,
    segment,
    strip_whitespace,
)
from starloom.model import DIM_CUSTOMER
from starloom.transforms.sql import CLEAN_PRODUCTS, PARSED_ORDERS

DATED_ORDERS = f"(SELECT * FROM fact_order JOIN {CALENDAR} USING (date_key))"

CURRENT_ORDERS = f"""(
    SELECT f.*, c.country FROM {DATED_ORDERS} f
    JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
    WHERE c.is_current AND p.is_current)"""


def monthly_sales(orders: str) -> str:
    """Build the sales summary query over the relation `orders`."""
    return f"""
        SELECT year, month, monthname(min(date)) AS month_name,
               count(DISTINCT order_id) AS total_orders, {money_sum("total_amount")} AS total_revenue,
               {money_sum("total_amount")} / count(*) AS avg_order_value,
               sum(quantity)::BIGINT AS total_quantity_sold
        FROM {orders} GROUP BY year, month ORDER BY year, month"""


SALES_SUMMARY = monthly_sales(CURRENT_ORDERS)

SALES_SUMMARY_DATE_RANGE = monthly_sales(
    f"(FROM {CURRENT_ORDERS} WHERE date BETWEEN '2023-11-15' AND '2024-03-10')"
)

REVENUE_TREND = f"SELECT year, month, month_name, total_revenue FROM ({SALES_SUMMARY})"

REVENUE_BY_STATUS = f"""
    SELECT year, month,
           coalesce(nullif(lower({strip_whitespace("order_status")}), ''), 'Unknown') AS status,
           count(*) AS total_orders, {money_sum("total_amount")} AS total_revenue
    FROM {CURRENT_ORDERS} GROUP BY ALL"""

DAILY_REVENUE_CALENDAR = f"""
    WITH days AS (
        SELECT d.date, count(order_id) AS total_orders,
               coalesce({exact_sum("total_amount")}, 0) AS revenue
        FROM {CALENDAR} d LEFT JOIN {CURRENT_ORDERS} USING (date_key) GROUP BY d.date)
    SELECT date, isodow(date) >= 6 AS is_weekend, total_orders, revenue::DOUBLE AS total_revenue,
           avg(revenue) OVER (ORDER BY date ROWS 6 PRECEDING) AS avg_revenue_7d,
           (sum(revenue) OVER (PARTITION BY year(date) ORDER BY date))::DOUBLE AS revenue_ytd
    FROM days"""

REVENUE_GROWTH = f"""
    WITH months AS (
        SELECT coalesce(nullif(country, ''), 'Unknown') AS country, year, month,
               {money_sum("total_amount")} AS total_revenue
        FROM {CURRENT_ORDERS} GROUP BY 1, 2, 3)
    SELECT m.*, a.total_revenue AS prior_month_revenue, b.total_revenue AS prior_year_revenue,
           if(a.total_revenue > 0, m.total_revenue / a.total_revenue - 1, NULL) AS month_growth,
           if(b.total_revenue > 0, m.total_revenue / b.total_revenue - 1, NULL) AS year_growth
    FROM months m
    LEFT JOIN months a
        ON a.country = m.country AND a.year * 12 + a.month = m.year * 12 + m.month - 1
    LEFT JOIN months b ON b.country = m.country AND b.year = m.year - 1 AND b.month = m.month"""

SALES_CUBE = f"""
    SELECT year, country, category, count(*) AS total_orders,
           {money_sum("total_amount")} AS total_revenue, sum(quantity)::BIGINT AS total_quantity_sold,
           count(DISTINCT customer_id) AS buyers
    FROM (SELECT f.*, customer_id, coalesce(nullif(country, ''), 'Unknown') AS country,
                 coalesce(nullif(category, ''), 'Unknown') AS category
          FROM {DATED_ORDERS} f
          LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_product USING (product_key))
    GROUP BY CUBE (year, country, category) HAVING count(*) > 0"""

CATEGORY_MARGIN = f"""
    SELECT * EXCLUDE (revenue, goods), revenue::DOUBLE AS total_revenue,
           goods::DOUBLE AS cost_of_goods, (revenue - goods)::DOUBLE AS gross_profit,
           (revenue - goods)::DOUBLE / nullif(revenue, 0) AS profit_margin
    FROM (SELECT year, quarter(date)::INT AS quarter, category, count(*) AS total_orders,
                 count(*) - count(cost) AS uncosted_orders,
                 coalesce({exact_sum("total_amount")} FILTER (cost IS NOT NULL), 0) AS revenue,
                 coalesce({exact_sum("quantity * cost")}, 0) AS goods
          FROM {DATED_ORDERS} JOIN dim_product USING (product_key) GROUP BY ALL)"""

# Exact results used to check the accuracy of the two approximate reports.
EXACT_MONTHLY_BUYERS = f"""
    WITH sold AS (
        SELECT year * 12 + month AS period, year, month, customer_id
        FROM {DATED_ORDERS} JOIN dim_customer USING (customer_key))
    SELECT year, month, count(*) AS total_orders, count(DISTINCT customer_id) AS buyers,
           (SELECT count(DISTINCT customer_id) FROM sold e
            WHERE e.period BETWEEN s.period - 11 AND s.period) AS buyers_12m
    FROM sold s GROUP BY year, month, period"""

SORTED_ORDER_VALUES = f"""
    SELECT year, category, list(total_amount ORDER BY total_amount) AS amounts
    FROM {DATED_ORDERS} JOIN dim_product USING (product_key) GROUP BY ALL"""

CUSTOMER_ANALYSIS = f"""
    SELECT customer_name, city, country, count(DISTINCT order_id) AS total_orders,
           {money_sum("total_amount")} AS total_spent,
           {money_sum("total_amount")} / count(*) AS avg_order_value,
           max(f.created_at) AS last_order_date
    FROM fact_order f JOIN dim_customer USING (customer_key) WHERE is_current
    GROUP BY customer_id, customer_name, city, country ORDER BY total_spent DESC"""

CUSTOMER_SEGMENTS = f"""
    WITH counts AS (
        SELECT segment, count(total_spent) AS customer_count
        FROM (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')) segments(segment)
        LEFT JOIN ({CUSTOMER_ANALYSIS}) ON segment = {segment("total_spent")} GROUP BY segment)
    SELECT segment, customer_count,
           (2000 * customer_count + total) // nullif(2 * total, 0) / 10 AS share_pct
    FROM (SELECT *, sum(customer_count) OVER () AS total FROM counts)
    ORDER BY customer_count DESC"""

CUSTOMER_LIFETIME_SPEND = f"""
    SELECT now.customer_id, now.customer_name, now.country, count(*) AS total_orders,
           {money_sum("total_amount")} AS total_spent,
           {money_sum("if(c.is_current, 0, total_amount)")} AS hidden_spent,
           min(date_key) AS first_date_key, max(date_key) AS last_date_key,
           count(DISTINCT c.customer_key) AS versions_used
    FROM fact_order JOIN dim_customer c USING (customer_key)
    JOIN dim_customer now ON now.is_current AND now.customer_id = c.customer_id GROUP BY ALL"""

COHORT_RETENTION = f"""
    WITH sold AS (
        SELECT customer_id, date, total_amount,
               date_trunc('month', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM {DATED_ORDERS} JOIN dim_customer USING (customer_key)),
    sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sold GROUP BY 1)
    SELECT cohort_month, datediff('month', cohort_month, date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size,
           count(DISTINCT customer_id) / cohort_size AS retention,
           {money_sum("total_amount")} AS total_revenue
    FROM sold JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

SEGMENT_MIGRATION = f"""
    WITH yearly AS (
        SELECT customer_id, year, {segment(exact_sum("total_amount"))} AS segment
        FROM {DATED_ORDERS} JOIN dim_customer USING (customer_key) GROUP BY 1, 2)
    SELECT * FROM (
        SELECT coalesce(b.year, a.year + 1) AS year,
               coalesce(a.segment, 'Inactive') AS from_segment,
               coalesce(b.segment, 'Inactive') AS to_segment, count(*) AS customers
        FROM yearly a FULL JOIN yearly b ON a.customer_id = b.customer_id AND a.year + 1 = b.year
        GROUP BY 1, 2, 3)
    WHERE year BETWEEN 2021 AND 2025"""

RFM_METRICS = f"""
    SELECT customer_id, (max(max(date)) OVER () - max(date))::INT AS recency_days,
           count(*) AS total_orders, {money_sum("total_amount")} AS total_spent
    FROM {DATED_ORDERS} JOIN dim_customer USING (customer_key) GROUP BY customer_id"""


def _rfm_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


CUSTOMER_RFM_SCORES = f"""
    SELECT *, {_rfm_score_sql("recency_days DESC")} AS recency_score,
           {_rfm_score_sql("total_orders")} AS frequency_score, {_rfm_score_sql("total_spent")} AS spend_score
    FROM ({RFM_METRICS})"""

PRODUCT_PERFORMANCE = f"""
    SELECT product_name, category, brand, count(DISTINCT order_id) AS total_orders,
           sum(quantity)::BIGINT AS total_quantity_sold, {money_sum("total_amount")} AS total_revenue,
           {money_sum("unit_price")} / count(*) AS avg_unit_price
    FROM fact_order JOIN dim_product USING (product_key) WHERE is_current
    GROUP BY product_id, product_name, category, brand ORDER BY total_revenue DESC"""

EXPORT_REPORT_CSV = f"""
    SELECT * REPLACE (nullif(product_name, '') AS product_name, nullif(category, '') AS category,
                      nullif(brand, '') AS brand)
    FROM ({PRODUCT_PERFORMANCE})"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT year, category,
           (row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id))::INT
               AS revenue_rank,
           product_id, product_name, total_orders, revenue::DOUBLE AS total_revenue
    FROM (SELECT product_id, year, count(*) AS total_orders, {exact_sum("total_amount")} AS revenue
          FROM {DATED_ORDERS} JOIN dim_product USING (product_key) GROUP BY ALL)
    JOIN dim_product USING (product_id) WHERE is_current QUALIFY revenue_rank <= 10"""

PRODUCT_ABC_CLASSES = f"""
    WITH earning AS (
        SELECT product_id, {exact_sum("total_amount")} AS revenue
        FROM fact_order JOIN dim_product USING (product_key) GROUP BY 1 HAVING revenue > 0),
    ranked AS (
        SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS running,
               sum(revenue) OVER () AS total
        FROM earning WINDOW best AS (ORDER BY revenue DESC, product_id))
    SELECT product_id, revenue::DOUBLE AS total_revenue, revenue_rank,
           running::DOUBLE / total::DOUBLE AS cumulative_share,
           CASE WHEN (running - revenue) * 100 < total * 80 THEN 'A'
                WHEN (running - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""

PRODUCTS_BOUGHT_TOGETHER = """
    WITH bought AS (
        SELECT DISTINCT customer_id, date_key, product_id
        FROM fact_order JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)),
    buyers AS (SELECT product_id, count(DISTINCT customer_id) AS buyers FROM bought GROUP BY 1),
    pairs AS (
        SELECT a.product_id AS product_a, b.product_id AS product_b,
               count(DISTINCT customer_id) AS pair_buyers
        FROM bought a JOIN bought b USING (customer_id, date_key)
        WHERE a.product_id < b.product_id GROUP BY 1, 2 HAVING pair_buyers >= 2)
    SELECT pairs.*, a.buyers AS buyers_a, b.buyers AS buyers_b,
           pair_buyers / least(a.buyers, b.buyers) AS confidence
    FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b"""

PRICE_CHANGE_IMPACT = f"""
    WITH changes AS (
        SELECT product_id, version, effective_date::DATE AS change_date,
               lag(price) OVER (PARTITION BY product_id ORDER BY version) AS old_price,
               price AS new_price
        FROM dim_product QUALIFY old_price > 0 AND new_price > 0 AND old_price != new_price),
    sold AS (
        SELECT product_id, date, quantity, total_amount
        FROM {DATED_ORDERS} JOIN dim_product USING (product_key))
    SELECT c.*, sum(if(date < change_date, quantity, 0))::BIGINT AS units_before,
           sum(if(date >= change_date, quantity, 0))::BIGINT AS units_after,
           {money_sum("if(date < change_date, total_amount, 0)")} AS revenue_before,
           {money_sum("if(date >= change_date, total_amount, 0)")} AS revenue_after
    FROM changes c LEFT JOIN sold s
        ON s.product_id = c.product_id AND date BETWEEN change_date - 28 AND change_date + 27
    GROUP BY ALL"""

ORDER_LIST_PRICE_AS_OF = f"""
    WITH firsts AS (
        FROM {PARSED_ORDERS} WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, feed_id) = 1),
    prices AS (
        FROM {CLEAN_PRODUCTS} WHERE product_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, received_at ORDER BY feed_id DESC) = 1)
    SELECT order_id, o.product_id, unit_price, price AS list_price, p.received_at AS listed_at,
           if(price > 0, 1 - unit_price / price, NULL) AS markdown
    FROM firsts o
    ASOF LEFT JOIN prices p ON o.product_id = p.product_id AND o.received_at >= p.received_at"""

SCD_ANALYSIS = """
    SELECT customer_id, customer_name, version, effective_date, end_date, is_current,
           if(end_date IS NULL, 'Current', 'Historical') AS record_status
    FROM dim_customer ORDER BY customer_id, version"""

CUSTOMER_CHANGE_LOG = " UNION ALL ".join(
    f"""
    SELECT customer_id, version, '{name}' AS attribute, lag({name}) OVER history AS old_value,
           {name} AS new_value, effective_date AS changed_at,
           {name in DIM_CUSTOMER.tracked} AS is_tracked
    FROM dim_customer WINDOW history AS (PARTITION BY customer_id ORDER BY version)
    QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in DIM_CUSTOMER.attributes
)

MONTH_END_CATALOG_SNAPSHOTS = f"""
    SELECT month_end, category, count(*) AS products, avg(price) AS avg_price,
           min(price) AS min_price, max(price) AS max_price
    FROM (SELECT date AS month_end, category, price
          FROM {CALENDAR} JOIN dim_product
              ON effective_date < date + 1 AND coalesce(end_date, 'infinity') >= date + 1
          WHERE date = last_day(date)
          QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY version DESC) = 1)
    GROUP BY ALL"""

CURRENT_RECORD_LOOKUP = """
    SELECT * FROM dim_customer WHERE is_current AND customer_id IN (SELECT customer_id FROM order_feed)"""

RECORD_HISTORY_LOOKUP = """
    SELECT * FROM dim_product WHERE product_id IN (SELECT product_id FROM order_feed)
    ORDER BY product_id, version"""
