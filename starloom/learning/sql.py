"""DuckDB reference queries for testing the model-independent parts of the ML jobs."""

from __future__ import annotations

from starloom.functions.sql import CALENDAR, money_sum, strip_whitespace
from starloom.reports.sql import DATED_ORDERS

REVENUE_TO_FORECAST = f"""
    WITH sold AS (
        SELECT category, date, total_amount
        FROM {DATED_ORDERS} JOIN dim_product USING (product_key) WHERE category IS NOT NULL),
    trained AS (
        SELECT category,
               {money_sum("if(date > DATE '2024-09-30' - 365, total_amount, 0)")} / 365 AS baseline
        FROM sold WHERE date <= '2024-09-30' GROUP BY category)
    SELECT category, date, coalesce({money_sum("total_amount")}, 0) AS actual_revenue,
           baseline AS baseline_revenue
    FROM trained JOIN {CALENDAR} ON date BETWEEN '2024-10-01' AND '2024-12-31'
    LEFT JOIN sold USING (category, date) GROUP BY category, date, baseline"""

ORDERS_TO_SCORE = f"""
    SELECT order_id,
           CASE lower({strip_whitespace("order_status")}) WHEN 'cancelled' THEN 1 WHEN 'completed' THEN 0
           END AS label
    FROM fact_order WHERE label IS NULL OR date_key >= 20240701"""

PRODUCTS_TO_CATEGORISE = """
    SELECT product_id, category FROM dim_product
    WHERE is_current AND (coalesce(category, '') = '' OR product_key % 5 = 0)"""

PURCHASES = f"""
    SELECT customer_id, now.product_id, coalesce(now.category, '') AS category, count(*) AS orders
    FROM fact_order JOIN dim_customer USING (customer_key) JOIN dim_product p USING (product_key)
    JOIN dim_product now ON now.is_current AND now.product_id = p.product_id
    WHERE quantity > 0 GROUP BY ALL"""
