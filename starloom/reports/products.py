"""Product sales and pricing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from starloom.functions.dates import extract_date_key_fields
from starloom.functions.money import money_sum
from starloom.model import DIM_PRODUCT
from starloom.operators.cooccurrence import find_cooccurring_pairs
from starloom.operators.dedupe import first_per_key
from starloom.operators.ordered import OrderedRows, running_sum_scan
from starloom.operators.scd import with_previous_version
from starloom.operators.skew import prepare_for_skew_join
from starloom.operators.temporal import as_of_join
from starloom.reports.star import StarSchema, aggregate_orders
from starloom.sources.tables import Feed
from starloom.storage.checkpoints import materialize, materialize_with_metrics
from starloom.transforms.entities import get_valid_entities
from starloom.transforms.orders import parse_orders


def product_performance(star: StarSchema) -> DataFrame:
    """Return order count, quantity and revenue per current product version, highest revenue first.

    Orders that reference a superseded version are excluded. The average unit price is not weighted
    by quantity.
    """
    version_totals = star.orders.groupBy("product_key").agg(
        F.expr("count(*) AS total_orders"),
        F.expr("sum(quantity) AS total_quantity_sold"),
        money_sum("total_amount").cast("double").alias("total_revenue"),
        money_sum("unit_price").alias("prices"),
    )
    return (
        version_totals.join(star.products.where("is_current"), "product_key")
        .orderBy(desc("total_revenue"), "product_key")
        .selectExpr(
            "product_name",
            "category",
            "brand",
            "total_orders",
            "total_quantity_sold",
            "total_revenue",
            "double(prices) / total_orders AS avg_unit_price",
        )
    )


def rank_top_products(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue for each year and current category."""
    rank_sql = "row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id)"
    return (
        star.totals_per_product(star.dated_orders(), "year")
        .join(star.products.where("is_current"), "product_id")
        .selectExpr(
            "year",
            "category",
            f"{rank_sql} AS revenue_rank",
            "product_id",
            "product_name",
            "total_orders",
            "double(revenue) AS total_revenue",
        )
        .where(f"revenue_rank <= {top_n}")
    )


def assign_abc_classes(
    star: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue, metrics = materialize_with_metrics(
        star.totals_per_product(star.orders)
        .where("revenue > 0")
        .select("product_id", "revenue"),
        revenue="coalesce(sum(revenue), 1)",
    )
    total_revenue_sql = f"{metrics['revenue']:f}BD"
    scaled_preceding_revenue_sql = "CAST(running - revenue AS DECIMAL(30, 4)) * 100"
    return (
        OrderedRows.sliced(
            product_revenue.selectExpr("*", "-revenue AS lower"),
            [],
            ["lower", "product_id"],
        )
        .add(
            revenue_rank=running_sum_scan(lit(1)),
            running=running_sum_scan(col("revenue")),
        )
        .rows()
        .selectExpr(
            "product_id",
            "double(revenue) AS total_revenue",
            "revenue_rank",
            f"double(running) / double({total_revenue_sql}) AS cumulative_share",
            f"""CASE WHEN {scaled_preceding_revenue_sql} < {total_revenue_sql} * {a_percent} THEN 'A'
                     WHEN {scaled_preceding_revenue_sql} < {total_revenue_sql} * {b_percent} THEN 'B'
                     ELSE 'C' END AS abc_class""",
        )
    )


def find_copurchased_products(star: StarSchema) -> DataFrame:
    """Return product pairs that at least two customers each ordered on a single day."""
    enriched_orders = star.with_product(
        star.with_customer(star.orders, "customer_id"), "product_id"
    )
    purchases = enriched_orders.selectExpr(
        "customer_id AS buyer", "date_key AS day", "product_id AS item"
    )
    return find_cooccurring_pairs(purchases).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "pair_buyers",
        "buyers_a",
        "buyers_b",
        "pair_buyers / least(buyers_a, buyers_b) AS confidence",
    )


def compute_price_change_impact(star: StarSchema, window_days: int = 28) -> DataFrame:
    """Compare units sold and revenue in the `window_days` before and after each list price change.

    The change date itself belongs to the "after" window.
    """
    price_history = star.products.select(
        "product_id", "version", "price", "effective_date"
    )
    changes = materialize(
        with_previous_version(price_history, DIM_PRODUCT, ["price"])
        .rows()
        .where("price > 0 AND previous.price > 0 AND price != previous.price")
        .selectExpr(
            "product_id",
            "version",
            "date(effective_date) AS change_date",
            "previous.price AS old_price",
            "price AS new_price",
        )
    )
    # Bin dates by `window_days` and replicate each change to the three bins it can overlap. This turns
    # the range join into an equi-join where a day matches at most 3 x `window_days` change dates.
    bin_sql = f"floor(unix_date(change_date) / {window_days})"
    change_bins = (
        changes.select("product_id", "change_date")
        .distinct()
        .selectExpr("*", f"explode(sequence({bin_sql} - 1, {bin_sql} + 1)) AS span")
    )
    repriced_products = star.products.join(
        prepare_for_skew_join(changes.select("product_id").distinct()), "product_id"
    )
    orders = star.dated_orders().join(
        repriced_products.select("product_key", "product_id"), "product_key"
    )
    daily_totals = aggregate_orders(orders, "product_id", "date_key").withColumns(
        extract_date_key_fields("date_key")
    )
    before_filter = "FILTER (WHERE date < change_date)"
    after_filter = "FILTER (WHERE date >= change_date)"
    agg_exprs = {
        "units_before": f"sum(total_quantity_sold) {before_filter}",
        "units_after": f"sum(total_quantity_sold) {after_filter}",
        "revenue_before": f"double(sum(revenue) {before_filter})",
        "revenue_after": f"double(sum(revenue) {after_filter})",
    }
    impact = (
        daily_totals.selectExpr("*", f"floor(unix_date(date) / {window_days}) AS span")
        .join(change_bins, ["product_id", "span"])
        .where(
            f"datediff(date, change_date) BETWEEN -{window_days} AND {window_days - 1}"
        )
        .groupBy("product_id", "change_date")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    return changes.join(
        prepare_for_skew_join(impact), ["product_id", "change_date"], "left"
    ).selectExpr(
        *changes.columns, *(f"coalesce({name}, 0) AS {name}" for name in agg_exprs)
    )


def compute_markdowns(orders: Feed, products: Feed) -> DataFrame:
    """Compute each incoming order's markdown from the list price as of its arrival time."""
    timestamp_col, sequence_col = orders.order[:2]
    orders_with_id = parse_orders(orders.rows).where("order_id IS NOT NULL")
    deduplicated_orders = materialize(
        first_per_key(orders_with_id, ["order_id"], orders.order).selectExpr(
            "order_id",
            "product_id",
            "unit_price",
            f"{timestamp_col} AS at",
            f"{sequence_col} AS landing",
        )
    )
    timestamp_col, sequence_col = products.order[:2]
    prices = get_valid_entities(products.rows, DIM_PRODUCT).selectExpr(
        "product_id",
        f"{timestamp_col} AS at",
        f"{sequence_col} AS landing",
        "price AS list_price",
        f"{timestamp_col} AS listed_at",
    )
    priced_orders = as_of_join(
        deduplicated_orders,
        prices,
        "product_id",
        "at",
        "landing",
        ["list_price", "listed_at"],
    )
    return priced_orders.selectExpr(
        "* EXCEPT (at, landing)",
        "if(list_price > 0, 1 - unit_price / list_price, NULL) AS markdown",
    )
