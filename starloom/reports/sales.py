"""Sales reports by period. Revenue includes all order statuses, and zero and negative amounts."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starloom.functions.dates import extract_date_key_fields, month_name
from starloom.functions.money import money_sum
from starloom.functions.text import normalize_text, text_or_unknown
from starloom.model import DIM_CUSTOMER, DIM_PRODUCT
from starloom.operators.dedupe import first_per_key
from starloom.operators.skew import prepare_for_skew_join
from starloom.reports.star import StarSchema, aggregate_orders
from starloom.sources.tables import Feeds
from starloom.storage.checkpoints import materialize
from starloom.transforms.calendar import DEFAULT_CALENDAR, Calendar
from starloom.transforms.entities import get_valid_entities
from starloom.transforms.orders import parse_orders, well_formed


def format_monthly_summary(monthly_totals: DataFrame) -> DataFrame:
    """Project monthly `aggregate_orders` output to the sales summary schema, sorted by date."""
    return (
        monthly_totals.withColumn("month_name", month_name("month"))
        .selectExpr(
            "year",
            "month",
            "month_name",
            "total_orders",
            "double(revenue) AS total_revenue",
            "double(revenue) / total_orders AS avg_order_value",
            "total_quantity_sold",
        )
        .orderBy("year", "month")
    )


def sales_summary(star: StarSchema) -> DataFrame:
    """Return order count, revenue, average order value and quantity sold per month.

    Only orders whose customer and product versions are both current are included, so totals can be
    lower than in the fact table. `quality.warehouse.reconcile_reports` shows the difference.
    """
    return format_monthly_summary(
        aggregate_orders(star.current_orders(), "year", "month")
    )


def summarize_feed_sales(
    feeds: Feeds, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the sales summary that a full load of `feeds` into an empty warehouse would produce.

    After such a load every fact references current versions, so version history and surrogate keys
    are not needed: it is enough to check that the customer and product exist.
    """
    orders = well_formed(parse_orders(feeds.orders.rows))
    for dimension, feed in (
        (DIM_CUSTOMER, feeds.customers),
        (DIM_PRODUCT, feeds.products),
    ):
        valid_keys = (
            get_valid_entities(feed.rows, dimension)
            .select(dimension.business_key)
            .distinct()
        )
        orders = orders.join(
            prepare_for_skew_join(valid_keys), dimension.business_key, "left_semi"
        )
    deduplicated_orders = first_per_key(orders, ["order_id"], feeds.orders.order)
    dated_orders = calendar.dated(
        deduplicated_orders.withColumn("quantity", expr("bigint(quantity)"))
    )
    return format_monthly_summary(aggregate_orders(dated_orders, "year", "month"))


def revenue_trend(star: StarSchema) -> DataFrame:
    """Return the monthly revenue time series from the sales summary, for charting."""
    return sales_summary(star).select("year", "month", "month_name", "total_revenue")


def compute_revenue_by_status(star: StarSchema) -> DataFrame:
    """Break down monthly sales by order status, to show how much is cancelled or still open."""
    orders = star.current_orders().withColumn(
        "status", text_or_unknown(normalize_text("order_status"))
    )
    return aggregate_orders(orders, "year", "month", "status").selectExpr(
        "year", "month", "status", "total_orders", "double(revenue) AS total_revenue"
    )


def compute_daily_revenue(star: StarSchema) -> DataFrame:
    """Return a gap-filled daily sales summary with a 7-day moving average and year-to-date total."""
    daily_totals = aggregate_orders(star.current_orders(), "date_key").withColumns(
        extract_date_key_fields("date_key")
    )
    # Explode each day into the seven rolling sums it contributes to, avoiding an unpartitioned window.
    rolling_totals = (
        daily_totals.selectExpr("*", "explode(sequence(0, 6)) AS later")
        .groupBy(expr("date_add(date, later) AS date"))
        .agg(
            expr("sum(if(later = 0, total_orders, 0)) AS total_orders"),
            expr("sum(if(later = 0, revenue, 0)) AS revenue"),
            expr("sum(revenue) AS week_revenue"),
        )
    )
    # `rolling_totals` has at most six rows more than the calendar, so it is safe to broadcast.
    elapsed_days_sql = f"datediff(date, DATE '{star.calendar.start}') + 1"
    return (
        star.calendar.dimension(star.spark)
        .join(broadcast(rolling_totals), "date", "left")
        .selectExpr(
            "date",
            "is_weekend",
            "coalesce(total_orders, 0) AS total_orders",
            "double(coalesce(revenue, 0)) AS total_revenue",
            f"double(coalesce(week_revenue, 0)) / least(7, {elapsed_days_sql}) AS avg_revenue_7d",
            "double(sum(coalesce(revenue, 0)) OVER (PARTITION BY year ORDER BY date)) AS revenue_ytd",
        )
    )


def compute_revenue_growth(star: StarSchema) -> DataFrame:
    """Compute monthly revenue per country, with month-over-month and year-over-year growth."""
    current_products = star.products.where("is_current")
    orders = star.dated_orders().join(current_products, "product_key", "left_semi")
    orders_with_country = star.with_customer(orders, "country", "is_current").where(
        "is_current"
    )
    monthly_totals = aggregate_orders(
        orders_with_country.withColumn("country", text_or_unknown("country")),
        "country",
        "year",
        "month",
    )

    def lagged_revenue_sql(lag_months: int) -> str:
        frame = f"RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING"
        return f"double(max(revenue) OVER (PARTITION BY country ORDER BY year * 12 + month {frame}))"

    return monthly_totals.selectExpr(
        "country",
        "year",
        "month",
        "double(revenue) AS total_revenue",
        f"{lagged_revenue_sql(1)} AS prior_month_revenue",
        f"{lagged_revenue_sql(12)} AS prior_year_revenue",
    ).selectExpr(
        "*",
        "if(prior_month_revenue > 0, total_revenue / prior_month_revenue - 1, NULL) AS month_growth",
        "if(prior_year_revenue > 0, total_revenue / prior_year_revenue - 1, NULL) AS year_growth",
    )


def build_sales_cube(star: StarSchema) -> DataFrame:
    """Aggregate sales and exact buyer counts by year, country and category, with all subtotals.

    Null marks a subtotal; a missing country or category is 'Unknown'.
    """
    cube_cols = ("year", "country", "category")
    orders_with_country = star.with_customer(
        star.dated_orders(), "customer_id", "country", how="left"
    )
    enriched_orders = star.with_product(
        orders_with_country, "category", how="left"
    ).withColumns(
        {"country": text_or_unknown("country"), "category": text_or_unknown("category")}
    )
    return _cube_with_buyers(
        aggregate_orders(enriched_orders, "customer_id", *cube_cols), cube_cols
    ).selectExpr(
        *cube_cols,
        "total_orders",
        "double(revenue) AS total_revenue",
        "total_quantity_sold",
        "buyers",
    )


def _cube_with_buyers(
    customer_totals: DataFrame, cube_cols: tuple[str, ...]
) -> DataFrame:
    """Cube `customer_totals` over the non-null `cube_cols`, adding a distinct `buyers` count.

    `DataFrame.cube` with a distinct count would shuffle a copy of every row for each grouping set.
    Repartitioning by customer first co-locates each customer's few rows, so the copies are
    aggregated within their partition. Measures are summed at the finest grain only, and rolled up
    once the table is small.
    """
    measures = ("total_orders", "revenue", "total_quantity_sold")
    grouping_sets = [
        "("
        + ", ".join(
            f"if({include}, {column}, NULL) AS {column}"
            for include, column in zip(mask, cube_cols)
        )
        + ")"
        for mask in product((True, False), repeat=len(cube_cols))
    ]
    grouping_sets_sql = f"inline(array({', '.join(grouping_sets)}))"
    is_finest_grain = " AND ".join(f"{column} IS NOT NULL" for column in cube_cols)
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in measures]
    partial_cube = materialize(
        customer_totals.repartition("customer_id")
        .selectExpr("customer_id", *measures, grouping_sets_sql)
        .groupBy("customer_id", *cube_cols)
        .agg(
            *(
                expr(f"sum({name}) FILTER (WHERE {is_finest_grain}) AS {name}")
                for name in measures
            )
        )
        .groupBy(*cube_cols)
        .agg(*sum_exprs, expr("count(customer_id) AS buyers"))
    )
    return (
        partial_cube.where(is_finest_grain)
        .selectExpr(grouping_sets_sql, *measures)
        .unionByName(partial_cube.drop(*measures), allowMissingColumns=True)
        .groupBy(*cube_cols)
        .agg(*sum_exprs, expr("sum(buyers) AS buyers"))
    )


def compute_category_margin(star: StarSchema) -> DataFrame:
    """Compute revenue, cost of goods and gross margin per quarter and category.

    Orders with a null product cost are counted but excluded from the amounts.
    """
    return (
        star.with_product(star.dated_orders(), "category", "cost")
        .groupBy("year", expr("int((month + 2) DIV 3) AS quarter"), "category")
        .agg(
            expr("count(*) AS total_orders"),
            expr("count_if(cost IS NULL) AS uncosted_orders"),
            money_sum("nvl2(cost, total_amount, 0)").alias("revenue"),
            money_sum("quantity * coalesce(cost, 0)").alias("goods"),
        )
        .selectExpr(
            "* EXCEPT (revenue, goods)",
            "double(revenue) AS total_revenue",
            "double(goods) AS cost_of_goods",
            "double(revenue - goods) AS gross_profit",
            "try_divide(double(revenue - goods), double(revenue)) AS profit_margin",
        )
    )


def estimate_monthly_buyers(star: StarSchema) -> DataFrame:
    """Estimate distinct buyers per month and over the trailing twelve months, with about 1% error.

    Builds one fixed-size HyperLogLog sketch per month and merges twelve for the trailing count.
    """
    monthly_sketches = (
        star.with_customer(star.dated_orders(), "xxhash64(customer_id) AS buyer")
        .groupBy("year", "month")
        .agg(
            expr("count(*) AS total_orders"),
            expr("hll_sketch_agg(buyer, 14) AS sketch"),
        )
    )
    return (
        monthly_sketches.selectExpr("*", "explode(sequence(0, 11)) AS later")
        .groupBy(expr("add_months(make_date(year, month, 1), later) AS period"))
        .agg(
            expr("max(if(later = 0, total_orders, NULL)) AS total_orders"),
            expr("max(if(later = 0, hll_sketch_estimate(sketch), NULL)) AS buyers"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS buyers_12m"),
        )
        .where("total_orders IS NOT NULL")
        .selectExpr(
            "year(period) AS year", "month(period) AS month", "* EXCEPT (period)"
        )
    )


def estimate_order_value_quantiles(
    star: StarSchema, accuracy: int = 2_500
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per year and category.

    Each estimate is an actual order value, with a relative rank error of at most 1 / `accuracy`.
    """
    return (
        star.with_product(star.dated_orders(), "category")
        .groupBy("year", "category")
        .agg(
            expr("count(*) AS total_orders"),
            expr(
                f"percentile_approx(total_amount, array(0.5, 0.9, 0.99), {accuracy}) AS found"
            ),
        )
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )
