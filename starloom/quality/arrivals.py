"""Checks for issues an insert-only fact load misses: changed resends, late orders and missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starloom.operators.dedupe import last_per_key
from starloom.plans.fact_load import get_new_order_first_arrivals
from starloom.sources.tables import Feed
from starloom.transforms.orders import parse_orders, standardize_orders

# Inclusive upper bound of each lag bucket, in days; larger lags fall into 'older'.
LAG_BUCKETS = {"future": -1, "same_day": 0, "week": 7, "month": 30}


def detect_resend_drift(feed: Feed, facts: DataFrame) -> DataFrame:
    """Return stored orders whose latest resend has a different quantity, price or status."""
    feed_orders = standardize_orders(feed.rows).where("order_id IS NOT NULL")
    stored_orders = facts.selectExpr(
        "order_id",
        "quantity AS stored_quantity",
        "unit_price AS stored_unit_price",
        "order_status AS stored_status",
    )
    return (
        parse_orders(
            last_per_key(feed_orders, ["order_id"], feed.order).join(
                stored_orders, "order_id"
            )
        )
        .where(
            "quantity != stored_quantity OR unit_price != stored_unit_price"
            " OR order_status IS DISTINCT FROM stored_status"
        )
        .selectExpr(
            "order_id",
            feed.order[1],
            "stored_quantity",
            "quantity AS feed_quantity",
            "stored_unit_price",
            "unit_price AS feed_unit_price",
            "stored_status",
            "order_status AS feed_status",
        )
    )


def compute_arrival_lag(feed: Feed, facts: DataFrame) -> DataFrame:
    """Count new orders per month received, bucketed by days from order date to first arrival."""
    received_date = f"date({feed.order[0]})"
    bucket_cases = " ".join(
        f"WHEN lag <= {days} THEN '{bucket}'" for bucket, days in LAG_BUCKETS.items()
    )
    return (
        parse_orders(get_new_order_first_arrivals(feed, facts))
        .withColumn("lag", expr(f"datediff({received_date}, order_day)"))
        .groupBy(
            expr(f"trunc({received_date}, 'month') AS received_month"),
            expr(
                f"CASE WHEN lag IS NULL THEN 'unreadable' {bucket_cases} ELSE 'older' END AS lag_band"
            ),
        )
        .agg(expr("count(*) AS total_orders"), expr("max(lag) AS max_lag_days"))
    )


def monitor_daily_volume(
    feed: Feed, lookback_weeks: int = 4, tolerance: int = 3
) -> DataFrame:
    """Count the rows received on each day in a feed's date range and flag volume anomalies.

    The baseline is the same-weekday mean over the previous `lookback_weeks`. A day is `unusual` if
    its deviation exceeds both half the baseline and `tolerance` Poisson standard deviations.
    """
    daily_counts = feed.rows.groupBy(expr(f"date({feed.order[0]}) AS day")).count()
    date_spine = daily_counts.selectExpr(
        "sequence(min(day), max(day)) AS days"
    ).selectExpr("explode(days) AS day")
    window_spec = f"PARTITION BY weekday(day) ORDER BY day ROWS BETWEEN {lookback_weeks} PRECEDING AND 1 PRECEDING"
    max_deviation = f"greatest(usual_rows / 2, {tolerance} * sqrt(usual_rows + 1))"
    return (
        date_spine.join(daily_counts, "day", "left")
        .select(
            lit(feed.name).alias("feed"), "day", expr("coalesce(count, 0) AS row_count")
        )
        .withColumn("usual_rows", expr(f"avg(row_count) OVER ({window_spec})"))
        .withColumn(
            "unusual", expr(f"(abs(row_count - usual_rows) > {max_deviation}) IS TRUE")
        )
    )
