"""Customer spend, segmentation and retention reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, ifnull, lit, struct, when

from starloom.functions.dates import extract_date_key_fields
from starloom.functions.money import SPEND_SEGMENTS, money_sum, spend_segment
from starloom.operators.ordered import OrderedRows, running_sum_scan
from starloom.reports.star import StarSchema, roll_up, aggregate_orders
from starloom.storage.checkpoints import materialize_with_metrics


def _compute_current_spend(star: StarSchema) -> DataFrame:
    version_totals = star.orders.groupBy("customer_key").agg(
        F.expr("count(*) AS total_orders"),
        money_sum("total_amount").alias("revenue"),
        F.expr("max(created_at) AS last_order_date"),
    )
    return version_totals.join(star.customers.where("is_current"), "customer_key")


def customer_analysis(star: StarSchema) -> DataFrame:
    """Return order count and spend for each customer's current version, highest spend first.

    Orders that reference an expired version are excluded; `compute_lifetime_spend` includes them.
    `last_order_date` is when the latest order was loaded, not the day it was placed.
    """
    return (
        _compute_current_spend(star)
        .withColumn("total_spent", F.expr("double(revenue)"))
        .orderBy(desc("total_spent"), "customer_key")
        .selectExpr(
            "customer_name",
            "city",
            "country",
            "total_orders",
            "total_spent",
            "total_spent / total_orders AS avg_order_value",
            "last_order_date",
        )
    )


def customer_segments(
    star: StarSchema, segments: Mapping[str, float] = SPEND_SEGMENTS
) -> DataFrame:
    """Count the customers in `customer_analysis` by spend segment, including empty segments."""
    segment = col("segment")
    segment_counts = [
        struct(
            count_if(segment == name).alias("customer_count"),
            lit(name).alias("segment"),
        )
        for name in segments
    ]
    return (
        _compute_current_spend(star)
        .withColumn("segment", spend_segment("revenue", segments))
        .agg(
            array(*segment_counts).alias("counts"),
            F.expr("count(segment) AS segmented"),
        )
        .selectExpr("inline(sort_array(counts, false))", "segmented")
        .selectExpr(
            "segment",
            "customer_count",
            "double(round(try_divide(100.0 * customer_count, segmented), 1)) AS share_pct",
        )
    )


def compute_lifetime_spend(star: StarSchema) -> DataFrame:
    """Return each customer's spend across all versions, and the amount `customer_analysis` excludes."""
    version_totals = star.with_customer(
        aggregate_orders(star.orders, "customer_key"), "customer_id", "is_current"
    )
    extra_aggs = (
        "sum(if(is_current, 0, revenue)) AS hidden",
        "count(*) AS versions_used",
    )
    return (
        roll_up(version_totals, "customer_id", also=extra_aggs)
        .join(star.customers.where("is_current"), "customer_id")
        .selectExpr(
            "customer_id",
            "customer_name",
            "country",
            "total_orders",
            "double(revenue) AS total_spent",
            "double(hidden) AS hidden_spent",
            "first_date_key",
            "last_date_key",
            "versions_used",
        )
    )


def compute_cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first order."""
    return (
        star.totals_per_customer(star.dated_orders(), "year", "month")
        .withColumn("period", F.expr("make_date(year, month, 1)"))
        .withColumn(
            "cohort_month", F.expr("min(period) OVER (PARTITION BY customer_id)")
        )
        .groupBy("cohort_month", "period")
        .agg(F.expr("count(*) AS active_customers"), F.expr("sum(revenue) AS revenue"))
        .withColumn(
            "cohort_size",
            F.expr("max(active_customers) OVER (PARTITION BY cohort_month)"),
        )
        .selectExpr(
            "cohort_month",
            "int(months_between(period, cohort_month)) AS months_since",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
            "double(revenue) AS total_revenue",
        )
    )


def compute_segment_migration(
    star: StarSchema, segments: Mapping[str, float] = SPEND_SEGMENTS
) -> DataFrame:
    """Count year-over-year customer transitions between spend segments."""
    segment = ifnull(spend_segment("revenue", segments), lit("Inactive"))
    return (
        star.totals_per_customer(star.dated_orders(), "year")
        .withColumn("segment", segment)
        .groupBy("customer_id")
        .agg(F.expr("map_from_entries(collect_list(struct(year, segment))) AS by_year"))
        .selectExpr(
            "by_year",
            "explode(array_union(map_keys(by_year), transform(map_keys(by_year), y -> y + 1)))"
            " AS year",
        )
        .where(
            f"year > {star.calendar.start.year} AND year <= {star.calendar.end.year}"
        )
        .groupBy(
            "year",
            F.expr("coalesce(by_year[year - 1], 'Inactive') AS from_segment"),
            F.expr("coalesce(by_year[year], 'Inactive') AS to_segment"),
        )
        .agg(F.expr("count(*) AS customers"))
    )


def compute_rfm_metrics(star: StarSchema) -> tuple[DataFrame, int]:
    """Return each customer's `recency_days`, `total_orders` and `total_spent`, and the customer count.

    Recency is relative to the latest order date across all customers.
    """
    customer_totals = star.totals_per_customer(star.dated_orders()).select(
        "customer_id",
        extract_date_key_fields("last_date_key")["date"].alias("last_day"),
        "total_orders",
        F.expr("double(revenue) AS total_spent"),
    )
    materialized, metrics = materialize_with_metrics(
        customer_totals,
        customers="count(*)",
        latest="coalesce(max(unix_date(last_day)), 0)",
    )
    recency = f"{metrics['latest']} - unix_date(last_day) AS recency_days"
    return (
        materialized.selectExpr("customer_id", recency, "total_orders", "total_spent"),
        metrics["customers"],
    )


def compute_rfm_scores(star: StarSchema, num_buckets: int = 5) -> DataFrame:
    """Score each customer from 1 to `num_buckets` on recency, frequency and spend.

    A score is `1 + floor(num_buckets * p)`, where `p` is the fraction of customers ranked strictly
    lower. Only the exact score thresholds are computed, from a cumulative count over the distinct
    values, so the customer rows are never sorted or joined back.
    """
    metric_exprs = {
        "recency_score": "double(-recency_days)",
        "frequency_score": "double(total_orders)",
        "spend_score": "total_spent",
    }
    customers, customer_count = compute_rfm_metrics(star)
    stack_args = ", ".join(
        f"'{score_name}', {expr}" for score_name, expr in metric_exprs.items()
    )
    histogram = (
        customers.selectExpr(
            f"stack({len(metric_exprs)}, {stack_args}) AS (score, merit)"
        )
        .groupBy("score", "merit")
        .count()
    )
    sorted_histogram = OrderedRows.sliced(histogram, ["score"], ["merit"])

    def build_bucket_expr(count_below: str) -> str:
        return f"({count_below}) * {num_buckets} DIV {max(customer_count, 1)}"

    # Safe to collect: each score has at most `num_buckets` thresholds.
    thresholds = (
        sorted_histogram.add(upto=running_sum_scan(col("count")))
        .rows()
        .selectExpr(
            "score",
            "merit",
            f"int({build_bucket_expr('upto')} - {build_bucket_expr('upto - count')}) AS rise",
        )
        .where("rise > 0")
        .collect()
    )
    scores = dict.fromkeys(metric_exprs, lit(1))
    for score_name, threshold, increment in thresholds:
        scores[score_name] += when(
            F.expr(metric_exprs[score_name]) > threshold, increment
        ).otherwise(0)
    return customers.withColumns(scores)
