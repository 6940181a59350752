"""Integrity audits for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, Dimension
from starloom.operators.scd import with_previous_version
from starloom.operators.temporal import join_version_as_of_date
from starloom.reports.star import StarSchema, aggregate_orders


def audit_history(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Audit a dimension's SCD history, returning one row per version and `problem`.

    Detects skipped version numbers, gaps, overlaps, empty validity periods and unchanged versions.
    """
    checks = {
        "missing_version": "version != coalesce(previous.version, 0) + 1L",
        "gap": "effective_date > previous.end_date",
        "overlap": "effective_date < previous.end_date",
        "empty_period": "end_date <= effective_date",
        "no_change": " AND ".join(
            [
                "previous IS NOT NULL",
                *(f"{name} <=> previous.{name}" for name in dimension.tracked),
            ]
        ),
    }
    checks_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    compared_columns = ["version", "end_date", *dimension.tracked]
    history = versions.selectExpr(
        dimension.business_key, "effective_date", *compared_columns
    )
    return (
        with_previous_version(history, dimension, compared_columns)
        .rows()
        .selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.business_key} AS business_id",
            "version",
            f"explode(array({checks_sql})) AS problem",
        )
        .where("problem IS NOT NULL")
    )


def _with_foreign_key_states(star: StarSchema) -> DataFrame:
    """Flag whether each fact's dimension versions are current (null if missing) and its date exists."""
    orders = star.orders.withColumn("in_calendar", star.calendar.contains())
    orders = star.with_customer(orders, "is_current AS customer_current", how="left")
    return star.with_product(orders, "is_current AS product_current", how="left")


def find_orphan_facts(star: StarSchema) -> DataFrame:
    """Return facts whose customer, product or date key matches no dimension row."""
    return (
        _with_foreign_key_states(star)
        .selectExpr(
            *("order_id", "customer_key", "product_key", "date_key", "total_amount"),
            "customer_current IS NULL AS missing_customer",
            "product_current IS NULL AS missing_product",
            "NOT in_calendar AS missing_date",
        )
        .where("missing_customer OR missing_product OR missing_date")
    )


def reconcile_reports(star: StarSchema) -> DataFrame:
    """Total orders and revenue by foreign key state, flagging the standard reports that include each."""

    def build_state_expr(entity: str) -> str:
        flag = f"{entity}_current"
        return f"nvl2({flag}, if({flag}, 'current', 'replaced'), 'missing') AS {entity}_state"

    totals = aggregate_orders(
        _with_foreign_key_states(star),
        "customer_current",
        "product_current",
        "in_calendar",
    )
    return totals.selectExpr(
        build_state_expr("customer"),
        build_state_expr("product"),
        "in_calendar",
        "total_orders",
        "double(revenue) AS total_revenue",
        "(customer_current AND product_current AND in_calendar) IS TRUE AS in_sales_summary",
        "customer_current IS TRUE AS in_customer_analysis",
        "product_current IS TRUE AS in_product_performance",
    )


def resolve_point_in_time_keys(star: StarSchema) -> DataFrame:
    """Return each fact's stored surrogate keys alongside the keys as of its order date.

    Uses the highest version effective on or before that date, falling back to the lowest version.
    End dates are ignored, so gaps and overlaps still resolve to exactly one version.
    """
    orders = star.dated_orders().select(
        "order_id", "customer_key", "product_key", "date"
    )
    date_range = (star.calendar.start, star.calendar.end)
    for dimension, versions in (
        (DIM_CUSTOMER, star.customers),
        (DIM_PRODUCT, star.products),
    ):
        business_key = dimension.business_key
        surrogate_key = dimension.surrogate_key
        as_of_key = f"{surrogate_key}_then"
        history = versions.selectExpr(
            business_key,
            "version",
            f"{surrogate_key} AS {as_of_key}",
            "date(effective_date) AS valid_from",
        )
        keyed_orders = orders.join(
            versions.select(surrogate_key, business_key), surrogate_key, "left"
        )
        orders = join_version_as_of_date(
            keyed_orders,
            history,
            business_key,
            "date",
            as_of_key,
            date_range,
            backfill=True,
        )
    return orders.selectExpr(
        *(
            "order_id",
            "customer_key",
            "customer_key_then",
            "product_key",
            "product_key_then",
        ),
        "(customer_key != customer_key_then OR product_key != product_key_then) IS TRUE AS differs",
    )
