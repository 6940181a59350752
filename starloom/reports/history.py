"""Reports on the version history of a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.model import Dimension
from starloom.operators.dedupe import last_per_key
from starloom.operators.scd import with_previous_version
from starloom.transforms.calendar import DEFAULT_CALENDAR, Calendar


def scd_analysis(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return every version with its validity period and record status.

    The status is 'Current' if `end_date` is null and 'Historical' otherwise.
    """
    return versions.selectExpr(
        dimension.business_key,
        dimension.label,
        "version",
        "effective_date",
        "end_date",
        "is_current",
        "if(end_date IS NULL, 'Current', 'Historical') AS record_status",
    ).orderBy(*dimension.identity)


def build_change_log(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and changed attribute, with the old and new values as strings."""
    comparisons = ", ".join(
        f"'{name}', string(previous.{name}), string({name}), {name in dimension.tracked},"
        f" {name} <=> previous.{name}"
        for name in dimension.attributes
    )
    return (
        with_previous_version(versions, dimension, dimension.attributes)
        .rows()
        .where("previous IS NOT NULL")
        .selectExpr(
            *dimension.identity,
            "effective_date AS changed_at",
            f"stack({len(dimension.attributes)}, {comparisons})"
            " AS (attribute, old_value, new_value, is_tracked, same)",
        )
        .where("NOT same")
        .selectExpr(
            *dimension.identity,
            "attribute",
            "old_value",
            "new_value",
            "changed_at",
            "is_tracked",
        )
    )


def build_catalog_snapshots(
    products: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the product count and list price statistics per category at each month end.

    Where a product's validity periods overlap, its highest version is used.
    """

    def month_index_sql(column: str) -> str:
        return f"year({column}) * 12 + month({column}) - 1"

    first_month, last_month = (
        month_index_sql(f"DATE '{day}'") for day in (calendar.start, calendar.end)
    )
    intervals = products.selectExpr(
        "product_id",
        "version",
        "category",
        "price",
        f"greatest({month_index_sql('effective_date')}, {first_month}) AS from_month",
        f"least({month_index_sql('end_date')} - 1, {last_month}) AS to_month",
    ).where("from_month <= to_month")
    # Deduplicate to one version per month interval, so the calendar bounds the rows per product.
    distinct_intervals = last_per_key(
        intervals, ["product_id", "from_month", "to_month"], ["version"]
    )
    newer_versions_window = "PARTITION BY product_id ORDER BY version DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        distinct_intervals.withColumn(
            "taken",
            expr(
                f"collect_list(struct(from_month, to_month)) OVER ({newer_versions_window})"
            ),
        )
        .selectExpr(
            "category",
            "price",
            """explode(array_except(sequence(from_month, to_month),
                   flatten(transform(taken, span -> sequence(span.from_month, span.to_month)))
               )) AS month""",
        )
        .groupBy("month", "category")
        .agg(
            expr("count(*) AS products"),
            expr("avg(price) AS avg_price"),
            expr("min(price) AS min_price"),
            expr("max(price) AS max_price"),
        )
        .selectExpr(
            "last_day(make_date(int(month DIV 12), month % 12 + 1, 1)) AS month_end",
            "* EXCEPT (month)",
        )
    )
