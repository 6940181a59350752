"""Registry and CSV export of the standard reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT
from starloom.reports.customers import customer_analysis, customer_segments
from starloom.reports.history import scd_analysis
from starloom.reports.products import product_performance
from starloom.reports.sales import revenue_trend, sales_summary
from starloom.reports.star import StarSchema
from starloom.storage.exports import read_export, write_csv

REPORTS = {
    "sales_summary": sales_summary,
    "customer_analysis": customer_analysis,
    "product_performance": product_performance,
    "scd_analysis": lambda star: scd_analysis(star.customers, DIM_CUSTOMER),
    "product_scd_analysis": lambda star: scd_analysis(star.products, DIM_PRODUCT),
    "revenue_trend": revenue_trend,
    "customer_segments": customer_segments,
}


def build_report(
    star: StarSchema,
    name: str,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Build the named report. `start` and `end` filter the monthly reports if both are given."""
    if name not in REPORTS:
        raise ValueError(
            f"There is no report '{name}'; choose from {', '.join(REPORTS)}"
        )
    return REPORTS[name](star.between(start, end))


def export_report(
    star: StarSchema,
    name: str,
    path: str,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Write a report as CSV, overwriting any export at `path`, then read it back and return it."""
    report = build_report(star, name, start, end)
    write_csv(report, path)
    return read_export(star.spark, path, report.schema)
