"""The warehouse's reporting calendar and its date dimension."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starloom.functions.dates import (
    date_key,
    is_valid_date_key,
    extract_date_key_fields,
    to_date_key,
)

# Formatting uses the session time zone, and some zones have skipped a whole day.
_REFERENCE_MONDAY = "DATE '2024-01-01'"


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from `start` to `end`; empty if `start` is after `end`."""

    start: date = date(2020, 1, 1)
    end: date = date(2025, 12, 31)
    holidays: tuple[date, ...] = ()

    @property
    def months(self) -> range:
        """A range that contains every month of the calendar as a yyyyMM key."""
        return range(to_date_key(self.start) // 100, to_date_key(self.end) // 100 + 1)

    def between(self, start: date | str | None, end: date | str | None) -> Calendar:
        """Return the calendar restricted to the bounds, or unchanged if either is missing."""
        if not (start and end):
            return self
        start_date, end_date = (
            date.fromisoformat(str(bound)) for bound in (start, end)
        )
        return replace(
            self, start=max(self.start, start_date), end=min(self.end, end_date)
        )

    def covering(self, facts: DataFrame) -> Calendar:
        """Return the calendar extended to cover the full year of every valid date in `facts`."""
        years = facts.where(is_valid_date_key("date_key")).withColumns(
            extract_date_key_fields("date_key")
        )
        min_year, max_year = years.selectExpr("min(year)", "max(year)").first()
        if min_year is None:
            return self
        start = min(self.start, date(min_year, 1, 1))
        end = max(self.end, date(max_year, 12, 31))
        return replace(self, start=start, end=end)

    def contains(self, column: str = "date_key") -> Column:
        """Check whether the yyyyMMdd key in `column` is a valid date within the calendar."""
        in_range = expr(
            f"{column} >= {to_date_key(self.start)} AND {column} <= {to_date_key(self.end)}"
        )
        return in_range & is_valid_date_key(column)

    def dated(self, facts: DataFrame) -> DataFrame:
        """Filter `facts` to the calendar's dates and add `date`, `year` and `month`.

        Equivalent to joining the date dimension, but the range is pushed down to the Parquet scan.
        """
        return facts.where(self.contains()).withColumns(
            extract_date_key_fields("date_key")
        )

    def spine(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per day in the `date` column."""
        days = spark.range(0, max((self.end - self.start).days + 1, 0), numPartitions=1)
        return days.selectExpr(f"date_add(DATE '{self.start}', int(id)) AS date")

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the rows of `dim_date`. Monday is day 0 of the week."""
        return (
            self.spine(spark)
            .withColumns(
                {
                    "date_key": date_key("date"),
                    "is_holiday": col("date").isin(*self.holidays),
                }
            )
            .selectExpr(
                "date_key",
                "date",
                "year(date) AS year",
                "quarter(date) AS quarter",
                "month(date) AS month",
                "date_format(date, 'MMMM') AS month_name",
                "day(date) AS day",
                "weekday(date) AS day_of_week",
                f"date_format(date_add({_REFERENCE_MONDAY}, weekday(date)), 'EEEE') AS day_name",
                "weekday(date) >= 5 AS is_weekend",
                "is_holiday",
            )
        )


DEFAULT_CALENDAR = Calendar()
