"""Forecast daily revenue per category.

Trend and weekly and yearly seasonality are fitted once across all categories, because a small
category's time series is too noisy to estimate them. The shared curve is then scaled to each category's
recent baseline. Spark aggregates the facts to one row per day, so the calendar bounds the training set size.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from starloom.functions.dates import extract_date_key_fields
from starloom.reports.star import StarSchema, aggregate_orders
from starloom.storage.checkpoints import materialize

_DAYS_PER_YEAR = 365
_HARMONICS = 6
_HALF_LIFE_DAYS = 500
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25
_SPIKE_FACTOR = 4


def forecast_revenue(
    star: StarSchema, train_through: date, horizon_days: int
) -> DataFrame:
    """Forecast revenue per category for `horizon_days` after `train_through`, training only on earlier facts.

    The result includes `forecast_revenue`, `actual_revenue` (0 for days without facts) and
    `baseline_revenue` (the daily mean over the last training year).
    """
    cutoff = f"DATE '{train_through}'"
    orders_df = star.between(
        star.calendar.start, train_through + timedelta(horizon_days)
    ).dated_orders()
    categorised_df = star.with_product(orders_df, "category").where(
        "category IS NOT NULL"
    )
    daily_df = materialize(
        aggregate_orders(categorised_df, "category", "date_key")
        .withColumns(extract_date_key_fields("date_key"))
        .selectExpr("category", f"datediff(date, {cutoff}) AS ahead", "revenue")
    )
    train_df = daily_df.where("ahead <= 0")
    daily_totals = dict(
        train_df.groupBy("ahead").agg(expr("double(sum(revenue))")).collect()
    )
    factors = _forecast_growth_factors(daily_totals, train_through, horizon_days)
    return (
        train_df.groupBy("category")
        .agg(
            expr(
                f"double(sum(if(ahead > -{_DAYS_PER_YEAR}, revenue, 0))) / {_DAYS_PER_YEAR} AS baseline"
            )
        )
        .select("*", posexplode(lit(factors.tolist())).alias("place", "factor"))
        .withColumn("ahead", expr("place + 1"))
        .join(daily_df, ["category", "ahead"], "left")
        .selectExpr(
            "category",
            f"date_add({cutoff}, ahead) AS date",
            "double(coalesce(revenue, 0)) AS actual_revenue",
            "baseline AS baseline_revenue",
            "greatest(baseline, 0) * factor AS forecast_revenue",
        )
    )


def _forecast_growth_factors(
    revenue: dict[int, float], origin: date, horizon_days: int
) -> np.ndarray:
    """Forecast revenue for each day in the horizon as a multiple of the last year's daily mean.

    `revenue` maps day offsets from `origin` to amounts. The model is a log-link Poisson regression that
    weights recent days more heavily. The ridge penalty prevents spurious seasonality on short histories.
    """
    day_offsets = np.arange(min(revenue, default=0), 1)
    observed = np.array(
        [max(revenue.get(day) or 0.0, 0.0) for day in day_offsets.tolist()]
    )
    last_year_mean = observed[-_DAYS_PER_YEAR:].sum() / _DAYS_PER_YEAR
    if not last_year_mean:
        return np.ones(horizon_days)

    observed = _clip_outliers(observed)
    scale = observed.mean()
    features = _build_calendar_features(day_offsets, origin)
    weights = 0.5 ** (-day_offsets / _HALF_LIFE_DAYS)
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        expected = np.exp(features @ coefficients)
        gradient = (
            features.T @ (weights * (observed / scale - expected))
            - ridge @ coefficients
        )
        hessian = features.T @ (features * (weights * expected)[:, None]) + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(features @ step).max())

    future_features = _build_calendar_features(np.arange(1, horizon_days + 1), origin)
    return np.exp(future_features @ coefficients) * scale / last_year_mean


def _clip_outliers(revenue: np.ndarray) -> np.ndarray:
    """Cap daily revenue at a multiple of the rolling median so a bulk order cannot distort seasonality."""
    rolling_median = (
        pd.Series(revenue).rolling(29, center=True, min_periods=1).median().to_numpy()
    )
    return np.where(
        rolling_median > 0, np.minimum(revenue, _SPIKE_FACTOR * rolling_median), revenue
    )


def _build_calendar_features(day_offsets: np.ndarray, origin: date) -> np.ndarray:
    years = day_offsets / 365.25
    angles = 2 * np.pi * np.outer(years, np.arange(1, _HARMONICS + 1))
    weekdays = np.eye(7)[(day_offsets + origin.weekday()) % 7]
    return np.column_stack(
        [np.ones(len(day_offsets)), years, weekdays, np.sin(angles), np.cos(angles)]
    )
