"""Jobs that train a model on the tables in a data directory and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.learning import (
    cancellation,
    categories,
    forecast,
    recommendations,
    segments,
)
from starloom.reports.star import StarSchema


def forecast_category_revenue(
    spark: SparkSession,
    data_dir: str,
    train_through: date = date(2024, 9, 30),
    days: int = 92,
) -> DataFrame:
    """Forecast daily revenue per category for a quarter, alongside a flat baseline and actuals."""
    return forecast.forecast_revenue(
        StarSchema.in_folder(spark, data_dir), train_through, days
    )


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the cancellation probability of recent orders and open orders."""
    return cancellation.score_cancellations(
        StarSchema.in_folder(spark, data_dir), train_before
    )


def learn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by purchase behaviour instead of fixed spend bands."""
    return segments.learn_segments(StarSchema.in_folder(spark, data_dir))


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorised products and for a 20% holdout set used to measure accuracy."""
    products_df = StarSchema.in_folder(spark, data_dir).products
    return categories.predict_categories(
        products_df, hold_out=expr("product_key % 5 = 0")
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten current products that each customer is most likely to buy next."""
    return recommendations.recommend(StarSchema.in_folder(spark, data_dir))


def recommendation_hit_rate(
    spark: SparkSession, data_dir: str, train_through: date = date(2024, 9, 30)
) -> DataFrame:
    """Compare the recommendation hit rate on held-out later purchases with a bestseller baseline."""
    return recommendations.holdout_hit_rates(
        StarSchema.in_folder(spark, data_dir), train_through
    )
