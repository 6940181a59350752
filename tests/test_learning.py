"""Test that the models beat their baselines on holdout data, avoid data leakage, and handle edge cases."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.learning import jobs, recommendations, sql
from starloom.learning.categories import predict_categories
from starloom.learning.recommendations import CATEGORY_PRIOR, PRODUCT_PRIOR
from starloom.reports.sql import RFM_METRICS
from starloom.reports.star import StarSchema
from tests.support import assert_matches_sql, run_sql, collect_sorted_rows


def make_modified_dataset(
    data_dir: str, output_dir: Path, table: str, replacement: str
) -> str:
    """Create a dataset with `replacement` applied to the columns of `table`, symlinking the other tables."""
    for name in {"dim_customer", "dim_product", "fact_order"} - {table}:
        (output_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    modified_table = run_sql(f"SELECT * REPLACE ({replacement}) FROM {table}", data_dir)
    pq.write_table(modified_table, output_dir / f"{table}.parquet")
    return str(output_dir)


def test_forecast_covers_every_category_and_day(spark, data_dir):
    result = jobs.forecast_category_revenue(spark, data_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("forecast_revenue"), sql.REVENUE_TO_FORECAST, data_dir
    )
    assert all(0 <= value < np.inf for value in result["forecast_revenue"].to_pylist())


def test_forecast_beats_flat_baseline(spark, large_dir):
    result = jobs.forecast_category_revenue(spark, large_dir).toPandas()
    squared_error = ((result.forecast_revenue - result.actual_revenue) ** 2).sum()
    assert (
        squared_error
        <= 0.5 * ((result.baseline_revenue - result.actual_revenue) ** 2).sum()
    )


def test_forecast_is_robust_to_single_day_outlier(spark, large_dir, tmp_path):
    spike_expr = "if(order_key % 3 = 0, 20240301, date_key) AS date_key"
    result = jobs.forecast_category_revenue(
        spark, make_modified_dataset(large_dir, tmp_path, "fact_order", spike_expr)
    )
    forecast, actual = (
        result.groupBy().sum("forecast_revenue", "actual_revenue").first()
    )
    assert forecast == pytest.approx(actual, rel=0.15)


def test_cancellation_model_scores_every_order_outside_training_set(spark, data_dir):
    result = jobs.predict_order_cancellation(spark, data_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("cancel_probability"), sql.ORDERS_TO_SCORE, data_dir
    )
    assert all(0 <= value <= 1 for value in result["cancel_probability"].to_pylist())


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_cancellation_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, request, folder
):
    scored_df = jobs.predict_order_cancellation(spark, request.getfixturevalue(folder))
    result = scored_df.dropna().toPandas()
    positives = result.label.sum()
    rank_sum = result.cancel_probability.rank()[result.label == 1].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(result) - positives)
    )
    assert auc >= 0.65
    assert abs(result.cancel_probability.mean() - result.label.mean()) <= 0.02


def test_cancellation_model_learns_separate_rate_for_rare_country(spark, tmp_path):
    table_queries = {
        "dim_customer": "SELECT id AS customer_key, string(id) AS country FROM range(300)",
        "dim_product": "SELECT 1L AS product_key",
        "fact_order": """
            SELECT string(id) AS order_id, id % 300 AS customer_key, 5D AS total_amount,
                   if(id < 300, 20250101, 20240101) AS date_key,
                   if(id % 300 = 299 OR id DIV 300 % 10 = 1, 'Cancelled', 'Completed') AS order_status
            FROM range(300 * 40 - 2)""",
    }
    for name, query in table_queries.items():
        spark.sql(query).write.parquet(str(tmp_path / f"{name}.parquet"))
    scores = dict(
        collect_sorted_rows(
            jobs.predict_order_cancellation(spark, str(tmp_path)),
            "order_id",
            "cancel_probability",
        )
    )
    assert scores["299"] > 0.8 > 0.2 > scores["298"]


def test_category_model_handles_high_cardinality_labels(spark):
    products_df = spark.range(12_000).selectExpr(
        "string(id % 6000) || if(id < 6000, '', '?') AS product_id",
        "translate(string(id % 6000), '0123456789', 'abcdefghij') AS product_name",
        "if(id < 6000, string(id), NULL) AS category",
        *(
            "string(NULL) AS subcategory",
            "string(NULL) AS brand",
            "5D AS price",
            "true AS is_current",
        ),
    )
    assert (
        predict_categories(products_df)
        .where("product_id = predicted_category || '?'")
        .count()
        == 6_000
    )


def test_every_customer_with_orders_is_assigned_a_segment(spark, data_dir):
    result = jobs.learn_customer_segments(spark, data_dir).toArrow()
    assert_matches_sql(result.drop_columns("segment_id"), RFM_METRICS, data_dir)
    assert set(result["segment_id"].to_pylist()) <= {0, 1, 2, 3}


def test_identical_customers_share_a_segment(spark, sample_dir, tmp_path):
    replacement = "20240101 AS date_key, 5::DOUBLE AS total_amount, order_key * 100 AS customer_key"
    result = jobs.learn_customer_segments(
        spark, make_modified_dataset(sample_dir, tmp_path, "fact_order", replacement)
    )
    assert collect_sorted_rows(
        result.where("total_orders = 1").select("segment_id").distinct()
    ) == [(0,)]


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, folder):
    result = jobs.learn_customer_segments(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = np.log1p(
        result[["recency_days", "total_orders", "total_spent"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(result.segment_id).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == result.segment_id).mean() >= 0.98
    assert (
        squared_distances[result.index, result.segment_id].sum()
        <= 0.5 * (features**2).to_numpy().sum()
    )


def test_predicts_category_for_every_unlabelled_or_holdout_product(spark, data_dir):
    result = jobs.predict_missing_category(spark, data_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("predicted_category"), sql.PRODUCTS_TO_CATEGORISE, data_dir
    )
    assert all(result["predicted_category"].to_pylist())


def test_category_model_meets_accuracy_threshold_on_holdout(spark, large_dir):
    result = jobs.predict_missing_category(spark, large_dir).dropna().toPandas()
    assert (result.category == result.predicted_category).mean() >= 0.7


@pytest.mark.parametrize(
    ("job", "table", "replacement", "columns"),
    [
        (
            jobs.forecast_category_revenue,
            "fact_order",
            "if(date_key > 20240930, 1e6, total_amount) AS total_amount",
            ("category", "date", "forecast_revenue"),
        ),
        (
            jobs.predict_order_cancellation,
            "fact_order",
            "if(date_key >= 20240701, 'Cancelled', order_status) AS order_status",
            ("order_id", "cancel_probability"),
        ),
        (
            jobs.predict_missing_category,
            "dim_product",
            "if(product_key % 5 = 0, 'Leaked', category) AS category",
            ("product_id", "predicted_category"),
        ),
    ],
    ids=["forecast", "cancellation", "category"],
)
def test_holdout_values_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, table, replacement, columns
):
    original_rows = collect_sorted_rows(job(spark, sample_dir), *columns)
    modified_rows = collect_sorted_rows(
        job(spark, make_modified_dataset(sample_dir, tmp_path, table, replacement)),
        *columns,
    )
    assert [row[-1] for row in modified_rows] == pytest.approx(
        [row[-1] for row in original_rows]
    )


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    purchases = collect_sorted_rows(run_sql(sql.PURCHASES, data_dir))
    category_by_product = {product: category for _, product, category, _ in purchases}
    product_buyers = Counter(product for _, product, _, _ in purchases)
    category_buyers = Counter(category for _, _, category, _ in purchases)
    customer_product_orders = Counter()
    customer_category_orders = Counter()
    customer_orders = Counter()
    for customer, product, category, order_count in purchases:
        customer_product_orders[customer, product] += order_count
        customer_category_orders[customer, category] += order_count
        customer_orders[customer] += order_count

    def compute_score(customer: str, product: str) -> float:
        category = category_by_product[product]
        category_orders = customer_category_orders[customer, category]
        category_share = category_buyers[category] / len(purchases)
        product_share = product_buyers[product] / category_buyers[category]
        category_prob = (category_orders + CATEGORY_PRIOR * category_share) / (
            customer_orders[customer] + CATEGORY_PRIOR
        )
        product_orders = customer_product_orders[customer, product]
        return (
            category_prob
            * (product_orders + PRODUCT_PRIOR * product_share)
            / (category_orders + PRODUCT_PRIOR)
        )

    actual_rows = collect_sorted_rows(
        jobs.recommend_products(spark, data_dir),
        "customer_id",
        "rank",
        "product_id",
        "score",
    )
    expected_scores = [
        score
        for (customer,) in collect_sorted_rows(
            run_sql("SELECT DISTINCT customer_id FROM dim_customer", data_dir)
        )
        for score in sorted(
            (compute_score(customer, p) for p in category_by_product), reverse=True
        )[:10]
    ]
    assert [row[3] for row in actual_rows] == pytest.approx(expected_scores)
    assert [compute_score(row[0], row[2]) for row in actual_rows] == pytest.approx(
        expected_scores
    )


def test_recommendations_beat_bestseller_baseline_on_holdout(spark, large_dir):
    hit_rates = dict(
        collect_sorted_rows(
            jobs.recommendation_hit_rate(spark, large_dir), "method", "hit_rate"
        )
    )
    assert hit_rates["personal"] > 1.1 * hit_rates["bestsellers"] > 0


@pytest.mark.parametrize("job", [jobs.recommend_products, jobs.recommendation_hit_rate])
def test_ranking_partitions_scale_with_candidate_count(
    spark, sample_dir, plan_of, monkeypatch, job
):
    def get_partition_count(df) -> int:
        return max(
            map(
                int,
                re.findall(r"hashpartitioning\(customer_id#\d+, (\d+)\)", plan_of(df)),
            )
        )

    default_df = job(spark, sample_dir)
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 2_000)
    repartitioned_df = job(spark, sample_dir)
    assert get_partition_count(repartitioned_df) > 2 * get_partition_count(default_df)
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(default_df)


def test_purchase_aggregation_partitions_scale_with_order_count(
    spark, sample_dir, plan_of, monkeypatch
):
    def get_partition_count() -> int:
        plan = plan_of(recommendations._count_purchases(star, star.orders))
        return int(
            re.search(
                r"hashpartitioning\(customer_id#\d+, product_id#\d+, (\d+)\)", plan
            )[1]
        )

    star = StarSchema.in_folder(spark, sample_dir)
    default_partitions = get_partition_count()
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 200)
    assert get_partition_count() > 2 * default_partitions
