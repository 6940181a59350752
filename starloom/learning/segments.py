"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from starloom.reports.customers import compute_rfm_metrics
from starloom.reports.star import StarSchema

_RFM_FEATURES = ("recency_days", "total_orders", "total_spent")


def learn_segments(star: StarSchema, num_segments: int = 4, seed: int = 7) -> DataFrame:
    """Return each customer's RFM metrics with a k-means `segment_id`, numbered by ascending spend.

    Features are log-transformed and standardized so that neither an outlier account nor the feature
    with the largest scale dominates the clustering.
    """
    customers, num_customers = compute_rfm_metrics(star)
    if num_customers < 2:
        return customers.withColumn("segment_id", lit(0))
    log_exprs = [f"log1p(greatest({name}, 0))" for name in _RFM_FEATURES]
    feature_stats = customers.selectExpr(
        *(f"(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    scaled_exprs = [
        f"({expr} - {mean}D) / {stddev}D" if stddev > 1e-12 else "0D"
        for expr, (mean, stddev) in zip(log_exprs, feature_stats)
    ]
    features = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(features)
    centroid_spends = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment_id = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features).select(
        *customers.columns, segment_id.cast("int").alias("segment_id")
    )
