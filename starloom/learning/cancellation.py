"""Predict order cancellation probability with logistic regression.

Features are deliberately coarse. The fact table is scanned once to count orders per feature combination,
the optimiser runs on those weighted rows, and the fitted coefficients are joined back to the orders.
Every category and country is encoded as a sparse feature with its own coefficient.
"""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, exp, explode, expr, ifnull, lit

from starloom.functions.dates import to_date_key
from starloom.functions.text import normalize_text
from starloom.reports.star import StarSchema
from starloom.storage.checkpoints import materialize_with_metrics

_NUMERIC_FEATURES = {
    "size": "floor(3 * log2(1 + least(abs(total_amount), 1e9))) / 3",
    "free": "double(total_amount = 0)",
    "refund": "double(total_amount < 0)",
    "peak_season": "double(date_key % 10000 >= 1101)",
}
_CATEGORICAL_FEATURES = ("category", "country")


def score_cancellations(star: StarSchema, train_before: date) -> DataFrame:
    """Train on completed and cancelled orders dated before `train_before`, and score all other orders.

    `label` is 1 for cancelled orders, 0 for completed orders and null for open orders.
    """
    with_country_df = star.with_customer(star.orders, "country", how="left")
    orders_df = (
        star.with_product(with_country_df, "category", how="left")
        .withColumn("status", normalize_text("order_status"))
        .selectExpr(
            "order_id",
            "date_key",
            "CASE status WHEN 'cancelled' THEN 1 WHEN 'completed' THEN 0 END AS label",
            *_CATEGORICAL_FEATURES,
            *(f"{feature} AS {name}" for name, feature in _NUMERIC_FEATURES.items()),
        )
        .withColumn(
            "settled",
            expr(f"label IS NOT NULL AND date_key < {to_date_key(train_before)}"),
        )
    )
    train_df, metrics = materialize_with_metrics(
        orders_df.where("settled")
        .groupBy("label", *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)
        .count(),
        orders="coalesce(sum(count), 0)",
        cancelled="coalesce(sum(label * count), 0)",
    )
    inference_df = orders_df.where("NOT settled")
    if 0 < metrics["cancelled"] < metrics["orders"]:
        scored_df = _fit_and_score(train_df, metrics["orders"], inference_df)
    else:
        scored_df = inference_df.withColumn(
            "cancel_probability",
            lit((metrics["cancelled"] + 1) / (metrics["orders"] + 2)),
        )
    return scored_df.select("order_id", "label", "cancel_probability")


def _fit_and_score(
    train_df: DataFrame, order_count: int, inference_df: DataFrame
) -> DataFrame:
    """Fit a model on the weighted rows in `train_df` and add `cancel_probability` to `inference_df`."""
    tagged_df = train_df.withColumn("tags", array(*map(_tag, _CATEGORICAL_FEATURES)))
    vocabulary = sorted(
        tag for (tag,) in tagged_df.select(explode("tags")).distinct().collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="tags", outputCol="present"
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "present"],
        outputCol="features",
        handleInvalid="skip",
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=20 / order_count, maxIter=30, tol=1e-5
    )
    model = estimator.fit(assembler.transform(encoder.transform(tagged_df)))

    weights = model.coefficients.toArray()
    log_odds = sum(
        (
            col(name) * weight
            for name, weight in zip(_NUMERIC_FEATURES, weights.tolist())
        ),
        lit(model.intercept),
    )
    tag_weights = pa.table(
        {"tag": vocabulary, "weight": weights[len(_NUMERIC_FEATURES) :]}
    )
    for name in _CATEGORICAL_FEATURES:
        weights_df = inference_df.sparkSession.createDataFrame(tag_weights).toDF(
            f"{name}_tag", f"{name}_weight"
        )
        inference_df = inference_df.join(
            weights_df, _tag(name) == col(f"{name}_tag"), "left"
        )
        log_odds += ifnull(f"{name}_weight", lit(0.0))
    return inference_df.withColumn("cancel_probability", 1 / (1 + exp(-log_odds)))


def _tag(name: str) -> Column:
    return concat_ws("=", lit(name), name)
