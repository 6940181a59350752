"""Predict missing product categories with a naive Bayes classifier over product tokens.

The model is a table of counts per token and category, and inference is a join against that table, so
there is no limit on the number of tokens or categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    struct,
)

from starloom.functions.text import normalize_text
from starloom.operators.dedupe import first_per_key
from starloom.operators.skew import prepare_for_skew_join
from starloom.storage.checkpoints import materialize, materialize_to_parquet

_SMOOTHING = 0.05
_COMMON_TOKEN_THRESHOLD = 64


def predict_categories(
    products_df: DataFrame, hold_out: Column | None = None
) -> DataFrame:
    """Return a `predicted_category` for each current product without a category.

    Products matching `hold_out` are excluded from training and also predicted, so accuracy can be
    measured from the result. Only categories that share a token with the product are candidates; the
    fallback is the most frequent category. Predictions are null if there is no training data.
    """
    is_training = expr("nullif(category, '') IS NOT NULL")
    if hold_out is not None:
        is_training &= ~hold_out
    tokenized_df = materialize(
        products_df.where("is_current").select(
            "product_id",
            "category",
            _tokenize_product().alias("tokens"),
            is_training.alias("training"),
        )
    )
    train_df = tokenized_df.where("training")
    inference_df = tokenized_df.where("NOT training")
    tokens_df = train_df.select("category", explode("tokens").alias("token"))
    token_counts_df, _ = materialize_to_parquet(
        tokens_df.groupBy("token", "category").count()
    )
    category_stats_df = train_df.groupBy("category").agg(
        count("*").alias("products"), F.sum(array_size("tokens")).alias("words")
    )
    predictions_df = _select_best_categories(
        inference_df, token_counts_df, category_stats_df
    )
    most_frequent_category = category_stats_df.select(
        min_by("category", struct(-col("products"), "category"))
    ).scalar()
    return inference_df.join(predictions_df, "product_id", "left").select(
        "product_id",
        "category",
        coalesce("best", most_frequent_category).alias("predicted_category"),
    )


def _select_best_categories(
    inference_df: DataFrame, token_counts_df: DataFrame, category_stats_df: DataFrame
) -> DataFrame:
    """Return the highest-scoring category for each product in the `best` column.

    Joining on a token shared by many categories, such as a price band, would fan out every product to
    all of them. These tokens are therefore scored once per combination (`profile`) instead of per product.
    """

    def sum_token_scores(tokens_df: DataFrame, *keys: str) -> DataFrame:
        token_score = F.sum(log1p(col("count") / _SMOOTHING))
        return (
            tokens_df.join(token_counts_df, "token")
            .groupBy(*keys, "category")
            .agg(token_score.alias("earned"))
        )

    def select_top_category(candidates_df: DataFrame, key: str) -> DataFrame:
        # Apply the unseen-token penalty to every token; `earned` partly offsets it for tokens seen in the category.
        unseen_penalty = log(
            col("words") / _SMOOTHING
            + token_counts_df.select(count_distinct("token")).scalar()
        )
        log_score = F.round(
            log("products") + col("earned") - col("profile.length") * unseen_penalty, 9
        )
        scored_df = candidates_df.join(
            prepare_for_skew_join(category_stats_df), "category"
        ).withColumn("merit", log_score)
        return first_per_key(scored_df, [key], ["merit DESC", "category"]).select(
            key, "category", "earned"
        )

    common_tokens_df = (
        token_counts_df.groupBy("token")
        .agg(count("*").alias("categories"))
        .where(f"categories > {_COMMON_TOKEN_THRESHOLD}")
    )
    tokens_df = inference_df.select(
        "product_id", explode("tokens").alias("token")
    ).join(prepare_for_skew_join(common_tokens_df), "token", "left")
    products_df = materialize(
        tokens_df.groupBy("product_id").agg(
            expr(
                "(count(*) AS length, sort_array(collect_list(nvl2(categories, token, NULL))) AS common) profile"
            ),
            expr("collect_list(nvl2(categories, NULL, token)) AS rare"),
        )
    )
    profiles_df = products_df.select("profile").distinct()
    profile_scores_df = sum_token_scores(
        profiles_df.withColumn("token", explode("profile.common")), "profile"
    )
    product_scores_df = (
        sum_token_scores(
            products_df.withColumn("token", explode("rare")), "product_id", "profile"
        )
        .join(
            profile_scores_df.withColumnRenamed("earned", "shared"),
            ["profile", "category"],
            "left",
        )
        .selectExpr(
            "product_id",
            "profile",
            "category",
            "earned + coalesce(shared, 0) AS earned",
        )
    )
    defaults_df = products_df.join(
        prepare_for_skew_join(select_top_category(profile_scores_df, "profile")),
        "profile",
    ).drop("rare")
    return select_top_category(
        product_scores_df.unionByName(defaults_df), "product_id"
    ).selectExpr("product_id", "category AS best")


def _tokenize_product() -> Column:
    """Build tokens from the product name (excluding model numbers), subcategory, brand and price band."""
    name_tokens = regexp_extract_all(
        lower("product_name"), lit(r"(?U)\b([\p{L}\p{M}]+)\b")
    )
    price_band = expr("string(floor(log2(1 + abs(price))))")
    attributes = {
        "kind": normalize_text("subcategory"),
        "brand": normalize_text("brand"),
        "price": price_band,
    }
    attribute_tokens = [
        concat(lit(f"{prefix}:"), value) for prefix, value in attributes.items()
    ]
    return concat(name_tokens, array_compact(array(*attribute_tokens)))
