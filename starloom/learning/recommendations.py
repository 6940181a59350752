"""Next-purchase product recommendations for each customer.

The model assumes that a customer picks a category and then a product within it. Both probabilities
are estimated from the customer's order history and smoothed towards global popularity, so customers
with few orders get the bestsellers and customers with many get personalized results:

    P(category) = (customer's orders in category + CATEGORY_PRIOR x category share)
                  / (customer's orders + CATEGORY_PRIOR)
    P(product | category) = (customer's orders of product + PRODUCT_PRIOR x product share of category)
                            / (customer's orders in category + PRODUCT_PRIOR)

Under this model a customer's top products always come from their past purchases, the bestsellers of
the categories they bought from, or the overall bestsellers. Scoring only these candidates gives the
exact top N without a cross join of customers and products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from starloom.functions.dates import to_date_key
from starloom.operators.skew import prepare_for_skew_join
from starloom.reports.star import StarSchema
from starloom.storage.checkpoints import (
    materialize,
    materialize_with_metrics,
    materialize_to_parquet,
)

CATEGORY_PRIOR = 3
PRODUCT_PRIOR = 200

CANDIDATES_PER_TASK = 1_000_000


def recommend(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top `count` current products by `score` for each current customer.

    The score is the probability that the customer's next order is for that product, estimated from
    the full order history. Customers with no orders get the bestsellers.
    """
    purchases, products = _compute_purchase_shares(star, star.orders)
    customers = star.customers.where("is_current").select("customer_id")
    return (
        _rank(customers, purchases, products, count)
        .join(
            star.products.where("is_current").select("product_id", "product_name"),
            "product_id",
        )
        .select("customer_id", "rank", "product_id", "product_name", "score")
    )


def holdout_hit_rates(
    star: StarSchema, train_through: date, count: int = 10
) -> DataFrame:
    """Compute the top-`count` hit rate of each recommendation method on held-out purchases.

    Both methods are trained on orders up to `train_through`: 'personal' is the model in `recommend`
    and 'bestsellers' is the baseline. Only customers with training orders are evaluated.
    """
    is_train = col("date_key") <= to_date_key(train_through)
    purchases, products = _compute_purchase_shares(star, star.orders.where(is_train))
    holdout_purchases = _count_purchases(star, star.orders.where(~is_train))
    train_customers = prepare_for_skew_join(purchases.select("customer_id").distinct())
    bestsellers = [
        row.product_id for row in _get_bestsellers(products, count).collect()
    ]
    return (
        holdout_purchases.join(train_customers, "customer_id", "left_semi")
        .join(
            _rank(train_customers, purchases, products, count),
            ["customer_id", "product_id"],
            "left",
        )
        .agg(
            expr("count(*) AS purchases"),
            expr("count(rank) AS personal"),
            count_if(col("product_id").isin(bestsellers)).alias("bestsellers"),
        )
        .unpivot("purchases", ["personal", "bestsellers"], "method", "foreseen")
        .selectExpr(
            "method",
            "purchases",
            "foreseen",
            "try_divide(foreseen, purchases) AS hit_rate",
        )
    )


def _count_purchases(star: StarSchema, orders: DataFrame) -> DataFrame:
    """Count `orders` per customer and product, excluding returns as they do not indicate interest."""
    sales = orders.where("quantity > 0")
    sales_with_ids = star.with_product(
        star.with_customer(sales, "customer_id"), "product_id"
    )
    # Nearly every order is a distinct (customer, product) pair, so repartition to bound the orders per task.
    group_keys = ("customer_id", "product_id")
    return (
        sales_with_ids.repartition(
            _estimate_num_partitions(sales, sales.count()), *group_keys
        )
        .groupBy(*group_keys)
        .agg(expr("count(*) AS orders"))
    )


def _estimate_num_partitions(rows: DataFrame, num_candidates: int) -> int:
    """Return enough partitions to use all cores and stay within `CANDIDATES_PER_TASK`."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        num_candidates // CANDIDATES_PER_TASK + 1,
    )


def _compute_purchase_shares(
    star: StarSchema, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the purchases with their category, and the product and category shares per product."""
    categories = star.products.where("is_current").selectExpr(
        "product_id", "coalesce(category, '') AS category"
    )
    purchases, metrics = materialize_with_metrics(
        _count_purchases(star, orders).join(categories, "product_id"),
        pairs="greatest(count(*), 1)",
    )
    # Measure popularity by buyers rather than orders, so a shared account counts as one customer.
    product_buyers = purchases.groupBy("category", "product_id").agg(
        expr("count(*) AS buyers")
    )
    category_buyers = product_buyers.groupBy("category").agg(
        expr("sum(buyers) AS category_buyers")
    )
    products = product_buyers.join(
        prepare_for_skew_join(category_buyers), "category"
    ).selectExpr(
        "category",
        "product_id",
        "buyers / category_buyers AS product_share",
        f"category_buyers / {metrics['pairs']} AS category_share",
    )
    return purchases, materialize(products)


def _get_bestsellers(products: DataFrame, count: int) -> DataFrame:
    return products.orderBy(
        expr("-product_share * category_share"), "product_id"
    ).limit(count)


def _rank(
    customers: DataFrame, purchases: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    def score_candidates(
        rows: DataFrame, category_orders: str, product_orders: str
    ) -> DataFrame:
        category_term = f"({category_orders} + {CATEGORY_PRIOR} * category_share)"
        product_term = f"({product_orders} + {PRODUCT_PRIOR} * product_share)"
        weight = (
            f"{category_term} * {product_term} / ({category_orders} + {PRODUCT_PRIOR})"
        )
        return rows.selectExpr("customer_id", "product_id", f"{weight} AS weight")

    def select_top_n(
        rows: DataFrame, partition_col: str, order_col: str, n: int = count
    ) -> DataFrame:
        rank = f"row_number() OVER (PARTITION BY {partition_col} ORDER BY {order_col} DESC, product_id)"
        return rows.withColumn("rank", expr(rank)).where(f"rank <= {n}")

    # Spark sizes tasks by their input, but here each input row expands into `count` candidates.
    num_partitions = _estimate_num_partitions(
        purchases, (count + 1) * purchases.count() + count * customers.count()
    )

    def repartition_by_customer(rows: DataFrame) -> DataFrame:
        return rows.repartition(num_partitions, "customer_id")

    category_counts = purchases.groupBy("customer_id", "category").agg(
        expr("sum(orders) AS in_category")
    )
    customer_totals = category_counts.groupBy("customer_id").agg(
        expr("sum(in_category) AS all_orders")
    )
    repeat_candidates = purchases.join(products.drop("category"), "product_id").join(
        prepare_for_skew_join(category_counts), ["customer_id", "category"]
    )
    category_bestsellers, _ = materialize_to_parquet(
        select_top_n(products, "category", "product_share")
    )
    category_candidates = repartition_by_customer(category_counts).join(
        category_bestsellers, "category"
    )
    global_bestsellers = (
        _get_bestsellers(products, count).selectExpr("collect_list(struct(*))").scalar()
    )
    global_candidates = (
        repartition_by_customer(customers)
        .select("customer_id", global_bestsellers.alias("shortlist"))
        .selectExpr("customer_id", "inline(shortlist)")
    )
    # A product appears at most three times per customer, and its highest weight is the correct one.
    candidates = (
        repartition_by_customer(
            select_top_n(
                score_candidates(repeat_candidates, "in_category", "orders"),
                "customer_id",
                "weight",
                3 * count,
            ).drop("rank")
        )
        .union(score_candidates(category_candidates, "in_category", "0"))
        .union(score_candidates(global_candidates, "0", "0"))
    )
    deduplicated = (
        select_top_n(
            repartition_by_customer(candidates), "customer_id", "weight", 3 * count
        )
        .groupBy("customer_id", "product_id")
        .agg(expr("max(weight) AS weight"))
    )
    return (
        select_top_n(deduplicated, "customer_id", "weight")
        .join(customer_totals, "customer_id", "left")
        .fillna(0, ["all_orders"])
        .selectExpr(
            "customer_id",
            "rank",
            "product_id",
            f"weight / (all_orders + {CATEGORY_PRIOR}) AS score",
        )
    )
