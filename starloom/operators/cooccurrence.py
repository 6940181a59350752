"""Item pairs that co-occur in the baskets of at least two buyers.

Pair generation is quadratic in basket size, and the baskets of shared and wholesale accounts grow
with the data. Pairs with only one buyer are never needed, so candidates are generated from small
baskets and from the overlap between each large basket and a larger basket of another buyer. The
candidates are then joined back to the large baskets to get exact buyer counts. The size threshold
for a large basket is chosen so that few buyers exceed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.skew import prepare_for_skew_join
from starloom.storage.checkpoints import materialize_to_parquet

_ITEMS_PER_SALT_BUCKET = 256
_MIN_BASKET_SIZE_THRESHOLD = 64
_BASKET_KEY = ["buyer", "day"]


def find_cooccurring_pairs(purchases: DataFrame) -> DataFrame:
    """Return `item` pairs bought together (same `buyer` and `day`) by at least two buyers.

    The result has `item_a` < `item_b`, `pair_buyers`, and the per-item counts `buyers_a`, `buyers_b`.
    """
    distinct_purchases = purchases.select(*_BASKET_KEY, "item").distinct()
    basket_sizes = (
        distinct_purchases.where("day IS NOT NULL")
        .groupBy(*_BASKET_KEY)
        .agg(expr("count(*) AS size"))
    )
    basket_items, _ = materialize_to_parquet(
        distinct_purchases.join(
            prepare_for_skew_join(basket_sizes), _BASKET_KEY, "left"
        )
    )
    threshold, has_large_baskets = _choose_basket_size_threshold(basket_items)
    buyer_pairs = _generate_basket_pairs(basket_items.where(f"size <= {threshold}"))
    if has_large_baskets:
        large_baskets = basket_items.where(f"size > {threshold}")
        candidate_pairs = (
            buyer_pairs.union(
                _generate_basket_pairs(_prune_large_baskets(large_baskets))
            )
            .drop("buyer")
            .distinct()
        )
        buyer_pairs = buyer_pairs.unionByName(
            _join_pair_buyers(candidate_pairs, large_baskets)
        )
    buyer_counts = prepare_for_skew_join(
        basket_items.groupBy("item").agg(expr("count(DISTINCT buyer)"))
    )
    return (
        buyer_pairs.groupBy("item_a", "item_b")
        .agg(expr("count(DISTINCT buyer) AS pair_buyers"))
        .where("pair_buyers >= 2")
        .join(buyer_counts.toDF("item_a", "buyers_a"), "item_a")
        .join(buyer_counts.toDF("item_b", "buyers_b"), "item_b")
        .select("item_a", "item_b", "pair_buyers", "buyers_a", "buyers_b")
    )


def _choose_basket_size_threshold(basket_items: DataFrame) -> tuple[int, bool]:
    """Return the smallest power-of-two threshold that at most sqrt(threshold) buyers exceed, and whether any do."""
    max_sizes = (
        basket_items.where(f"size > {_MIN_BASKET_SIZE_THRESHOLD}")
        .groupBy("buyer")
        .agg(expr("ceil(log2(max(size))) AS bits"))
    )
    histogram, threshold = (
        dict(max_sizes.groupBy("bits").count().collect()),
        _MIN_BASKET_SIZE_THRESHOLD,
    )
    while (
        buyers_above := sum(
            count for bits, count in histogram.items() if 1 << bits > threshold
        )
    ) ** 2 > threshold:
        threshold *= 2
    return threshold, buyers_above > 0


def _generate_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Return each basket's item pairs with its buyer, salting big baskets to spread them across tasks."""
    num_buckets = f"ceil(size / {_ITEMS_PER_SALT_BUCKET})"
    basket_items = basket_items.where("size > 1")
    left_df = basket_items.selectExpr(
        *_BASKET_KEY, "item AS item_a", f"pmod(xxhash64(item), {num_buckets}) AS lane"
    )
    right_df = basket_items.selectExpr(
        *_BASKET_KEY,
        "item AS item_b",
        f"explode(sequence(0, {num_buckets} - 1)) AS lane",
    )
    pairs = left_df.join(right_df.hint("merge"), [*_BASKET_KEY, "lane"]).where(
        "item_a < item_b"
    )
    return pairs.select("item_a", "item_b", "buyer")


def _prune_large_baskets(large_baskets: DataFrame) -> DataFrame:
    """Reduce each large basket to its overlaps of two or more items with larger baskets of other buyers."""
    other_baskets = large_baskets.selectExpr(
        "item", "struct(size, buyer, day) AS rival"
    )
    item_matches = large_baskets.join(other_baskets, "item").where(
        "buyer != rival.buyer AND struct(size, buyer, day) < rival"
    )
    overlaps = item_matches.groupBy(*_BASKET_KEY, "rival").count().where("count > 1")
    shared_items = (
        item_matches.join(prepare_for_skew_join(overlaps), [*_BASKET_KEY, "rival"])
        .select(*_BASKET_KEY, "item")
        .distinct()
    )
    shared_items, _ = materialize_to_parquet(shared_items)
    return shared_items.join(
        prepare_for_skew_join(
            shared_items.groupBy(*_BASKET_KEY).agg(expr("count(*) AS size"))
        ),
        _BASKET_KEY,
    )


def _join_pair_buyers(pairs: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Join each pair to every buyer who has both items in the same large basket."""
    # Each list is bounded by the number of calendar days, regardless of the purchase count.
    purchase_days = prepare_for_skew_join(
        large_baskets.groupBy("buyer", "item").agg(expr("collect_list(day)"))
    )
    return (
        pairs.join(purchase_days.toDF("buyer", "item_a", "days_a"), "item_a")
        .join(purchase_days.toDF("buyer", "item_b", "days_b"), ["buyer", "item_b"])
        .where("arrays_overlap(days_a, days_b)")
        .select("item_a", "item_b", "buyer")
    )
