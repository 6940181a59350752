"""Cluster similar items from hash buckets without enumerating all pairs within a bucket.

The clusters are identical to those from an all-pairs comparison in every bucket, but most comparisons
are skipped. Each member is first compared only with its bucket's leader, which resolves a bucket of
duplicates of any size. The other members are compared with each other only if they still belong to
different components, in size-bounded tiles that emit only new merges.
Items that share one bucket often share dozens. Buckets with the same leader are therefore grouped into
a bundle, with one row and a bucket bitmask per item, and overlapping bundles are grouped into pools.
Items are then shuffled, and pairs compared, per pool instead of per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.llm.arrays import flatten_list_array, offsets_to_segment_ids
from starloom.llm.frames import CheckpointFn
from starloom.operators.components import connected_components
from starloom.operators.skew import prepare_for_skew_join

TILE_BYTES = 1 << 21
_BUCKETS_PER_BUNDLE = 64
_MIN_PAIRS_PER_BATCH = 1 << 11
_MAX_PAIRS_PER_BATCH = 1 << 19

# Takes a batch of items and returns a matcher that maps left and right row indices to a mask of similar pairs.
MatcherFactory = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def cluster_bucket_members(
    items: DataFrame,
    members: DataFrame,
    matcher_factory: MatcherFactory,
    checkpoint: CheckpointFn,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the connected `component` of each `node` that is similar to another node in a shared bucket.

    `items` maps each `node` to the `item` to compare. `members` has one row per `bucket` and `node`,
    with the item's `size` in bytes and its `slack`, a pruning bound: two items whose slacks sum to
    less than zero cannot be similar. If no such bound exists, every slack is zero.
    """
    followers = checkpoint(_bundle_buckets(members, checkpoint))
    components = checkpoint(
        connected_components(_match_to_leaders(items, followers, matcher_factory))
    )
    unresolved_members = checkpoint(_pool_bundles(followers, components))
    merge_edges = checkpoint(
        _partition_into_tiles(unresolved_members, items, tile_bytes, checkpoint)
        .groupBy("pool", "left_tile", "right_tile")
        .applyInArrow(
            lambda tile_pair: _merge_tile_components(tile_pair, matcher_factory),
            "a long, b long",
        )
        .distinct()
    )
    if merge_edges.isEmpty():
        return components
    merged_components = connected_components(merge_edges).toDF("component", "merged")
    return checkpoint(
        components.join(merged_components, "component", "left")
        .selectExpr("node", "coalesce(merged, component) AS component")
        .union(merged_components)
        .distinct()
    )


def assign_cluster_ids(
    df: DataFrame, nodes: DataFrame, components: DataFrame, key_col: str
) -> DataFrame:
    """Add a `class_id` to `df`: the minimum `doc_id` among rows with the same or a linked `key_col` value.

    `nodes` maps each key that was a candidate for linking to its `node`. Ids may be null or duplicated,
    so each cluster also gets a unique `class_key`.
    """
    node_keys = nodes.select(key_col, "node")
    cluster_keys = node_keys.join(components, "node").join(
        node_keys.toDF("class_key", "component"), "component"
    )
    clustered = df.join(cluster_keys.select(key_col, "class_key"), key_col, "left")
    clustered = clustered.withColumn("class_key", coalesce("class_key", key_col))
    return clustered.join(
        prepare_for_skew_join(
            clustered.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
        ),
        "class_key",
    )


def _bundle_buckets(members: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return one row per `bundle` and non-leader node, with its `leader` and bucket membership bitmask `bits`.

    A leader with more buckets than a long has bits gets several bundles. A two-member bucket needs no bit,
    since the comparison with its leader resolves it.
    """
    bucket_index = (
        row_number().over(
            Window.partitionBy("leader").orderBy(desc("members"), "bucket")
        )
        - 1
    )
    bundle_id = F.min("bucket").over(
        Window.partitionBy("leader", expr(f"number div {_BUCKETS_PER_BUNDLE}"))
    )
    bucket_bit = expr(
        f"if(members > 2, shiftleft(1L, number % {_BUCKETS_PER_BUNDLE}), 0)"
    )
    buckets = (
        members.groupBy("bucket")
        .agg(
            expr("max(struct(slack, node)).node AS leader"), count("*").alias("members")
        )
        .where("members > 1")
        .withColumn("number", bucket_index)
        .select("bucket", "leader", bundle_id.alias("bundle"), bucket_bit.alias("bit"))
    )
    return (
        members.join(checkpoint(buckets), "bucket")
        .where("node != leader")
        .groupBy("bundle", "leader", "node")
        .agg(
            F.max("size").alias("size"),
            F.max("slack").alias("slack"),
            bit_or("bit").alias("bits"),
        )
    )


def _match_to_leaders(
    items: DataFrame, followers: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    @arrow_udf("boolean")
    def is_similar(left_items: pa.Array, right_items: pa.Array) -> pa.Array:
        matcher = matcher_factory(pa.concat_arrays([left_items, right_items]))
        num_pairs = len(left_items)
        return pa.array(matcher(np.arange(num_pairs), num_pairs + np.arange(num_pairs)))

    return (
        prepare_for_skew_join(
            followers.selectExpr("node AS a", "leader AS b").distinct()
        )
        .join(items.selectExpr("node AS a", "item AS one"), "a")
        .join(items.selectExpr("node AS b", "item AS other"), "b")
        .withColumn("similar", is_similar.asNondeterministic()("one", "other"))
        .where("similar")
    )


def _join_component_labels(
    df: DataFrame, components: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    return df.join(components.toDF(node_col, label_col), node_col, "left").withColumn(
        label_col, coalesce(label_col, node_col)
    )


def _pool_bundles(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Group unresolved bundles into pools, returning one row per `pool` and node with the node's `bundles`.

    Skips buckets entirely within their leader's component, and bundles whose followers share one component.
    A bundle's pool is the component of its smallest item, so greater overlap makes a shared pool more likely.
    """
    members = _join_component_labels(
        followers.where("bits != 0"), components, "node", "component"
    )
    bundles = (
        _join_component_labels(members, components, "leader", "leader_component")
        .groupBy("bundle")
        .agg(
            expr("min(struct(size, component)).component AS pool"),
            expr("min(component) < max(component) AS mixed"),
            expr(
                "bit_or(bits) FILTER (WHERE component != leader_component) AS unsettled"
            ),
            F.max("slack").alias("most_slack"),
        )
        .where("mixed")
    )
    return (
        members.join(prepare_for_skew_join(bundles), "bundle")
        .where("(bits & unsettled) != 0 AND slack + most_slack >= 0")
        .groupBy("pool", "node", "component")
        .agg(
            F.max("size").alias("size"),
            F.max("slack").alias("slack"),
            collect_list(struct("bundle", "bits")).alias("bundles"),
        )
    )


def _partition_into_tiles(
    members: DataFrame, items: DataFrame, tile_bytes: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Partition each pool into tiles, and replicate each member and its item to every tile pair with its `tile`.

    If the largest component exceeds one tile, it gets dedicated trailing tiles that are not paired with each other.
    Single-tile pools are packed together under tile id -1.
    """
    pools = checkpoint(
        members.groupBy("pool", "component")
        .agg(F.sum("size").alias("size"))
        .groupBy("pool")
        .agg(
            expr(
                f"max(struct(size, component)) FILTER (WHERE size > {tile_bytes}) AS largest"
            ),
            F.sum("size").alias("total"),
        )
        .selectExpr(
            "pool",
            "total",
            "largest.component AS largest",
            f"greatest(ceil((total - coalesce(largest.size, 0)) / {tile_bytes}), 1) AS mixed_tiles",
            f"ceil(coalesce(largest.size, 0) / {tile_bytes}) AS pure_tiles",
        )
    )
    is_single_tile = expr("mixed_tiles + pure_tiles = 1")
    in_largest = expr("component = largest")
    num_packed_pools = (
        1
        + (pools.where(is_single_tile).agg(F.sum("total")).first()[0] or 0)
        // tile_bytes
    )
    tile_id = when(in_largest, expr("mixed_tiles + pmod(xxhash64(node), pure_tiles)"))
    max_paired_tile = (
        when(in_largest, col("mixed_tiles")).otherwise(expr("mixed_tiles + pure_tiles"))
        - 1
    )
    return (
        members.join(pools, "pool")
        .join(items, "node")
        .select(
            when(is_single_tile, pmod(xxhash64("pool"), num_packed_pools))
            .otherwise(col("pool"))
            .alias("pool"),
            "component",
            "slack",
            "bundles.bundle",
            "bundles.bits",
            "item",
            tile_id.when(is_single_tile, -1)
            .otherwise(expr("pmod(xxhash64(node), mixed_tiles)"))
            .alias("tile"),
            explode(
                when(is_single_tile, lit([-1])).otherwise(
                    sequence(lit(0), max_paired_tile)
                )
            ).alias("met"),
        )
        .withColumns(
            {"left_tile": least("tile", "met"), "right_tile": greatest("tile", "met")}
        )
        .drop("met")
    )


def _merge_tile_components(
    tile_pair: pa.Table, matcher_factory: MatcherFactory
) -> pa.Table:
    """Return a tile pair's merge edges. Batches stay small while matches are frequent, so merges prune later pairs."""
    matcher = matcher_factory(tile_pair["item"].combine_chunks())
    initial_labels = np.asarray(tile_pair["component"])
    slack = np.asarray(tile_pair["slack"])
    labels = initial_labels.copy()
    pending_pairs = _iter_candidate_pairs(tile_pair)
    batch_size = _MIN_PAIRS_PER_BATCH
    while True:
        batch, num_pairs = [], 0
        for left_row, candidates in pending_pairs:
            right_rows = candidates[
                (labels[candidates] != labels[left_row])
                & (slack[candidates] + slack[left_row] >= 0)
            ]
            batch.append((np.full(len(right_rows), left_row), right_rows))
            if (num_pairs := num_pairs + len(right_rows)) >= batch_size:
                break
        if not num_pairs:
            return pa.table(
                {
                    "a": initial_labels[initial_labels != labels],
                    "b": labels[initial_labels != labels],
                }
            )
        left_rows, right_rows = map(np.concatenate, zip(*batch))
        matches = np.flatnonzero(matcher(left_rows, right_rows))
        for left_row, right_row in zip(
            left_rows[matches].tolist(), right_rows[matches].tolist()
        ):
            if labels[left_row] != labels[right_row]:
                labels[labels == labels[right_row]] = labels[left_row]
        has_many_matches = 4 * len(matches) > _MIN_PAIRS_PER_BATCH
        batch_size = (
            _MIN_PAIRS_PER_BATCH
            if has_many_matches
            else min(4 * batch_size, _MAX_PAIRS_PER_BATCH)
        )


def _iter_candidate_pairs(tile_pair: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left-tile row with the right-tile rows that share a bucket with it, without duplicate pairs."""
    is_left, is_right = (
        np.asarray(tile_pair["tile"]) == np.asarray(tile_pair[side])
        for side in ("left_tile", "right_tile")
    )
    (bundles, offsets), (bitmasks, _) = flatten_list_array(
        tile_pair["bundle"]
    ), flatten_list_array(tile_pair["bits"])
    row_ids = offsets_to_segment_ids(offsets)
    right_idx = np.flatnonzero(is_right[row_ids])
    right_idx = right_idx[np.argsort(bundles[right_idx], kind="stable")]
    right_rows = row_ids[right_idx]
    right_bitmasks = bitmasks[right_idx]
    spans = np.stack(
        [
            bitmasks,
            *(
                bundles[right_idx].searchsorted(bundles, side)
                for side in ("left", "right")
            ),
        ],
        axis=1,
    )
    for left_row in np.flatnonzero(is_left).tolist():
        shares_bucket = np.zeros(len(tile_pair), bool)
        for left_bitmask, start, end in spans[
            offsets[left_row] : offsets[left_row + 1]
        ].tolist():
            shares_bucket[
                right_rows[start:end][right_bitmasks[start:end] & left_bitmask != 0]
            ] = True
        if is_right[left_row]:
            shares_bucket[: left_row + 1] = False
        yield left_row, np.flatnonzero(shares_bucket)
