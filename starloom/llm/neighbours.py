"""Approximate nearest neighbour search by Euclidean distance, with one pruned graph per shard.

Input rows have `vec_id` and `embedding` columns. They are hash-partitioned into shards by id, so
clusters and duplicate vectors cannot skew a shard. Each block of queries searches every shard.

Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or has a null or
non-finite component. Rows are deduplicated by id, keeping the minimum vector. A query is compared only with
vectors of the same dimension, and never matches its own id. Other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from starloom.llm.arrays import (
    sizes_to_offsets,
    flatten_list_array,
    build_list_array,
    concat_ranges,
)
from starloom.llm.frames import checkpoint_to_parquet
from starloom.llm.vamana import beam_search, build_graph

_QUERIES_PER_BATCH = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A checkpointed table of all vectors, each with its `shard`, its graph `node` and that node's `edges`."""

    table: DataFrame
    shards: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        width: int = 128,
        block_rows: int = 20_000,
    ) -> DataFrame:
        """Return the approximate top `k` per query: `query_id`, 1-based `rank`, `vec_id` and exact distance `score`.

        Ties are broken by the smaller id. A larger beam `width` improves recall but is slower. Each task
        holds one shard and about `block_rows` queries.
        """
        queries = _get_valid_vectors(queries)
        num_query_blocks = math.ceil(queries.count() / block_rows) or 1
        replicated_queries = queries.withColumn(
            "block", _hash_partition_id(num_query_blocks)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        replicated_graphs = self.table.withColumn(
            "block", _explode_partition_ids(num_query_blocks)
        )
        group_keys = ("shard", "dimension", "block")
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            replicated_graphs.groupBy(*group_keys)
            .cogroup(replicated_queries.groupBy(*group_keys))
            .applyInArrow(
                lambda shard, query_block: _search_shard(
                    shard, query_block, k, max(width, k + 1)
                ),
                "query_id long, vec_id long, score double",
            )
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8_192,
    degree: int = 48,
    width: int = 64,
    alpha: float = 1.2,
) -> GraphIndex:
    """Index all valid rows. Identical vectors in a shard share a node; empty input produces an empty index."""
    num_shards = math.ceil(vectors.count() / shard_rows) or 1
    sharded_vectors = _get_valid_vectors(vectors).withColumn(
        "shard", _hash_partition_id(num_shards)
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        unique_vectors, node_ids = np.unique(
            _to_embedding_matrix(shard), axis=0, return_inverse=True
        )
        edges, entry_points = build_graph(
            _rescale_to_float32(unique_vectors, unique_vectors), degree, width, alpha
        )
        return (
            shard.append_column("node", pa.array(node_ids.ravel(), pa.int32()))
            .append_column(
                "edges",
                build_list_array(
                    edges[node_ids].ravel(), degree * np.arange(len(shard) + 1)
                ),
            )
            .append_column(
                "is_entry", pa.array(np.isin(node_ids.ravel(), entry_points))
            )
        )

    schema = f"{sharded_vectors.schema.toNullable().toDDL()}, node int, edges array<int>, is_entry boolean"
    grouped = sharded_vectors.repartitionById(num_shards, "shard").groupBy(
        "shard", "dimension"
    )
    return GraphIndex(
        checkpoint_to_parquet(grouped.applyInArrow(build_shard_graph, schema)),
        num_shards,
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        vectors.where(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimension", size("embedding"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        flatten_list_array(table["embedding"])[0]
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _rescale_to_float32(
    vectors: np.ndarray, reference_vectors: np.ndarray
) -> np.ndarray:
    """Convert vectors to float32 for graph traversal, scaling them to keep squared distances within float32 range."""
    scale = np.median(np.abs(reference_vectors).max(axis=1))
    return np.clip(vectors / scale, -1e15, 1e15).astype(np.float32)


def _search_shard(shard: pa.Table, queries: pa.Table, k: int, width: int) -> pa.Table:
    if not len(shard) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    vec_ids = np.asarray(shard["vec_id"])
    offsets = sizes_to_offsets(np.bincount(shard["node"]))
    nodes = shard.take(offsets[:-1])
    vectors = _to_embedding_matrix(nodes)
    entry_points = np.flatnonzero(nodes["is_entry"])
    edges = np.pad(
        flatten_list_array(nodes["edges"])[0].reshape(len(nodes), -1),
        ((0, 1), (0, 0)),
        constant_values=-1,
    )
    scaled_vectors = _rescale_to_float32(vectors, vectors)
    results = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        query_batch = queries.slice(start, _QUERIES_PER_BATCH)
        query_vectors = _to_embedding_matrix(query_batch)
        beams, _ = beam_search(
            scaled_vectors,
            edges,
            entry_points,
            _rescale_to_float32(query_vectors, vectors),
            width,
        )
        query_idx = np.nonzero(beams >= 0)[0]
        node_ids = beams[beams >= 0]
        distances = np.sqrt(
            np.cumsum((vectors[node_ids] - query_vectors[query_idx]) ** 2, axis=1)[
                :, -1
            ]
        )
        rows_per_node = np.minimum(np.diff(offsets)[node_ids], k + 1)
        query_ids = np.repeat(
            np.asarray(query_batch["vec_id"])[query_idx], rows_per_node
        )
        results.append(
            _select_top_k(
                query_ids,
                vec_ids[concat_ranges(offsets[node_ids], rows_per_node)],
                np.repeat(distances, rows_per_node),
                k,
            )
        )
    return pa.concat_tables(results)


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, distances: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((vec_ids, distances, query_ids))
    order = order[(vec_ids != query_ids)[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        [query_ids[order], vec_ids[order], distances[order]], schema=_RESULT_SCHEMA
    )
