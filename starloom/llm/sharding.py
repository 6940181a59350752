"""Deterministic shuffling into shards using a Feistel permutation of global row numbers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, to_json, xxhash64

from starloom.llm.arrays import GOLDEN_GAMMA, mix64
from starloom.llm.frames import add_row_numbers, unwrap, wrap

_ROUNDS = 8


@dataclass(frozen=True)
class ShufflePermutation:
    """An invertible mapping from row numbers in [0, `rows`) to (shard, slot), computed arithmetically."""

    rows: int
    shards: int
    seed: int = 0

    def locate(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shards = np.divmod(self._walk(row_numbers, backwards=False), self.shards)
        return shards, slots

    def number_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number for each (shard, slot) pair."""
        return self._walk(np.asarray(slots) * self.shards + shards, backwards=True)

    def _walk(self, values: np.ndarray, backwards: bool) -> np.ndarray:
        """Apply the Feistel cipher with cycle walking: re-encrypt until each value is back in range.

        The domain is the next power of four, less than four times the row count, so a value needs
        fewer than four passes on average.
        """
        values = np.array(values, ndmin=1).astype(np.uint64)
        if (values >= self.rows).any():
            raise ValueError(f"There are only {self.rows} rows")
        half_bits = max(1, ((self.rows - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        round_keys = mix64(
            np.arange(1, _ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + self.seed % (1 << 64)
        )
        pending = np.arange(len(values))
        while pending.size:
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys[::-1] if backwards else round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.rows]
        return values.view(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot` columns. Slots are contiguous per shard; shard sizes differ by at most 1.

    Rows are numbered by the `order_by` columns, nulls first, with ties broken by a hash of the whole
    row, so the result does not depend on partitioning. Exact duplicates each get their own position.
    Text length is not taken into account, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    content = struct("*")
    if "map<" in df.schema.simpleString():
        content = to_json(content)
    keyed_df = wrap(df, order=struct(*order_by), content=xxhash64(content))
    numbered_df, row_count = add_row_numbers(keyed_df, ["order", "content"])
    permutation = ShufflePermutation(row_count, num_shards, seed)

    @arrow_udf("shard int, slot long")
    def locate(row_numbers: pa.Array) -> pa.Array:
        shard, slot = permutation.locate(np.asarray(row_numbers))
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    sharded_df = numbered_df.withColumn("place", locate("number"))
    return unwrap(sharded_df, shard=col("place.shard"), slot=col("place.slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Within a shard, file name order follows slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
