"""Vectorized corpus-wide counts and lookups of hashed n-grams.

One row per n-gram would shuffle several times the corpus size. Instead, each block of a few megabytes
of text sends one row of distinct keys to each shard of the hash space, and the shard responds with one
value per key, in the same order. Even a hot key is sent only once per block, and there are as many
shards as blocks, so neither block size nor shard size grows with corpus size or skew.

Each key costs about nine bytes of shuffle as long as rows hold many keys. Rows get shorter as the shard
count grows, and at terabyte scale the cost becomes one row per distinct key in each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, octet_length

from starloom.llm.arrays import (
    sizes_to_offsets,
    flatten_list_array,
    build_list_array,
    slice_by_size,
)

BLOCK_BYTES = 1 << 22
MESSAGE_SCHEMA = "shard long, keys array<long>, counts array<int>"

KeyCounter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_docs_and_shards(docs: DataFrame, block_bytes: int) -> tuple[int, int]:
    """Return the document count and the number of shards needed for their keys."""
    num_docs, total_bytes = docs.select(count("*"), F.sum(octet_length("text"))).first()
    return num_docs, (num_docs + (total_bytes or 0)) // block_bytes + 1


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign keys to shards by splitting the unsigned key space into equal ranges."""
    return ((keys >> 32) * num_shards >> 32).view(np.int64)


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in slice_by_size(
            np.asarray(pc.binary_length(batch["text"]).fill_null(0)), block_bytes
        ):
            yield batch[block_slice]


def address(keys: np.ndarray, counts: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Partition a block's sorted distinct keys and their counts into one `MESSAGE_SCHEMA` row per shard."""
    shard_ids = get_shard_ids(keys, num_shards)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
    list_columns = {
        "keys": build_list_array(keys, offsets),
        "counts": build_list_array(counts.astype(np.int32), offsets),
    }
    return pa.record_batch({"shard": shard_ids[offsets[:-1]], **list_columns})


def aggregate_key_counts(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct keys, their total counts, and each input key's index among them."""
    keys, inverse = np.unique(
        flatten_list_array(messages["keys"])[0].view(np.uint64), return_inverse=True
    )
    return (
        keys,
        np.bincount(inverse, flatten_list_array(messages["counts"])[0]).astype(
            np.int64
        ),
        inverse,
    )


def pack_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Serialize `docs` into one compressed row per `block`.

    Callers must materialize the result, because responses are joined back on the generated block IDs.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for block in split_into_blocks(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write(block)
            yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})

    return docs.mapInArrow(serialize_blocks, "packed binary").withColumn(
        "block", monotonically_increasing_id()
    )


def build_shard_requests(
    blocks: DataFrame, count_keys: KeyCounter, num_shards: int
) -> DataFrame:
    """Build the `MESSAGE_SCHEMA` rows for all blocks, each tagged with the `block` to respond to."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, block_id in zip(batch["packed"], batch["block"]):
                messages = address(
                    *count_keys(_unpack_block(packed)["text"]), num_shards
                )
                yield messages.append_column(
                    "block", pa.repeat(block_id, len(messages))
                )

    return blocks.mapInArrow(build_requests, f"{MESSAGE_SCHEMA}, block long")


def build_shard_responses(messages: pa.Table, **values: np.ndarray) -> pa.Table:
    """Build one response row per message, with its `block`, `shard` and slice of each array in `values`."""
    offsets = sizes_to_offsets(np.asarray(pc.list_value_length(messages["keys"])))
    list_columns = {
        name: build_list_array(value, offsets) for name, value in values.items()
    }
    return pa.table(
        {"block": messages["block"], "shard": messages["shard"], **list_columns}
    )


def apply_shard_responses(
    blocks: DataFrame,
    responses: DataFrame,
    process_block: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `process_block` on each block's rows, passing the response values in key order as kwargs."""
    value_columns = responses.drop("block", "shard").columns

    def apply_responses(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        block_responses = block_responses.sort_by("shard")
        return pa.table(
            process_block(
                _unpack_block(block["packed"][0]),
                **{
                    name: flatten_list_array(block_responses[name])[0]
                    for name in value_columns
                },
            )
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply_responses, schema)
    )


def _unpack_block(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
