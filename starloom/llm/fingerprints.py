"""Text fingerprints that are robust to character insertions, deletions and substitutions.

Based on the CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016). A random walk emits the
current character, then advances or stays according to a random bit that depends only on the step
and that character. Walks over two texts tend to realign soon after an edit, so a small edit
distance maps to a small Hamming distance. As in EmbedJoin (Zhang and Zhang, KDD 2017), sampled
steps from several walks form locality-sensitive hashing (LSH) bands that generate candidate pairs,
which are then verified by edit distance on the full texts.

A fingerprint is 192 hexadecimal digits: three walks over the whole text, with one bit for each of
256 uniformly sampled steps per walk. Null is treated as an empty string. Identical texts have
identical fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    conv,
    count,
    count_if,
    explode,
    floor,
    lag,
    least,
    length,
    levenshtein,
    lit,
    log1p,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    unhex,
    when,
    xxhash64,
)

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    build_list_array,
    slice_by_size,
    iter_text_chunks,
)
from starloom.llm.edits import build_edit_distance_matcher
from starloom.llm.frames import (
    CheckpointFn,
    limit_arrow_batch_size,
    checkpoint_to_parquet,
    temporary_checkpoints,
    coalesce_text,
)
from starloom.llm.linking import cluster_bucket_members, assign_cluster_ids
from starloom.operators.dedupe import first_per_key
from starloom.operators.skew import prepare_for_skew_join

_WALK_KEYS = (0x6487, 0xB7E1, 0x9E37)
_SAMPLES_PER_WALK = 256
_FINGERPRINT_HEX_DIGITS = len(_WALK_KEYS) * _SAMPLES_PER_WALK // 4
_CHARS_PER_BATCH = 1 << 22
_BLOCK_BITS = 6
_BLOCK_CHARS = 1 << _BLOCK_BITS
_BAND_WALK_KEYS = (*_WALK_KEYS, 0x6A09, 0xBB67, 0x3C6F)
_BANDS_PER_WALK = 6
_NUM_BANDS = 2 * len(_BAND_WALK_KEYS) * _BANDS_PER_WALK
_BAND_CHARS = 20
_TEXT_PASSES = 3


def fingerprint(text: Column | str) -> Column:
    """Compute a fixed-size fingerprint for a text of any length."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf("string")
    def embed(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hex_str
                for chunk in iter_text_chunks(texts, 1 << 24)
                for hex_str in _compute_fingerprints(chunk)
            ],
            pa.string(),
        )

    return embed(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of steps (0 to 1) on which two fingerprints agree, using their best-matching walk."""

    def hamming_distance_at(offset: int) -> Column:
        left_bits, right_bits = (
            conv(substring(side, offset + 1, 16), 16, -10).cast("long")
            for side in (left, right)
        )
        return bit_count(left_bits.bitwiseXOR(right_bits))

    walk_digits = _SAMPLES_PER_WALK // 4
    distances = [
        sum(map(hamming_distance_at, range(i, i + walk_digits, 16)))
        for i in range(0, _FINGERPRINT_HEX_DIGITS, walk_digits)
    ]
    min_distance = least(*distances)
    return when(2 * min_distance > _SAMPLES_PER_WALK, 0.0).otherwise(
        1 - 2 * min_distance / _SAMPLES_PER_WALK
    )


def text_digest() -> Column:
    """Return the binary MD5 digest of the `text` column, treating null as an empty string."""
    return unhex(md5(coalesce_text()))


def cluster_by_fingerprint(docs: DataFrame, max_edit_ratio: float = 0.1) -> DataFrame:
    """Cluster near-duplicate documents by edit distance.

    For each input row of `doc_id` and `text`, returns `doc_id`, the text's `digest` and `class_id`,
    the minimum id in its cluster. Other columns are ignored, and empty input gives empty output.

    Two texts match if their edit distance is at most `max_edit_ratio` times the longer one's length.
    The walks only generate candidates for verification, so there are no false positives, but a
    match may be missed by chance. Walks run from both ends, and each band hashes a few characters
    starting at a sampled step. A pair is therefore a candidate if any walk is aligned at any sampled
    step, regardless of alignment elsewhere or of how many texts share that band.
    """
    if not 0 <= max_edit_ratio < 1:
        raise ValueError("The share of edits is at least 0 and below 1")
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(
        "doc_id", coalesce_text().alias("text"), text_digest().alias("digest")
    )

    @arrow_udf("array<long>")
    def compute_bands(texts: pa.Array) -> pa.Array:
        band_keys = np.concatenate(
            [_compute_lsh_bands(chunk) for chunk in iter_text_chunks(texts, 1 << 24)]
        )
        return build_list_array(
            band_keys.ravel(), np.arange(len(texts) + 1) * _NUM_BANDS
        )

    with temporary_checkpoints(docs.sparkSession) as checkpoint:
        with temporary_checkpoints(docs.sparkSession) as checkpoint_bands:
            size_cols = length("text").alias("chars"), octet_length("text").alias(
                "size"
            )
            banded_docs = docs.select(
                "doc_id", "digest", *size_cols, compute_bands("text").alias("bands")
            )
            banded_docs = checkpoint_bands(
                banded_docs.withColumn("node", monotonically_increasing_id())
            )
            doc_digests = checkpoint(banded_docs.select("doc_id", "digest"))
            nodes = checkpoint(
                banded_docs.groupBy("digest").agg(F.min("node").alias("node"))
            )
            distinct_docs = banded_docs.join(
                nodes.hint("shuffle_hash"), "node", "left_semi"
            )
            members = checkpoint(
                _find_shared_bands(distinct_docs, max_edit_ratio, checkpoint_bands)
            )
        node_texts = _join_node_texts(
            docs, checkpoint(nodes.join(members, "node", "left_semi")), checkpoint
        )
        components = cluster_bucket_members(
            node_texts,
            members,
            lambda texts: build_edit_distance_matcher(
                texts.to_pylist(), max_edit_ratio
            ),
            checkpoint,
        )
        clustered_docs = assign_cluster_ids(doc_digests, nodes, components, "digest")
        return checkpoint_to_parquet(
            clustered_docs.select("doc_id", "digest", "class_id")
        )


def count_edits(docs: DataFrame, clusters: DataFrame, max_edits: int) -> DataFrame:
    """Compute `edits`, the exact Levenshtein distance from each document to its cluster representative.

    Representatives themselves are excluded. Distances above `max_edits` are reported as -1. For
    duplicate ids, the lexicographically smallest text is used.
    """
    texts = prepare_for_skew_join(
        docs.groupBy("doc_id").agg(F.min(coalesce_text()).alias("text"))
    )
    return (
        clusters.select("doc_id", "class_id")
        .where("doc_id != class_id")
        .join(texts, "doc_id")
        .join(texts.toDF("class_id", "first_text"), "class_id")
        .select(
            "doc_id",
            "class_id",
            levenshtein("text", "first_text", max_edits).alias("edits"),
        )
    )


def _find_shared_bands(
    banded_docs: DataFrame, max_edit_ratio: float, checkpoint: CheckpointFn
) -> DataFrame:
    """Return bucket memberships for the LSH bands shared by at least two texts.

    A band is split into separate buckets wherever a gap in text lengths exceeds the allowed edit
    distance. This never separates texts that could match, and all texts in a bucket are compared.
    """
    members = banded_docs.select(
        "node", "size", "chars", explode("bands").alias("band")
    )
    shared_bands = checkpoint(
        members.groupBy("band").count().where("count > 1").select("band")
    )
    members = checkpoint(
        members.join(shared_bands.hint("shuffle_hash"), "band", "left_semi")
    )
    # Bin lengths in steps of about 2% so window partitions stay small even for heavily skewed bands.
    members = members.withColumn("cell", floor(50 * log1p("chars")))
    length_window = Window.partitionBy("band").orderBy("cell")
    is_after_gap = (
        col("shortest") - lag("longest").over(length_window)
        > max_edit_ratio * col("shortest") + 1
    )
    length_bins = (
        members.groupBy("band", "cell")
        .agg(
            F.min("chars").alias("shortest"),
            F.max("chars").alias("longest"),
            count("*").alias("texts"),
        )
        .withColumn("after_gap", is_after_gap)
        .withColumn("gaps", count_if("after_gap").over(length_window))
        .withColumn("texts", F.sum("texts").over(Window.partitionBy("band", "gaps")))
        .where("texts > 1")
        .select("band", "cell", xxhash64("band", "gaps").alias("bucket"))
    )
    members = members.join(length_bins.hint("shuffle_hash"), ["band", "cell"])
    return members.select("bucket", "node", "size", lit(0.0).alias("slack"))


def _join_node_texts(
    docs: DataFrame, nodes: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Join each `node` to its text as `item`, shuffling the corpus in several passes to limit disk usage."""

    def run_join_pass(pass_index: int) -> DataFrame:
        in_pass = pmod(xxhash64("text"), _TEXT_PASSES) == pass_index
        texts = first_per_key(
            docs.where(in_pass).select("digest", "text"), ["digest"], []
        )
        # The node table grows with the corpus, so never broadcast it.
        return checkpoint(
            texts.join(nodes.hint("shuffle_hash"), "digest").select(
                "node", col("text").alias("item")
            )
        )

    return reduce(DataFrame.union, map(run_join_pass, range(_TEXT_PASSES)))


def _compute_fingerprints(texts: pa.Array) -> list[str]:
    fingerprints = [""] * len(texts)
    for row_indices, batch in _batch_by_length(texts):
        for row_index, bits in zip(row_indices, _sample_fingerprint_bits(batch)):
            fingerprints[row_index] = bits.tobytes().hex()
    return fingerprints


def _compute_lsh_bands(texts: pa.Array) -> np.ndarray:
    """Compute LSH band keys. Half use the reversed text, since walks rarely realign after a long insertion."""
    band_keys = np.empty((len(texts), _NUM_BANDS), np.uint64)
    for row_indices, batch in _batch_by_length(texts):
        bidirectional_batch = [
            sequence for symbols in batch for sequence in (symbols, symbols[::-1])
        ]
        band_keys[row_indices] = _compute_band_keys(bidirectional_batch).reshape(
            len(batch), -1
        )
    band_keys[:, _NUM_BANDS // 2 :] = ~band_keys[:, _NUM_BANDS // 2 :]
    return band_keys


def _batch_by_length(texts: pa.Array) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield batches of row indices and symbol arrays, longest first, so walks can be vectorized across a batch."""
    symbols = [_hash_code_points(text or "") for text in texts.to_pylist()]
    row_indices = sorted(range(len(texts)), key=lambda i: -len(symbols[i]))
    for batch_slice in slice_by_size(
        np.array([len(symbols[i]) + 8 * _SAMPLES_PER_WALK for i in row_indices]),
        _CHARS_PER_BATCH,
    ):
        yield row_indices[batch_slice], [symbols[i] for i in row_indices[batch_slice]]


def _hash_code_points(text: str) -> np.ndarray:
    """Hash each code point to 16 bits. An empty string maps to a single sentinel symbol."""
    code_points = np.frombuffer(text.encode("utf-32-le") or b"\xff" * 4, np.uint32)
    return ((code_points + 2) * (GOLDEN_GAMMA >> 32) >> 16).astype(np.uint16)


def _walk(
    batch: list[np.ndarray], walk_keys: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the step, modulo 2**16, at which each random walk advances past each character.

    Returns these exit steps (one column per walk and text block), the column index of each walk
    and block, and each text's block offsets.

    All random bits come from one circular buffer, which each character reads at its own offset.
    The number of steps spent on a character is then the distance to the next set bit, which takes
    a single lookup instead of one per step.
    """
    bit_indices = np.arange(1 << 16)
    set_bits = np.flatnonzero(
        np.tile(mix64(bit_indices.view(np.uint64) + GOLDEN_GAMMA) & 1, 2)
    )
    steps_to_advance = (
        set_bits[np.searchsorted(set_bits, bit_indices)] - bit_indices + 1
    ).astype(np.uint16)
    block_counts = np.array([-(-len(symbols) // _BLOCK_CHARS) for symbols in batch])
    block_offsets = sizes_to_offsets(block_counts)
    symbol_blocks = np.zeros((block_offsets[-1], _BLOCK_CHARS), np.uint16)
    for first_block, symbols in zip(block_offsets, batch):
        symbol_blocks[first_block:].ravel()[: len(symbols)] = symbols
    exit_steps = np.empty(
        (_BLOCK_CHARS, len(walk_keys) * len(symbol_blocks)), np.uint16
    )
    column_ids = np.empty((len(walk_keys), len(symbol_blocks)), np.int64)
    next_column = 0
    multipliers = np.array(walk_keys, np.uint16)[:, None]
    step = np.zeros(len(walk_keys) * len(batch), np.uint16)
    for block_index in range(block_counts[0]):
        block_ids = (
            block_offsets[: np.count_nonzero(block_counts > block_index)] + block_index
        )
        step = step.reshape(len(walk_keys), -1)[:, : len(block_ids)].ravel()
        bit_offsets = (
            np.ascontiguousarray(symbol_blocks[block_ids].T)[:, None] * multipliers
        ).reshape(_BLOCK_CHARS, -1)
        for offsets, out in zip(
            bit_offsets, exit_steps[:, next_column : next_column + len(step)]
        ):
            step = np.add(step, steps_to_advance.take(step + offsets, mode="wrap"), out)
        column_ids[:, block_ids] = np.arange(
            next_column, next_column + len(step)
        ).reshape(len(walk_keys), -1)
        next_column += len(step)
    return exit_steps, column_ids, block_offsets


def _sample_walk_positions(
    batch: list[np.ndarray], walk_keys: tuple[int, ...], num_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled step and the character position at that step, for each text, walk and sample.

    Steps are drawn by jump consistent hashing, so each is uniform over the walk, and walks of nearly
    the same length draw nearly the same steps.
    """
    exit_steps, column_ids, block_offsets = _walk(batch, walk_keys)
    block_exit_steps = exit_steps[-1, column_ids]
    entry_steps = np.roll(block_exit_steps, 1, axis=1)
    entry_steps[:, block_offsets[:-1]] = 0
    # Concatenate all walks so a single searchsorted call finds the block of every sample.
    step_offsets = sizes_to_offsets((block_exit_steps - entry_steps).ravel())
    first_block = block_offsets[:-1, None] + block_offsets[-1] * np.arange(
        len(walk_keys)
    )
    full_blocks, remainder = np.divmod(
        [[len(symbols) - 1] for symbols in batch], _BLOCK_CHARS
    )
    last_block = first_block + full_blocks
    walk_lengths = (
        step_offsets[last_block]
        - step_offsets[first_block]
        + (
            exit_steps[remainder, column_ids.take(last_block)]
            - entry_steps.take(last_block)
        )
    )
    uniform_draws = (
        (
            mix64(np.arange(1, 64 * num_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            >> 12
        )
        + 0.5
    ) / (1 << 52)
    jumps = np.zeros((65, num_samples))
    for i, draw in enumerate(uniform_draws.reshape(64, num_samples)):
        jumps[i + 1] = np.floor((jumps[i] + 1) / draw)
    steps = np.stack(
        [
            sample_jumps[np.searchsorted(sample_jumps, walk_lengths) - 1]
            for sample_jumps in jumps.T
        ],
        axis=2,
    ).astype(np.int64)
    block_ids = (
        step_offsets.searchsorted(steps + step_offsets[first_block][..., None], "right")
        - 1
    )
    flat_indices = column_ids.take(block_ids)
    entry_steps = entry_steps.take(block_ids)
    steps_in_block = steps.astype(np.uint16) - entry_steps
    for bit in reversed(range(_BLOCK_BITS)):
        flat_indices += (
            exit_steps[(1 << bit) - 1 :].take(flat_indices) - entry_steps
            <= steps_in_block
        ) * (column_ids.size << bit)
    return (
        steps,
        (block_ids - first_block[..., None]) * _BLOCK_CHARS
        + flat_indices // column_ids.size,
    )


def _compute_band_keys(batch: list[np.ndarray]) -> np.ndarray:
    """Hash each sampled step with the shingle at its position, giving one key per text, walk and sample."""
    steps, positions = _sample_walk_positions(batch, _BAND_WALK_KEYS, _BANDS_PER_WALK)
    shingles = [
        symbols.take(pos[..., None] + np.arange(_BAND_CHARS), mode="clip")
        for symbols, pos in zip(batch, positions)
    ]
    band_keys = mix64(
        (steps * _NUM_BANDS + np.arange(steps[0].size).reshape(steps[0].shape)).view(
            np.uint64
        )
    )
    for packed_symbols in np.moveaxis(np.array(shingles).view(np.uint64), -1, 0):
        band_keys = mix64(band_keys + packed_symbols)
    return band_keys.reshape(len(batch), -1)


def _sample_fingerprint_bits(batch: list[np.ndarray]) -> np.ndarray:
    """Hash each sampled step with its character, giving one packed bit per text, walk and sample."""
    steps, positions = _sample_walk_positions(batch, _WALK_KEYS, _SAMPLES_PER_WALK)
    sampled_symbols = [symbols[pos] for symbols, pos in zip(batch, positions)]
    samples = (
        (steps << 16 | np.array(sampled_symbols))
        .reshape(len(batch), -1)
        .view(np.uint64)
    )
    return np.packbits(
        mix64(samples + np.arange(samples.shape[1], dtype=np.uint64) * GOLDEN_GAMMA)
        >> 63
        == 1,
        axis=1,
    )
