"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

A shingle is `shingle_words` consecutive words, with A-Z lowercased. Its weight in a text is its term
frequency times 1 + ln((1 + rows) / (1 + document frequency)), computed exactly over all rows, so
boilerplate is downweighted. Signatures use improved consistent weighted sampling (Ioffe, ICDM
2010). Texts that share an LSH band are linked if their exact weighted Jaccard similarity meets the
threshold, and each connected component is a cluster.

The more duplicates a text has, the less its shingles weigh relative to those introduced by an edit. Texts
are therefore also hashed and compared with raw counts as weights, and linked if either weighting matches.

A text shorter than `shingle_words` is a single shingle. Null, empty and blank texts are equivalent. Identical
texts always share a cluster. A cluster's `class_id` is its minimum `doc_id`, or null if all its ids are null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, sha2, substring, unhex

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    flatten_list_array,
    hash_words,
    mix64,
    build_list_array,
    offsets_to_segment_ids,
    runs,
    concat_ranges,
)
from starloom.llm.blocks import (
    BLOCK_BYTES,
    aggregate_key_counts,
    build_shard_requests,
    count_docs_and_shards,
    pack_blocks,
    build_shard_responses,
    apply_shard_responses,
)
from starloom.llm.frames import (
    CheckpointFn,
    limit_arrow_batch_size,
    checkpoint_to_parquet,
    temporary_checkpoints,
    unwrap,
    coalesce_text,
    wrap,
)
from starloom.llm.linking import TILE_BYTES, cluster_bucket_members, assign_cluster_ids
from starloom.operators.dedupe import first_per_key

_ROUNDING_TOLERANCE = 1e-9
_TABLE_BITS = 12
_SHINGLES_PER_BATCH = 512
_WEIGHTED_SET_SCHEMA = """digest binary,
    item struct<keys:array<long>, weights:array<float>, total:double, counts:array<float>, length:double>"""
# For each weighting scheme, the item fields that hold the shared shingle weights and the total weight.
_WEIGHTINGS = (("weights", "total"), ("counts", "length"))


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-deduplication settings. The defaults give an LSH false negative rate of 1 in 14,000 at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    block_bytes: int = BLOCK_BYTES
    tile_bytes: int = TILE_BYTES

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `class_id`. Other columns are ignored; empty input produces empty output."""
        return self._classify(docs).select("doc_id", "class_id")

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per cluster, keeping all columns of the row whose `doc_id` equals its `class_id`.

        If several rows have that id, the text digest breaks the tie.
        """
        candidates = self._classify(docs).where("doc_id <=> class_id")
        canonical_digests = first_per_key(candidates, ["class_key"], ["digest"]).select(
            "digest"
        )
        distinct_docs = first_per_key(
            wrap(docs, digest=_compute_text_digest()),
            ["digest"],
            ["row.doc_id NULLS LAST"],
        )
        return unwrap(distinct_docs.join(canonical_digests, "digest", "left_semi"))

    def _classify(self, docs: DataFrame) -> DataFrame:
        limit_arrow_batch_size(docs.sparkSession)
        docs = docs.select("doc_id", _compute_text_digest().alias("digest"), "text")
        with temporary_checkpoints(docs.sparkSession) as checkpoint:
            weighted_sets = self._weighted_sets(docs.drop("doc_id"), checkpoint)
            compute_signatures = partial(
                _compute_band_signatures, self.threshold, self.bands, self.band_samples
            )
            members = weighted_sets.mapInArrow(
                compute_signatures, "node long, size long, slack double, bucket long"
            )
            matcher_factory = partial(_build_jaccard_matcher, self.threshold)
            components = cluster_bucket_members(
                weighted_sets.drop("digest"),
                checkpoint(members),
                matcher_factory,
                checkpoint,
                self.tile_bytes,
            )
            return checkpoint_to_parquet(
                assign_cluster_ids(
                    checkpoint(docs.drop("text")), weighted_sets, components, "digest"
                )
            )

    def _weighted_sets(
        self, docs: DataFrame, checkpoint_result: CheckpointFn
    ) -> DataFrame:
        """Return the shared shingles and total weight of each distinct text that could have a near duplicate.

        A shingle unique to one row never appears in an intersection, so only its weight is needed. Texts
        with too much unique weight under both weightings cannot match anything and are dropped.
        """
        (num_docs, num_shards), shingle_words = (
            count_docs_and_shards(docs, self.block_bytes),
            self.shingle_words,
        )

        def count_doc_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            keys, _, shingle_idx, _ = _count_shingles(texts, shingle_words)
            return keys, np.bincount(shingle_idx)

        def aggregate_frequencies(requests: pa.Table) -> pa.Table:
            _, totals, key_idx = aggregate_key_counts(requests)
            return build_shard_responses(requests, frequencies=totals[key_idx])

        with temporary_checkpoints(docs.sparkSession) as checkpoint:
            blocks = checkpoint(pack_blocks(docs, self.block_bytes))
            requests = build_shard_requests(
                blocks, count_doc_frequencies, num_shards
            ).groupBy("shard")
            responses = checkpoint(
                requests.applyInArrow(
                    aggregate_frequencies,
                    "block long, shard long, frequencies array<long>",
                )
            )
            compute_weights = partial(
                _compute_shingle_weights, self.threshold, shingle_words, num_docs
            )
            weighted_sets = apply_shard_responses(
                blocks, responses, compute_weights, _WEIGHTED_SET_SCHEMA
            ).dropDuplicates(["digest"])
            return checkpoint_result(
                weighted_sets.withColumn("node", monotonically_increasing_id())
            )


class WeightedMinHashSampler:
    """Draws samples whose collision probability for two weighted sets equals their weighted Jaccard similarity.

    An element's random values come from precomputed tables, each indexed by different bits of its hashed key.
    """

    def __init__(self, num_samples: int):
        shape = (5, 1 << _TABLE_BITS, num_samples)
        uniform = (
            (
                mix64(np.arange(1, np.prod(shape) + 1, dtype=np.uint64) * GOLDEN_GAMMA)
                >> 12
            )
            + 0.5
        ) / (1 << 52)
        shift, *draws = uniform.reshape(shape)
        step_size, exponential_a, exponential_b = -np.log(
            [draws[0] * draws[1], draws[2], draws[3]]
        )
        self._tables = np.array(
            [shift, step_size, exponential_a, exponential_b], np.float32
        )

    def sample(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected element and its quantized log weight."""
        sample_idx = np.arange(self._tables.shape[2])
        min_ranks = np.full(len(sample_idx), np.inf)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            batch_slice = slice(start, start + _SHINGLES_PER_BATCH)
            shift, step_size, exponential_a, exponential_b = (
                table[keys[batch_slice] >> (table_idx * _TABLE_BITS) & (len(table) - 1)]
                for table_idx, table in enumerate(self._tables)
            )
            quantized = np.floor(
                np.log(weights[batch_slice], dtype=np.float32)[:, None] / step_size
                + shift
            )
            ranks = np.log(exponential_a + exponential_b) - step_size * (
                quantized - shift + 1
            )
            min_idx = ranks.argmin(axis=0)
            hashes = (
                keys[batch_slice][min_idx]
                + quantized[min_idx, sample_idx].astype(np.int64).view(np.uint64)
                * GOLDEN_GAMMA
            )
            signature = np.where(
                ranks[min_idx, sample_idx] < min_ranks, hashes, signature
            )
            min_ranks = np.minimum(min_ranks, ranks[min_idx, sample_idx])
        return signature


def _compute_text_digest() -> Column:
    return substring(unhex(sha2(coalesce_text(), 256)), 1, 16)


def _count_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct shingle keys, then text indices, shingle indices and counts ordered by text and key."""
    word_hashes, offsets = hash_words(texts)
    padding = np.maximum(shingle_words - np.diff(offsets), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    offsets = offsets + sizes_to_offsets(padding)
    rolling_hashes = np.zeros(len(word_hashes) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
    shingles_per_text = np.diff(offsets) - shingle_words + 1
    keys, shingle_idx = np.unique(
        mix64(rolling_hashes[concat_ranges(offsets[:-1], shingles_per_text)]),
        return_inverse=True,
    )
    packed_pairs, counts = np.unique(
        offsets_to_segment_ids(sizes_to_offsets(shingles_per_text)) << 32 | shingle_idx,
        return_counts=True,
    )
    return keys, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts


def _compute_shingle_weights(
    threshold: float,
    shingle_words: int,
    rows: int,
    block: pa.RecordBatch,
    frequencies: np.ndarray,
) -> pa.RecordBatch:
    keys, text_idx, shingle_idx, counts = _count_shingles(block["text"], shingle_words)
    # Normalize IDF to 1 for shingles unique to one row, so both weightings use the same scale.
    idf = (1 + np.log((1 + rows) / (1 + frequencies))) / (1 + np.log((1 + rows) / 2))
    weightings = [
        (counts * idf[shingle_idx]).astype(np.float32),
        counts.astype(np.float32),
    ]
    is_shared = (frequencies > 1)[shingle_idx]
    # A text's shared fraction by TF-IDF never exceeds its shared fraction by count, so filtering on counts is enough.
    is_candidate = np.bincount(text_idx, counts * is_shared) >= (
        threshold - _ROUNDING_TOLERANCE
    ) * np.bincount(text_idx, counts)
    keep_mask = is_shared & is_candidate[text_idx]
    offsets = sizes_to_offsets(
        np.bincount(text_idx[keep_mask], minlength=len(block))[is_candidate]
    )
    fields = {"keys": build_list_array(keys[shingle_idx[keep_mask]], offsets)}
    for (weights_field, total_field), weights in zip(_WEIGHTINGS, weightings):
        fields |= {
            weights_field: build_list_array(weights[keep_mask], offsets),
            total_field: np.bincount(text_idx, weights)[is_candidate],
        }
    items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.record_batch(
        {"digest": block["digest"].filter(is_candidate), "item": items}
    )


def _compute_band_signatures(
    threshold: float, bands: int, band_samples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit an LSH bucket per text, weighting and band. Unshared shingles are sampled as one element of summed weight."""
    sampler = WeightedMinHashSampler(bands * band_samples)
    position_salts = mix64(
        np.arange(1, len(_WEIGHTINGS) * bands * band_samples + 1, dtype=np.uint64)
    )
    for batch in batches:
        unshared_keys = np.frombuffer(b"".join(batch["digest"].to_pylist()), np.uint64)[
            ::2
        ]
        keys, offsets, weightings = _unpack_weighted_sets(batch["item"])
        signatures, slacks = [], []
        for weights, totals in weightings:
            shared_weights = np.bincount(
                offsets_to_segment_ids(offsets), weights, len(batch)
            )
            unshared_weights = np.maximum(totals - shared_weights, _ROUNDING_TOLERANCE)
            samples = [
                sampler.sample(
                    np.append(keys[start:end], key),
                    np.append(weights[start:end], weight),
                )
                for start, end, key, weight in zip(
                    offsets, offsets[1:], unshared_keys, unshared_weights
                )
            ]
            signatures.append(np.array(samples))
            # The intersection is at most half a pair's summed shared weights, and must reach t / (1 + t) of its summed totals.
            slacks.append(
                shared_weights / 2
                - totals * (threshold / (1 + threshold) - _ROUNDING_TOLERANCE)
            )
        size_bytes = 16 * np.diff(offsets) + 64
        slack = np.max(slacks, axis=0)
        nodes = pa.record_batch(
            {"node": batch["node"], "size": size_bytes, "slack": slack}
        )
        buckets = (
            mix64(np.hstack(signatures) + position_salts)
            .reshape(-1, band_samples)
            .sum(axis=1)
        )
        band_rows = nodes.take(
            np.repeat(np.arange(len(batch)), len(weightings) * bands)
        )
        yield band_rows.append_column("bucket", pa.array(buckets.view(np.int64)))


def _unpack_weighted_sets(
    items: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the flattened shingle keys, each text's offsets into them, and each weighting's weights and totals."""
    keys, offsets = flatten_list_array(items.field("keys"))
    weightings = [
        (
            flatten_list_array(items.field(weights_field))[0],
            np.asarray(items.field(total_field)),
        )
        for weights_field, total_field in _WEIGHTINGS
    ]
    return keys.view(np.uint64), offsets, weightings


def _build_jaccard_matcher(
    threshold: float, items: pa.StructArray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    keys, offsets, weightings = _unpack_weighted_sets(items)
    sizes = np.diff(offsets)

    def is_similar(left_row: int, right_rows: np.ndarray) -> np.ndarray:
        right_idx = concat_ranges(offsets[right_rows], sizes[right_rows])
        left_idx = offsets[left_row] + np.searchsorted(
            keys[offsets[left_row] : offsets[left_row + 1] - 1], keys[right_idx]
        )
        in_both = keys[left_idx] == keys[right_idx]
        starts = sizes_to_offsets(sizes[right_rows])[:-1]
        meets_threshold = np.zeros(len(right_rows), bool)
        for weights, totals in weightings:
            intersection = np.add.reduceat(
                np.minimum(weights[left_idx], weights[right_idx]) * in_both,
                starts,
                dtype=np.float64,
            )
            meets_threshold |= intersection >= (threshold - _ROUNDING_TOLERANCE) * (
                totals[left_row] + totals[right_rows] - intersection
            )
        return meets_threshold

    return lambda left_rows, right_rows: np.concatenate(
        [is_similar(left_rows[run.start], right_rows[run]) for run in runs(left_rows)]
    )
