"""An n-gram language model backed by a log-frequency Bloom filter (Talbot and Osborne, EMNLP 2007).

An n-gram's count c is quantized to the level 1 + floor(log2 c), and the n-gram is inserted once for
each level up to that. A lookup probes successive levels until one is missing. The filter can only
overestimate, so an n-gram's level is capped at the levels of the shorter n-grams it contains.

Text is tokenized on ASCII whitespace with A-Z lowercased, and an end token is appended, so a null
or empty text has one token. Every n-gram of every training row is counted, with no pruning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_list_array,
    hash_words,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)
from starloom.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    aggregate_key_counts,
    address,
    build_shard_requests,
    split_into_blocks,
    count_docs_and_shards,
    pack_blocks,
    build_shard_responses,
    apply_shard_responses,
    get_shard_ids,
)
from starloom.llm.frames import (
    limit_arrow_batch_size,
    checkpoint_to_parquet,
    temporary_checkpoints,
)

_BITS_PER_ENTRY, _HASHES = 10, 7
_START = 0x243F6A8885A308D2
_END = 0x13198A2E03707345
_SHARD_SCHEMA = "shard long, tokens long, n_words long, n_bytes long, bits binary, words binary, counts binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model, stored as one row per shard with that shard's Bloom filter and exact word counts."""

    table: DataFrame
    shards: int
    order: int
    tokens: int
    vocabulary: int
    size_bytes: int
    block_bytes: int

    def score(
        self, docs: DataFrame, smoothing: float = 8.0, broadcast_bytes: int = 1 << 28
    ) -> DataFrame:
        """Score each input row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

        `score` is the log10 probability of the whole text. It uses Witten-Bell interpolation,
        assuming that a context seen c times has `smoothing` * c^0.75 distinct successors.
        `base_score` is a baseline from an exact unigram model with add-one smoothing. Rows with
        null or duplicate ids are scored independently, and other columns are ignored.

        A model of up to `broadcast_bytes` is broadcast to avoid shuffling the texts. A larger one
        stays sharded, and lookup requests are shuffled to it. The scores are the same either way.
        """
        limit_arrow_batch_size(docs.sparkSession)
        docs = docs.select(col("doc_id").cast("long"), "text")
        scorer = _Scorer(self.order, self.tokens + self.vocabulary + 1, smoothing)
        if self.size_bytes <= broadcast_bytes:
            return self._score_in_place(docs, scorer)
        return self._score_by_shard(docs, scorer)

    def _score_in_place(self, docs: DataFrame, scorer: _Scorer) -> DataFrame:
        shard_sizes = self.table.select("shard", "n_words", "n_bytes").toArrow()
        ngram_counts = _NgramCounts.gather(
            self.shards, shard_sizes, self.table.toLocalIterator()
        )
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(vars(ngram_counts))
        block_bytes = self.block_bytes

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in split_into_blocks(batches, block_bytes // 4):
                ngrams = _BlockNgrams.of(block["text"], scorer.order)
                yield scorer.score(
                    block["doc_id"],
                    ngrams,
                    **_NgramCounts(**broadcast_counts.value).look_up(ngrams.keys),
                )

        return docs.mapInArrow(score_partition, _SCORE_SCHEMA)

    def _score_by_shard(self, docs: DataFrame, scorer: _Scorer) -> DataFrame:
        num_shards = self.shards

        def look_up_in_shard(messages: pa.Table, shard: pa.Table) -> pa.Table:
            keys = flatten_list_array(messages["keys"])[0].view(np.uint64)
            local_shard = shard.set_column(0, "shard", pa.repeat(0, len(shard)))
            return build_shard_responses(
                messages,
                **_NgramCounts.gather(1, local_shard, local_shard.to_pylist()).look_up(
                    keys
                ),
            )

        def score_block(
            block: pa.RecordBatch, **lookup_results: np.ndarray
        ) -> pa.RecordBatch:
            return scorer.score(
                block["doc_id"],
                _BlockNgrams.of(block["text"], scorer.order),
                **lookup_results,
            )

        with temporary_checkpoints(docs.sparkSession) as checkpoint:
            packed_blocks = checkpoint(pack_blocks(docs, self.block_bytes))
            responses = (
                build_shard_requests(
                    packed_blocks,
                    lambda texts: _count_ngrams(texts, scorer.order),
                    num_shards,
                )
                .groupBy("shard")
                .cogroup(self.table.groupBy("shard"))
                .applyInArrow(
                    look_up_in_shard,
                    "block long, shard long, levels array<byte>, exact array<long>",
                )
            )
            return checkpoint_to_parquet(
                apply_shard_responses(
                    packed_blocks, checkpoint(responses), score_block, _SCORE_SCHEMA
                )
            )


def train_language_model(
    docs: DataFrame, order: int = 2, block_bytes: int = BLOCK_BYTES
) -> LanguageModel:
    """Train a model by counting all n-grams of up to `order` tokens in `docs`. Empty input gives an empty model."""
    if order < 1:
        raise ValueError("The order is at least 1")
    limit_arrow_batch_size(docs.sparkSession)
    _, num_shards = count_docs_and_shards(docs, block_bytes)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, block_bytes):
            yield address(*_count_ngrams(block["text"], order), num_shards)

    messages = docs.select("text").mapInArrow(emit_partial_counts, MESSAGE_SCHEMA)
    table = checkpoint_to_parquet(
        messages.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    num_tokens, vocab_size, filter_bytes = (
        total or 0
        for total in table.groupBy().sum("tokens", "n_words", "n_bytes").first()
    )
    return LanguageModel(
        table,
        num_shards,
        order,
        num_tokens,
        vocab_size,
        filter_bytes + 16 * (vocab_size + num_shards),
        block_bytes,
    )


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each position for every order, along with each text's offsets.

    Each text begins with a start marker, which serves as context but is not a token. Only unigram
    tokens have odd keys.
    """
    word_hashes, offsets = hash_words(texts)
    ngrams = np.full((order, len(word_hashes) + 2 * len(texts)), _END, np.uint64)
    ngrams[0, np.arange(len(word_hashes)) + 2 * offsets_to_segment_ids(offsets) + 1] = (
        word_hashes | 1
    )
    offsets = offsets + 2 * np.arange(len(offsets))
    for context_length in range(order):
        if context_length:
            ngrams[context_length, 1:] = (
                mix64(ngrams[context_length - 1, :-1] * GOLDEN_GAMMA + ngrams[0, 1:])
                << 1
            )
        ngrams[context_length, offsets[:-1]] = _START + 2 * context_length
    return ngrams, offsets


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_hash_ngrams(texts, order)[0], return_counts=True)


def _build_shard(messages: pa.Table) -> pa.Table:
    keys, counts, _ = aggregate_key_counts(messages)
    levels = np.frexp(counts)[1].astype(np.int64)
    hashes = _hash_entries(
        np.repeat(keys, levels), concat_ranges(np.ones_like(levels), levels)
    )
    bits = np.zeros(-(-len(hashes) * _BITS_PER_ENTRY // 64) * 64, bool)
    for _ in range(_HASHES):
        hashes *= GOLDEN_GAMMA
        bits[(hashes >> 32) * len(bits) >> 32] = True
    is_word = keys & 1 == 1
    shard_row = {
        "shard": messages["shard"][0].as_py(),
        "tokens": counts[is_word].sum(),
        "n_words": is_word.sum(),
        "n_bytes": len(bits) // 8,
        "bits": np.packbits(bits, bitorder="little").tobytes(),
        "words": keys[is_word].tobytes(),
        "counts": counts[is_word].tobytes(),
    }
    return pa.Table.from_pylist([shard_row])


def _hash_entries(keys: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    return mix64(keys + np.array(levels, np.uint64, ndmin=1) * GOLDEN_GAMMA)


@dataclass(frozen=True)
class _NgramCounts:
    """Concatenated model shards: Bloom filter bits, per-shard bit offsets, and sorted word hashes with counts."""

    bits: np.ndarray
    first_bits: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def gather(
        cls, num_shards: int, shard_sizes: pa.Table, shard_rows: Iterable
    ) -> _NgramCounts:
        def compute_offsets(size_col: str) -> np.ndarray:
            return (
                np.bincount(
                    np.asarray(shard_sizes["shard"]) + 1,
                    shard_sizes[size_col],
                    num_shards + 1,
                )
                .cumsum()
                .astype(np.uint64)
            )

        byte_offsets = compute_offsets("n_bytes")
        word_offsets = compute_offsets("n_words")
        # Pad with a trailing zero so lookups for an empty shard or an unknown word stay in bounds.
        bits = np.zeros(byte_offsets[-1] + 1, np.uint8)
        words = np.zeros(word_offsets[-1] + 1, np.uint64)
        counts = np.zeros(word_offsets[-1] + 1, np.int64)
        columns = (
            ("bits", bits, byte_offsets),
            ("words", words, word_offsets),
            ("counts", counts, word_offsets),
        )
        for row in shard_rows:
            for name, buffer, offsets in columns:
                buffer[offsets[row["shard"]] : offsets[row["shard"] + 1]] = (
                    np.frombuffer(row[name], buffer.dtype)
                )
        return cls(bits, 8 * byte_offsets, words, counts)

    def look_up(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        exact_counts = np.zeros(len(keys), np.int64)
        word_indices = np.flatnonzero(keys & 1)
        positions = np.searchsorted(self.words[:-1], keys[word_indices])
        exact_counts[word_indices] = np.where(
            self.words[positions] == keys[word_indices], self.counts[positions], 0
        )
        levels = np.zeros(len(keys), np.int8)
        hit_indices = np.arange(len(keys))
        for level in count(1):
            hit_indices = hit_indices[self._probe(keys[hit_indices], level)]
            if not hit_indices.size:
                return {"levels": levels, "exact": exact_counts}
            levels[hit_indices] = level

    def _probe(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Return a boolean mask of the `keys` that the Bloom filter reports as present at `level`."""
        shard_ids = get_shard_ids(keys, len(self.first_bits) - 1)
        bit_offsets = self.first_bits[shard_ids]
        num_bits = np.diff(self.first_bits)[shard_ids]
        hashes = _hash_entries(keys, level)
        is_present = (num_bits > 0).view(np.uint8)
        for _ in range(_HASHES):
            hashes *= GOLDEN_GAMMA
            bit_indices = (bit_offsets + ((hashes >> 32) * num_bits >> 32)).view(
                np.int64
            )
            is_present &= self.bits[bit_indices >> 3] >> (
                bit_indices.astype(np.uint8) & 7
            )
        return is_present.view(bool)


@dataclass(frozen=True)
class _BlockNgrams:
    """A block's sorted distinct n-gram `keys`, with an index into them (`at`) for each order and end position."""

    keys: np.ndarray
    at: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _BlockNgrams:
        ngrams, offsets = _hash_ngrams(texts, order)
        keys, key_indices = np.unique(ngrams, return_inverse=True)
        return cls(keys, key_indices.reshape(ngrams.shape), offsets)


@dataclass(frozen=True)
class _Scorer:
    order: int
    add_one_total: int
    smoothing: float

    def score(
        self, ids: pa.Array, ngrams: _BlockNgrams, levels: np.ndarray, exact: np.ndarray
    ) -> pa.RecordBatch:
        # Dequantize each level to the mean of the counts that map to it.
        counts = np.append(0, 1.5 * 2.0 ** np.arange(127) - 0.5)
        successors = self.smoothing * np.maximum(counts, 1) ** 0.75
        level = levels[ngrams.at[0]]
        probability = np.minimum((counts[level] + 1) / self.add_one_total, 1)
        for key_indices in ngrams.at[1:]:
            context_level = np.roll(level, 1)
            level = np.minimum(levels[key_indices], np.minimum(level, context_level))
            probability = (counts[level] + successors[context_level] * probability) / (
                counts + successors
            )[context_level]

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            values[ngrams.bounds[:-1]] = 0
            return np.add.reduceat(values, ngrams.bounds[:-1])

        unigram_counts = exact[ngrams.at[0]]
        return pa.record_batch(
            {
                "doc_id": ids,
                "n_tokens": np.diff(ngrams.bounds) - 1,
                "n_known": sum_per_doc(np.minimum(unigram_counts, 1)),
                "base_score": sum_per_doc(
                    np.log10((unigram_counts + 1) / self.add_one_total)
                ),
                "score": sum_per_doc(np.log10(probability)),
            }
        )
