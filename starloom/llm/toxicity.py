"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No document is assumed to be non-toxic. The loss on negatives is estimated as the loss on all text
minus the loss on positives weighted by the class `prior`, clamped at zero. This is the non-negative
risk estimator of Kiryo, Niu, du Plessis and Sugiyama (NeurIPS 2017).

The model is linear in word stem counts. The unlabelled corpus is hash-partitioned into shards, each
shard trains a classifier against the same positives, and the weights are averaged. Every document
therefore contributes to training, and only sparse stem counts are shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    xxhash64,
)

from starloom.llm.arrays import (
    sizes_to_offsets,
    find_words,
    flatten_list_array,
    hash_spans,
    build_list_array,
    offsets_to_segment_ids,
    iter_text_chunks,
)
from starloom.llm.frames import (
    limit_arrow_batch_size,
    temporary_checkpoints,
    coalesce_text,
)

_STEM_BYTES = (4, 5, 6, 7, 8)
_SLICE_BYTES = 1 << 21
# Sentinel that no stem hashes to. Used to pad rows of stems and as the key for the total word count.
_ALL_WORDS_KEY = 0
_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 200, 0.2, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight for each of the hashed `stems`, followed by the bias."""

    stems: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score the whole text from 0 to 1; higher is more likely toxic. Null is treated as an empty string."""
        limit_arrow_batch_size(SparkSession.active())

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            matrices = [
                _SparseFeatures.of_texts(chunk, self.stems)
                for chunk in iter_text_chunks(texts, _SLICE_BYTES)
            ]
            return pa.array(
                np.concatenate([matrix.scores(self.weights) for matrix in matrices])
            )

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    toxic_labels: DataFrame,
    prior: float,
    max_positives: int = 5_000,
    max_stems: int = 4_096,
    shard_rows: int = 25_000,
) -> ToxicityModel:
    """Train on all `docs`, using those with a `doc_id` in `toxic_labels` as positives.

    `prior` is the fraction of toxic documents in `docs`. Positives are hash-sampled to at most
    `max_positives`, with one text per id, and the model has at most `max_stems` features. Null texts
    are treated as empty, null ids never match a label, and duplicate unlabelled rows all count. If
    there is no training signal, every text scores close to 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    docs = docs.select("doc_id", coalesce_text().alias("text"))
    sampled_ids = (
        toxic_labels.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_positives)
    )
    with temporary_checkpoints(spark) as checkpoint:
        toxic_docs = checkpoint(
            docs.join(broadcast(sampled_ids), "doc_id")
            .groupBy("doc_id")
            .agg(F.min("text").alias("text"))
        )
        stems, decay_factors = _select_stems(toxic_docs, docs, max_stems)
        if not len(stems) or not prior:
            return ToxicityModel(stems[:0], np.array([-10.0]))
        positives = spark.sparkContext.broadcast(
            _featurize(toxic_docs, stems).orderBy("key").toArrow()
        )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        examples = _SparseFeatures.of_table(positives.value), _SparseFeatures.of_table(
            shard
        )
        weights = _minimize_pu_risk(
            *examples, np.asarray(shard["count"]), prior, decay_factors
        )
        return pa.table({"feature": np.arange(len(weights)), "weight": weights})

    avg_weights = (
        _featurize(docs, stems)
        .groupBy(
            pmod("key", lit(math.ceil(docs.count() / shard_rows))).alias("shard"),
            "features",
            "values",
        )
        .agg(F.count("*").alias("count"), F.min("key").alias("key"))
        .groupBy("shard")
        .applyInArrow(train_shard, "feature long, weight double")
        .groupBy("feature")
        .agg(avg(col("weight").cast("decimal(20,12)")).cast("double").alias("weight"))
    )
    return ToxicityModel(
        stems, np.asarray(avg_weights.toArrow().sort_by("feature")["weight"])
    )


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse COO matrix with `rows` rows: entry i is `value[i]` at (`row[i]`, `feature[i]`)."""

    rows: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, stems: np.ndarray) -> _SparseFeatures:
        """Build stem counts normalised by sqrt(length), so chance matches in long texts do not accumulate."""
        word_stems, word_ids, offsets = _extract_stems(texts)
        stem_indices = _lookup_stem_indices(word_stems, stems)
        matches = np.flatnonzero((stem_indices >= 0).any(axis=1)[word_ids])
        row, feature, count = _count_pairs(
            np.searchsorted(offsets, matches, "right") - 1,
            stem_indices[word_ids[matches]],
        )
        return cls(
            len(texts), row, feature, count / np.sqrt(0.5 + np.diff(offsets)[row] / 100)
        )

    @classmethod
    def of_table(cls, table: pa.Table) -> _SparseFeatures:
        (feature, offsets), (value, _) = flatten_list_array(
            table["features"]
        ), flatten_list_array(table["values"])
        return cls(len(table), offsets_to_segment_ids(offsets), feature, value)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        margins = (
            np.bincount(self.row, self.value * weights[self.feature], self.rows)
            + weights[-1]
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def gradient(self, margin_gradients: np.ndarray, num_features: int) -> np.ndarray:
        """Return the loss gradient with respect to the stem weights, given per-row `margin_gradients`."""
        return np.bincount(
            self.feature, self.value * margin_gradients[self.row], num_features
        )


def _minimize_pu_risk(
    positives: _SparseFeatures,
    unlabelled: _SparseFeatures,
    sample_counts: np.ndarray,
    prior: float,
    decay_factors: np.ndarray,
) -> np.ndarray:
    """Minimize prior * E_toxic[-log score] + max(0, E_unlabelled[score] - prior * E_toxic[score]) with Adam.

    The negative-class loss is bounded, which limits the impact of toxic texts in the unlabelled set.
    Stem weights are non-negative, with weight decay scaled by `decay_factors`. The bias is fixed so
    that a text with no matching stems scores half the prior.
    """
    num_features = len(decay_factors)
    sample_weights = sample_counts / sample_counts.sum()
    positive_weight = prior / positives.rows
    weights = np.append(np.zeros(num_features), math.log(prior / (2 - prior)))
    first_moment = second_moment = 0.0
    for step in range(1, _STEPS + 1):
        positive_scores = positives.scores(weights)
        unlabelled_scores = unlabelled.scores(weights)
        gradient = positive_weight * (
            positives.gradient(positive_scores - 1, num_features)
            + _WEIGHT_DECAY * decay_factors * weights[:-1]
        )
        if sample_weights @ unlabelled_scores > positive_weight * positive_scores.sum():
            gradient += unlabelled.gradient(
                sample_weights * unlabelled_scores * (1 - unlabelled_scores),
                num_features,
            )
            gradient -= positives.gradient(
                positive_weight * positive_scores * (1 - positive_scores), num_features
            )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights[:-1] = np.maximum(
            weights[:-1] - _STEP_SIZE * (1 - step / _STEPS) * update, 0
        )
    return weights


def _select_stems(
    toxic_docs: DataFrame, docs: DataFrame, max_stems: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select stems overrepresented in toxic texts relative to the corpus, using a likelihood-ratio test.

    Also return a weight decay factor of at least 1 per stem, which grows as its significance nears
    chance level.
    """
    candidates = (
        toxic_docs.select("text")
        .distinct()
        .mapInArrow(_count_all_stems, "stem long, texts long, uses long")
        .groupBy("stem")
        .agg(F.sum("texts").alias("texts"), F.sum("uses").alias("uses"))
        .where("texts > 1")
        .orderBy(desc("uses"), "stem")
        .limit(64 * max_stems)
        .toArrow()
    )
    stems = np.asarray(candidates["stem"])
    observed = np.asarray(candidates["uses"])
    if not observed.any():
        return stems[:0], observed[:0]
    corpus_counts = _count_stems(docs, stems)
    expected = corpus_counts * (observed / corpus_counts)[stems == _ALL_WORDS_KEY]
    significance = (
        2
        * (observed * np.log(observed / expected) - observed + expected)
        / math.log(1 + len(stems))
    )
    selected = np.flatnonzero((observed > 2 * expected) & (significance > 1.2))
    selected = selected[np.argsort(-significance[selected], kind="stable")[:max_stems]]
    return stems[selected], np.maximum(3 / significance[selected], 1) ** 4


def _count_all_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            word_stems, word_ids, offsets = _extract_stems(texts)
            stems = np.union1d(word_stems, [_ALL_WORDS_KEY])
            stem_indices = np.where(
                word_stems == _ALL_WORDS_KEY, -1, np.searchsorted(stems, word_stems)
            )
            _, stem, count = _count_pairs(
                offsets_to_segment_ids(offsets), stem_indices[word_ids]
            )
            doc_freq, term_freq = (
                np.bincount(stem, weights, len(stems)).astype(np.int64)
                for weights in (None, count)
            )
            doc_freq[stems == _ALL_WORDS_KEY], term_freq[stems == _ALL_WORDS_KEY] = len(
                texts
            ), len(word_ids)
            yield pa.record_batch({"stem": stems, "texts": doc_freq, "uses": term_freq})


def _count_stems(docs: DataFrame, stems: np.ndarray) -> np.ndarray:
    """Count the occurrences of each of `stems` across all `docs`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_freq = np.zeros(len(stems), np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"], _SLICE_BYTES):
                word_stems, word_ids, _ = _extract_stems(texts)
                stem_indices = _lookup_stem_indices(word_stems, stems)
                np.add.at(
                    term_freq,
                    stem_indices[stem_indices >= 0],
                    np.bincount(word_ids)[np.nonzero(stem_indices >= 0)[0]],
                )
                term_freq[stems == _ALL_WORDS_KEY] += len(word_ids)
        yield pa.record_batch(
            {"number": np.flatnonzero(term_freq), "uses": term_freq[term_freq > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_partition, "number long, uses long")
        .groupBy("number")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(*map(np.asarray, totals.columns), len(stems))


def _featurize(docs: DataFrame, stems: np.ndarray) -> DataFrame:
    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"], _SLICE_BYTES):
                matrix = _SparseFeatures.of_texts(texts, stems)
                offsets = sizes_to_offsets(
                    np.bincount(matrix.row, minlength=matrix.rows)
                )
                list_columns = {
                    "features": build_list_array(matrix.feature, offsets),
                    "values": build_list_array(matrix.value, offsets),
                }
                yield pa.record_batch(
                    {"key": batch["key"].slice(row_offset, matrix.rows), **list_columns}
                )
                row_offset += matrix.rows

    keyed_df = docs.select(xxhash64("doc_id", "text").alias("key"), "text")
    return keyed_df.mapInArrow(
        featurize_partition, "key long, features array<long>, values array<double>"
    )


def _extract_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of stem hashes per distinct word, each word's row index, and each text's word offsets.

    A word's stems are the word itself and its shorter prefixes; the rest of its row is padding.
    """
    data, starts, ends, offsets = find_words(
        texts, string.whitespace + string.punctuation
    )
    encoded = pa.array(hash_spans(data, starts, ends)).dictionary_encode()
    word_ids = np.asarray(encoded.indices)
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    starts, word_lengths = (
        starts[representatives],
        ends[representatives] - starts[representatives],
    )
    stems = np.full(
        (len(representatives), 1 + len(_STEM_BYTES)), _ALL_WORDS_KEY, np.uint64
    )
    stems[:, 0] = encoded.dictionary
    for column, prefix_length in enumerate(_STEM_BYTES, start=1):
        longer_words = np.flatnonzero(word_lengths > prefix_length)
        stems[longer_words, column] = hash_spans(
            data, starts[longer_words], starts[longer_words] + prefix_length
        )
    return stems.view(np.int64), word_ids, offsets


def _lookup_stem_indices(word_stems: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """Return the index of each stem in `stems`, or -1 for unknown stems and padding."""
    values = word_stems.ravel()
    indices = pc.index_in(
        pa.array(values, mask=values == _ALL_WORDS_KEY), pa.array(stems)
    )
    return np.asarray(indices.fill_null(-1)).reshape(word_stems.shape)


def _count_pairs(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (row, feature) pair with its count, ignoring negative feature indices."""
    pairs, counts = np.unique(
        (rows[:, None] << 32 | features)[features >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
