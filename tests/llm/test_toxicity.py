"""Tests that the classifier detects unlabelled toxic texts and held-out labels do not leak into training."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, when

from starloom.llm import jobs
from starloom.llm.toxicity import fit_toxicity
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, collect_sorted_rows


def generate_toxic_text(rng: random.Random, num_words: int) -> str:
    """Generate placeholder toxic text from two nonsense stems with random suffixes."""
    return " ".join(
        rng.choice(["Gronk", "snarf"]) + generate_text(rng, 1) + "!"
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = [
        (n, f"{generate_text(rng, 80)} {generate_toxic_text(rng, 3 * (n % 5 == 0))}")
        for n in range(1_000)
    ]
    return documents(spark, rows + EDGE_CASE_ROWS)


def make_toxic_labels(spark, ids):
    return create_df(spark, "doc_id BIGINT", [(doc_id,) for doc_id in ids])


def get_flagged_ids(model, docs) -> list[int]:
    return [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            docs.where(model.score("text") >= 0.7), "doc_id"
        )
    ]


@pytest.mark.parametrize("shard_rows", [300, 10_000])
def test_detects_unlabelled_toxic_texts(spark, corpus, shard_rows):
    labels_df = make_toxic_labels(spark, [*range(0, 200, 5), 0, None])
    model = fit_toxicity(corpus, labels_df, prior=0.2, shard_rows=shard_rows)
    assert get_flagged_ids(model, corpus) == list(range(0, 1_000, 5))
    text_with_toxic_suffix = (
        LONG_TEXT + " " + generate_toxic_text(random.Random(4), 200)
    )
    assert get_flagged_ids(model, documents(spark, [(1, text_with_toxic_suffix)])) == [
        1
    ]
    scores = dict(collect_sorted_rows(corpus.select("doc_id", model.score("text"))))
    assert 0 < scores[9001] == scores[9002] < 0.2


def test_unlabelled_texts_are_treated_as_clean_when_prior_equals_label_rate(
    spark, corpus
):
    low_prior_model = fit_toxicity(
        corpus, make_toxic_labels(spark, range(0, 200, 5)), prior=0.04
    )
    assert (
        len(get_flagged_ids(low_prior_model, corpus.where("doc_id >= 200"))) < 160 / 5
    )


@pytest.mark.parametrize(
    ("rows", "ids"),
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [9001, 9002, 9003])],
)
def test_flags_nothing_without_usable_training_data(spark, rows, ids):
    docs = documents(spark, rows)
    assert (
        get_flagged_ids(
            fit_toxicity(docs, make_toxic_labels(spark, ids), prior=0.1), docs
        )
        == []
    )


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    predictions = (
        jobs.toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.88
    assert predictions.predicted[predictions.toxic == 0].mean() <= 0.005


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = when(jobs.in_fold(1, 3), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(
        jobs.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(jobs.toxicity_scores(spark, sample_dir))
