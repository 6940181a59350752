"""Corpus jobs that read the `documents`, `labels` and `embeddings` Parquet tables from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from starloom.llm.credentials import find_credentials
from starloom.llm.frames import coalesce_text
from starloom.llm.language_model import train_language_model
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.mixing import assign_cyclic_weights, plan_mix
from starloom.llm.near_dedup import NearDedupConfig
from starloom.llm.neighbours import build_index
from starloom.llm.pieces import Tokenizer
from starloom.llm.sharding import assign_shards, write_shards
from starloom.llm.toxicity import ToxicityModel, fit_toxicity
from starloom.operators.skew import ensure_parallelism
from starloom.sources.tables import Inputs
from starloom.storage.checkpoints import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8
TOXICITY_THRESHOLD = 0.7


def in_fold(fold_index: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Folds are deterministic, and null ids belong to none."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold_index
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model with toxic-labelled documents as positive examples and the positive label rate as the prior."""
    prior = labels.select(avg((col("toxic") == 1).cast("double"))).first()[0]
    return fit_toxicity(docs, labels.where("toxic = 1"), prior or 0.0)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    encoded = Tokenizer(spark).encode_checked("text").alias("encoded")
    return (
        _read_document_texts(spark, data_dir)
        .select("doc_id", encoded)
        .select("doc_id", "encoded.*")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the texts and labels of one third from training."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = in_fold(1, 3)
    model = train_toxicity_model(
        docs.where(~is_held_out),
        Inputs(spark, data_dir).read("labels").where(~is_held_out),
    )
    scored_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out one seventh of the corpus from training."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = in_fold(2, 7)
    model = train_language_model(docs.where(~is_held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = Inputs(spark, data_dir).read("embeddings")
    return build_index(vectors).search(vectors.where("vec_id % 100 = 0"), k=10)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    return NearDedupConfig().classes(_read_document_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix with source weights cycling through 1, 2, 3."""
    docs = Inputs(spark, data_dir).read("documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, counts by kind, and a digest of the strong-pattern matches."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_credentials(Inputs(spark, data_dir).read("documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards balanced by row count and return a manifest of the written rows."""
    sharded_docs = assign_shards(Inputs(spark, data_dir).read("documents"), SHARDS)
    path = new_scratch_path(spark, "shards")
    write_shards(sharded_docs, path)
    return (
        spark.read.schema(sharded_docs.schema)
        .parquet(path)
        .select(
            "doc_id",
            (octet_length(coalesce_text()).cast("long") + 1).alias("size"),
            crc32(coalesce_text().cast("binary")).alias("text_crc32"),
            lit("rows").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already appear earlier in the corpus from each document's text."""
    return dedup_lines(
        Inputs(spark, data_dir).read("documents").select("doc_id", "text")
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        Inputs(spark, data_dir).read("documents").select("doc_id", "text")
    )
