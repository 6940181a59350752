"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve their input columns. See the operators in `starloom.llm` for how null, empty, very long and
duplicate rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from starloom.llm.frames import checkpoint_to_parquet, unwrap, wrap
from starloom.llm.jobs import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, train_toxicity_model
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.mixing import assign_cyclic_weights, plan_mix
from starloom.llm.near_dedup import NearDedupConfig
from starloom.llm.pieces import Tokenizer
from starloom.operators.skew import ensure_parallelism
from starloom.session import build_session
from starloom.sources.tables import Inputs


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the `labels` table in `sf_dir`."""
    docs = ensure_parallelism(docs)
    model = train_toxicity_model(docs, Inputs(spark, sf_dir).read("labels"))
    return docs.where(model.score("text") < TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents that become blank."""
    deduped_df = dedup_lines(_wrap_operator_input(docs))
    return _unwrap_with_updated_text(
        deduped_df.where((col("lines_removed") == 0) | col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return NearDedupConfig().keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice produces two rows."""
    mix_plan = plan_mix(
        _wrap_operator_input(docs, "source"),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
    )
    return _unwrap_with_updated_text(mix_plan.documents())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its `token_ids`, the token count and a round-trip decoding check."""
    encoded_df = wrap(docs, encoded=Tokenizer(spark).encode_checked("text"))
    token_columns = {
        name: col("encoded")[name] for name in encoded_df.select("encoded.*").columns
    }
    return unwrap(encoded_df, **token_columns).drop("text")


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing to Parquet between stages."""
    docs = Inputs(spark, sf_dir).read("documents")
    for _, stage in STAGES[:-1]:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _wrap_operator_input(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's inputs, nesting the original columns in `row` so its output cannot overwrite them."""
    return wrap(docs, **{name: col(name) for name in ("doc_id", "text", *columns)})


def _unwrap_with_updated_text(df: DataFrame) -> DataFrame:
    updates = {"text": col("text")}
    if "n_chars" in df.schema["row"].dataType.names:
        updates["n_chars"] = coalesce(length("text").cast("long"), "row.n_chars")
    return unwrap(df, **updates)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded corpus")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
