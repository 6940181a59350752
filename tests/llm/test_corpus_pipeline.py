"""Tests for the corpus pipeline's stage outputs and its handling of edge-case and empty tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starloom.llm.frames import checkpoint_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    tokens,
)
from tests.support import create_df, collect_sorted_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_tables(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    rows_with_metadata = [
        (*row, None, [None, "b"][i % 2], len(row[1] or ""))
        for i, row in enumerate(rows)
    ]
    docs = documents(spark, rows_with_metadata, SCHEMA).withColumns(
        {"epoch": lit("own"), "lines_removed": lit("own")}
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    create_df(spark, "doc_id BIGINT, toxic INT", labels).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: generate_text(rng, 150) for i in range(300)}
    toxic_ids = set(range(0, 300, 10))
    shared_passage = generate_text(rng, 60)
    # "gronk" is a made-up placeholder for a toxic word.
    texts |= {i: texts[i] + " gronk" * 3 for i in toxic_ids} | {
        i: f"{texts[i]}\n{shared_passage}" for i in (1, 2)
    }
    texts |= {301: texts[3], 302: replace_random_words(rng, texts[4], 1)}
    input_dir = write_tables(
        spark,
        tmp_path,
        list(texts.items()),
        [(i, int(i in toxic_ids)) for i in range(150)],
    )

    docs = original_docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_parquet(stage(spark, docs, input_dir))
        assert (
            docs.dtypes == original_docs.dtypes
            and docs.where("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(collect_sorted_rows(docs, "doc_id", "text"))
    expected = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in toxic_ids
    }
    assert dict(stage_outputs[0]) == expected
    expected[2] = expected[2].split("\n")[0]
    del expected[301]
    assert dict(stage_outputs[1]) == expected
    del expected[302]
    assert stage_outputs[2] == sorted(expected.items())
    total_tokens = sum(len(tokens(text)) for text in expected.values())
    assert sum(
        len(tokens(text))
        for (text,) in collect_sorted_rows(docs.where("source = 'b'"), "text")
    ) == round(total_tokens / 3)
    assert sum(len(tokens(text)) for _, text in stage_outputs[3]) == total_tokens


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    encoded_df = corpus_pipeline.run(
        spark,
        write_tables(spark, tmp_path, rows, [(None, 1), (9001, None)][: len(rows)]),
    )
    assert set(
        collect_sorted_rows(
            encoded_df.selectExpr("round_trip AND n_tokens > 0", "epoch")
        )
    ) == {(True, "own") for _ in rows}
