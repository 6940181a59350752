"""Tests that results are unchanged when tasks fail midway and are retried, e.g. after executor loss."""

from __future__ import annotations

import random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from starloom.llm.language_model import train_language_model
from starloom.llm.near_dedup import NearDedupConfig
from starloom.llm.sharding import assign_shards
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

OPERATORS = {
    "sharding": lambda docs: assign_shards(docs, 4),
    "near_dedup": NearDedupConfig(block_bytes=2_000).classes,
    "language_model": lambda docs: train_language_model(docs, block_bytes=2_000).score(
        docs, broadcast_bytes=0
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    @udf("boolean")
    def fail_on_first_attempt(doc_id):
        if doc_id == 77 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor loss made up for the test")
        return True

    docs = documents(
        spark, [(n, generate_text(random.Random(n % 60), 30)) for n in range(100)]
    ).checkpoint()
    assert collect_sorted_rows(
        OPERATORS[name](docs.where(fail_on_first_attempt("doc_id")))
    ) == collect_sorted_rows(OPERATORS[name](docs))
