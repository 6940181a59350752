"""Tests that the shuffle is a deterministic permutation and shards are balanced with contiguous slots."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map

from starloom.llm import jobs
from starloom.llm.sharding import ShufflePermutation, assign_shards, write_shards
from starloom.storage.checkpoints import get_checkpoint_dir
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, create_df, collect_sorted_rows


@pytest.mark.parametrize("rows", [1, 2, 3, 4, 5, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective(rows):
    permutation = ShufflePermutation(rows, 8, seed=3)
    row_numbers = np.arange(rows)
    shards, slots = permutation.locate(row_numbers)
    assert sorted(slots * 8 + shards) == list(row_numbers)
    assert list(permutation.number_at(shards, slots)) == list(row_numbers)


def test_permutation_is_pseudorandom_at_scale_and_depends_on_seed():
    row_numbers = np.arange(10_000) + 10**12
    shards, slots = ShufflePermutation(3 * 10**12, 8).locate(row_numbers)
    assert (
        abs(np.corrcoef(row_numbers, slots)[0, 1]) < 0.05
        and np.bincount(shards).min() > 1_100
    )
    assert list(ShufflePermutation(3 * 10**12, 8).number_at(shards, slots)) == list(
        row_numbers
    )
    assert (
        ShufflePermutation(3 * 10**12, 8, seed=-1).locate(row_numbers)[1] != slots
    ).all()
    with pytest.raises(ValueError, match="only 5 rows"):
        ShufflePermutation(5, 2).locate([5])


def test_shard_assignment_depends_only_on_row_number(spark, as_if_large):
    docs = spark.range(500).select(
        (col("id") * 3).alias("doc_id"), create_map("id", "id").alias("tags")
    )
    expected = zip(
        range(0, 1_500, 3), *ShufflePermutation(500, 7).locate(np.arange(500))
    )
    assert collect_sorted_rows(
        assign_shards(docs.repartition(5), 7), "doc_id", "shard", "slot"
    ) == list(expected)


def test_all_edge_case_rows_are_sharded_regardless_of_partitioning(
    spark, as_if_large, tmp_path
):
    docs = documents(spark, EDGE_CASE_ROWS + [(1, "a hot row")] * 50)
    sharded_df = assign_shards(docs, 4)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard")
    )
    assert sorted(
        slot * 4 + shard
        for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot")
    ) == list(range(docs.count()))
    assert collect_sorted_rows(
        assign_shards(docs.repartition(5), 4)
    ) == collect_sorted_rows(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(15))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_job_writes_shards_and_returns_matching_manifest(spark, tmp_path, rows):
    create_df(spark, "doc_id BIGINT, text STRING", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    pattern = "*/shard=*/*.parquet"
    existing_files = set(checkpoint_dir.glob(pattern))
    manifest = collect_sorted_rows(
        jobs.shuffled_shards(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    written_rows, expected = [], []
    for file in set(checkpoint_dir.glob(pattern)) - existing_files:
        for row in pq.ParquetFile(file).read().to_pylist():
            text_bytes = (row["text"] or "").encode()
            shard = int(file.parent.name.removeprefix("shard="))
            written_rows.append((row["doc_id"], row["text"]))
            expected.append(
                (
                    row["doc_id"],
                    len(text_bytes) + 1,
                    zlib.crc32(text_bytes),
                    shard,
                    row["slot"],
                )
            )
    assert_same_rows(written_rows, rows)
    assert_same_rows(manifest, expected)


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
