"""Tests that warehouse changes are atomic, enforce constraints and persist across restarts."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starloom.model import DIM_CUSTOMER, FACT_ORDER, STAR_SCHEMA, Table
from starloom.operators.constraints import ConstraintError
from starloom.plans.fact_load import append_facts
from starloom.plans.jobs import compact_fact_table
from starloom.plans.maintenance import compact, truncate
from starloom.plans.warehouse_load import create_star_schema
from starloom.reports.star import StarSchema
from starloom.sources.tables import Inputs
from starloom.storage.checkpoints import get_checkpoint_dir
from starloom.storage.files import Folder
from starloom.storage.warehouse import Warehouse
from tests.support import create_df, collect_sorted_rows

NOW = datetime(2024, 2, 1)
NOTES_TABLE = Table("notes")
BATCH_SCHEMA = """total_amount DOUBLE, unit_price DOUBLE, quantity DOUBLE, date_key INT,
           product_key INT, customer_key INT, order_id STRING, source STRING"""


def order(order_id, quantity=2.0, price=5.0, day=20240101) -> tuple:
    return (10.0, price, quantity, day, 1, 1, order_id, "till")


def append(warehouse: Warehouse, rows: list[tuple], **options):
    return append_facts(
        warehouse,
        FACT_ORDER,
        create_df(warehouse.spark, BATCH_SCHEMA, rows),
        NOW,
        **options,
    )


def reopened(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.folder.path)


def test_append_matches_columns_by_name_and_fills_defaults(warehouse):
    append(warehouse, [order("a")])
    [(order_key, *values)] = collect_sorted_rows(reopened(warehouse).read("fact_order"))
    assert order_key > 0
    assert values == ["a", 1, 1, 20240101, 2, 5.0, 10.0, 0.0, 0.0, 0.0, None, NOW]


@pytest.mark.parametrize(
    ("rows", "violations"),
    [
        ([order("a")], {"already stored order_id": 1}),
        ([order("c"), order("c"), order("c")], {"repeated order_id": 1}),
        ([order(None)], {"null order_id": 1}),
        ([order("c", day=None), order("d", day=None)], {"null date_key": 2}),
        ([order("c", quantity=1.5)], {"null quantity": 1}),
        ([order("c", price=math.nan)], {"null unit_price": 1}),
    ],
)
def test_constraint_violation_rejects_entire_batch(warehouse, rows, violations):
    append(warehouse, [order("a")])
    with pytest.raises(ConstraintError) as exc_info:
        append(warehouse, [order("b"), *rows])
    assert exc_info.value.violations == violations
    assert collect_sorted_rows(reopened(warehouse).read(FACT_ORDER), "order_id") == [
        ("a",)
    ]
    assert warehouse.unused_folders() == []


def test_only_new_skips_existing_ids_even_if_values_changed(warehouse):
    append(warehouse, [order("a")])
    assert append(warehouse, [order("a", 9.0), order("b")], only_new=True).added == 1
    revision = warehouse.revision
    assert append(warehouse, [order("a"), order("b")], only_new=True).added == 0
    assert warehouse.revision == revision
    facts = collect_sorted_rows(
        warehouse.read(FACT_ORDER), "order_key", "order_id", "quantity"
    )
    assert [fact[1:] for fact in facts] == [("a", 2), ("b", 2)]


@pytest.mark.parametrize(
    ("damage", "rule"),
    [
        ("true AS is_current", "not one current version"),
        ("false AS is_current", "not one current version"),
        ("1 AS version", "repeated customer_id, version"),
        ("customer_key DIV 2 AS customer_key", "repeated customer_key"),
    ],
)
def test_replace_rejects_dimension_with_constraint_violations(
    spark, sample_dir, warehouse, damage, rule
):
    dimension_df = Inputs(spark, sample_dir).read(DIM_CUSTOMER)
    invalid_df = dimension_df.selectExpr(f"* EXCEPT ({damage.split()[-1]})", damage)
    with pytest.raises(ConstraintError) as exc_info, warehouse.change() as change:
        change.replace(DIM_CUSTOMER, invalid_df)
    assert list(exc_info.value.violations) == [rule]


def test_change_is_isolated_until_commit_and_rolls_back_on_failure(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.change() as change:
        append(change, [order("a")])
        change.append(NOTES_TABLE, spark.range(3))
        change.set_mark("step", 1)
        assert change.read(FACT_ORDER).count() == 1
        assert warehouse.read(FACT_ORDER).count() == 0
        raise ZeroDivisionError
    assert (
        reopened(warehouse).table_names() == []
        and reopened(warehouse).mark("step") is None
    )


def test_stale_writer_cannot_overwrite_committed_revision(warehouse):
    stale_writer = reopened(warehouse)
    append(warehouse, [order("a")])
    with pytest.raises(FileExistsError):
        append(stale_writer, [order("b")])
    assert collect_sorted_rows(reopened(warehouse).read(FACT_ORDER), "order_id") == [
        ("a",)
    ]


def test_write_conflict_raises_and_preserves_committed_rows(warehouse):
    with pytest.raises(
        RuntimeError, match="another load"
    ), warehouse.change() as pending_change:
        append(pending_change, [order("b")])
        append(warehouse, [order("a")])
    assert collect_sorted_rows(reopened(warehouse).read(FACT_ORDER), "order_id") == [
        ("a",)
    ]


def test_create_star_schema_preserves_rows_and_truncate_preserves_columns(
    spark, warehouse
):
    append(warehouse, [order("a")])
    create_star_schema(warehouse)
    reopened(warehouse).register_views()
    assert spark.sql("SELECT order_id FROM fact_order").collect() == [("a",)]
    truncate(warehouse, FACT_ORDER)
    for table in STAR_SCHEMA:
        df = reopened(warehouse).read(table.name)
        assert (
            df.isEmpty()
            and {name: dtype.upper() for name, dtype in df.dtypes} == table.columns
        )


def test_compaction_preserves_rows_and_keys(warehouse):
    for order_id in "abc":
        append(warehouse, [order(order_id)])
    rows_before = collect_sorted_rows(warehouse.read(FACT_ORDER))
    compact(warehouse, FACT_ORDER)
    assert collect_sorted_rows(warehouse.read(FACT_ORDER)) == rows_before
    assert len(warehouse.read(FACT_ORDER).inputFiles()) == 1
    assert len(warehouse.unused_folders()) == 3


def test_compaction_clusters_files_by_date_range(spark, sample_dir, as_if_large):
    by_file = compact_fact_table(spark, sample_dir).groupBy("_metadata.file_path")
    date_ranges = collect_sorted_rows(
        by_file.agg(F.min("date_key").alias("first"), F.max("date_key").alias("last")),
        "first",
        "last",
    )
    assert len(date_ranges) > 60 and all(
        prev[1] <= curr[0] for prev, curr in zip(date_ranges, date_ranges[1:])
    )


def test_date_range_prunes_month_partitions(warehouse):
    append(
        warehouse,
        [order(str(day), day=day) for day in (20231231, 20240101, 20240229, 20240301)],
    )
    files = (
        StarSchema(warehouse)
        .between("2024-01-15", "2024-02-01")
        .dated_orders()
        .inputFiles()
    )
    assert sorted(path.split("/")[-2] for path in files) == [
        "month=202401",
        "month=202402",
    ]


def test_only_new_supports_custom_deduplication_key(warehouse):
    append(warehouse, [order("a")])
    assert (
        append(
            warehouse, [order("b"), order("c", day=20240102)], only_new="date_key"
        ).added
        == 1
    )
    assert append(warehouse, [order("d", day=20240102)], only_new="date_key").added == 0
    with pytest.raises(ConstraintError, match="already stored order_id"):
        append(warehouse, [order("c", day=20240103)], only_new="date_key")


def test_row_count_is_correct_after_append_compact_and_truncate(spark, sample_dir):
    warehouse = Inputs(spark, sample_dir).working_copy(FACT_ORDER)
    steps = [
        lambda: append(warehouse, [order("a"), order("b")]),
        lambda: compact(warehouse, FACT_ORDER),
        lambda: truncate(warehouse, FACT_ORDER),
        lambda: append(warehouse, [order("a")], only_new=True),
    ]
    for step in steps:
        step()
        assert (
            reopened(warehouse).row_count(FACT_ORDER)
            == warehouse.read(FACT_ORDER).count()
        )


def test_rewrite_rejects_row_count_mismatch(warehouse):
    append(warehouse, [order("a"), order("b")])
    with pytest.raises(
        ConstraintError, match="lost or gained"
    ), warehouse.change() as change:
        change.rewrite(FACT_ORDER, change.read(FACT_ORDER).where("order_id = 'a'"))


def test_inferred_schema_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    with warehouse.change() as change:
        change.append(NOTES_TABLE, spark.sql("SELECT 1 AS a"))
        change.append(NOTES_TABLE, spark.sql("SELECT 'x' AS b, 2 AS a"))
        with pytest.raises(ValueError, match="notes.a"):
            change.append(NOTES_TABLE, spark.sql("SELECT 'x' AS a"))
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [(1, None), (2, "x")]


def test_discard_rejects_folders_not_created_by_current_run(spark, tmp_path: Path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(ValueError, match="left alone"):
        Folder(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").exists()


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:/shared"]
