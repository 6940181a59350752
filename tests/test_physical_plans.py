"""Tests for physical plan properties that timing on small datasets would not reveal."""

from __future__ import annotations

import re

import pytest

from starloom.cli import find_jobs
from starloom.operators.dedupe import first_per_key
from starloom.operators.skew import prepare_for_skew_join
from starloom.plans.fact_load import load_orders, validate_against_current_dimensions
from starloom.plans.jobs import STORED_TABLES
from starloom.quality.jobs import point_in_time_keys
from starloom.sources.tables import LOAD_TIME, Inputs
from starloom.transforms.orders import parse_orders, well_formed
from tests.conftest import override_spark_conf

REPORTS_AND_TRANSFORMS = {
    name: job
    for name, job in find_jobs().items()
    if re.search("reports|transforms", job.__module__)
}


@pytest.mark.parametrize("name", REPORTS_AND_TRANSFORMS)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, data_root, plan_of, name):
    plan = plan_of(REPORTS_AND_TRANSFORMS[name](spark, str(data_root / "sf0.001")))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


def test_fact_scan_pushes_down_date_range_and_prunes_columns(
    spark, sample_dir, plan_of
):
    report_df = REPORTS_AND_TRANSFORMS["sales_summary_date_range"](spark, sample_dir)
    plan = plan_of(report_df, "formatted")
    assert (
        "GreaterThanOrEqual(date_key,20231115), LessThanOrEqual(date_key,20240310)"
        in plan
    )
    assert "order_id" not in plan and "customer_name" not in plan


def test_filtering_parsed_orders_does_not_repeat_parsing(spark, sample_dir, plan_of):
    parsed_df = parse_orders(Inputs(spark, sample_dir).read("order_feed"))
    assert plan_of(well_formed(parsed_df)).count("regexp_extract") == 3


def test_first_per_key_applies_group_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(first_per_key(df, ["key"], ["id"]))
    )


def test_stored_order_ids_are_not_shuffled_regardless_of_batch_size(
    spark, sample_dir, as_if_large, plan_of
):
    inputs = Inputs(spark, sample_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    feed = inputs.feed("order_feed")
    load_orders(warehouse, feed, LOAD_TIME)
    with warehouse.change() as change:
        plan_lines = plan_of(
            validate_against_current_dimensions(change, feed.rows)
        ).splitlines()
        assert not change.staged
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "Bucketed: true" in line
    )
    sort_index = max(i for i in range(scan_index) if "Sort [order_id" in plan_lines[i])
    assert (
        "Exchange" not in "".join(plan_lines[sort_index:scan_index])
        and "".join(plan_lines).count("FileScan") == 4
    )


def test_version_histories_are_not_exploded_by_month_or_broadcast(
    spark, sample_dir, plan_of
):
    plan = plan_of(point_in_time_keys(spark, sample_dir))
    assert "sequence(" not in plan and not re.search("BroadcastHashJoin.*_owner", plan)


def test_join_to_aggregate_splits_skewed_partition(spark, as_if_large, plan_of):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with override_spark_conf(spark, skew_conf):
        joined_df = skewed_df.join(
            prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
        )
        joined_df.toArrow()
        assert "skew=true" in plan_of(joined_df)
