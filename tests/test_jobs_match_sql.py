"""Test each job's output against its reference SQL statement, where one is defined."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from starloom.cli import find_jobs
from tests.conftest import SPARK_CONF_BY_DATASET, override_spark_conf
from tests.support import assert_matches_sql, last_key, mask_new_surrogate_keys

JOBS = find_jobs()
TABLES_BY_SURROGATE_KEY = {
    "customer_key": "dim_customer",
    "product_key": "dim_product",
    "order_key": "fact_order",
}


def find_sql_statements(suffix: str) -> dict[str, str]:
    statements = {}
    for name, job in JOBS.items():
        module = job.__module__.replace(".jobs", ".sql")
        if find_spec(module) and hasattr(import_module(module), name.upper() + suffix):
            statements[name] = getattr(import_module(module), name.upper() + suffix)
    return statements


EXACT = find_sql_statements("")
WITHOUT_KEYS = find_sql_statements("_WITHOUT_KEYS")


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def runs(request, spark) -> tuple[str, dict[str, Future]]:
    """Run the selected jobs on a dataset and return its directory and a future for each job.

    Small jobs underutilize Spark, so four run concurrently.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if "runs" in test.fixturenames
    }

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    with override_spark_conf(
        spark, SPARK_CONF_BY_DATASET[request.param]
    ), ThreadPoolExecutor(4) as pool:
        return data_dir, {
            name: pool.submit(run_job, name) for name in JOBS if name in selected_jobs
        }


@pytest.mark.parametrize("name", EXACT)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    assert_matches_sql(futures[name].result(), EXACT[name], data_dir)


@pytest.mark.parametrize("name", WITHOUT_KEYS)
def test_load_matches_reference_sql_and_assigns_new_surrogate_keys(runs, name):
    data_dir, futures = runs
    result = futures[name].result()
    target_table = TABLES_BY_SURROGATE_KEY.get(result.column_names[0])
    max_existing_key = last_key(data_dir, target_table) if target_table else 0
    assert_matches_sql(
        mask_new_surrogate_keys(result, max_existing_key), WITHOUT_KEYS[name], data_dir
    )


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("sales_summary", ["year", "month"], False),
        ("revenue_trend", ["year", "month"], False),
        ("load_then_sales_summary", ["year", "month"], False),
        ("scd_analysis", ["customer_id", "version"], False),
        ("record_history_lookup", ["product_id", "version"], False),
        ("customer_analysis", ["total_spent"], True),
        ("product_performance", ["total_revenue"], True),
        ("customer_segments", ["customer_count"], True),
    ],
)
def test_report_rows_are_sorted(
    spark, sample_dir, as_if_large, name, columns, descending
):
    rows = JOBS[name](spark, sample_dir).collect()
    sort_keys = [[row[column] for column in columns] for row in rows]
    assert sort_keys == sorted(sort_keys, reverse=descending)
