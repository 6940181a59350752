"""End-to-end CLI tests, from raw feeds to an exported report."""

from __future__ import annotations

import json

import pytest

from starloom.cli import main
from starloom.model import DIM_CUSTOMER
from starloom.plans.jobs import get_fact_lineage
from starloom.plans.sql import LOAD_THEN_SALES_SUMMARY
from starloom.reports.sql import CUSTOMER_SEGMENTS
from starloom.storage.exports import read_export
from starloom.storage.warehouse import Warehouse
from tests.support import assert_matches_sql, collect_sorted_rows

SUMMARY_SCHEMA = """year INT, month INT, month_name STRING, total_orders BIGINT, total_revenue DOUBLE,
             avg_order_value DOUBLE, total_quantity_sold BIGINT"""


def test_load_then_export(spark, sample_dir, tmp_path, capsys, caplog):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    output = str(tmp_path / "summary")
    main(["full", *warehouse_args, "--feeds", sample_dir])
    assert "197001" in caplog.text and "outside the calendar" in caplog.text
    main(["incremental", *warehouse_args, "--feeds", sample_dir])
    main(["daily", *warehouse_args, "--feeds", sample_dir, "--through", "2025-12-31"])
    main(["report", "sales_summary", *warehouse_args, "--output", output])
    assert_matches_sql(
        read_export(spark, output, SUMMARY_SCHEMA), LOAD_THEN_SALES_SUMMARY, sample_dir
    )

    capsys.readouterr()
    main(
        [
            "report",
            "revenue_trend",
            *warehouse_args,
            "--start",
            "2025-03-01",
            "--end",
            "2025-03-31",
        ]
    )
    stdout = capsys.readouterr().out
    assert "March" in stdout and "April" not in stdout

    main(
        [
            "full",
            *warehouse_args,
            "--feeds",
            sample_dir,
            "--calendar",
            "1970-01-01",
            "2025-12-31",
        ]
    )
    main(["report", "sales_summary", *warehouse_args, "--output", output])
    assert read_export(spark, output, SUMMARY_SCHEMA).where("year = 1970").count() == 1


def test_load_preserves_record_order_for_each_source_type(spark, tmp_path):
    def load(entity: str, source_type: str, source: str, *options: str) -> None:
        main(
            [
                "load",
                entity,
                source_type,
                source,
                "--warehouse",
                str(tmp_path / "warehouse"),
                *options,
            ]
        )

    def write_source_file(name: str, text: str) -> str:
        (tmp_path / name).write_text(text)
        return (tmp_path / name).as_uri()

    users = [{"id": "007", "name": name} for name in ("Cy", "Bo", "Ann")]
    load(
        "customers",
        "rest",
        write_source_file("users", json.dumps(users)),
        "--mode",
        "type_2",
    )
    load(
        "products",
        "json",
        write_source_file("products.json", '{"id": [1, 1], "name": ["Pen", "Ink"]}'),
    )
    lines = [f"a,007,1,{quantity},2.5,2025-01-05" for quantity in (9, 1)]
    header = "id,customer_id,product_id,quantity,unit_price,order_date"
    load("orders", "csv", write_source_file("orders.csv", "\n".join([header, *lines])))

    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    renamed_customer_query = (
        """SELECT '007' AS "id", 'Anna' AS "name" FROM SYSIBM.SYSDUMMY1"""
    )
    load(
        "customers",
        "jdbc",
        "jdbc:derby:memory:renames;create=true",
        "--query",
        renamed_customer_query,
    )

    facts_df = get_fact_lineage(Warehouse(spark, str(tmp_path / "warehouse")))
    actual = collect_sorted_rows(
        facts_df, "customer_name", "customer_version", "product_name", "quantity"
    )
    assert actual == [("Anna", 3, "Ink", 9)]


def test_rest_load_flattens_customer_address(spark, tmp_path):
    address = {"street": "1 Main", "city": "Oslo", "country": "NO"}
    (tmp_path / "users").write_text(
        json.dumps([{"id": 1, "name": "Ann", "address": address}])
    )
    main(
        [
            "load",
            "customers",
            "rest",
            (tmp_path / "users").as_uri(),
            "--warehouse",
            str(tmp_path / "warehouse"),
        ]
    )
    customers_df = Warehouse(spark, str(tmp_path / "warehouse")).read(DIM_CUSTOMER)
    assert collect_sorted_rows(
        customers_df, "customer_id", "address", "city", "country"
    ) == [("1", *address.values())]


def test_runs_job_by_name(spark, sample_dir, tmp_path):
    output = str(tmp_path / "segments")
    main(["job", "customer_segments", "--data", sample_dir, "--output", output])
    assert_matches_sql(spark.read.parquet(output), CUSTOMER_SEGMENTS, sample_dir)


def test_report_fails_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["report", "sales_summary", "--warehouse", str(tmp_path / "typo")])


def test_consolidate_then_rewind(spark, data_root, tmp_path, capsys):
    path = str(tmp_path / "warehouse")
    main(
        [
            "consolidate",
            "--warehouse",
            path,
            "--feeds",
            str(data_root / "sf0.001"),
            "--load-time",
            "2026-01-01",
        ]
    )
    row_count = Warehouse(spark, path).read(DIM_CUSTOMER).count()
    main(["rewind", "--warehouse", path, "--to", "2026-01-01"])
    stdout = capsys.readouterr().out
    assert (
        f"Added {row_count} rows to dim_customer" in stdout
        and f"Removed {row_count} rows from dim_customer" in stdout
    )
    assert row_count and Warehouse(spark, path).read(DIM_CUSTOMER).isEmpty()
