"""Command-line interface for `python -m starloom` and `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.dates import utc_now
from starloom.model import DIM_CUSTOMER, DIM_PRODUCT
from starloom.plans.consolidation import run_multi_source_load, build_default_channels
from starloom.plans.daily_load import run_daily_loads
from starloom.plans.dimension_load import TYPE_1, TYPE_2, load_dimension
from starloom.plans.fact_load import load_orders
from starloom.plans.rewind import rewind
from starloom.plans.warehouse_load import (
    row_counts_to_df,
    run_full_load,
    run_incremental_load,
)
from starloom.reports.export import REPORTS, build_report, export_report
from starloom.reports.star import StarSchema
from starloom.session import build_session
from starloom.sources import rest
from starloom.sources.csv_files import read_csv
from starloom.sources.databases import read_jdbc
from starloom.sources.json_documents import read_json
from starloom.sources.tables import Feed, Inputs
from starloom.storage.checkpoints import materialize
from starloom.storage.warehouse import Warehouse
from starloom.streaming.landing import get_warehouse_landing_zones
from starloom.streaming.loads import stream_warehouse
from starloom.transforms.calendar import DEFAULT_CALENDAR, Calendar

_JOB_PACKAGES = ("sources", "transforms", "plans", "reports", "quality", "learning")
_DIMENSIONS = {"customers": DIM_CUSTOMER, "products": DIM_PRODUCT}
_PREVIEW_ROWS = 100


def find_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover public functions in the `jobs` modules whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for package in _JOB_PACKAGES
        for name, function in vars(import_module(f"starloom.{package}.jobs")).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run_full_load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    feeds = Inputs(spark, options.feeds).feeds()
    counts = run_full_load(
        warehouse, feeds, options.load_time, Calendar(*options.calendar)
    )
    row_counts_to_df(spark, counts).show()


def _run_incremental_load_command(
    spark: SparkSession, options: argparse.Namespace
) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    feeds = Inputs(spark, options.feeds).feeds()
    counts = run_incremental_load(warehouse, feeds, options.load_time, options.before)
    row_counts_to_df(spark, counts).show()


def _run_daily_command(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    feeds = Inputs(spark, options.feeds).feeds()
    print(f"Loaded through {run_daily_loads(warehouse, feeds, options.through)}")


def _run_stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_warehouse(
        Warehouse(spark, options.warehouse),
        *get_warehouse_landing_zones(options.landing),
    )


def _run_consolidate_command(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    channels = build_default_channels(Inputs(spark, options.feeds))
    for table_name, rows_added in run_multi_source_load(
        warehouse, *channels, options.load_time
    ).items():
        print(f"Added {rows_added} rows to {table_name}")


def _open_existing_warehouse(spark: SparkSession, path: str) -> Warehouse:
    warehouse = Warehouse(spark, path)
    if not warehouse.table_names():
        raise SystemExit(f"There is no warehouse at {path}")
    return warehouse


def _run_rewind_command(spark: SparkSession, options: argparse.Namespace) -> None:
    for table_name, result in rewind(
        _open_existing_warehouse(spark, options.warehouse), options.to
    ).items():
        print(f"Removed {result.removed} rows from {table_name}")


def _build_customer_schema(order_by: Sequence[str]) -> str:
    base_columns = StructType.fromDDL(rest.CUSTOMER_RECORD).names
    return ", ".join(
        [
            rest.CUSTOMER_RECORD,
            *(f"{name} STRING" for name in order_by if name not in base_columns),
        ]
    )


def _read_source_feed(spark: SparkSession, options: argparse.Namespace) -> Feed:
    name = f"{options.entity}_{options.format}"
    if options.format == "jdbc":
        if not options.query:
            raise SystemExit("A jdbc source needs --query")
        df = read_jdbc(spark, options.source, options.query, options.split_column)
        # Materialize because the load reads its feed several times and the database may change between reads.
        return Feed(name, materialize(df), tuple(options.order_by))
    if (options.entity, options.format) == ("customers", "rest"):
        responses_df = rest.record_responses(
            rest.plan_requests(spark, ""), options.source
        )
        parsed_df = rest.parse_responses(
            responses_df, "", _build_customer_schema(options.order_by)
        )
        if failure := rest.failed_responses(parsed_df).first():
            raise ConnectionError(
                f"GET {options.source}: {failure.problem}, status {failure.http_status}"
            )
        return Feed(
            name,
            rest.flatten_addresses(rest.extract_response_records(parsed_df)),
            (*options.order_by, "position"),
        )
    readers = {
        "csv": partial(
            read_csv,
            encoding=options.encoding,
            multiline=not options.split,
            infer=False,
        ),
        "json": read_json,
        "rest": partial(rest.read_rest, endpoint=""),
    }
    df = readers[options.format](spark, options.source, order_column="source_order")
    return Feed(name, df, (*options.order_by, "source_order"))


def _run_load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    feed = _read_source_feed(spark, options)
    if options.entity == "orders":
        result = load_orders(warehouse, feed, options.load_time, key=options.key).facts
    else:
        dimension = _DIMENSIONS[options.entity]
        result = load_dimension(
            warehouse, dimension, feed, options.load_time, options.mode
        )
    print(f"Added {result.added} rows")


def _run_report_command(spark: SparkSession, options: argparse.Namespace) -> None:
    star = StarSchema.in_warehouse(_open_existing_warehouse(spark, options.warehouse))
    if options.output:
        export_report(star, options.name, options.output, options.start, options.end)
    else:
        build_report(star, options.name, options.start, options.end).show(
            _PREVIEW_ROWS, False
        )


def _run_job_command(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = find_jobs()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="A star-schema warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parse_date = date.fromisoformat
    parse_datetime = datetime.fromisoformat
    now = utc_now()
    shared_options = {
        "--warehouse": {"required": True, "help": "folder of the warehouse"},
        "--feeds": {"required": True, "help": "folder with the three <feed>.parquet"},
        "--load-time": {
            "type": parse_datetime,
            "default": now,
            "help": "in UTC; default now",
        },
    }

    def add_command(
        name: str, handler: Callable, summary: str, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    full_parser = add_command(
        "full",
        _run_full_load_command,
        "create the tables and the calendar, and load the feeds",
        *shared_options,
    )
    default_range = (DEFAULT_CALENDAR.start, DEFAULT_CALENDAR.end)
    full_parser.add_argument(
        "--calendar",
        type=parse_date,
        nargs=2,
        default=default_range,
        metavar=("FIRST", "LAST"),
    )

    incremental_parser = add_command(
        "incremental",
        _run_incremental_load_command,
        "load what arrived since the last run",
        *shared_options,
    )
    incremental_parser.add_argument(
        "--before", type=parse_datetime, help="take only rows received before this"
    )

    daily_parser = add_command(
        "daily",
        _run_daily_command,
        "catch up on the midnight loads",
        "--warehouse",
        "--feeds",
    )
    daily_parser.add_argument(
        "--through",
        type=parse_date,
        default=now.date() - timedelta(1),
        help="default yesterday",
    )

    stream_parser = add_command(
        "stream",
        _run_stream_command,
        "load the files that have landed, as streams",
        "--warehouse",
    )
    stream_parser.add_argument(
        "--landing", required=True, help="folder with a subfolder per feed"
    )

    add_command(
        "consolidate",
        _run_consolidate_command,
        "load the feeds with the responses and files beside them",
        *shared_options,
    )

    rewind_parser = add_command(
        "rewind", _run_rewind_command, "undo every load since a moment", "--warehouse"
    )
    rewind_parser.add_argument(
        "--to", type=parse_datetime, required=True, help="the restore point, in UTC"
    )

    load_parser = add_command(
        "load",
        _run_load_command,
        "load one source into one table",
        "--warehouse",
        "--load-time",
    )
    load_parser.add_argument("entity", choices=[*_DIMENSIONS, "orders"])
    load_parser.add_argument("format", choices=["csv", "json", "rest", "jdbc"])
    load_parser.add_argument("source", help="path or URL")
    load_parser.add_argument(
        "--mode",
        choices=[TYPE_1, TYPE_2],
        default=TYPE_1,
        help="overwrite, or keep history",
    )
    load_parser.add_argument(
        "--order-by", nargs="+", default=[], help="columns that order repeated ids"
    )
    load_parser.add_argument(
        "--key",
        default="order_id",
        help="orders only: skip those whose value of it is stored",
    )
    load_parser.add_argument("--encoding", default="utf-8", help="csv only")
    load_parser.add_argument(
        "--split", action="store_true", help="csv only: no field holds a line break"
    )
    load_parser.add_argument("--query", help="jdbc only: the SQL to run")
    load_parser.add_argument(
        "--split-column", help="jdbc only: numeric column to read by in parallel"
    )

    report_parser = add_command(
        "report",
        _run_report_command,
        "show a report, or export it as CSV",
        "--warehouse",
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--start", type=parse_date, help="first day; needs --end"
    )
    report_parser.add_argument("--end", type=parse_date, help="last day; needs --start")
    report_parser.add_argument("--output", help="folder for the CSV export")

    job_parser = add_command(
        "job", _run_job_command, "run one job on a folder of Parquet tables"
    )
    jobs = find_jobs()
    summaries = [
        f"  {name}: {function.__doc__.splitlines()[0]}"
        for name, function in jobs.items()
    ]
    job_parser.epilog = "\n".join(["jobs:", *summaries]).replace("%", " percent")
    job_parser.add_argument("name", choices=jobs, metavar="name")
    job_parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    job_parser.add_argument("--output", help="new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On failure, the process exits with a traceback and a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    options.run(spark, options)
    if options.run not in (_run_report_command, _run_job_command):
        # Opening the star schema emits a warning if any loaded orders fall outside its calendar.
        StarSchema.in_warehouse(Warehouse(spark, options.warehouse))
