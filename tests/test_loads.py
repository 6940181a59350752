"""Test batch load idempotency, failure recovery, reject handling and extension points."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import udf, upper
from pyspark.sql.datasource import DataSource, DataSourceReader

from starloom.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDER,
    FACT_SALES,
    STAR_SCHEMA,
)
from starloom.plans import fact_load, maintenance, monthly_summary, order_staging
from starloom.plans.daily_load import last_completed_day, run_daily_loads
from starloom.plans.dimension_load import TYPE_1, TYPE_2, load_dimension
from starloom.plans.fact_load import load_orders, load_sales
from starloom.plans.jobs import STORED_TABLES, FACT_LINEAGE_COLUMNS, get_fact_lineage
from starloom.plans.warehouse_load import RowCounts, run_full_load, run_incremental_load
from starloom.reports.sales import sales_summary
from starloom.reports.star import StarSchema
from starloom.sources.deliveries import orders_from_files
from starloom.sources.tables import (
    ARRIVAL_ORDER_COLUMNS,
    LOAD_TIME,
    Feed,
    Feeds,
    Inputs,
)
from starloom.storage.warehouse import Warehouse
from tests import row_by_row as model
from tests.mishaps import SimulatedLoadFailure, CrashBeforePublishWarehouse
from tests.support import (
    assert_same_rows,
    create_df,
    last_key,
    stored_rows,
    collect_sorted_rows,
    mask_new_surrogate_keys,
)

ENTITY_SCHEMA = "feed_id BIGINT, received_at TIMESTAMP_NTZ, id STRING, name STRING"
ORDER_SCHEMA = """feed_id BIGINT, received_at TIMESTAMP_NTZ, id STRING, customer_id STRING,
            product_id STRING, quantity STRING, unit_price STRING, order_date STRING"""


def noon(day: int) -> datetime:
    return datetime(2025, 1, day, 12)


CUSTOMER_ROWS = [
    (1, noon(1), "c", "Ann"),
    (2, noon(2), "c", "Bo"),
    (3, noon(2), "c", "Ann"),
]
CUSTOMER_ROWS += [
    (4, noon(3), "late", "Cy"),
    (5, noon(1), None, "Di"),
    (6, noon(3), "e", None),
]
PRODUCT_ROWS = [(1, noon(1), "p", "Pen"), (2, noon(3), "p", "Ink")]
ORDER_ROWS = [
    (1, noon(1), "a", "c", "p", "2", "5", "2025-01-01"),
    (2, noon(2), "a", "c", "p", "9", "5", "soon"),
    (3, noon(2), "b", "late", "p", "1", "5", "2025-01-02"),
    (4, noon(3), "b", "late", "p", "3", "5", "2025-01-02"),
    (5, noon(2), "c", "c", "p", "1.5", "5", "2025-01-02"),
    (6, noon(2), "c", "c", "p", "x", "x", "2025-01-02"),
    (7, noon(3), None, "c", "p", "1", "5", "2025-01-03"),
    (8, noon(3), "d", "c", "none", "1", "5", "2025-01-03"),
]


def make_feeds(spark, customer_rows=CUSTOMER_ROWS) -> Feeds:
    return Feeds(
        Feed("customers", create_df(spark, ENTITY_SCHEMA, customer_rows)),
        Feed("products", create_df(spark, ENTITY_SCHEMA, PRODUCT_ROWS)),
        Feed("orders", create_df(spark, ORDER_SCHEMA, ORDER_ROWS)),
    )


def snapshot_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Return the sorted rows of every table, with surrogate keys dropped or resolved to dimension values."""
    tables = {name: warehouse.read(name) for name in warehouse.table_names()}
    tables["fact_order"] = get_fact_lineage(warehouse).select(
        *FACT_LINEAGE_COLUMNS, "created_at"
    )
    return {
        name: collect_sorted_rows(df.drop("customer_key", "product_key"))
        for name, df in tables.items()
    }


def test_full_load_quarantines_rejects_reports_counts_and_is_idempotent(
    spark, warehouse
):
    counts = run_full_load(warehouse, make_feeds(spark), LOAD_TIME)
    assert counts == {
        "customers": RowCounts(6, 6, 4),
        "products": RowCounts(2, 2, 2),
        "orders": RowCounts(8, 7, 3),
    }
    assert (
        all(map(warehouse.has, STAR_SCHEMA))
        and warehouse.read(DIM_DATE).count() == 2192
    )
    assert collect_sorted_rows(warehouse.read("customers_rejects")) == [
        (*CUSTOMER_ROWS[4], "null_id"),
        (*CUSTOMER_ROWS[5], "null_name"),
    ]
    assert collect_sorted_rows(warehouse.read("orders_rejects")) == [
        (*ORDER_ROWS[1], "bad_date"),
        (*ORDER_ROWS[4], "bad_quantity"),
        (*ORDER_ROWS[6], "null_id"),
        (*ORDER_ROWS[7], "unknown_product"),
    ]

    reopened_warehouse = Warehouse(spark, warehouse.folder.path)
    assert set(
        run_full_load(reopened_warehouse, make_feeds(spark), noon(9)).values()
    ) == {RowCounts()}
    assert reopened_warehouse.revision == warehouse.revision


def test_task_retries_do_not_change_load_results(spark, warehouse, tmp_path):
    @udf("boolean")
    def fail_first_attempt(feed_id):
        if feed_id == 5 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor loss made up for the test")
        return True

    feeds = make_feeds(spark)
    flaky_feed = feeds.orders.with_rows(
        feeds.orders.rows.repartition(2).where(fail_first_attempt("feed_id"))
    )
    retry_warehouse = Warehouse(spark, str(tmp_path / "retried"))
    counts = run_incremental_load(
        retry_warehouse, replace(feeds, orders=flaky_feed), LOAD_TIME
    )
    assert counts == run_incremental_load(warehouse, feeds, LOAD_TIME)
    assert collect_sorted_rows(retry_warehouse.read(FACT_ORDER)) == collect_sorted_rows(
        warehouse.read(FACT_ORDER)
    )


def test_missing_source_column_fails_load_before_any_write(spark, warehouse):
    feeds = make_feeds(spark)
    invalid_feeds = replace(
        feeds, orders=feeds.orders.with_rows(feeds.orders.rows.drop("unit_price"))
    )
    with pytest.raises(ValueError, match="unit_price"):
        run_full_load(warehouse, invalid_feeds, LOAD_TIME)
    assert warehouse.revision == 0


def test_incremental_load_extracts_late_arriving_row(spark, warehouse):
    def load_and_count_extracted(customer_rows, cutoff=None) -> int:
        counts = run_incremental_load(
            warehouse, make_feeds(spark, customer_rows), LOAD_TIME, cutoff
        )
        return counts["customers"].extracted

    assert load_and_count_extracted(CUSTOMER_ROWS, cutoff=noon(3)) == 4
    rows_with_late_arrival = [*CUSTOMER_ROWS, (7, noon(1), "straggler", "Flo")]
    assert load_and_count_extracted(rows_with_late_arrival, cutoff=noon(3)) == 1
    assert load_and_count_extracted(rows_with_late_arrival) == 2
    assert load_and_count_extracted(rows_with_late_arrival) == 0


def test_failed_load_exposes_no_partial_writes_and_resumes_on_restart(
    spark, warehouse, tmp_path
):
    feeds = make_feeds(spark)
    path = str(tmp_path / "stopped")
    run_incremental_load(warehouse, feeds, LOAD_TIME)
    for table in (DIM_PRODUCT, FACT_ORDER):
        with pytest.raises(SimulatedLoadFailure):
            run_incremental_load(
                CrashBeforePublishWarehouse(spark, path, table), feeds, LOAD_TIME
            )
        assert Warehouse(spark, path).read(DIM_CUSTOMER).count() == 4
        assert Warehouse(spark, path).read(table).isEmpty()
    counts = run_incremental_load(Warehouse(spark, path), feeds, LOAD_TIME)
    assert counts["customers"] == counts["products"] == RowCounts()
    assert snapshot_tables(Warehouse(spark, path)) == snapshot_tables(warehouse)


def test_backfill_matches_nightly_incremental_loads(spark, warehouse, tmp_path):
    feeds = make_feeds(spark)
    for day in (1, 2, 3):
        midnight = datetime.combine(noon(day) + timedelta(days=1), time())
        run_incremental_load(warehouse, feeds, midnight, before=midnight)
    expected = snapshot_tables(warehouse)

    backfill_warehouse = Warehouse(spark, str(tmp_path / "at_once"))
    assert run_daily_loads(backfill_warehouse, feeds) == date(2025, 1, 3)
    assert snapshot_tables(backfill_warehouse) == expected
    revision = backfill_warehouse.revision
    assert (
        run_daily_loads(backfill_warehouse, feeds) == date(2025, 1, 3)
        and backfill_warehouse.revision == revision
    )

    path = str(tmp_path / "in_steps")
    run_daily_loads(Warehouse(spark, path), feeds, through=date(2025, 1, 1))
    assert last_completed_day(Warehouse(spark, path)) == date(2025, 1, 1)
    run_daily_loads(Warehouse(spark, path), feeds)
    assert snapshot_tables(Warehouse(spark, path)) == expected


def test_late_row_for_completed_day_is_loaded_in_next_run(spark, warehouse):
    run_daily_loads(warehouse, make_feeds(spark))
    run_daily_loads(
        warehouse, make_feeds(spark, [*CUSTOMER_ROWS, (7, noon(1), "straggler", "Flo")])
    )
    late_customer_df = warehouse.read(DIM_CUSTOMER).where("customer_id = 'straggler'")
    assert collect_sorted_rows(late_customer_df, "effective_date") == [
        (datetime(2025, 1, 5),)
    ]


def test_replayed_loads_are_idempotent(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    feeds = inputs.feeds()

    def load_and_snapshot() -> list:
        load_dimension(warehouse, DIM_CUSTOMER, feeds.customers, LOAD_TIME)
        load_orders(
            warehouse,
            orders_from_files(warehouse, inputs.read("order_files")),
            LOAD_TIME,
        )
        monthly_summary.load_orders_and_refresh(warehouse, feeds.orders, LOAD_TIME)
        maintenance.merge_order_statuses(warehouse, feeds.orders)
        load_sales(warehouse, LOAD_TIME)
        return [
            collect_sorted_rows(warehouse.read(name))
            for name in warehouse.table_names()
        ]

    assert load_and_snapshot() == load_and_snapshot()


@pytest.mark.parametrize("mode", [TYPE_1, TYPE_2])
def test_small_batch_dimension_merge_matches_reference(spark, sample_dir, mode):
    inputs = Inputs(spark, sample_dir)
    batch_df = (
        inputs.read("customer_feed")
        .where("feed_id % 50 = 0")
        .dropna(subset=["id", "name"])
    )
    warehouse = inputs.working_copy(DIM_CUSTOMER)
    result = load_dimension(
        warehouse, DIM_CUSTOMER, Feed("few", batch_df), LOAD_TIME, mode
    )
    batch_rows = [
        model.clean_customer(row)
        for row in batch_df.orderBy(*ARRIVAL_ORDER_COLUMNS).collect()
    ]
    existing_rows = stored_rows(sample_dir, "dim_customer")
    assert_same_rows(
        collect_sorted_rows(
            mask_new_surrogate_keys(result.rows, last_key(sample_dir, "dim_customer"))
        ),
        model.upsert_dimension_rows(
            DIM_CUSTOMER,
            existing_rows,
            batch_rows,
            LOAD_TIME,
            keep_history=mode == TYPE_2,
        ),
    )


def test_small_batch_fact_load_skips_existing_orders(spark, sample_dir):
    warehouse = Inputs(spark, sample_dir).working_copy(*STORED_TABLES)
    order_ids = [warehouse.read(FACT_ORDER).first().order_id, "unseen"]
    rows = [
        (i, noon(1), order_id, "1", "1", "1", "5", "2025-01-01")
        for i, order_id in enumerate(order_ids)
    ]
    new_facts = load_orders(
        warehouse, Feed("few", create_df(spark, ORDER_SCHEMA, rows)), LOAD_TIME
    ).facts
    assert collect_sorted_rows(new_facts.rows, "order_id") == [("unseen",)]


def test_status_update_leaves_other_facts_unchanged(spark, sample_dir):
    warehouse = Inputs(spark, sample_dir).working_copy(FACT_ORDER)
    original_df = warehouse.read(FACT_ORDER)
    status_update = (original_df.first().order_id, "Returned")
    feed = Feed(
        "statuses",
        create_df(spark, "id STRING, status STRING", [status_update]),
        order=(),
    )
    maintenance.merge_order_statuses(warehouse, feed)
    assert collect_sorted_rows(
        warehouse.read(FACT_ORDER).exceptAll(original_df), "order_id", "order_status"
    ) == [status_update]


def test_unknown_scd_mode_raises(spark, warehouse):
    with pytest.raises(ValueError, match="type_3"):
        load_dimension(
            warehouse, DIM_PRODUCT, make_feeds(spark).products, LOAD_TIME, "type_3"
        )


def test_duplicate_ids_require_arrival_order(spark, warehouse):
    unordered_feed = Feed("products", make_feeds(spark).products.rows, order=())
    with pytest.raises(ValueError, match="'p' repeats"):
        load_dimension(warehouse, DIM_PRODUCT, unordered_feed, LOAD_TIME)


def test_tracked_columns_are_configurable(spark, warehouse):
    rows = [(1, "c", "Ann", "Oslo"), (2, "c", "Bo", "Oslo"), (3, "c", "Cy", "Rome")]
    feed = Feed(
        "moves",
        create_df(spark, "n INT, id STRING, name STRING, city STRING", rows),
        ("n",),
    )
    result = load_dimension(
        warehouse, DIM_CUSTOMER, feed, LOAD_TIME, TYPE_2, tracked=["city", "tier"]
    )
    assert collect_sorted_rows(result.rows, "version", "customer_name") == [
        (1, "Ann"),
        (2, "Cy"),
    ]


def test_dimension_load_supports_custom_source_and_transform(spark, warehouse):
    class Accounts(DataSource, DataSourceReader):
        def schema(self):
            return "id INT, name STRING, version INT"

        def reader(self, schema):
            return self

        def read(self, partition):
            yield (7, " Ann ", 99)

    def uppercase_names(customers_df):
        return customers_df.withColumn("customer_name", upper("customer_name"))

    spark.dataSource.register(Accounts)
    feed = Feed("accounts", spark.read.format("Accounts").load(), order=())
    result = load_dimension(
        warehouse, DIM_CUSTOMER, feed, LOAD_TIME, TYPE_2, steps=[uppercase_names]
    )
    assert collect_sorted_rows(
        result.rows, "customer_id", "customer_name", "version"
    ) == [("7", "ANN", 1)]


def test_batch_validation_stages_only_new_rows_from_accepted_batches(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    validation_df = order_staging.validate_batches(warehouse, inputs.feed("order_feed"))
    staged_counts_df = (
        warehouse.read(order_staging.ACCEPTED_ORDERS).groupBy("batch_id").count()
    )
    expected = collect_sorted_rows(
        validation_df.where("accepted AND new_rows > 0"), "batch_id", "new_rows"
    )
    assert expected and collect_sorted_rows(staged_counts_df) == expected


def test_released_orders_load_after_their_dimensions(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    feeds = inputs.feeds()
    order_staging.stage_orphan_orders(warehouse, feeds)
    load_dimension(warehouse, DIM_CUSTOMER, feeds.customers, LOAD_TIME)
    load_dimension(warehouse, DIM_PRODUCT, feeds.products, LOAD_TIME)
    released_feed = order_staging.get_released_feed(warehouse, feeds.orders)
    assert (
        load_orders(warehouse, released_feed, LOAD_TIME).facts.count
        == released_feed.rows.count()
        > 0
    )


def test_orphan_order_stays_staged_across_runs_until_loaded(spark, warehouse):
    full_feeds = make_feeds(spark)

    def run_staging(*days: int) -> list[list[tuple]]:
        feeds = vars(full_feeds).values()
        batch_feeds = Feeds(
            *(
                feed.with_rows(feed.rows.where(F.day("received_at").isin(*days)))
                for feed in feeds
            )
        )
        order_staging.stage_orphan_orders(warehouse, batch_feeds)
        load_dimension(warehouse, DIM_CUSTOMER, batch_feeds.customers, LOAD_TIME)
        load_dimension(warehouse, DIM_PRODUCT, batch_feeds.products, LOAD_TIME)
        staging_tables = (order_staging.PARKED_ORDERS, order_staging.RELEASED_ORDERS)
        return [
            collect_sorted_rows(
                warehouse.read(table), "order_id", "waiting_for", "days_waited"
            )
            for table in staging_tables
        ]

    assert run_staging(1, 2) == [[("b", "customer", None)], []]
    assert (
        run_staging(3)
        == run_staging(4)
        == [[("d", "product", None)], [("b", "customer", 1)]]
    )
    load_orders(
        warehouse,
        order_staging.get_released_feed(warehouse, full_feeds.orders),
        LOAD_TIME,
    )
    assert run_staging(5) == [[("d", "product", None)], []]


def test_collapse_versions_preserves_facts_and_their_customers(spark, awkward_dir):
    warehouse = Inputs(spark, awkward_dir).working_copy(*STORED_TABLES)
    load_sales(warehouse, LOAD_TIME)

    def collect_facts_with_customers() -> list:
        customers_df = warehouse.read(DIM_CUSTOMER).select(
            "customer_key", "customer_id", *DIM_CUSTOMER.tracked
        )
        return [
            collect_sorted_rows(
                warehouse.read(table)
                .join(customers_df, "customer_key", "left")
                .drop("customer_key")
            )
            for table in (FACT_ORDER, FACT_SALES)
        ]

    original_facts = collect_facts_with_customers()
    version_count = warehouse.read(DIM_CUSTOMER).count()
    maintenance.collapse_versions(warehouse, DIM_CUSTOMER)
    assert warehouse.read(DIM_CUSTOMER).count() < version_count
    assert collect_facts_with_customers() == original_facts


@pytest.mark.parametrize(("mode", "merged_rows"), [(TYPE_1, 1), (TYPE_2, 2)])
def test_single_row_batch_merges_one_id_without_rewriting_expired_versions(
    spark, sample_dir, mode, merged_rows
):
    warehouse = Inputs(spark, sample_dir).working_copy(DIM_CUSTOMER)
    current_count = warehouse.read(DIM_CUSTOMER).where("is_current").count()
    for name in ("Ann", "Bo"):
        existing_files = set(warehouse.read(DIM_CUSTOMER).inputFiles())
        feed = Feed("one", create_df(spark, ENTITY_SCHEMA, [(1, noon(1), "1", name)]))
        assert (
            load_dimension(warehouse, DIM_CUSTOMER, feed, LOAD_TIME, mode).count
            == merged_rows
        )
        written_df = spark.read.parquet(
            *set(warehouse.read(DIM_CUSTOMER).inputFiles()) - existing_files
        )
        assert written_df.count() == current_count + merged_rows - 1
        assert warehouse.row_count(DIM_CUSTOMER) == warehouse.read(DIM_CUSTOMER).count()


def make_incremental_order_feed(spark, *order_dates: str) -> Feed:
    rows = [
        (100 + i, noon(9), order_date, "c", "p", "1", "5", order_date)
        for i, order_date in enumerate(order_dates)
    ]
    return Feed("later", create_df(spark, ORDER_SCHEMA, rows))


def test_sales_load_reads_only_orders_added_since_last_run(
    spark, warehouse, monkeypatch
):
    run_full_load(warehouse, make_feeds(spark), LOAD_TIME)
    assert load_sales(warehouse, LOAD_TIME).added == 3
    new_facts_df = load_orders(
        warehouse, make_incremental_order_feed(spark, "2025-01-09"), LOAD_TIME
    ).facts.rows
    files_read = []
    original_derive = fact_load.derive_sales
    monkeypatch.setattr(
        fact_load,
        "derive_sales",
        lambda facts, products: files_read.append(facts.inputFiles())
        or original_derive(facts, products),
    )
    assert [load_sales(warehouse, LOAD_TIME).added for _ in range(2)] == [1, 0]
    assert files_read == [new_facts_df.inputFiles(), []]
    maintenance.truncate(warehouse, FACT_SALES)
    assert load_sales(warehouse, LOAD_TIME).added == 4


def test_status_update_rewrites_only_affected_month_partition(spark, warehouse):
    run_full_load(warehouse, make_feeds(spark), LOAD_TIME)
    load_orders(
        warehouse,
        make_incremental_order_feed(spark, "2025-02-01", "2025-03-01"),
        LOAD_TIME,
    )
    existing_files = set(warehouse.read(FACT_ORDER).inputFiles())
    updates_df = create_df(
        spark, "id STRING, status STRING", [("2025-02-01", "Returned")]
    )
    maintenance.merge_order_statuses(warehouse, Feed("statuses", updates_df, order=()))
    changed_files = existing_files ^ set(warehouse.read(FACT_ORDER).inputFiles())
    assert {path.split("/")[-2] for path in changed_files} == {"month=202502"}
    assert warehouse.read(FACT_ORDER).count() == 5


def test_full_load_repopulates_truncated_table(spark, warehouse):
    run_full_load(warehouse, make_feeds(spark), LOAD_TIME)
    expected = snapshot_tables(warehouse)
    maintenance.truncate(warehouse, FACT_ORDER)
    assert run_full_load(warehouse, make_feeds(spark), LOAD_TIME)["orders"].loaded == 3
    assert snapshot_tables(warehouse) == expected


def test_row_with_out_of_order_feed_id_is_loaded_exactly_once(spark, warehouse):
    feeds_per_run = [
        make_feeds(spark, rows)
        for rows in (
            CUSTOMER_ROWS[:3] + CUSTOMER_ROWS[4:],
            CUSTOMER_ROWS,
            CUSTOMER_ROWS,
        )
    ]
    counts = [
        run_incremental_load(warehouse, feeds, LOAD_TIME)["customers"]
        for feeds in feeds_per_run
    ]
    assert counts[1:] == [RowCounts(1, 1, 1), RowCounts()]


def test_summary_refresh_reflects_dimension_changes(spark, warehouse):
    run_full_load(warehouse, make_feeds(spark), LOAD_TIME)
    monthly_summary.save_summary(warehouse)
    rename_feed = Feed(
        "renames", create_df(spark, ENTITY_SCHEMA, [(9, noon(9), "c", "Anna")])
    )
    load_dimension(warehouse, DIM_CUSTOMER, rename_feed, LOAD_TIME, TYPE_2)
    monthly_summary.load_orders_and_refresh(
        warehouse, make_incremental_order_feed(spark, "2025-01-09"), LOAD_TIME
    )
    saved_rows = collect_sorted_rows(
        monthly_summary.read_summary(warehouse), "month", "total_orders"
    )
    assert (
        saved_rows
        == collect_sorted_rows(
            sales_summary(StarSchema(warehouse)), "month", "total_orders"
        )
        == [(1, 2)]
    )


@pytest.mark.parametrize("mode", [TYPE_1, TYPE_2])
def test_early_arriving_fact_stays_in_reports_after_customer_is_loaded(
    spark, warehouse, mode
):
    feeds = make_feeds(spark)
    load_dimension(warehouse, DIM_CUSTOMER, feeds.customers, LOAD_TIME, mode)
    load_dimension(warehouse, DIM_PRODUCT, feeds.products, LOAD_TIME, mode)
    rows = [
        (i, noon(5), str(i), customer_id, "p", "1", "5", "2025-01-05")
        for i, customer_id in enumerate(["new", " c"])
    ]
    early_order_feed = Feed("early", create_df(spark, ORDER_SCHEMA, rows))
    order_staging.add_inferred_members(warehouse, early_order_feed, LOAD_TIME)
    load_orders(warehouse, early_order_feed, LOAD_TIME)
    assert collect_sorted_rows(
        warehouse.read(early_order_feed.rejects), "customer_id", "reason"
    ) == [(" c", "unknown_customer")]

    late_customer_feed = Feed(
        "signups", create_df(spark, ENTITY_SCHEMA, [(9, noon(9), "new", "Eve")])
    )
    load_dimension(warehouse, DIM_CUSTOMER, late_customer_feed, LOAD_TIME, mode)
    assert collect_sorted_rows(
        get_fact_lineage(warehouse), "customer_name", "customer_version"
    ) == [("Eve", 1)]
    assert collect_sorted_rows(
        sales_summary(StarSchema(warehouse)), "total_orders"
    ) == [(1,)]
