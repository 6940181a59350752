"""Jobs that run a load on a data directory and return the results.

The input directory is never modified: each job uses its own warehouse under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starloom.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDER,
    FACT_SALES,
    Dimension,
    Table,
    define_lineage_table,
)
from starloom.operators.keys import assign_sequential_keys
from starloom.operators.scd import detect_changes
from starloom.operators.skew import skew_join, get_popular_lookup_rows
from starloom.plans import (
    fact_load,
    maintenance,
    monthly_summary,
    order_staging,
    warehouse_load,
)
from starloom.plans.consolidation import run_multi_source_load, build_default_channels
from starloom.plans.daily_load import run_daily_loads
from starloom.plans.dimension_load import TYPE_1, TYPE_2, load_dimension
from starloom.plans.rewind import rewind
from starloom.reports.sales import summarize_feed_sales
from starloom.reports.star import StarSchema, aggregate_orders
from starloom.sources import deliveries
from starloom.sources.tables import LOAD_TIME, Inputs
from starloom.storage.warehouse import Warehouse
from starloom.transforms.calendar import DEFAULT_CALENDAR
from starloom.transforms.entities import get_valid_entities

STORED_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER)
FACT_LINEAGE_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_version",
    "product_id",
    "product_version",
    "date_key",
    "quantity",
    "total_amount",
)


def get_fact_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the newly loaded facts with the customer and product versions they reference."""
    star = StarSchema(warehouse)

    def get_dimension_columns(entity: str) -> list[str]:
        aliased_columns = [
            f"{name} AS {entity}_{name}" for name in ("version", "is_current")
        ]
        return [f"{entity}_id", f"{entity}_name", *aliased_columns]

    new_facts_df = warehouse.read_written(FACT_ORDER)
    products_df = star.products.selectExpr(
        "product_key", *get_dimension_columns("product")
    )
    hot_products_df = get_popular_lookup_rows(
        products_df, warehouse.row_count(DIM_PRODUCT), new_facts_df, "product_key"
    )
    joined_df = skew_join(
        new_facts_df, products_df, hot_products_df, "product_key", "inner"
    )
    return star.with_customer(joined_df, *get_dimension_columns("customer"))


def full_warehouse_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the whole star schema from the three raw feeds, and return its facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    warehouse_load.run_full_load(warehouse, inputs.feeds(), load_time)
    return get_fact_lineage(warehouse).selectExpr(
        "order_id",
        *("customer_id", "customer_version", "customer_name"),
        *("product_id", "product_version", "product_name"),
        *(
            "date_key",
            "quantity",
            "unit_price",
            "total_amount",
            "tax_amount",
            "order_status",
        ),
    )


def stage_row_counts(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run a full load, and return the extracted, transformed and loaded row counts per entity."""
    inputs = Inputs(spark, data_dir)
    counts = warehouse_load.run_full_load(
        inputs.working_copy(), inputs.feeds(), load_time
    )
    return warehouse_load.row_counts_to_df(spark, counts)


def incremental_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    run_times: tuple[datetime, ...] = (datetime(2025, 7, 1), LOAD_TIME),
) -> DataFrame:
    """Run an incremental load at each of `run_times`, and return the added facts.

    Each run loads the rows received before its run time; the last run loads all remaining rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    feeds = inputs.feeds()
    for load_time, cutoff in zip(run_times, (*run_times[:-1], None)):
        warehouse_load.run_incremental_load(warehouse, feeds, load_time, cutoff)
    return get_fact_lineage(warehouse).selectExpr(
        *FACT_LINEAGE_COLUMNS,
        "created_at",
        "customer_is_current AND product_is_current AS still_current",
    )


def scheduled_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all missed daily loads, and return the added facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    run_daily_loads(warehouse, inputs.feeds())
    return get_fact_lineage(warehouse).selectExpr(*FACT_LINEAGE_COLUMNS, "created_at")


def multi_source_warehouse_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load feeds, responses and files together, and list each added row with its source."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    run_multi_source_load(warehouse, *build_default_channels(inputs), load_time)

    def get_dimension_lineage(dimension: Dimension) -> DataFrame:
        new_versions = warehouse.read(dimension).join(
            warehouse.read(define_lineage_table(dimension)), list(dimension.identity)
        )
        return new_versions.selectExpr(
            f"'{dimension.name}' AS table_name",
            f"{dimension.business_key} AS business_id",
            *(
                "version",
                "source_table",
                "source_id",
                f"{dimension.label} AS name",
                "is_current",
            ),
        )

    facts_df = get_fact_lineage(warehouse).join(
        warehouse.read(define_lineage_table(FACT_ORDER)), "order_id"
    )
    facts_df = facts_df.selectExpr(
        *(
            f"'{FACT_ORDER.name}' AS table_name",
            "order_id AS business_id",
            "1 AS version",
        ),
        *(
            "source_table",
            "source_id",
            "total_amount",
            "customer_version",
            "product_version",
        ),
    )
    return (
        get_dimension_lineage(DIM_CUSTOMER)
        .union(get_dimension_lineage(DIM_PRODUCT))
        .unionByName(facts_df, allowMissingColumns=True)
    )


def rewind_warehouse(
    spark: SparkSession, data_dir: str, restore_point: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Roll back every load since `restore_point`, and return the remaining rows."""
    warehouse = Inputs(spark, data_dir).working_copy(*STORED_TABLES)
    rollback_results = rewind(warehouse, restore_point)

    def get_remaining_rows(table: Table) -> DataFrame:
        df = warehouse.read(table)
        version_exprs = ["int(NULL)", "NULL", "NULL", "false"]
        if isinstance(table, Dimension):
            reopened_df = rollback_results[table.name].reopened.selectExpr(
                "*", "true AS reopened"
            )
            df = df.join(reopened_df, list(table.identity), "left")
            version_exprs = [
                "version",
                "end_date",
                "is_current",
                "reopened IS NOT NULL AS reopened",
            ]
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.surrogate_key} AS surrogate_key",
            f"{table.identity[0]} AS business_id",
            "created_at",
            *version_exprs,
        )

    return reduce(DataFrame.union, map(get_remaining_rows, STORED_TABLES))


def load_then_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sales summary from the three raw feeds without writing any tables."""
    return summarize_feed_sales(Inputs(spark, data_dir).feeds())


def _load_stored_dimension(
    inputs: Inputs, dimension: Dimension, feed_name: str, mode: str, load_time: datetime
) -> DataFrame:
    warehouse = inputs.working_copy(dimension)
    return load_dimension(
        warehouse, dimension, inputs.feed(feed_name), load_time, mode
    ).rows


def customer_scd2_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Merge the customer feed into the stored dimension, keeping history."""
    inputs = Inputs(spark, data_dir)
    return _load_stored_dimension(
        inputs, DIM_CUSTOMER, "customer_feed", TYPE_2, load_time
    )


def product_scd2_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Merge the product feed into the stored dimension, keeping history."""
    inputs = Inputs(spark, data_dir)
    return _load_stored_dimension(
        inputs, DIM_PRODUCT, "product_feed", TYPE_2, load_time
    )


def customer_scd1_upsert(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the customer feed into the stored dimension, overwriting in place."""
    inputs = Inputs(spark, data_dir)
    return _load_stored_dimension(
        inputs, DIM_CUSTOMER, "customer_feed", TYPE_1, load_time
    )


def product_scd1_partial_upsert(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = ("id", "name", "cost"),
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert only the given `columns` from the product feed, leaving other attributes unchanged."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.feed("product_feed")
    partial_feed = feed.with_rows(feed.rows.select(*feed.order, *columns))
    warehouse = inputs.working_copy(DIM_PRODUCT)
    return load_dimension(
        warehouse, DIM_PRODUCT, partial_feed, load_time, partial=True
    ).rows


def customer_api_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Parse the recorded REST responses and merge them into the customer dimension as SCD Type 2."""
    inputs = Inputs(spark, data_dir)
    with inputs.working_copy(DIM_CUSTOMER).change() as txn:
        feed = deliveries.customers_from_responses(
            txn, inputs.read("customer_responses")
        )
        return load_dimension(txn, DIM_CUSTOMER, feed, load_time, TYPE_2).rows


def product_json_load(
    spark: SparkSession,
    data_dir: str,
    mode: str = TYPE_1,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Parse the JSON catalogue files and merge them into the product dimension."""
    inputs = Inputs(spark, data_dir)
    with inputs.working_copy(DIM_PRODUCT).change() as txn:
        feed = deliveries.products_from_files(txn, inputs.read("product_files"))
        return load_dimension(txn, DIM_PRODUCT, feed, load_time, mode).rows


def rebuild_product_history(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Rebuild product history from the feed alone, using `received_at` as each version's effective date."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.feed("product_feed")
    history = load_dimension(
        inputs.working_copy(),
        DIM_PRODUCT,
        feed,
        load_time,
        TYPE_2,
        effective_from="received_at",
    )
    validity_columns = ("effective_date", "end_date", "is_current")
    return history.rows.selectExpr(
        *DIM_PRODUCT.identity, *DIM_PRODUCT.tracked, *validity_columns
    )


def detect_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming customer as new, changed or unchanged, without loading it."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.feed("customer_feed")
    valid_df = get_valid_entities(feed.rows, DIM_CUSTOMER)
    return detect_changes(inputs.read(DIM_CUSTOMER), valid_df, DIM_CUSTOMER, feed.order)


def order_fact_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Append new orders from the feed to the fact table, and return the whole table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    fact_load.load_orders(warehouse, inputs.feed("order_feed"), load_time)
    return warehouse.read(FACT_ORDER)


def chosen_key_fact_load(
    spark: SparkSession,
    data_dir: str,
    key: str = "date_key",
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Append new orders whose `key` (the date by default) is not yet loaded, and return the whole table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    fact_load.load_orders(warehouse, inputs.feed("order_feed"), load_time, key=key)
    return warehouse.read(FACT_ORDER)


def order_csv_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the CSV order files into the fact table, and return the added facts."""
    inputs = Inputs(spark, data_dir)
    with inputs.working_copy(*STORED_TABLES).change() as txn:
        feed = deliveries.orders_from_files(txn, inputs.read("order_files"))
        return fact_load.load_orders(txn, feed, load_time).facts.rows


def sales_fact_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Populate `fact_sales` from the stored orders, with cost of goods, profit and margin."""
    warehouse = Inputs(spark, data_dir).working_copy(DIM_PRODUCT, FACT_ORDER)
    fact_load.load_sales(warehouse, load_time)
    return warehouse.read(FACT_SALES)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next consecutive surrogate keys to the feed's new order ids, in order of first arrival."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.feed("order_feed")
    existing_df = inputs.read(FACT_ORDER)
    new_orders_df = fact_load.get_new_order_first_arrivals(feed, existing_df).select(
        "order_id", *feed.order
    )
    last_key = existing_df.selectExpr("coalesce(max(order_key), 0)").scalar()
    return assign_sequential_keys(
        new_orders_df, "order_key", feed.order, last_key
    ).select("order_id", "order_key")


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every order row that the fact load would not append, with its reason."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.feed("order_feed")
    with inputs.working_copy(*STORED_TABLES).change() as txn:
        write_result = feed.quarantine(txn, fact_load.find_unloadable_orders(txn, feed))
    return write_result.rows.drop("received_at", "unit_price", "status")


def order_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each incoming order batch as a whole, staging the accepted rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    return order_staging.validate_batches(warehouse, inputs.feed("order_feed"))


def retry_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders with a late-arriving customer or product, and release those that now resolve."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    order_staging.stage_orphan_orders(warehouse, inputs.feeds())
    released_df = warehouse.read(order_staging.RELEASED_ORDERS)
    return released_df.union(warehouse.read(order_staging.PARKED_ORDERS)).drop("raw")


def inferred_member_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load orders with inferred members for unknown customers and products, and return the added facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    feed = inputs.feed("order_feed")
    with warehouse.change() as txn:
        order_staging.add_inferred_members(txn, feed, load_time)
        fact_load.load_orders(txn, feed, load_time)
    return get_fact_lineage(warehouse).selectExpr(
        *FACT_LINEAGE_COLUMNS, "customer_name", "product_name"
    )


def order_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge status updates from the feed, and return each fact with its current and previous status."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(FACT_ORDER)
    changes_df = maintenance.merge_order_statuses(warehouse, inputs.feed("order_feed"))
    return (
        warehouse.read(FACT_ORDER)
        .join(changes_df, "order_id", "left")
        .selectExpr(
            *("order_key", "order_id", "total_amount", "created_at", "order_status"),
            "nvl2(new_status, previous_status, order_status) AS previous_status",
            "new_status IS NOT NULL AS changed",
        )
    )


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Save the monthly summary, load the order feed, and refresh only the affected months."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)
    monthly_summary.save_summary(warehouse)
    monthly_summary.load_orders_and_refresh(
        warehouse, inputs.feed("order_feed"), load_time
    )
    return monthly_summary.read_summary(warehouse).selectExpr(
        "year",
        "month",
        "total_orders",
        "double(revenue) AS total_revenue",
        "double(revenue) / total_orders AS avg_order_value",
        "total_quantity_sold",
        "added_orders",
        """CASE WHEN added_orders = 0 THEN 'unchanged'
                WHEN edition = 1 THEN 'new' ELSE 'restated' END AS month_state""",
    )


def collapse_redundant_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge redundant customer versions, and count the facts that reference each remaining version."""
    warehouse = Inputs(spark, data_dir).working_copy(DIM_CUSTOMER, FACT_ORDER)
    collapsed_df = maintenance.collapse_versions(warehouse, DIM_CUSTOMER)
    fact_counts_df = warehouse.read(FACT_ORDER).groupBy("customer_key").count()
    return collapsed_df.join(fact_counts_df, "customer_key", "left").selectExpr(
        *(
            "customer_key",
            "customer_id",
            "version",
            "effective_date",
            "end_date",
            "is_current",
        ),
        "merged_versions",
        "coalesce(count, 0) AS fact_rows",
    )


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a warehouse with only two dimensions, reopen it, and list its tables."""
    path = Inputs(spark, data_dir).working_copy(DIM_CUSTOMER, DIM_PRODUCT).folder.path
    warehouse_load.create_star_schema(Warehouse(spark, path))
    reopened_warehouse = Warehouse(spark, path)
    warehouse_load.create_star_schema(reopened_warehouse)

    def describe_table(name: str) -> DataFrame:
        df = reopened_warehouse.read(name)
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{len(df.columns)} AS column_count",
            f"'{df.columns[0]}' AS key_column",
            "count(*) AS row_count",
        )

    return reduce(
        DataFrame.union, map(describe_table, reopened_warehouse.table_names())
    )


def date_dimension_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Populate `dim_date` with full years covering the dates of all stored facts."""
    warehouse = Inputs(spark, data_dir).working_copy(FACT_ORDER)
    calendar = DEFAULT_CALENDAR.covering(warehouse.read(FACT_ORDER))
    warehouse_load.load_calendar(warehouse, calendar, load_time)
    return warehouse.read(DIM_DATE)


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the facts range-partitioned by day, so that date-filtered reports can skip most files."""
    warehouse = Inputs(spark, data_dir).working_copy(FACT_ORDER)
    maintenance.compact(warehouse, FACT_ORDER)
    return warehouse.read(FACT_ORDER)


def truncate_and_reload_facts(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Truncate the fact table, reload it from the feed, and return table metrics for each stage."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*STORED_TABLES)

    def get_stage_metrics(stage: str) -> DataFrame:
        facts_df = warehouse.read(FACT_ORDER)
        return aggregate_orders(facts_df).selectExpr(
            f"'{stage}' AS stage",
            "total_orders AS row_count",
            f"{len(facts_df.columns)} AS column_count",
            "coalesce(total_quantity_sold, 0) AS total_quantity",
            "double(coalesce(revenue, 0)) AS total_revenue",
        )

    initial_metrics = get_stage_metrics("before")
    maintenance.truncate(warehouse, FACT_ORDER)
    truncated_metrics = get_stage_metrics("emptied")
    fact_load.load_orders(warehouse, inputs.feed("order_feed"), load_time)
    return initial_metrics.union(truncated_metrics).union(get_stage_metrics("reloaded"))
