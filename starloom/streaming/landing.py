"""Landing zones for Parquet feeds, and streams that ingest each file exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.sources.tables import ARRIVAL_ORDER_COLUMNS, FEED_NAMES, Feed
from starloom.storage.warehouse import Transaction, Warehouse

FEED_SCHEMAS = {
    "customer_feed": """feed_id BIGINT, received_at TIMESTAMP_NTZ, id STRING, name STRING,
        email STRING, phone STRING, address STRING, city STRING, state STRING, country STRING,
        postal_code STRING""",
    "product_feed": """feed_id BIGINT, received_at TIMESTAMP_NTZ, id STRING, name STRING,
        category STRING, subcategory STRING, brand STRING, price STRING, cost STRING""",
    "order_feed": """feed_id BIGINT, batch_id BIGINT, received_at TIMESTAMP_NTZ, id STRING,
        customer_id STRING, product_id STRING, quantity STRING, unit_price STRING,
        order_date STRING, status STRING""",
    "order_files": """file_id BIGINT, received_at TIMESTAMP_NTZ, file_name STRING,
        encoding STRING, content BINARY""",
}


@dataclass(frozen=True)
class LandingZone:
    """The directory at `path` where files for the feed `name` land, in arrival order.

    Each micro-batch reads all pending files, or only the oldest `files_per_batch` if that is set.
    """

    name: str
    path: str
    schema: str
    order: tuple[str, ...] = ARRIVAL_ORDER_COLUMNS
    files_per_batch: int | None = None


def get_landing_zone(feed_name: str, root: str) -> LandingZone:
    """Return the landing zone of a standard feed, located at `<root>/<feed_name>`."""
    sequence_col = FEED_SCHEMAS[feed_name].split()[0]
    return LandingZone(
        feed_name,
        f"{root}/{feed_name}",
        FEED_SCHEMAS[feed_name],
        ("received_at", sequence_col),
    )


def get_warehouse_landing_zones(root: str) -> list[LandingZone]:
    """Return the customer, product and order landing zones under `root`."""
    return [get_landing_zone(feed_name, root) for feed_name in FEED_NAMES]


def process_available_batches(
    warehouse: Warehouse,
    stream_name: str,
    landing_zone: LandingZone,
    load_fn: Callable[[Transaction, Feed], object],
) -> None:
    """Call `load_fn` on each micro-batch of files that the stream has not processed yet, then stop.

    Writes from `load_fn` are committed atomically with the batch ID. Spark replays the last batch
    after a crash, and the stored ID shows whether it was already committed. The checkpoint is stored
    inside the warehouse so that the two are always moved or restored together.
    """
    mark_name = f"stream/{stream_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.mark(mark_name, -1):
            with warehouse.change() as txn:
                load_fn(
                    txn,
                    Feed(landing_zone.name, batch_df, landing_zone.order, unread=True),
                )
                txn.set_mark(mark_name, batch_id)

    reader = warehouse.spark.readStream.schema(landing_zone.schema).option(
        "recursiveFileLookup", True
    )
    if landing_zone.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", landing_zone.files_per_batch)
    query = (
        reader.parquet(landing_zone.path)
        .writeStream.foreachBatch(process_batch)
        .option(
            "checkpointLocation", warehouse.folder.resolve(f"_streams/{stream_name}")
        )
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
