"""Raw data feeds, and a reader for feeds and stored tables in a directory of Parquet inputs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.model import Table
from starloom.storage.checkpoints import new_scratch_path
from starloom.storage.warehouse import Transaction, Warehouse, WriteResult

FEED_NAMES = ("customer_feed", "product_feed", "order_feed")
ARRIVAL_ORDER_COLUMNS = ("received_at", "feed_id")

# Default load timestamp that jobs write to their rows.
LOAD_TIME = datetime(2026, 1, 1)


@dataclass(frozen=True)
class Feed:
    """Raw rows from any source. Wrap a DataFrame in a `Feed` to make it loadable.

    `order` lists the arrival order columns: the received timestamp, the landing sequence number and
    any further tiebreakers. Rejected rows go to the table `<name>_rejects`. `unread` is set by the
    caller that tracks progress, to guarantee that no earlier load has processed these rows. If `traced`
    is set, rows carry `source_table` and `source_id`, which SCD Type 2 and order loads keep as lineage.
    """

    name: str
    rows: DataFrame
    order: tuple[str, ...] = ARRIVAL_ORDER_COLUMNS
    unread: bool = False
    traced: bool = False

    @property
    def origin(self) -> tuple[str, ...]:
        return ("source_table", "source_id") if self.traced else ()

    @property
    def rejects(self) -> Table:
        return Table(f"{self.name}_rejects")

    def with_rows(self, df: DataFrame) -> Feed:
        return replace(self, rows=df)

    def quarantine(self, txn: Transaction, rejected_df: DataFrame) -> WriteResult:
        """Append `rejected_df` to the rejects table, skipping rows quarantined by an earlier load."""
        if self.unread or len(self.order) < 2:
            return txn.append(self.rejects, rejected_df)
        return txn.append_unseen(self.rejects, rejected_df, self.order)


@dataclass(frozen=True)
class Feeds:
    """The three feeds of a full warehouse load."""

    customers: Feed
    products: Feed
    orders: Feed


@dataclass(frozen=True)
class Inputs:
    """A read-only input directory with one `<table>.parquet` file or directory per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, table: Table | str) -> DataFrame:
        """Read a `Table` with its declared schema, or a table given by name with its stored schema."""
        if isinstance(table, str):
            return self.spark.read.parquet(self.path(table))
        return self.spark.read.schema(table.schema).parquet(self.path(table.name))

    def feed(self, name: str) -> Feed:
        return Feed(name, self.read(name))

    def feeds(self) -> Feeds:
        return Feeds(*map(self.feed, FEED_NAMES))

    def working_copy(self, *tables: Table) -> Warehouse:
        """Create a scratch warehouse in the checkpoint directory with the given input tables attached."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        with warehouse.change() as txn:
            for table in tables:
                txn.attach(table, self.path(table.name))
        return warehouse


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as one row of `file_id`, `received_at`, `file_name` and `content`."""
    return spark.read.load(path, format="binaryFile").selectExpr(
        "xxhash64(path) AS file_id",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
        " AS received_at",
        "substring_index(path, '/', -1) AS file_name",
        "content",
    )
