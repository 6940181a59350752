"""Helpers that simulate failures and file arrivals for load and streaming tests."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from starloom.model import Table
from starloom.storage.warehouse import Transaction, Warehouse
from starloom.streaming.landing import LandingZone


class SimulatedLoadFailure(RuntimeError):
    """Raised when a test deliberately interrupts a load."""


class CrashBeforePublishWarehouse(Warehouse):
    """Warehouse that fails after `table` is staged but before it is published."""

    def __init__(self, spark: SparkSession, path: str, table: Table):
        super().__init__(spark, path)
        self._stop_at = table.name

    def publish(self, transaction: Transaction) -> None:
        if self._stop_at in transaction.new_tables:
            raise SimulatedLoadFailure(self._stop_at)
        super().publish(transaction)


def simulate_deliveries(
    data_dir: str, landing_zone: LandingZone, deliveries: int
) -> Iterator[None]:
    """Write a feed from `data_dir` to its landing zone in arrival order, yielding after each batch."""
    feed_table = pq.read_table(f"{data_dir}/{landing_zone.name}.parquet").sort_by(
        [(name, "ascending") for name in landing_zone.order]
    )
    batch_size = len(feed_table) // deliveries + 1
    Path(landing_zone.path).mkdir(parents=True)
    for batch_index in range(deliveries):
        pq.write_table(
            feed_table.slice(batch_index * batch_size, batch_size),
            f"{landing_zone.path}/{batch_index}.parquet",
        )
        yield
