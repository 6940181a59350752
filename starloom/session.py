"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; the library also runs in a session without them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing the monthly partitions of a few loads is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Every batch of a load runs the same plans; these two settings let it reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` under `spark-submit`."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def case_sensitive(spark: SparkSession) -> SparkSession:
    """Return a new session with the configuration of `spark` and case-sensitive column names."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, "spark.sql.caseSensitive": "true"}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent actions concurrently and return their results in input order.

    `at_once` limits the concurrency, which is unbounded by default. All actions finish before the
    first failure is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
