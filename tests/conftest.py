"""Fixtures for the shared Spark session and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom.operators.skew import HOT_KEY_ROWS_SETTING
from starloom.session import build_session
from starloom.storage.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables

# Forces large-data code paths on small data: no broadcasts, multiple partitions, hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "12",
}
SPARK_CONF_BY_DATASET = {"sample": {}, "awkward": LARGE_DATA_CONF, "empty": {}}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # A zone with daylight saving time exposes any result that depends on the session time zone.
    session = build_session(
        "local[8,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with override_spark_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, Path(sample_dir))
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(sample_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture(params=SPARK_CONF_BY_DATASET)
def data_dir(request, spark) -> Iterator[str]:
    """Yield each dataset's directory; the edge-case dataset runs with `LARGE_DATA_CONF`."""
    with override_spark_conf(spark, SPARK_CONF_BY_DATASET[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def plan_of(capsys) -> Callable[..., str]:
    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain
