"""Staging tables: raw inputs stored with data types and characters preserved, before any cleaning."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    flatten,
    lit,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from starloom.model import Table
from starloom.session import case_sensitive, run_concurrently
from starloom.sources.csv_files import read_csv
from starloom.sources.json_documents import parse_layouts, extract_typed_records
from starloom.sources.json_types import infer_schemas
from starloom.sources.rest import PROBLEM
from starloom.storage.checkpoints import new_scratch_path
from starloom.storage.warehouse import WriteTarget, WriteResult

FIELD_PROFILE_SCHEMA = "endpoint STRING, path STRING, data_type STRING, value_count BIGINT, min_value DOUBLE, max_value DOUBLE"

_MAX_CONCURRENT_TABLES = 8
# The hash suffix prevents collisions between endpoints that differ only in case or punctuation.
_TABLE_NAME_EXPR = """coalesce(
    'api' || left(regexp_replace(lower('/' || endpoint), '[^a-z0-9]+', '_'), 64) || '_' || left(sha(endpoint), 16),
    'files')"""


@dataclass(frozen=True)
class StagedJson:
    """The Parquet path of each dataset, the field profiles (`FIELD_PROFILE_SCHEMA`) and the failed deliveries."""

    paths: dict[str | None, str]
    fields: DataFrame
    failures: DataFrame


def stage_csv(
    target: WriteTarget,
    table: Table,
    encodings: Mapping[str, str],
    schema: StructType | str | None = None,
) -> WriteResult:
    """Overwrite `table` with the CSV files under each path in `encodings`, adding an `encoding` column.

    Columns are matched by name and read as strings unless a `schema` is given. A missing path, an
    unknown encoding or an undecodable byte raises an error and leaves the table unchanged.
    """
    csv_dfs = [
        read_csv(target.spark, path, schema, encoding=charset, infer=False).select(
            "*", lit(charset).alias("encoding")
        )
        for path, charset in encodings.items()
    ]
    with target.change() as txn:
        return txn.replace(
            table,
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), csv_dfs),
        )


def stage_json(
    responses: DataFrame,
    files: DataFrame,
    output_dir: str,
    schemas: Mapping[str | None, StructType | str] | None = None,
) -> StagedJson:
    """Write one typed table per endpoint in `responses`, and one for JSON `files`, to a new `output_dir`.

    The files form the dataset whose endpoint is None. A dataset without an entry in `schemas` keeps
    all its fields, typed by `infer_schemas`. Records are not deduplicated, and fields are not renamed
    or flattened. To read a table whose field names differ only in case, set `spark.sql.caseSensitive`.
    """
    spark = responses.sparkSession
    declared_schemas = schemas or {}
    case_sensitive_spark = case_sensitive(spark)
    validated_df = _validate_documents(responses, files)
    scratch_path = new_scratch_path(spark, "documents")
    validated_df.write.parquet(scratch_path, partitionBy="table_name")
    documents_df = case_sensitive_spark.read.schema(validated_df.schema).parquet(
        scratch_path
    )
    failures_df = documents_df.where("problem IS NOT NULL").select(
        "endpoint", "delivery_id", "problem"
    )
    valid_df = documents_df.where("problem IS NULL")
    is_declared = reduce(
        lambda acc, name: acc | col("endpoint").eqNullSafe(name),
        declared_schemas,
        lit(False),
    )
    inferred_schemas, table_names, _ = run_concurrently(
        case_sensitive_spark,
        lambda: infer_schemas(valid_df.where(~is_declared), "table_name"),
        lambda: dict(valid_df.select("endpoint", "table_name").distinct().collect()),
        lambda: failures_df.write.parquet(f"{output_dir}/failures"),
    )
    table_paths = {
        endpoint: f"{output_dir}/{name}" for endpoint, name in table_names.items()
    }
    profile_paths = {
        endpoint: f"{output_dir}/fields/{name}"
        for endpoint, name in table_names.items()
    }

    def stage_endpoint(endpoint: str | None) -> None:
        endpoint_df = valid_df.where(col("table_name") == table_names[endpoint]).select(
            "content"
        )
        records_df = extract_typed_records(
            parse_layouts(endpoint_df),
            declared_schemas.get(endpoint) or inferred_schemas[table_names[endpoint]],
        )
        records_df.write.parquet(table_paths[endpoint])
        profile_df = profile_fields(
            case_sensitive_spark.read.schema(records_df.schema).parquet(
                table_paths[endpoint]
            )
        )
        profile_df.select(
            lit(endpoint).cast("string").alias("endpoint"), "*"
        ).write.parquet(profile_paths[endpoint])

    run_concurrently(
        case_sensitive_spark,
        *(partial(stage_endpoint, endpoint) for endpoint in table_names),
        at_once=_MAX_CONCURRENT_TABLES,
    )
    return StagedJson(
        table_paths,
        spark.read.schema(FIELD_PROFILE_SCHEMA).parquet(*profile_paths.values()),
        spark.read.schema(failures_df.schema).parquet(f"{output_dir}/failures"),
    )


def profile_fields(df: DataFrame) -> DataFrame:
    """Compute the type, value count and numeric range of each field `path`, such as 'box.sides[]', in one scan.

    Nulls are not counted, and all-null fields are omitted.
    """

    def build_aggregates(
        path: str, data_type: DataType, values: Column
    ) -> Iterator[Column]:
        non_null_values = array_compact(values)
        numeric_values = (
            non_null_values if isinstance(data_type, NumericType) else array()
        ).cast("ARRAY<DOUBLE>")
        yield struct(
            lit(path).alias("path"),
            lit(data_type.simpleString().partition("<")[0]).alias("data_type"),
            F.sum(size(non_null_values)).alias("value_count"),
            F.min(array_min(numeric_values)).alias("min_value"),
            F.max(array_max(numeric_values)).alias("max_value"),
        )
        if isinstance(data_type, ArrayType):
            yield from build_aggregates(
                f"{path}[]", data_type.elementType, flatten(non_null_values)
            )
        elif isinstance(data_type, StructType):
            for child in data_type:
                yield from build_aggregates(
                    f"{path}.{child.name}",
                    child.dataType,
                    non_null_values.getField(child.name),
                )

    aliases = [f"field_{i}" for i in range(len(df.columns))]
    aggregates = [
        aggregate
        for alias, field in zip(aliases, df.schema)
        for aggregate in build_aggregates(field.name, field.dataType, array(alias))
    ]
    stats_df = df.toDF(*aliases).agg(array(*aggregates).alias("fields"))
    return stats_df.selectExpr("inline(fields)").where("value_count > 0")


def _validate_documents(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Return each delivery with its `content` and `table_name`, setting `problem` if it has no tabular data."""
    bodies_df = responses.selectExpr(
        "endpoint",
        "response_id AS delivery_id",
        r"if(http_status DIV 100 = 2 AND body RLIKE r'\A\s*\[', body, NULL) AS text",
        f"{PROBLEM} AS problem",
    )
    documents_df = bodies_df.union(
        files.selectExpr("NULL", "file_id", "string(content)", "'not_a_table'")
    )
    return parse_layouts(documents_df.withColumn("content", col("text"))).selectExpr(
        "endpoint",
        "delivery_id",
        "text AS content",
        "if(positions IS NULL, problem, NULL) AS problem",
        f"{_TABLE_NAME_EXPR} AS table_name",
    )
