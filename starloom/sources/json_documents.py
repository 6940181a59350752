"""Read whole JSON documents that contain a table in any of three layouts.

    records         [{"id": 1, "name": "Pen"}, {"id": 2, "name": "Ink"}]
    columns         {"id": [1, 2], "name": ["Pen", "Ink"]}
    indexed columns {"id": {"0": 1, "1": 2}, "name": {"0": "Pen", "1": "Ink"}}

Each document is normalized to one array per field within its partition, and the arrays are zipped
into rows, so a single scan handles all layouts and no record is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    isnull,
    json_array_length,
    lit,
    regexp_like,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from starloom.operators.columns import filter_without_pushdown
from starloom.operators.skew import ensure_parallelism
from starloom.sources.tables import read_delivered_files

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def parse_document(text: Column | str, schema: str) -> Column:
    """Parse `text` as the DDL type `schema`, returning null unless all of it is valid JSON of that type.

    On its own, `from_json` ignores trailing content and returns partial results. Wrapping the text
    in an outer object, followed by a sentinel field, detects both cases. Trailing content that is
    valid inside that object is invalid inside an array, so the text is also checked wrapped in an array.
    """
    wrapped = concat(lit('{"value":'), text, lit(',"closed":true}'))
    parsed = from_json(
        wrapped, f"value {schema}, closed BOOLEAN, damaged STRING", _STRICT_JSON_OPTIONS
    )
    valid_wrappers = F.filter(
        array(parsed), lambda wrapper: wrapper["closed"] & isnull(wrapper["damaged"])
    )
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(is_single_value, get(valid_wrappers, 0)["value"])


def blank_strings(text: Column | str) -> Column:
    """Empty every string value in the JSON `text`, so "7" and 7 remain distinct when parsed as strings."""
    return regexp_replace(
        text, rf'("{_STRING_BODY_PATTERN}"\s*:)|("){_STRING_BODY_PATTERN}"', "$1$2$2"
    )


def parse_layouts(files_df: DataFrame) -> DataFrame:
    """Replace each file's `content` with its parsed layout and the `positions` of its records.

    `positions` is null for a file that matches no layout, such as one with column arrays of unequal length.
    """
    text = expr("string(content)")

    def parse_if_matches(prefix_pattern: str, schema: str) -> Column:
        return when(
            regexp_like(text, lit(prefix_pattern)), parse_document(text, schema)
        )

    first_key_pattern = r'\A\s*\{\s*"(?:[^"\\]++|\\.)*+"\s*:\s*'
    layouts = {
        "_records": parse_if_matches(r"\A\s*\[", "ARRAY<MAP<STRING, STRING>>"),
        "_columns": parse_if_matches(
            first_key_pattern + r"\[|\A\s*\{\s*\}", "MAP<STRING, ARRAY<STRING>>"
        ),
        "_indexed": parse_if_matches(
            first_key_pattern + r"\{", "MAP<STRING, MAP<STRING, STRING>>"
        ),
    }
    indexes_expr = "array_distinct(flatten(transform(map_values(_indexed), cells -> map_keys(cells))))"
    first_column_expr = "coalesce(get(map_values(_columns), 0), array())"
    positions_expr = f"""CASE
        WHEN forall(_records, record -> record IS NOT NULL)
            THEN transform(_records, (record, place) -> place)
        WHEN forall(map_values(_columns), cells -> array_size(cells) <=> size({first_column_expr}))
            THEN transform({first_column_expr}, (cell, place) -> place)
        WHEN forall({indexes_expr}, index -> index RLIKE '^-?[0-9]+$' AND try_cast(index AS INT) IS NOT NULL)
            THEN sort_array(array_distinct(try_cast({indexes_expr} AS ARRAY<INT>))) END"""
    parsed_df = ensure_parallelism(files_df).withColumns(layouts)
    return parsed_df.withColumn("positions", expr(positions_expr)).drop("content")


def tabulate(
    parsed_df: DataFrame, fields: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Normalize each parsed file to `cells`: one array of strings per field, ordered by position.

    A missing field is looked up by its name in `aliases`.
    """

    def build_field_lookup(map_expr: str) -> str:
        use_field_name = (
            f"field.alias IS NULL OR map_contains_key({map_expr}, field.name)"
        )
        return f"{map_expr}[if({use_field_name}, field.name, field.alias)]"

    # A map lookup for every index would be quadratic. Instead, sort a null placeholder for each position
    # ahead of the actual values, then keep the last entry per index.
    placeholders_expr = "transform(positions, index -> (index AS at, -1 AS place, string(NULL) AS text))"
    entries_expr = f"""transform(map_entries(coalesce({build_field_lookup("_indexed")}, map())),
                          (cell, place) -> (int(cell.key) AS at, place AS place, cell.value AS text))"""
    last_per_index_expr = (
        "filter(run, (cell, place) -> cell.at IS DISTINCT FROM get(run, place + 1).at)"
    )
    cells_expr = f"""transform(_fields, field -> CASE
        WHEN positions IS NULL THEN NULL
        WHEN _records IS NOT NULL THEN transform(_records, record -> {build_field_lookup("record")})
        WHEN _columns IS NOT NULL THEN {build_field_lookup("_columns")}
        ELSE transform(array(sort_array(concat({placeholders_expr}, {entries_expr}))), run -> {last_per_index_expr})[0].text END)"""
    requested_fields = array(
        *(struct(lit(name), lit(aliases.get(name))) for name in fields)
    )
    return (
        parsed_df.withColumn(
            "_fields", requested_fields.cast("ARRAY<STRUCT<name STRING, alias STRING>>")
        )
        .withColumn("cells", expr(cells_expr))
        .drop("_fields", "_records", "_columns", "_indexed")
    )


def extract_json_records(
    tabulated_df: DataFrame, fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per record of the tabulated files: the `keep` columns, `position`, and `fields` as strings."""
    columns = [f"coalesce(cells[{index}], array())" for index in range(len(fields))]
    inline_expr = f"inline(arrays_zip({', '.join(['positions', *columns])}))"
    return tabulated_df.selectExpr(*keep, inline_expr).toDF(*keep, "position", *fields)


def filter_unreadable_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed files that do not contain a table."""
    return filter_without_pushdown(parsed_df, "positions IS NULL").selectExpr(
        "file_id", "file_name", "'not_a_table' AS problem"
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Read the files under `path` with `read_documents`, ordering by file name. Raise on a missing path."""
    return read_documents(
        read_delivered_files(spark, path), "file_name", schema, order_column
    )


def read_documents(
    files_df: DataFrame,
    file_order: str,
    schema: StructType | str | None,
    order_column: str | None,
) -> DataFrame:
    """Read the records of the JSON files in `files_df`. Raise if a file does not contain a table.

    Fields of a given `schema` are matched by name, and values that cannot be cast become null. Without
    a schema, an extra pass infers all fields, in alphabetical order. A field with only integers, only
    numbers or only booleans gets that type; any other is a string, with nested values as JSON.
    `order_column` names an extra column that sorts the records by `file_order`, then by position.
    """
    parsed_df = parse_layouts(files_df)
    first_unreadable = filter_unreadable_documents(parsed_df).first()
    if first_unreadable:
        raise ValueError(f"{first_unreadable.file_name} does not hold a JSON table")
    return extract_typed_records(
        parsed_df,
        _infer_schema(files_df) if schema is None else schema,
        [file_order],
        order_column,
    )


def extract_typed_records(
    parsed_df: DataFrame,
    schema: StructType | str,
    file_order: Sequence[str] = (),
    order_column: str | None = None,
) -> DataFrame:
    """Return the records of the parsed files cast to `schema`, with a sort key in `order_column` if given."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    safe_names = [f"field_{index}" for index in range(len(schema))]
    records_df = extract_json_records(
        tabulate(parsed_df, schema.names, aliases={}), safe_names, keep=file_order
    )
    columns = [
        _cast_value(col(name), field.dataType).alias(field.name)
        for name, field in zip(safe_names, schema)
    ]
    if order_column:
        columns.append(struct(*file_order, "position").alias(order_column))
    return records_df.select(*columns)


def extract_field_values(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per value: the `keep` columns, the field `name`, and the `cell` with its strings emptied."""
    cells_expr = """coalesce(
        flatten(transform(_records, record -> map_entries(transform_values(record, (name, cell) -> array(cell))))),
        map_entries(_columns),
        map_entries(transform_values(_indexed, (name, cells) -> map_values(cells))))"""
    return (
        parse_layouts(
            files_df.withColumn("content", blank_strings(expr("string(content)")))
        )
        .selectExpr(*keep, f"inline({cells_expr}) AS (name, cells)")
        .selectExpr(*keep, "name", "explode_outer(cells) AS cell")
    )


def _cast_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return from_json(text, data_type)
    return text.try_cast(data_type)


def _infer_schema(files_df: DataFrame) -> StructType:
    type_expr = """CASE WHEN cell IN ('true', 'false') THEN 'boolean'
                   WHEN cell NOT RLIKE '^-?[0-9]' THEN 'string'
                   WHEN cell NOT RLIKE '^-?[0-9]+$' THEN 'double'
                   WHEN cell IS NOT NULL THEN nvl2(try_cast(cell AS BIGINT), 'bigint', 'string') END"""
    fields_df = (
        extract_field_values(files_df)
        .groupBy("name")
        .agg(expr(f"sort_array(collect_set({type_expr}))"))
    )

    def find_common_type(types: list[str]) -> DataType:
        return DataType.fromDDL(
            types[-1] if len(types) == 1 or types == ["bigint", "double"] else "string"
        )

    return StructType(
        [
            StructField(name, find_common_type(types))
            for name, types in sorted(fields_df.collect())
        ]
    )
