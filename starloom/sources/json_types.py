"""Schema inference for nested JSON, based on all values of each field.

Spark's built-in inference supports only the record layout, and merges names that differ in case. This
module flattens all datasets together, making one pass per nesting level over the remaining nested
values. Only each field's set of types is shuffled and collected.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from starloom.sources.json_documents import extract_field_values
from starloom.storage.checkpoints import materialize_to_parquet

# Parquet cannot store an empty struct, so empty structs get this placeholder field, which is always null.
EMPTY_STRUCT_PLACEHOLDER = "_no_members"

_SCALAR_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "bigint,double": DoubleType(),
    "boolean": BooleanType(),
}
_JSON_TYPE_EXPR = """CASE WHEN cell = '' THEN 'string'
                WHEN startswith(cell, '{') THEN 'struct'
                WHEN startswith(cell, '[') THEN 'array'
                WHEN cell IN ('true', 'false') THEN 'boolean'
                WHEN cell RLIKE '^-?[0-9]+$' AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN cell IS NOT NULL THEN 'double' END"""
# Array elements are treated as members with a null name.
_MEMBERS_EXPR = """if(startswith(cell, '{'),
    map_entries(from_json(cell, 'MAP<STRING, STRING>')),
    transform(from_json(cell, 'ARRAY<STRING>'), element -> (string(NULL) AS key, element AS value)))"""


@dataclass
class _Field:
    kinds: str = "struct"
    members: dict[str | None, _Field] = field(default_factory=dict)

    def data_type(self) -> DataType:
        if self.kinds == "array":
            return ArrayType(
                self.members[None].data_type() if self.members else StringType()
            )
        if self.kinds != "struct":
            return _SCALAR_TYPES.get(self.kinds, StringType())
        struct = StructType()
        for name in sorted(self.members):
            struct.add(name, self.members[name].data_type())
        return (
            struct
            if self.members
            else struct.add(EMPTY_STRUCT_PLACEHOLDER, StringType())
        )


def infer_schemas(
    documents_df: DataFrame, dataset_column: str
) -> dict[str, StructType]:
    """Infer the schema of the records in the `content` column, for each value of `dataset_column`.

    A field is BIGINT if all its values are 64-bit integers, otherwise DOUBLE if all are numeric. It
    is a boolean, struct or array if all values have that type. Mixed-type and all-null fields are
    strings. A string is never inferred as a number. Struct fields are sorted alphabetically.
    """
    values_df = extract_field_values(documents_df, keep=[dataset_column]).selectExpr(
        f"{dataset_column} AS dataset", "array(name) AS path", "cell"
    )
    roots: dict[str, _Field] = defaultdict(_Field)
    while True:
        # Deduplicate: equal values have the same type, and most nested values are equal once strings are emptied.
        value_types_df = values_df.selectExpr(
            "dataset",
            "path",
            f"{_JSON_TYPE_EXPR} AS kind",
            "if(left(cell, 1) IN ('{', '['), cell, NULL) AS cell",
        )
        level_df, _ = materialize_to_parquet(value_types_df.distinct())
        field_types = (
            level_df.groupBy("dataset", "path")
            .agg(expr("sort_array(collect_set(kind))"))
            .collect()
        )
        for name, path, types in field_types:
            parent = roots[name]
            for segment in path[:-1]:
                parent = parent.members[segment]
            parent.members[path[-1]] = _Field(",".join(types))
        if not any({"struct", "array"} & set(types) for *_, types in field_types):
            return defaultdict(
                _Field().data_type,
                {name: root.data_type() for name, root in roots.items()},
            )
        values_df = (
            level_df.where("cell IS NOT NULL")
            .selectExpr("dataset", "path", f"inline({_MEMBERS_EXPR}) AS (name, cell)")
            .withColumn("path", expr("array_append(path, name)"))
        )
