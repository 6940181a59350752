"""CSV ingestion.

`read_csv` is for large files that share one header. Files delivered by multiple senders each have
their own header and encoding, and a malformed file must be quarantined rather than partially read.
Spark's reader cannot do that, so `split_files` and `extract_csv_records` take a DataFrame with one
file per row and parse it with column expressions. Only the records of very large files are shuffled,
to rebalance them across partitions.
"""

from __future__ import annotations

import codecs
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    create_map,
    decode,
    every,
    exists,
    expr,
    format_string,
    get,
    ifnull,
    isnotnull,
    length,
    lit,
    min_by,
    nullif,
    raise_error,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    startswith,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from starloom.functions.numbers import (
    TEXT_TYPES,
    to_integer,
    to_number,
    infer_type_rank,
)
from starloom.operators.columns import require_columns, filter_without_pushdown
from starloom.operators.skew import ensure_parallelism
from starloom.storage.checkpoints import materialize

# Field values that are read as null.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Python codec names mapped to Spark charset names, where they differ.
_CHARSETS = {"iso8859-1": "iso-8859-1", "ascii": "us-ascii", "utf-8-sig": "utf-8"}
_STANDARD_CHARSETS = ("us-ascii", "iso-8859-1", "utf-8", "utf-16", "utf-32")

_CSV_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "columnPruning": False,
}

# Spark's reader silently substitutes this character for bytes that it cannot decode.
_REPLACEMENT_CHAR = "\ufffd"
_DECODE_ERROR_MESSAGE = "has bytes that are not valid"

_LARGE_FILE_BYTES = 1 << 21
_RECORDS_PER_CHUNK = 2_000

# A field is quoted, with inner quotes doubled, or extends to the next comma or line separator. The
# possessive quantifiers keep matching linear and avoid a stack overflow, regardless of file size.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    encoding: str = "utf-8",
    multiline: bool = True,
    null_markers: Sequence[str] = NULL_MARKERS,
    infer: bool = True,
    strict: bool = True,
    order_column: str | None = None,
) -> DataFrame:
    """Read CSV files with a common header. Raise on a missing path or a header mismatch.

    A record with too few fields is padded with nulls, and one with too many raises when it is read.
    Columns of a given `schema` are matched by name; without one, types are inferred in an extra
    pass, or left as strings if `infer` is false. Quoted fields may contain line breaks, so each file is
    read by one task; disable `multiline` to split files that are known to have none. An encoding other
    than ASCII, Latin-1 and the UTF family enables the session's `spark.sql.legacy.javaCharsets`.

    In `strict` mode, bytes that are invalid in the encoding raise, and all characters are preserved.
    This costs a pass over the raw lines. Disabling `strict` skips it, but invalid bytes then become
    U+FFFD and a quoted CRLF may become LF.

    With `multiline`, line separators may differ between files, but each record must use the same one
    as its header. `order_column` names an extra column that sorts rows by file name, then by position
    within the file.
    """
    codec = codecs.lookup(encoding).name
    charset = _CHARSETS.get(codec, codec)
    if charset not in _STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    options = {**_CSV_READ_OPTIONS, "encoding": charset, "multiLine": multiline}
    source_df = spark.read.options(**options).csv(path)
    # Header names may contain dots or backticks, so use positional column names internally.
    safe_names = {
        name: f"column_{index}" for index, name in enumerate(source_df.columns)
    }
    read_schema = StructType([*source_df.schema]).add("_misfit", "string")
    row_order_expr = "(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS line)"
    paths_by_separator = (
        _group_files_by_line_separator(spark, path, charset, multiline)
        if strict
        else {None: [path]}
    )
    scans = [
        spark.read.options(**options).csv(
            paths, read_schema, lineSep=line_sep, columnNameOfCorruptRecord="_misfit"
        )
        for line_sep, paths in paths_by_separator.items()
    ]
    text_df = (
        reduce(
            DataFrame.union, (scan.selectExpr("*", row_order_expr) for scan in scans)
        )
        .toDF(*safe_names.values(), "misfit", "place")
        .where(_assert_record_width(len(safe_names)))
        .fillna("", list(safe_names.values()))
        .replace(list(null_markers), None, list(safe_names.values()))
    )
    if strict and charset != "utf-8":
        text_df = _validate_decoding(text_df, path, source_df.columns, charset)
    if schema is None and not infer:
        types = dict.fromkeys(safe_names, "string")
    elif schema is None:
        max_ranks = text_df.agg(
            *(F.max(infer_type_rank(column)) for column in safe_names.values())
        ).first()
        types = {
            name: TEXT_TYPES[rank] if rank else "string"
            for name, rank in zip(safe_names, max_ranks)
        }
    else:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        types = {field.name: field.dataType.simpleString() for field in declared_schema}
        require_columns(source_df, types)
    typed_columns = [
        _cast_column(safe_names[name], sql_type).alias(name)
        for name, sql_type in types.items()
    ]
    if order_column is None:
        return text_df.select(*typed_columns)
    # The generated row IDs depend on how the files are split, so materialize them before any comparison.
    return materialize(text_df.select(*typed_columns, col("place").alias(order_column)))


def split_files(files_df: DataFrame) -> DataFrame:
    """Replace the binary `content` of each file with its `header`, `records` and `problem`.

    The `encoding` column specifies UTF-8 or Latin-1, defaulting to UTF-8 if null or absent. `problem`
    is null for a readable file, otherwise 'empty', 'undecodable' or 'badly_quoted'.
    """
    declared_encoding = "encoding" if "encoding" in files_df.columns else "NULL"
    encoding = f"translate(lower(coalesce({declared_encoding}, 'utf-8')), '-_', '')"
    decoded = expr(
        f"""CASE WHEN {encoding} IN ('utf8', 'utf8sig') THEN try_validate_utf8(string(content))
                 WHEN {encoding} IN ('latin1', 'iso88591') THEN decode(content, 'ISO-8859-1') END"""
    )
    lines = when(expr("""NOT contains(_text, '"')"""), F.split("_text", r"\r?\n")).when(
        regexp_like("_text", lit(rf"\A(?:{_RECORD_PATTERN})*+\z")),
        regexp_extract_all("_text", lit(rf"\G{_RECORD_PATTERN}")),
    )
    problem_expr = """CASE WHEN content IS NULL OR size(_lines) = 0 THEN 'empty'
                      WHEN _text IS NULL THEN 'undecodable'
                      WHEN _lines IS NULL THEN 'badly_quoted' END"""
    return (
        ensure_parallelism(files_df)
        .withColumn("_text", regexp_replace(decoded, r"\A\ufeff", ""))
        .withColumn("_lines", array_remove(lines, ""))
        .withColumns(
            {
                "byte_size": expr("coalesce(length(content), 0)"),
                "problem": expr(problem_expr),
                "header": transform(_fields(expr("get(_lines, 0)")), _unquote_field),
                "records": expr("slice(_lines, 2, array_size(_lines))"),
            }
        )
        .drop("content", "_text", "_lines")
    )


def filter_unreadable_files(split: DataFrame) -> DataFrame:
    """Return the files in `split` that have a non-null `problem`."""
    return filter_without_pushdown(split, "problem IS NOT NULL").select(
        "file_id", "file_name", "problem"
    )


def has_valid_record() -> Column:
    """Return a predicate on split files: true if any record has no more fields than the header."""
    return exists("records", lambda record: size(_fields(record)) <= size("header"))


def extract_csv_records(
    split: DataFrame,
    columns: Sequence[str],
    aliases: Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per data record in `split`, with the `keep` columns, `position` and `columns`.

    A column missing from a header is looked up by its name in `aliases`. The output also includes the
    raw `record` and an `overlong` flag for records with more fields than their header.
    """

    def find_column_position(name: str) -> Column:
        names = [name, aliases[name]] if name in aliases else [name]
        return coalesce(
            *(
                nullif(array_position("header", candidate), lit(0))
                for candidate in names
            )
        )

    column_positions = (
        array(*map(find_column_position, columns)).cast("array<int>").alias("places")
    )
    return (
        split.select(
            *keep,
            expr("size(header) AS width"),
            column_positions,
            "records",
            "byte_size",
        )
        .transform(_explode_records)
        .where("position IS NOT NULL")
        .withColumns(
            {
                name: expr(f"try_element_at(fields, places[{index}])")
                for index, name in enumerate(columns)
            }
        )
        .withColumns({name: _value(expr(f"`{name}`")) for name in columns})
        .select(
            *keep,
            "position",
            *columns,
            "record",
            expr("size(fields) > width AS overlong"),
        )
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the rows from `extract_csv_records` that have no more fields than their header."""
    return filter_without_pushdown(records_df, "NOT overlong").drop(
        "record", "overlong"
    )


def get_overlong_records(records_df: DataFrame) -> DataFrame:
    """The `csv_records` with too many fields, as rows for a quarantine table."""
    return records_df.where("overlong").selectExpr(
        "file_id", "position", "record", "'too_many_fields' AS reason"
    )


def check_headers(
    split: DataFrame, column_mapping: Mapping[str, str], required_columns: Sequence[str]
) -> DataFrame:
    """Add each file's standardized header as `column_names`, and its `first_missing` required column."""
    rename_map = create_map(
        *(lit(name) for pair in column_mapping.items() for name in pair)
    )
    standard_names = transform(
        "header", lambda name: ifnull(try_element_at(rename_map, name), name)
    )
    return split.withColumn("column_names", standard_names).withColumn(
        "first_missing",
        get(array_except(lit(list(required_columns)), "column_names"), 0),
    )


def infer_types(split: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each readable file."""
    cells_df = (
        _explode_records(split.select("file_id", "header", "records", "byte_size"))
        .selectExpr(
            "file_id",
            "fields",
            "array_size(fields) <= size(header) AS counted",
            "posexplode_outer(header) AS (column_position, column_name)",
        )
        .where("column_position IS NOT NULL")
        .withColumn("field", expr("if(counted, get(fields, column_position), NULL)"))
        .withColumn("value", _value(expr("field")))
    )
    max_rank = ifnull(F.max(infer_type_rank("value")), lit(0))
    return cells_df.groupBy("file_id", "column_position", "column_name").agg(
        get(lit(list(TEXT_TYPES)), max_rank).alias("inferred_type"),
        expr("count(value) AS value_count"),
        expr("count_if(counted AND value IS NULL) AS null_count"),
    )


def _assert_record_width(num_columns: int) -> Column:
    """Return a predicate that raises on records with too many fields and is otherwise true.

    Spark stores the raw text of a corrupt record in `misfit`. In a short record, the last field is null.
    """
    record = btrim("misfit", lit("\r\n"))
    is_overlong = isnotnull(f"column_{num_columns - 1}") | (
        size(_fields(record)) > num_columns
    )
    message = format_string(
        "%s has a record with too many fields: %.200s", "place.file_path", record
    )
    return when(isnotnull("misfit") & is_overlong, raise_error(message)).otherwise(True)


def _group_files_by_line_separator(
    spark: SparkSession, path: str, charset: str, multiline: bool
) -> dict[str | None, list[str]]:
    """Group the files under `path` by the `lineSep` option they need, if any. Raise on invalid UTF-8.

    When Spark auto-detects CRLF, it also converts a quoted CRLF to LF. To prevent that, the separator
    is set explicitly for each file whose header ends in CRLF.
    """
    carriage_return = b"\r".ljust(
        len("\r\n".encode(charset)) - len("\n".encode(charset)), b"\0"
    )
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "monotonically_increasing_id() AS line",
        f"endswith(binary(value), X'{carriage_return.hex()}') AS crlf",
        f"{charset != 'utf-8'} OR is_valid_utf8(value) AS valid",
    )
    files_df = lines_df.groupBy("file_path").agg(min_by("crlf", "line"), every("valid"))
    paths_by_separator = defaultdict(list)
    for uri, has_crlf, is_valid in files_df.collect():
        if not is_valid:
            raise UnicodeError(f"{uri} {_DECODE_ERROR_MESSAGE} {charset}")
        paths_by_separator["\r\n" if has_crlf and multiline else None].append(
            _escape_glob_path(uri)
        )
    return paths_by_separator if "\r\n" in paths_by_separator else {None: [path]}


def _validate_decoding(
    text_df: DataFrame, path: str, header: Sequence[str], charset: str
) -> DataFrame:
    """Check for bytes that are invalid in `charset`, raising if there are any.

    If the charset cannot encode U+FFFD, that character always indicates an invalid byte. Otherwise it
    may be valid data, so the raw bytes of the affected files must be checked.
    """
    has_replacement_char = concat_ws("", *text_df.columns[: len(header)]).contains(
        _REPLACEMENT_CHAR
    )
    header_has_replacement = any(_REPLACEMENT_CHAR in name for name in header)
    if not _REPLACEMENT_CHAR.encode(charset, "ignore"):
        if header_has_replacement:
            raise UnicodeError(f"{path} {_DECODE_ERROR_MESSAGE} {charset}")
        message = concat("place.file_path", lit(f" {_DECODE_ERROR_MESSAGE} {charset}"))
        return text_df.where(
            when(has_replacement_char, raise_error(message)).otherwise(True)
        )
    files_df = text_df.where(has_replacement_char).select("place.file_path").distinct()
    if paths_to_check := (
        [path]
        if header_has_replacement
        else [_escape_glob_path(uri) for (uri,) in files_df.collect()]
    ):
        # Unlike the CSV reader, `decode` raises on invalid bytes.
        decoded_length = F.sum(length(decode("content", charset)))
        text_df.sparkSession.read.load(paths_to_check, format="binaryFile").agg(
            decoded_length
        ).first()
    return text_df


def _escape_glob_path(uri: str) -> str:
    """Convert a file URI to a reader path, escaping its glob characters."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def _explode_records(split: DataFrame) -> DataFrame:
    """Explode to one row per `record`, with `position` and `fields`. A file with no records yields one null row."""
    small_files_df = split.where(f"byte_size <= {_LARGE_FILE_BYTES}").withColumn(
        "_start", lit(0)
    )
    chunk_starts_expr = f"explode(sequence(0, greatest(array_size(records) - 1, 0), {_RECORDS_PER_CHUNK}))"
    chunks_df = (
        split.where(f"byte_size > {_LARGE_FILE_BYTES}")
        .withColumn("_start", expr(chunk_starts_expr))
        .withColumn(
            "records", expr(f"slice(records, _start + 1, {_RECORDS_PER_CHUNK})")
        )
        .hint("rebalance")
    )
    return (
        small_files_df.union(chunks_df)
        .selectExpr("*", "posexplode_outer(records) AS (_offset, record)")
        .drop("records")
        .withColumns(
            {"position": expr("_start + _offset"), "fields": _fields(expr("record"))}
        )
    )


def _fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    return when(contains(record, lit('"')), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    quote = lit('"')
    inner = substr(field, lit(2), length(field) - 2)
    return when(startswith(field, quote), replace(inner, lit('""'), quote)).otherwise(
        field
    )


def _value(field: Column) -> Column:
    text = _unquote_field(field)
    return when(text.isin(*NULL_MARKERS), None).otherwise(text)


def _cast_column(column: str, sql_type: str) -> Column:
    strict_parsers = {"bigint": to_integer, "double": to_number}
    return (
        strict_parsers[sql_type](column)
        if sql_type in strict_parsers
        else col(column).try_cast(sql_type)
    )
