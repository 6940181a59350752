"""Tests that staging preserves JSON data types and decodes CSV text correctly."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pytest

from starloom.model import Table
from starloom.session import case_sensitive
from starloom.sources import jobs
from starloom.sources.csv_files import read_csv
from starloom.sources.staging import stage_csv, stage_json
from tests import row_by_row as model
from tests.support import assert_same_rows, create_df, stored_rows, collect_sorted_rows

RESPONSE_SCHEMA = "response_id BIGINT, endpoint STRING, http_status INT, body STRING"
FILE_SCHEMA = "file_id BIGINT, content STRING"
EXPORTS_TABLE = Table("exports")
XFAIL_FILENAME_AS_GLOB = pytest.mark.xfail(
    reason="Spark takes the name for a pattern when it reads a header", strict=True
)


def kind(value) -> str:
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {
        float: "double",
        bool: "boolean",
        dict: "struct",
        list: "array",
        str: "string",
    }[type(value)]


def members(prefix: str, records: list[dict]) -> Iterator[tuple]:
    for name in {name for record in records for name in record}:
        yield from infer_expected_schema(
            prefix + name, [record.get(name) for record in records]
        )


def infer_expected_schema(path: str, values: list) -> Iterator[tuple]:
    values = [value for value in values if value is not None]
    dtypes = set(map(kind, values))
    if dtypes and dtypes <= {"bigint", "double"}:
        yield path, max(dtypes), len(values), float(min(values)), float(max(values))
    elif dtypes:
        yield path, min(dtypes) if len(dtypes) == 1 else "string", len(
            values
        ), None, None
    if dtypes == {"struct"}:
        yield from members(f"{path}.", values)
    if dtypes == {"array"}:
        yield from infer_expected_schema(
            f"{path}[]", [element for value in values for element in value]
        )


def profile(datasets: dict) -> list[tuple]:
    return [
        (endpoint, *field)
        for endpoint, records in datasets.items()
        for field in members("", records)
    ]


def test_stage_typed_json(spark, data_dir):
    datasets = defaultdict(list)
    for response in stored_rows(data_dir, "customer_responses"):
        if model.parse_api_customers(response):
            datasets[response["endpoint"]] += json.loads(response["body"])
    for file in stored_rows(data_dir, "product_files"):
        datasets[None] += (model.parse_json_records(file["content"]) or {}).values()
    assert_same_rows(
        collect_sorted_rows(jobs.stage_typed_json(spark, data_dir)), profile(datasets)
    )


def test_stage_json_handles_nesting_mixed_types_and_unusual_field_names(
    spark, tmp_path
):
    datasets = {
        "/a": [
            {
                "id": 1,
                "Id": "7",
                "a`b c": True,
                "huge": 2**63,
                "mixed": {"x": 1},
                "none": None,
                "hollow": {},
            },
            {
                "id": -(2**63),
                "Id": "8",
                "huge": 1,
                "mixed": [1],
                "box": {"sides": [1, None, 2.5], "Sides": "{}"},
            },
            {
                "rows": [[1, 2], None, []],
                "parts": [None, {"n, m": 1e3}, {"n, m": None}],
                "tags": [],
                "text": "[1]",
            },
            {
                "box": {"sides": None, "any": [1, "x", {"k": False}]},
                "flag": [True],
                "text": 5,
                "": 0,
            },
        ],
        "/A": [{"id": 1.0}, {"id": 1.0}],
        "/bare": [{}],
    }
    rows = [
        (i, endpoint, 200, json.dumps(records))
        for i, (endpoint, records) in enumerate(datasets.items())
    ]
    rows += [
        (7, "/a", 500, '[{"id": "x"}]'),
        (8, "/a", 200, '{"id": ["x"]}'),
        (9, "/gone", None, None),
    ]
    files = [(1, '{"n": [1, 2]}'), (2, '{"n": {"4": 2.5}}'), (3, '[{"n": "cut"')]
    staged = stage_json(
        create_df(spark, RESPONSE_SCHEMA, rows),
        create_df(spark, FILE_SCHEMA, files),
        str(tmp_path / "staged"),
    )

    assert_same_rows(
        collect_sorted_rows(staged.fields),
        profile(datasets | {None: [{"n": 1}, {"n": 2}, {"n": 2.5}]}),
    )
    expected_failures = [
        (3, "not_a_table"),
        (7, "http_error"),
        (8, "bad_body"),
        (9, "no_answer"),
    ]
    assert (
        collect_sorted_rows(staged.failures, "delivery_id", "problem")
        == expected_failures
    )
    mixed_df = (
        case_sensitive(spark)
        .read.parquet(staged.paths["/a"])
        .where("mixed IS NOT NULL")
    )
    assert collect_sorted_rows(mixed_df, "Id", "mixed") == [
        ("7", '{"x":1}'),
        ("8", "[1]"),
    ]
    assert spark.read.parquet(staged.paths["/bare"]).count() == 1
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_explicit_schema_overrides_inference(spark, tmp_path):
    document = '[{"id": 1, "extra": true}]'
    responses_df = create_df(spark, RESPONSE_SCHEMA, [(1, "/a", 200, document)])
    files_df = create_df(spark, FILE_SCHEMA, [(1, document)])
    staged = stage_json(
        responses_df, files_df, str(tmp_path / "staged"), {None: "id STRING"}
    )
    expected = [
        (None, "id", "string"),
        ("/a", "extra", "boolean"),
        ("/a", "id", "bigint"),
    ]
    assert (
        collect_sorted_rows(staged.fields, "endpoint", "path", "data_type") == expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_stage_csv_uses_per_file_encoding(warehouse, tmp_path, line_end):
    names = {"cp1252": " Miloš €\\", "cp1251": "Иван", "cp1253": "Νίκος"}
    names |= dict.fromkeys(("utf-8", "utf-16"), "李 \ufffd 😀")
    for encoding, name in names.items():
        (tmp_path / encoding).write_bytes(
            f'note,name{line_end}"a\r\n""b""\n",{name}{line_end}'.encode(encoding)
        )
    staged = stage_csv(
        warehouse,
        EXPORTS_TABLE,
        {str(tmp_path / encoding): encoding for encoding in names},
    )
    assert_same_rows(
        collect_sorted_rows(staged.rows),
        [('a\r\n"b"\n', name, encoding) for encoding, name in names.items()],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_read_csv_handles_line_endings_after_unquoted_quoted_and_empty_fields(
    spark, tmp_path, line_end
):
    lines = ['id,"name"', "1,Ann", '2,"B,o"', "3,", '4,""', "", '"5",Cy']
    (tmp_path / "names.csv").write_bytes(line_end.join(lines).encode())
    expected = [(1, "Ann"), (2, "B,o"), (3, None), (4, None), (5, "Cy")]
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "names.csv"))) == expected


@pytest.mark.parametrize(
    "first", ["a 1%.csv", pytest.param("a [1].csv", marks=XFAIL_FILENAME_AS_GLOB)]
)
def test_read_csv_allows_different_line_endings_across_files(spark, tmp_path, first):
    contents = {
        first: 'id,note\r\n1,"x\r\ny"\r\n',
        "b.csv": 'id,note\n2,"x\r\ny"\n',
        "c.csv": "id,note\r\n3,z\r\n4,z",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
        (1, "x\r\ny"),
        (2, "x\r\ny"),
        (3, "z"),
        (4, "z"),
    ]


def test_mixed_line_endings_within_file_raise_only_in_multiline_mode(spark, tmp_path):
    (tmp_path / "mixed.csv").write_bytes(b"id,note\r\n3,z\n4,z")
    with pytest.raises(Exception, match="too many fields"):
        read_csv(spark, str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), multiline=False)) == [
        (3, "z"),
        (4, "z"),
    ]


# Each file intentionally contains bytes that are invalid in its encoding.
@pytest.mark.parametrize(
    ("label", "content"),
    [
        ("cp1252", b"id,name\n1,A\x81\n"),
        ("cp1252", b"id,n\x81\n1,A\n"),
        ("utf-8", b"id,name\n1,\xe9\n"),
        ("utf-16", "id,name\n1,\udc00\n".encode("utf-16", "surrogatepass")),
    ],
)
def test_undecodable_bytes_abort_staging(spark, warehouse, tmp_path, label, content):
    path = tmp_path / "an export.csv"
    path.write_bytes(content)
    with pytest.raises(Exception, match="not valid|MALFORMED_CHARACTER_CODING"):
        stage_csv(warehouse, EXPORTS_TABLE, {str(path): label})
    assert not warehouse.has(EXPORTS_TABLE)
    assert read_csv(spark, str(path), encoding=label, strict=False).count() == 1


def test_stage_csv_raises_on_missing_file_or_unknown_encoding(warehouse, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stage_csv(warehouse, EXPORTS_TABLE, {str(tmp_path / "absent.csv"): "cp1252"})
    with pytest.raises(LookupError):
        stage_csv(warehouse, EXPORTS_TABLE, {str(tmp_path): "cp9999"})
