"""Tests for the generic readers and CSV export. No test opens a connection or starts a server."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from pathlib import Path
from urllib.error import HTTPError
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from starloom.reports.export import export_report
from starloom.reports.star import StarSchema
from starloom.sources import rest
from starloom.sources.csv_files import read_csv
from starloom.sources.json_documents import read_json
from starloom.storage.exports import read_export, write_csv
from tests.conftest import override_spark_conf
from tests.support import create_df, collect_sorted_rows


def test_read_csv_infers_types_and_null_markers(spark, tmp_path):
    path = tmp_path / "items.csv"
    text = 'id,unit.price,name,spare\n1,2.5,"Café ""A"",\nB",\n007,NA,2f,null\n'
    path.write_bytes(text.encode("latin-1"))
    df = read_csv(spark, str(path), encoding="latin-1")
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "string"]
    assert collect_sorted_rows(df) == [
        (1, 2.5, 'Café "A",\nB', None),
        (7, None, "2f", None),
    ]


def test_read_csv_preserves_quoted_newlines_and_pads_short_records(spark, tmp_path):
    text = 'id,name,address\r\n1,Ann,"1 Main St\nFlat 2, Rear"\r\n2,"Bo, €"\r\n'
    (tmp_path / "people.csv").write_bytes(text.encode("cp1252"))
    df = read_csv(spark, str(tmp_path), encoding="cp1252")
    assert collect_sorted_rows(df) == [
        (1, "Ann", "1 Main St\nFlat 2, Rear"),
        (2, "Bo, €", None),
    ]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("record", ["2,Ink,blue", "2,,blue"])
def test_read_csv_raises_on_record_with_too_many_fields(
    spark, tmp_path, record, multiline
):
    (tmp_path / "items.csv").write_text(f"id,name\n1,Pen\n{record}\n3,Nib\n")
    with pytest.raises(Exception, match=f"too many fields: {record}"):
        read_csv(spark, str(tmp_path), "id INT", multiline=multiline).collect()


def test_read_csv_matches_schema_columns_by_name(spark, tmp_path):
    (tmp_path / "days.csv").write_text("day,id\n2025-01-05,007\nsoon,8\n")
    df = read_csv(spark, str(tmp_path), "id STRING, day DATE")
    assert collect_sorted_rows(df) == [
        ("007", datetime(2025, 1, 5).date()),
        ("8", None),
    ]


def test_read_csv_preserves_row_order_across_partitions(spark, tmp_path):
    numbers = [str(number * 7919 % 5000) for number in range(5000)]
    (tmp_path / "numbers.csv").write_text("\n".join(["number", *numbers]))
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        df = read_csv(
            spark, str(tmp_path), multiline=False, infer=False, order_column="place"
        )
    assert df.rdd.getNumPartitions() > 4
    assert [row.number for row in df.orderBy("place").collect()] == numbers


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,Pen\n")
    (tmp_path / "b.csv").write_text("name,id\nInk,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("reader", [read_csv, read_json])
def test_reader_raises_on_missing_file(spark, tmp_path, reader):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        reader(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize(
    "document",
    [
        [{"id": 1, "full.name": "Pen"}, {"id": 2}],
        {"id": [1, 2], "full.name": ["Pen", None]},
        {"id": {"1": 2, "0": 1}, "full.name": {"0": "Pen"}},
    ],
)
def test_read_json_supports_record_and_column_layouts(spark, tmp_path, document):
    (tmp_path / "items.json").write_text(json.dumps(document, indent=2))
    df = read_json(spark, str(tmp_path))
    assert df.columns == ["full.name", "id"]
    assert collect_sorted_rows(df) == [(None, 2), ("Pen", 1)]


def test_read_json_infers_types_or_uses_explicit_schema(spark, tmp_path):
    records = [
        {
            "code": "007",
            "count": 1,
            "mixed": 1,
            "price": 2,
            "sold": True,
            "tags": ["a"],
            "unset": None,
        },
        {"code": "8", "count": None, "mixed": 'x":', "price": 2.5, "sold": False},
    ]
    (tmp_path / "items.json").write_text(json.dumps(records))
    df = read_json(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "bigint",
        "string",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        ("007", 1, "1", 2.0, True, '["a"]', None),
        ("8", None, 'x":', 2.5, False, None, None),
    ]
    explicit_schema_df = read_json(
        spark, str(tmp_path), "code INT, tags ARRAY<STRING>, absent DATE"
    )
    assert collect_sorted_rows(explicit_schema_df) == [
        (7, ["a"], None),
        (8, None, None),
    ]


def test_read_json_error_names_malformed_file(spark, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "cut.json").write_text('[{"id": 1}, {"id"')
    with pytest.raises(ValueError, match="cut.json"):
        read_json(spark, str(tmp_path))


def test_read_rest_fetches_every_page(spark):
    def fake_transport(url):
        return 200, json.dumps([{"id": int(url.rpartition("=")[2]), "url": url}])

    pages = [{"q": "a b", "page": page} for page in range(3)]
    df = rest.read_rest(
        spark, "https://shop.test", "/users", pages, transport=fake_transport
    )
    expected = [
        (page, f"https://shop.test/users?q=a+b&page={page}") for page in range(3)
    ]
    assert collect_sorted_rows(df, "id", "url") == expected


@pytest.mark.parametrize("answer", [(503, "[]"), (None, None)])
def test_read_rest_raises_on_failed_request(spark, answer):
    with pytest.raises(ConnectionError, match=f"status {answer[0]}"):
        rest.read_rest(
            spark, "https://shop.test", "/users", transport=lambda url: answer
        )


def test_default_transport_runs_on_executors(spark, tmp_path):
    (tmp_path / "users").write_text('{"id": [4]}')
    assert collect_sorted_rows(rest.read_rest(spark, tmp_path.as_uri(), "/users")) == [
        (4,)
    ]


@pytest.mark.parametrize(
    ("status", "attempts"), [(404, 1), (429, 3), (503, 3), (None, 3)]
)
def test_default_transport_retries_only_transient_failures(
    monkeypatch, status, attempts
):
    calls = []

    def failing_urlopen(request, timeout):
        calls.append(request.full_url)
        raise (
            HTTPError(request.full_url, status, "", None, None)
            if status
            else TimeoutError()
        )

    monkeypatch.setattr(rest, "urlopen", failing_urlopen)
    assert (
        rest.http_transport(retries=2, retry_delay=0)("https://shop.test/users")[0]
        == status
    )
    assert len(calls) == attempts


@pytest.fixture
def database(spark, tmp_path) -> str:
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test_{uuid4().hex};create=true"


def read_exported_rows(path: Path) -> list[list[str]]:
    rows = []
    for part_path in sorted(path.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[bool(rows) :]
    return rows


def test_csv_export_round_trips(spark, tmp_path):
    texts = [
        " padded\t",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "\\",
        '"',
        "#x",
        "é😀",
        "NA",
    ]
    rows = [
        (text, 0.1 + i, datetime(2025, 3, 9, 2, 30, 0, i))
        for i, text in enumerate(texts)
    ]
    schema = "text STRING, amount DOUBLE, at TIMESTAMP_NTZ"
    write_csv(
        create_df(spark, schema, [*rows, ("", None, None), (None, None, None)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(read_export(spark, str(tmp_path), schema)) == [
        (None,) * 3
    ] * 2 + sorted(rows)
    assert [row[0] for row in read_exported_rows(tmp_path)] == ["text", *texts, "", ""]


def test_export_replaces_previous_output_without_deleting_files(
    spark, sample_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    star = StarSchema.in_folder(spark, sample_dir)
    assert export_report(star, "sales_summary", str(tmp_path)).count() == 60
    filtered_df = export_report(
        star, "sales_summary", str(tmp_path), "2023-11-15", "2023-12-01"
    )
    assert filtered_df.count() == 2
    assert [row[:2] for row in read_exported_rows(tmp_path)] == [
        ["year", "month"],
        ["2023", "11"],
        ["2023", "12"],
    ]
    assert (tmp_path / "notes.txt").exists() and list(
        tmp_path.glob("_replaced/*/*.csv")
    )


def test_export_rejects_unknown_report(spark, sample_dir, tmp_path):
    with pytest.raises(ValueError, match="no report 'profits'"):
        export_report(
            StarSchema.in_folder(spark, sample_dir), "profits", str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
