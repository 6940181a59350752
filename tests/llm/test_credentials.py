"""Tests for high-confidence patterns (against Python's re) and weak match pairing. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

from starloom.llm import jobs
from starloom.llm.credentials import find_credentials
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, assert_no_python_udfs, documents
from tests.support import assert_same_rows, collect_sorted_rows

HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
ACCESS = "AKIA" + "MADEUP" * 3
OPAQUE = "madeUp4Test" * 3


def collect_detected_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    spans_by_id = dict(
        find_credentials(documents(spark, list(enumerate(texts))), **options).collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in spans_by_id[n]]
        for n, text in enumerate(texts)
    ]


def test_high_confidence_spans_match_python_regex(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "token",
        "ToKen",
        "toKen",
        "api_key",
        "secret",
        ":",
        "=",
        " ",
        '"',
        "\n\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += ["0123456789ab", "QRSTUVWX", "token: token: abcdefgh", " user=ann "]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (300, f"{LONG_TEXT} {ACCESS}"),
        (301, "token=abcdef " * 5_000),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                HIGH_CONFIDENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(label for *_, label in spans)
        counts = (
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    scan_df = jobs.secret_scan(spark, str(tmp_path))
    actual = [
        (*row, ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", spans)))
        for *row, spans in collect_sorted_rows(scan_df)
    ]
    assert_same_rows(actual, [build_expected_row(*row) for row in rows])
    assert all(sum(row[column] for row in actual) > 1 for column in (1, 2, 3))
    assert_no_python_udfs(scan_df)


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        "pwd=hunter": [],
        f"{OPAQUE} and pwd=hunter": [],
        "user=ann at https://db.test": [],
        "😀 user=ann pwd=hunter": [("account", "user=ann"), ("phrase", "pwd=hunter")],
        f"{ACCESS}\n{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
        "host: db.test\npassword: hunter22": [
            ("host", "host: db.test"),
            ("assign", "password: hunter22"),
        ],
        "see pg://ann:pw@db.test:5/x": [
            ("url", "pg://ann:pw@db.test:5"),
            ("userinfo", "ann:pw"),
        ],
        "ann@mail.test on 192.0.2.1": [],
        "ann@mail.test pw=x key=abc 192.0.2.1:22.": [
            ("email", "ann@mail.test"),
            ("phrase", "key=abc"),
            ("address", "192.0.2.1:22"),
        ],
        "user=ann\r\n\r\npwd=hunter": [],
        "[one]\nuser=ann\n[two]\npwd=hunter": [],
        f"user=ann\n\n{ACCESS}": [("access", ACCESS)],
    }
    assert collect_detected_spans(spark, list(cases)) == list(cases.values())


def test_max_match_distance_is_exact_across_bucket_boundaries(spark):
    layouts = [(offset, gap) for offset in range(12) for gap in (1, 9, 10, 11, 12, 25)]
    for first, second in (("user=ann", "pwd=abc"), ("pwd=abc", "user=ann")):
        texts = [" " * offset + first + " " * gap + second for offset, gap in layouts]
        assert list(map(len, collect_detected_spans(spark, texts, reach=10))) == [
            2 * (gap <= 10) for _, gap in layouts
        ]


def test_empty_input(spark):
    assert find_credentials(documents(spark, [])).isEmpty()
