"""Credential detection in text, using only built-in DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches of strong
patterns are always reported. Weak patterns produce too many false positives on their own, so their
matches are reported only when a complementary part is nearby in the same scope: a secret needs an
identifier or an endpoint, and an identifier or endpoint needs a secret.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from starloom.llm.frames import checkpoint_to_parquet, coalesce_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule: the leftmost non-overlapping matches of `pattern`, filtered by the `check` regex."""

    kind: str
    role: str
    pattern: str
    check: str = ""
    strong: bool = False


_ASSIGNMENT_OPERATOR_REGEX = r"""["']? *[:=] *["']?"""
_SECRET_ASSIGNMENT_REGEX = (
    r"(?i:password|passwd|secret|token|api_?key)"
    + _ASSIGNMENT_OPERATOR_REGEX
    + r"[A-Za-z0-9+/_.=-]"
)
_VALUE_REGEX = r"""[^\s"',;]{3,}"""

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _SECRET_ASSIGNMENT_REGEX + "+",
        check=f"^{_SECRET_ASSIGNMENT_REGEX}{{6}}",
        strong=True,
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    CredentialPattern(
        "phrase",
        SECRET,
        r"(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|key|auth)"
        + _ASSIGNMENT_OPERATOR_REGEX
        + _VALUE_REGEX,
    ),
    CredentialPattern("userinfo", SECRET, r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)"),
    CredentialPattern(
        "opaque",
        SECRET,
        r"(?<![\w+/.:-])[\w+/-]{20,}={0,2}",
        check=r"^(?=.*\d)(?=.*[a-z])(?=.*[A-Z])",
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        r"(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:client|account|key)_?id)"
        + _ASSIGNMENT_OPERATOR_REGEX
        + _VALUE_REGEX,
    ),
    CredentialPattern(
        "email", IDENTIFIER, r"(?<![\w.+:/-])[\w.+-]+@[\w.-]+\.[A-Za-z]{2,}"
    ),
    CredentialPattern(
        "address", ENDPOINT, r"(?<![\w.@/])\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b"
    ),
    CredentialPattern(
        "url", ENDPOINT, r"\b[a-z][a-z0-9+]{1,15}://(?:[^\s/@]+@)?[\w.-]*\w(?::\d+)?"
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        r"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint)"
        + _ASSIGNMENT_OPERATOR_REGEX
        + _VALUE_REGEX,
    ),
)

# A blank line or an INI-style [section] header starts a new scope.
_SCOPE_BREAK = CredentialPattern(
    "break", "break", r"\n[ \t\r]*(?:\[[^\[\]\n]+\][ \t\r]*)?(?=\n)"
)
_SPANS_SCHEMA = "array<struct<start:long, end:long, kind:string, role:string, strong:boolean, linked:boolean>>"


def find_credentials(
    docs: DataFrame,
    reach: int = 200,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Return each input row's `doc_id` and credential `spans`, sorted by start and then by order in `parts`.

    Each span has `start` and `end` (exclusive) offsets in code points, a `kind` and `role`, whether its
    pattern is `strong`, and whether it is `linked`, meaning within `reach` characters of a complementary
    part. Null or empty texts have no spans. Rows with null or duplicate IDs are scanned independently,
    and other columns are ignored. The text is read once and never shuffled, regardless of its length.
    """
    scanned = checkpoint_to_parquet(_scan(docs, [*parts, _SCOPE_BREAK]))
    findings = _link_nearby_spans(_locate(scanned), reach).where("strong OR linked")
    span = struct("start", "end", "kind", "role", "strong", "linked").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "precedence", span)))
    spans = findings.groupBy("row").agg(sorted_spans["span"].alias("spans"))
    return scanned.join(spans, "row", "left").select(
        "doc_id", coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans")
    )


def _scan(docs: DataFrame, parts: Sequence[CredentialPattern]) -> DataFrame:
    """Extract each text's matches, recording the length of each match and of the gap before it."""
    text = col("text")

    def extract_matches(precedence: int, part: CredentialPattern) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            return struct(
                lit(precedence).alias("precedence"),
                lit(part.kind).alias("kind"),
                lit(part.role).alias("role"),
                lit(part.strong).alias("strong"),
                length(gap).alias("gap"),
                length(match).alias("size"),
                match.rlike(part.check).alias("passes"),
            )

        # Linking requires a secret, so texts without one only need scanning for strong patterns.
        should_scan = (
            text.rlike(part.pattern)
            if part.strong and part.role != SECRET
            else col("has_secret")
        )
        matches = regexp_extract_all(text, lit(part.pattern), 0)
        return when(
            should_scan,
            zip_with(matches, split(text, part.pattern), build_match_struct),
        ).otherwise(array())

    has_secret = lit(False)
    for part in parts:
        if part.role == SECRET:
            has_secret |= text.rlike(part.pattern)
    return (
        docs.select("doc_id", coalesce_text().alias("text"))
        .withColumn("has_secret", has_secret)
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            concat(
                *(extract_matches(*indexed_part) for indexed_part in enumerate(parts))
            ).alias("matches"),
        )
    )


def _locate(scanned: DataFrame) -> DataFrame:
    """Explode matches into one row per candidate span, with its offsets and scope index."""
    pattern_window = Window.partitionBy("row", "precedence").orderBy("pos")
    doc_window = Window.partitionBy("row").orderBy("start", "precedence")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_secret = col("role") == SECRET
    max_preceding_end = F.max(when(col("role") != ENDPOINT, col("end"))).over(
        preceding_window
    )
    return (
        scanned.select("row", posexplode("matches"))
        .select("row", "pos", "col.*")
        .where("size IS NOT NULL")
        .repartition("row")
        .withColumn("end", F.sum(col("gap") + col("size")).over(pattern_window))
        .withColumn("start", col("end") - col("size"))
        .where("passes")
        .withColumns(
            {
                "scope": count_if(col("role") == _SCOPE_BREAK.role).over(
                    preceding_window
                ),
                "is_secret": is_secret,
                "seen": is_secret
                & (col("start") < coalesce(max_preceding_end, lit(0))),
            }
        )
        .where((col("role") != _SCOPE_BREAK.role) & (col("strong") | ~col("seen")))
        .select(
            "row",
            "scope",
            "is_secret",
            "start",
            "end",
            "precedence",
            "kind",
            "role",
            "strong",
        )
    )


def _link_nearby_spans(candidates: DataFrame, reach: int) -> DataFrame:
    """Add the `linked` column using a binned range join, with bins about `reach` characters wide.

    The spans overlapping each bin are first merged into one bounding interval for secrets and one for
    other roles, which avoids a pairwise join explosion on texts with many candidates. The result is
    still exact: a candidate padded by `reach` on both sides is too long to fit in a gap within a bin.
    """

    def explode_bins(start: str, end: str) -> Column:
        return expr(
            f"explode(sequence(greatest({start}, 0) div {reach + 1}, ({end}) div {reach + 1}))"
        )

    join_keys = ["row", "scope", "cell", "is_secret"]
    complement_bounds = (
        candidates.withColumn("cell", explode_bins("start", "end"))
        .withColumn("is_secret", ~col("is_secret"))
        .groupBy(*join_keys)
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    is_nearby = expr(f"hull_start <= end + {reach} AND start <= hull_end + {reach}")
    return (
        candidates.withColumn(
            "cell", explode_bins(f"start - {reach}", f"end + {reach}")
        )
        .join(complement_bounds, join_keys, "left")
        .groupBy(*candidates.columns)
        .agg((count_if(is_nearby) > 0).alias("linked"))
    )
