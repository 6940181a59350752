"""An exact similarity self-join for edit distance at most two, without comparing all pairs in a block.

If a text is split into three segments, two edits leave one segment intact and nearly in place (Li,
Deng, Wang and Feng, "Pass-Join", VLDB 2011), so only texts that share a segment are compared. A
high-frequency segment, such as a common first word, is removed: the remainders of two similar texts
are just as similar, and are split again until no high-frequency segment is left. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein, monotonically_increasing_id

from starloom.operators.columns import bundle
from starloom.storage.checkpoints import materialize, materialize_to_parquet

MAX_EDITS = 2
_ROWS_PER_SALT_BUCKET = 256

# Each text is indexed by its own segments, and probes for those of a match `gap` characters shorter.
_JOIN_ROLES_EXPR = (
    "inline(array((true, 0), (false, 0), (false, 1), (false, 2))) AS (own, gap)"
)

# The first segment does not shift, the last shifts by the full gap, and the middle by at most one.
_SEGMENT_PLACEMENTS_EXPR = """inline(concat(
    array(struct(0 AS piece, 0 AS shift), struct(2 AS piece, gap AS shift)),
    transform(if(own, array(0), sequence(gap - 1, 1)), shift -> struct(1 AS piece, shift AS shift))))"""


def find_similar_pairs(
    df: DataFrame,
    id_column: str,
    text_column: str,
    blocking_columns: Sequence[str],
    crowded_above: int = 32,
) -> DataFrame:
    """Return all row pairs with equal `blocking_columns` and `text_column` values at most two edits apart.

    The result has the two rows as structs `a` and `b`, the lower `id_column` first, and their
    `distance`. A segment shared by more than `crowded_above` distinct texts counts as high-frequency.
    """
    records = df.where(f"{text_column} IS NOT NULL").select(
        bundle(blocking_columns).alias("block"),
        col(text_column).alias("text"),
        bundle(df.columns).alias("row"),
    )
    text_counts = records.groupBy("block", "text").agg(expr("count(*) AS copies"))
    # Signatures are numerous, so they reference their text by ID. The checkpoint keeps the IDs stable.
    texts = materialize(text_counts.withColumn("number", monotonically_increasing_id()))
    return _expand_to_row_pairs(
        _find_similar_text_pairs(texts, crowded_above), records, texts, id_column
    )


def _generate_signatures(texts: DataFrame) -> DataFrame:
    """Return a `signature` for each segment placement, and the text without that segment as `rest`."""
    start = "int(size * piece DIV 3) + shift"
    end = "int(size * (piece + 1) DIV 3) + shift"
    return (
        texts.selectExpr("*", "length(text) - gap AS size")
        .where("size >= 0")
        .selectExpr("*", _SEGMENT_PLACEMENTS_EXPR)
        .where(f"{start} >= 0 AND {end} <= size + gap")
        .selectExpr(
            "number",
            "own",
            "gap",
            "size",
            f"xxhash64(scope, size, piece, substr(text, {start} + 1, {end} - ({start}))) AS signature",
            f"concat(left(text, {start}), substr(text, {end} + 1)) AS rest",
        )
    )


def generate_candidate_pairs(texts: DataFrame, crowded_above: int) -> DataFrame:
    """Return candidate pairs of distinct `texts` within each `block`, as `number` values `x` < `y`."""
    pending_texts = texts.selectExpr(
        "number", "xxhash64(block) AS scope", "text", _JOIN_ROLES_EXPR
    )
    candidate_dfs = []
    while True:
        signatures = _generate_signatures(pending_texts)
        index_signatures = signatures.where("own")
        # Texts of two characters or fewer all match each other, so they cannot be pruned further.
        signature_counts = (
            index_signatures.where(f"size > {MAX_EDITS}").groupBy("signature").count()
        )
        hot_signatures, hot_count = materialize_to_parquet(
            signature_counts.where(f"count > {max(crowded_above, 1)}")
        )
        regular_signatures = (
            index_signatures.join(hot_signatures, "signature", "left_anti")
            if hot_count
            else index_signatures
        )
        # Force a sort-merge join: Spark underestimates the output of `inline` and might broadcast a side.
        probe_signatures = (
            signatures.where("NOT own")
            .selectExpr("number AS y", "signature")
            .hint("merge")
        )
        candidate_dfs.append(
            regular_signatures.selectExpr("number AS x", "signature").join(
                probe_signatures, "signature"
            )
        )
        if not hot_count:
            break
        remaining_df = signatures.join(hot_signatures, "signature", "left_semi")
        remaining_df = remaining_df.selectExpr(
            "number", "signature AS scope", "rest AS text", "own", "gap"
        )
        pending_texts, _ = materialize_to_parquet(remaining_df.distinct())
    return (
        reduce(DataFrame.union, candidate_dfs)
        .where("x != y")
        .selectExpr("least(x, y) AS x", "greatest(x, y) AS y")
        .distinct()
    )


def _find_similar_text_pairs(texts: DataFrame, crowded_above: int) -> DataFrame:
    """Return each pair of similar texts in a block once. A text found in multiple rows pairs with itself."""
    right_texts = texts.selectExpr("number AS y", "block", "text AS partner")
    fuzzy_matches = (
        generate_candidate_pairs(texts, crowded_above)
        .join(texts.withColumnRenamed("number", "x"), "x")
        .join(right_texts, ["y", "block"])
        .select("block", "text", "copies", "partner")
        .withColumn("distance", levenshtein("text", "partner", MAX_EDITS))
        .where("distance > 0")
    )
    return fuzzy_matches.union(
        texts.where("copies > 1").selectExpr("block", "text", "copies", "text", "0")
    )


def _expand_to_row_pairs(
    text_pairs: DataFrame, records: DataFrame, texts: DataFrame, id_column: str
) -> DataFrame:
    """Expand text pairs into row pairs, salting the join for texts with many rows."""
    num_buckets = f"ceil(copies / {_ROWS_PER_SALT_BUCKET})"
    replicated_matches = (
        text_pairs.withColumn("lanes", expr(num_buckets))
        .withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
        .join(records.toDF("block", "partner", "other"), ["block", "partner"])
    )
    hot_texts = texts.where(f"copies > {_ROWS_PER_SALT_BUCKET}")
    salted_records = records.join(hot_texts, ["block", "text"], "left").selectExpr(
        "block",
        "text",
        "row",
        f"pmod(xxhash64(row.{id_column}), coalesce({num_buckets}, 1)) AS lane",
    )
    ids_ascending = f"row.{id_column} < other.{id_column}"
    return (
        replicated_matches.join(salted_records, ["block", "text", "lane"])
        .where(f"distance > 0 OR {ids_ascending}")
        .selectExpr(
            f"if({ids_ascending}, row, other) AS a",
            f"if({ids_ascending}, other, row) AS b",
            "distance",
        )
    )
