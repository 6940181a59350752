"""Deduplicate repeated runs of lines across a corpus, using only DataFrame functions.

Text is split on line feeds, and lines are trimmed of whitespace before comparison. Blank lines are
skipped when matching. A line is removed if it belongs to a run of at least `min_lines` lines that
also starts earlier in the corpus. A single line is also removed if it occurs earlier and either has
at least `min_chars` characters or occurs at least `min_copies` times in total. This removes
boilerplate of any length while tolerating chance repeats of short, rare lines, and always keeps the
first occurrence of a line. Blank lines are removed when the lines on both sides of them are removed.

Occurrences are ordered by `doc_id` (nulls first), then by line number. Different texts with the same
id are ordered by hash. Rows with the same id and text count as one document, and each receives the
same result. Null and empty texts are unchanged, and empty input gives empty output.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    get,
    isnull,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.frames import (
    add_row_numbers,
    checkpoint_to_parquet,
    temporary_checkpoints,
    unwrap,
    wrap,
)
from starloom.llm.suffixes import build_suffix_array
from starloom.operators.skew import prepare_for_skew_join


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 100, min_copies: int = 5
) -> DataFrame:
    """Return `doc_id`, text `digest` and the maximal `runs` of lines to remove for each affected document.

    Each run has zero-based line numbers `start` (inclusive) and `end` (exclusive).
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    with temporary_checkpoints(docs.sparkSession) as checkpoint:
        hashed_docs, _ = add_row_numbers(
            _hash_lines(docs), ["doc_id", "digest"], checkpoint
        )
        stride = (hashed_docs.select(F.max(size("lines"))).first()[0] or 0) + 1
        repeated_lines = checkpoint(_find_repeated_lines(hashed_docs, stride))
        single_line_filter = (
            f"later AND (size >= {min_chars} OR copies >= {min_copies})"
        )
        single_lines = repeated_lines.where(single_line_filter).selectExpr(
            "position", "1L AS length"
        )
        duplicate_runs = (
            build_suffix_array(repeated_lines, checkpoint)
            .later_copies(min_lines)
            .unionByName(single_lines)
        )

        def to_line_range(run: Column) -> Column:
            first, last = (
                get("lines", index.cast("int"))["line"]
                for index in (run["start"], run["end"] - 1)
            )
            return struct(first.alias("start"), (last + 1).alias("end"))

        docs_with_runs = hashed_docs.join(
            _merge_overlapping_runs(duplicate_runs, stride), "number"
        )
        return checkpoint_to_parquet(
            docs_with_runs.select(
                "doc_id", "digest", transform("runs", to_line_range).alias("runs")
            )
        )


def dedup_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 100, min_copies: int = 5
) -> DataFrame:
    """Return every row of `docs` with duplicate lines removed from `text` and their count in `lines_removed`."""
    runs = find_repeated_runs(docs, min_lines, min_chars, min_copies)
    join_condition = col("row.doc_id").eqNullSafe(col("doc_id")) & (
        col("own_digest") == col("digest")
    )
    # The runs grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    docs_with_runs = wrap(docs, own_digest=xxhash64("text")).join(
        runs.hint("shuffle_hash"), join_condition, "left"
    )
    num_removed = aggregate(
        "runs", lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    return unwrap(
        docs_with_runs,
        text=when(isnull("runs"), col("row.text")).otherwise(
            _remove_line_runs(col("row.text"), col("runs"))
        ),
        lines_removed=coalesce(num_removed, lit(0)),
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Compute the line number, hash and length of every non-blank line in each distinct document."""

    def to_line_struct(line: Column, index: Column) -> Column:
        return struct(
            index.alias("line"),
            xxhash64(line).alias("symbol"),
            length(line).alias("size"),
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(string.whitespace))
    )
    lines = F.filter(
        transform(trimmed_lines, to_line_struct), lambda line: line["size"] > 0
    )
    return (
        docs.where(col("text").isNotNull())
        .select("doc_id", xxhash64("text").alias("digest"), lines.alias("lines"))
        .dropDuplicates(["doc_id", "digest"])
    )


def _find_repeated_lines(hashed_docs: DataFrame, stride: int) -> DataFrame:
    """Find lines that occur more than once and group them into contiguous sequences.

    Unique lines are dropped because no repeated run can contain one.
    """
    lines = hashed_docs.select("number", posexplode("lines")).selectExpr(
        f"number * {stride} + pos AS position", "col.symbol", "col.size"
    )
    repeated_symbols = (
        lines.groupBy("symbol", "size")
        .agg(F.min("position").alias("first"), count("*").alias("copies"))
        .where("copies > 1")
    )
    doc_window = Window.partitionBy("number").orderBy("position")
    sequence_window = Window.partitionBy("number", "skipped")
    return (
        lines.join(prepare_for_skew_join(repeated_symbols), ["symbol", "size"])
        .withColumn("number", expr(f"position div {stride}"))
        .withColumn("skipped", col("position") - row_number().over(doc_window))
        .select(
            "position",
            "symbol",
            "size",
            "copies",
            (col("position") > col("first")).alias("later"),
            F.min("position").over(sequence_window).alias("start"),
            (F.max("position").over(sequence_window) + 1).alias("end"),
        )
    )


def _merge_overlapping_runs(duplicate_runs: DataFrame, stride: int) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate runs into a sorted array of maximal `runs`."""
    doc_window = Window.partitionBy("number").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_runs.selectExpr(
            f"position div {stride} AS number",
            f"position % {stride} AS start",
            f"position % {stride} + length AS end",
        )
        .withColumn("apart", col("start") > previous_max_end)
        .withColumn("run", count_if("apart").over(doc_window))
        .groupBy("number", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("number")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def drop_runs(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Wrap the lines in a one-element array so the text is split once rather than once per run.
    return array_join(transform(array(split(text, "\n")), drop_runs)[0], "\n")
