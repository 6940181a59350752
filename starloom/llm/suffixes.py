"""Suffix array and longest-common-prefix (LCP) array construction by prefix doubling on DataFrames.

The input is one row per `position` with its `symbol`, a 64-bit hash. Consecutive positions with the
same `start` and `end` form a sequence, and at least one unused position separates two sequences.
A suffix's `rank` is the number of smaller suffixes, so equal suffixes have the same rank.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead

from starloom.llm.frames import CheckpointFn, add_prefix_sums
from starloom.operators.skew import prepare_for_skew_join


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array: `ranks` maps each `position` to its `rank`; `entries` has one row per distinct suffix.

    An entry holds the suffix's `rank`, `length`, occurrence count (`copies`), earliest position
    (`first`) and `lcp` with the previous entry. Ranks are partitioned into ranges of size `width`.
    """

    ranks: DataFrame
    entries: DataFrame
    width: int

    def later_copies(self, min_length: int) -> DataFrame:
        """Return `position` and `length` of substrings of at least `min_length` symbols that also occur earlier.

        An LCP interval is a maximal range of entries sharing a prefix of at least `min_length` symbols.
        Its minimum LCP is the length of that prefix, and its minimum position is the first occurrence.
        """
        entries = self.entries.where(col("length") >= min_length).withColumns(
            {
                "opens": (col("lcp") < min_length).cast("long"),
                "part": expr(f"rank div {self.width}"),
            }
        )
        entries = add_prefix_sums(entries, [], "rank", "opens").withColumn(
            "lcp_interval", expr("before + opens")
        )
        intervals = entries.groupBy("lcp_interval").agg(
            F.min("first").alias("original"),
            expr("min(if(opens = 1, length, lcp)) AS common"),
        )
        return (
            entries.join(prepare_for_skew_join(intervals), "lcp_interval")
            .where("copies > 1 OR first > original")
            .join(self.ranks, "rank")
            .where("position > original")
            .selectExpr("position", "if(position > first, length, common) AS length")
        )


def build_suffix_array(symbols: DataFrame, checkpoint: CheckpointFn) -> SuffixArray:
    """Sort all suffixes in log2(max sequence length) rounds. Fully sorted sequences skip later rounds."""
    num_symbols, max_length = symbols.selectExpr(
        "count(*)", "coalesce(max(end - start), 0)"
    ).first()
    partition_width = math.isqrt(num_symbols) + 1
    levels = {
        1: checkpoint(_add_lookahead_rank(_rank_symbols(symbols, partition_width), 1))
    }
    while (span := max(levels)) <= max_length:
        unsorted = levels[span].where(f"end - start >= {span}")
        levels[2 * span] = checkpoint(
            _add_lookahead_rank(
                _double_prefix_ranks(unsorted, span, partition_width), 2 * span
            )
        )
    fully_sorted = [
        level.where(f"end - start < {span}") for span, level in levels.items()
    ]
    suffixes = reduce(DataFrame.unionByName, fully_sorted)
    entries = checkpoint(
        suffixes.groupBy("rank").agg(
            count("*").alias("copies"),
            F.min("position").alias("first"),
            expr("min(end - position) AS length"),
            F.min("lcp").alias("lcp"),
        )
    )
    return SuffixArray(
        suffixes.select("position", "rank"),
        checkpoint(_complete_lcp(entries, levels)),
        partition_width,
    )


def _rank_symbols(symbols: DataFrame, num_partitions: int) -> DataFrame:
    counts = (
        symbols.groupBy("symbol")
        .count()
        .withColumn("part", expr(f"symbol div {(1 << 62) // num_partitions}"))
    )
    ranks = add_prefix_sums(counts, [], "symbol", "count").selectExpr(
        "symbol", "before AS rank"
    )
    return symbols.join(ranks, "symbol").selectExpr(
        "position", "start", "end", "rank", "0L AS lcp"
    )


def _add_lookahead_rank(suffixes: DataFrame, span: int) -> DataFrame:
    """Add `ahead`: the rank `span` positions later, or -1 past the end of the sequence."""
    sequence_window = Window.partitionBy("start").orderBy("position")
    return suffixes.withColumn("ahead", lead("rank", span, -1).over(sequence_window))


def _double_prefix_ranks(
    suffixes: DataFrame, span: int, partition_width: int
) -> DataFrame:
    """Extend ranks from prefixes of `span` symbols to `2 * span` by breaking ties on `ahead`.

    Equal pairs are aggregated before sorting, so a substring with a million occurrences is one row.
    A suffix whose rank increases has an LCP in [span, 2 * span) with its final predecessor.
    """
    pair_counts = (
        suffixes.groupBy("rank", "ahead")
        .count()
        .withColumn("part", expr(f"ahead div {partition_width}"))
    )
    rank_offsets = add_prefix_sums(pair_counts, ["rank"], "ahead", "count").select(
        "rank", "ahead", "before"
    )
    return suffixes.join(rank_offsets, ["rank", "ahead"]).selectExpr(
        "position",
        "start",
        "end",
        "rank + before AS rank",
        f"if(before > 0, {span}L, lcp) AS lcp",
    )


def _complete_lcp(entries: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute the lower bits of each LCP by comparing ranks of decreasing spans just past the known prefix."""
    predecessors = entries.selectExpr("rank + copies AS rank", "first AS other")
    neighbours = entries.where("lcp > 1").join(predecessors, "rank")
    for span in sorted(levels, reverse=True)[2:]:
        ranks = levels[span].where(f"end - start >= {2 * span}")
        columns = neighbours.columns
        for side in ("first", "other"):
            rank_lookup = ranks.selectExpr("position AS behind", f"rank AS {side}_rank")
            neighbours = neighbours.withColumn("behind", col(side) + col("lcp")).join(
                rank_lookup, "behind", "left"
            )
        extended_lcp = expr(
            f"lcp + if(lcp > {span} AND first_rank = other_rank, {span}, 0)"
        )
        neighbours = neighbours.withColumn("lcp", extended_lcp).select(columns)
    return entries.where("lcp <= 1").unionByName(neighbours.drop("other"))
