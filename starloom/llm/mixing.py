"""Mix sources according to target weights, using only DataFrame functions.

A document's size is its word count. Each source gets a word budget and is repeated for as many full
epochs as fit. The final partial epoch samples documents in hash order until the budget is exhausted,
truncating the last document. Finding that cutoff shuffles keys and sizes but no text.

Null or blank texts have size 0 and are never sampled. A null source is treated as a separate source, and
sources without a positive weight contribute nothing. Rows with the same source, id and text all count;
at the cutoff they split the remaining budget equally, rounded down. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    least,
    left,
    length,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    split,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.frames import (
    add_row_numbers,
    add_prefix_sums,
    checkpoint_to_parquet,
    get_shuffle_partitions,
    unwrap,
    coalesce_text,
    wrap,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan: the keyed documents, their word counts, and each source's epoch count and cutoff."""

    keyed: DataFrame
    sizes: DataFrame
    cuts: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's `doc_id`, `size` and words `taken`, with its source's `source_size` and `target`."""
        size = col("size")
        partial_epoch_words = (
            when(_is_before_cutoff(), size)
            .when(_is_at_cutoff(), least(size, "cut_words"))
            .otherwise(0)
        )
        sampled_words = (col("epochs") * size + partial_epoch_words).alias("taken")
        return self.sizes.join(self.cuts, "group").select(
            "doc_id", size, "source_size", "target", sampled_words
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per document and zero-based `epoch` in which it is sampled."""
        text = col("row.text")
        word_limit = col("cut_words").cast("int")
        num_copies = col("epochs") + when(
            _is_before_cutoff() | _is_at_cutoff(), 1
        ).otherwise(0)
        suffix = coalesce(
            get(split(text, _WORD_PATTERN, word_limit + 1), word_limit), lit("")
        )
        truncated_text = left(text, length(text) - length(suffix))
        repeated_docs = (
            self.keyed.where(text.rlike(_WORD_PATTERN))
            .join(self.cuts, "group")
            .where(num_copies > 0)
            .withColumn("epoch", explode(sequence(lit(0), num_copies.cast("int") - 1)))
        )
        should_truncate = _is_at_cutoff() & (col("epoch") == col("epochs"))
        return unwrap(
            repeated_docs,
            text=when(should_truncate, truncated_text).otherwise(text),
            epoch=col("epoch"),
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count, using the `source` and `weight` columns of `weights`.

    Each source is capped at `max_epochs` times its size; any shortfall is redistributed to the others by weight.
    The mix is deterministic for the same rows and `seed`, regardless of partitioning.
    """
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)
    keyed_docs = wrap(docs, group=_source_group_key(), key=sort_key)
    word_count = regexp_count(coalesce_text(), lit(_WORD_PATTERN)).cast("long")
    doc_sizes = checkpoint_to_parquet(
        docs.select(
            "doc_id",
            _source_group_key().alias("group"),
            sort_key.alias("key"),
            word_count.alias("size"),
        )
    )
    weights = (
        weights.where("weight > 0")
        .groupBy(_source_group_key().alias("group"))
        .agg(F.sum("weight").alias("weight"))
    )
    sources = checkpoint_to_parquet(
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "group", "left")
        .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
    )
    budgets = (
        sources.withColumn("target", _compute_target_words(sources, share, max_epochs))
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", expr("budget div greatest(source_size, 1)"))
        .withColumn("rest", expr("budget - epochs * source_size"))
    )
    return MixPlan(
        keyed_docs,
        doc_sizes,
        checkpoint_to_parquet(
            budgets.join(_find_cutoffs(doc_sizes, budgets), "group", "left")
        ),
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin from `weight_cycle` to the sources in code-point order, with null last."""
    numbered_sources, _ = add_row_numbers(
        docs.select("source").distinct().withColumn("group", _source_group_key()),
        ["group"],
    )
    cycle_index = (col("number") % len(weight_cycle)).cast("int")
    return numbered_sources.select(
        "source", get(lit(list(map(float, weight_cycle))), cycle_index).alias("weight")
    )


def _source_group_key() -> Column:
    """Return a non-null grouping key for `source` that sorts the null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _is_before_cutoff() -> Column:
    return col("key") < col("cut_key")


def _is_at_cutoff() -> Column:
    return (col("key") == col("cut_key")) & (col("cut_words") > 0)


def _compute_target_words(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute word targets by water-filling: raise the words per unit weight until uncapped sources cover the rest."""
    weight = col("weight")
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.select(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return least(max_words, weight * words_per_weight)
        words_per_weight = next_words_per_weight


def _find_cutoffs(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the key at which each source's partial epoch ends, and the remaining word budget per row at that key."""
    # Keys are uniformly distributed, so equal-width ranges partition a source of any size evenly without sampling.
    range_width = (1 << 63) // (4 * get_shuffle_partitions(doc_sizes))
    key_totals = (
        doc_sizes.groupBy("group", "key")
        .agg(F.sum("size").alias("words"), count("*").alias("copies"))
        .withColumn("part", expr(f"key div {range_width}"))
    )
    return (
        add_prefix_sums(key_totals, ["group"], "key", "words")
        .join(budgets, "group")
        .where("before <= rest AND rest < before + words")
        .selectExpr(
            "group", "key AS cut_key", "(rest - before) div copies AS cut_words"
        )
    )
