"""Small synthetic test corpora, and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa qué ri so tü va we xi yo zu".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1) + "x"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(random.Random(line), 200) for line in range(200))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n \n"),
    (9004, LONG_TEXT),
    (9005, "x" * 20_000),
    (9006, "Ünï CODE 😀\x00 ▁ 日本語 İ"),
    (9007, "the same row twice"),
    (9007, "the same row twice"),
    (9008, "one id"),
    (9008, "with two texts"),
    (None, "a row without an id"),
    (-(2**63), "the lowest id"),
]

# Names that the operators use for their temporary columns, and two that need quoting.
CONFLICTING_COLUMN_NAMES = "row key size part digest number order place group runs count node block shard a.b x`y".split()


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Build a three-partition DataFrame with an extra column for each of `CONFLICTING_COLUMN_NAMES`."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def compute_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. `edges` are pairs of row indices."""
    labels = list(range(len(ids)))
    for src, dst in edges:
        old_label, new_label = labels[src], labels[dst]
        labels = [new_label if label == old_label else label for label in labels]
    members = defaultdict(list)
    for label, doc_id in zip(labels, ids):
        members[label] += [] if doc_id is None else [doc_id]
    return [min(members[label], default=None) for label in labels]


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
