"""Test the distributed operators against brute-force results, forcing the hot-key splitting code paths."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starloom.model import define_dimension
from starloom.operators import scd
from starloom.operators.columns import conform_to_schema
from starloom.operators.components import connected_components
from starloom.operators.cooccurrence import find_cooccurring_pairs
from starloom.operators.dedupe import deduplicate_new_rows, prefilter_by_keys
from starloom.operators.keys import fill_surrogate_keys, assign_sequential_keys
from starloom.operators.ordered import (
    OrderedRows,
    lead_scan,
    previous,
    running_sum_scan,
)
from starloom.operators.similarity import generate_candidate_pairs, find_similar_pairs
from starloom.operators.skew import split_hot_keys
from tests import row_by_row as model
from tests.conftest import LARGE_DATA_CONF, override_spark_conf
from tests.support import assert_same_rows, create_df, collect_sorted_rows

DIM_STORE = define_dimension(
    "store", {"phone": "STRING", "city": "STRING"}, ("store_name", "phone")
)
EARLIER = datetime(2024, 1, 1)
NOW = datetime(2024, 2, 1)
EXISTING_STORE_ROWS = [
    (1, "a", "A", None, "Oslo", EARLIER, EARLIER, False, 1, EARLIER, EARLIER),
    (2, "a", "A", "1", "Oslo", EARLIER, None, True, 3, EARLIER, EARLIER),
    (3, "b", "B", None, "Rome", EARLIER, None, True, 1, EARLIER, EARLIER),
]


def test_ordered_rows_propagate_values_across_partitions(spark):
    rng = random.Random(5)
    keys = ["hot"] * 300 + [None] * 100 + [f"cold{i % 20}" for i in range(100)]
    rows = [
        (key, position, position if rng.random() < 0.02 else None)
        for position, key in enumerate(keys)
    ]
    expected = []
    for key in set(keys):
        key_rows = [row for row in rows if row[0] == key]
        for i, row in enumerate(key_rows):
            last_non_null = next(
                (value for *_, value in reversed(key_rows[:i]) if value is not None),
                None,
            )
            next_position = key_rows[i + 1][1] if i + 1 < len(key_rows) else None
            expected.append((*row, last_non_null, next_position, i + 1))

    rng.shuffle(rows)
    with override_spark_conf(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        unordered_df = create_df(spark, "key STRING, place INT, rare INT", rows)
        ordered = OrderedRows.by_key(unordered_df, ["key"], ["place"])
        max_partition_rows = (
            ordered.in_slices.groupBy("_slice").count().agg(F.max("count")).first()[0]
        )
        result = ordered.add(
            before=previous(col("rare")),
            after=lead_scan(col("place")),
            number=running_sum_scan(lit(1)),
        )
        assert_same_rows(collect_sorted_rows(result.rows()), expected)
    assert max_partition_rows < 60


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("aaabc"),
            st.sampled_from("AAB"),
            st.sampled_from([None, "", "1"]),
            st.sampled_from([None, "Oslo", "Rome"]),
        ),
        max_size=40,
    )
)
def test_scd1_and_scd2_match_row_by_row_reference(spark, rows):
    columns = ["store_id", *DIM_STORE.attributes]
    schema = ", ".join(f"{name} STRING" for name in columns) + ", arrival INT"
    batch_df = create_df(spark, schema, [(*row, i) for i, row in enumerate(rows)][::-1])
    existing_df = create_df(spark, DIM_STORE.schema, EXISTING_STORE_ROWS)

    def compute_expected(keep_history: bool) -> list[tuple]:
        existing_rows = [
            dict(zip(DIM_STORE.columns, row)) for row in EXISTING_STORE_ROWS
        ]
        batch_rows = [dict(zip(columns, row)) for row in rows]
        return model.upsert_dimension_rows(
            DIM_STORE, existing_rows, batch_rows, NOW, keep_history
        )

    with override_spark_conf(
        spark, LARGE_DATA_CONF | {"spark.starloom.hotKeyRows": "3"}
    ):
        conformed_df = conform_to_schema(batch_df, DIM_STORE, NOW, keep=["arrival"])
        assert_same_rows(
            collect_sorted_rows(
                scd.scd2_merge(existing_df, conformed_df, DIM_STORE, ["arrival"])
            ),
            compute_expected(True),
        )
        assert_same_rows(
            collect_sorted_rows(
                scd.scd1_upsert(existing_df, batch_df, DIM_STORE, ["arrival"], NOW)
            ),
            compute_expected(False),
        )


def test_looks_up_current_record_and_history_by_business_key(spark):
    existing_df = create_df(spark, DIM_STORE.schema, EXISTING_STORE_ROWS)
    assert collect_sorted_rows(
        scd.get_current_records(existing_df, DIM_STORE, "a")
    ) == [EXISTING_STORE_ROWS[1]]
    assert (
        list(map(tuple, scd.get_record_history(existing_df, DIM_STORE, "a").collect()))
        == EXISTING_STORE_ROWS[:2]
    )
    assert scd.get_current_records(existing_df, DIM_STORE, 7).isEmpty()


def test_surrogate_keys_are_distinct_and_independent_of_partitioning(spark):
    df = spark.range(150_000).selectExpr(
        "string(id) AS name", "if(id < 10, id, NULL) AS key"
    )

    def assign_keys(num_partitions: int):
        return fill_surrogate_keys(
            df.repartition(num_partitions), "key", ["name"], last_key=50
        )

    key_counts_df = assign_keys(1).selectExpr(
        "count(DISTINCT key)",
        "count_if(key <= 50)",
        "count_if(key = name AND key < 10)",
    )
    assert tuple(key_counts_df.first()) == (150_000, 10, 10)
    assert assign_keys(2).exceptAll(assign_keys(7)).isEmpty()


def test_sequential_keys_have_no_gaps(spark, as_if_large):
    keyed_df = assign_sequential_keys(
        spark.range(5_000).repartition(4), "key", ["id"], last_key=2**40
    )
    assert collect_sorted_rows(keyed_df.select(expr("key - id")).distinct()) == [
        (2**40 + 1,)
    ]


def test_split_hot_keys_has_no_limit_on_key_count(spark, as_if_large):
    df = spark.range(2_500 * 13 + 12).selectExpr("id DIV 13 AS key")
    assert [split_df.count() for split_df in split_hot_keys(df, ["key"])] == [
        12,
        2_500 * 13,
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    components = [range(0, 400), range(400, 900), range(900, 910), range(910, 912)]
    edges = [(node, node + 1) for node in components[0][:-1]]
    edges += [(node, 899) for node in components[1][:-1]]
    edges += [(node, 900 + (node + 1) % 10) for node in components[2]] + [
        (910, 911),
        (911, 910),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(create_df(spark, "a INT, b INT", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == list(map(list, components))


def edits(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], i
        for j, right_char in enumerate(right, 1):
            min_cost = min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (left_char != right_char)
            )
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]


@pytest.mark.parametrize("crowded_above", [0, 10_000])
def test_similar_pairs_match_brute_force_edit_distance(spark, crowded_above):
    rng, alphabet = random.Random(9), "abé😀 "

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(text))
            insertion = rng.choice(["", rng.choice(alphabet)])
            text = text[:position] + insertion + text[position + rng.randint(0, 1) :]
        return text

    lengths = [1, 2, 3, 4, 5, 8, 13, 31, 32, 33, 34, 35, 60]
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    texts = (
        [apply_random_edits(text) for text in originals for _ in range(20)]
        + ["copy"] * 300
        + ["cope"]
    )
    rows = [(i, text, i % 10 == 9) for i, text in enumerate(texts)]
    expected = [
        (a[0], b[0], distance)
        for a, b in combinations(rows, 2)
        if a[2] == b[2]
        and abs(len(a[1]) - len(b[1])) <= 2
        and (distance := edits(a[1], b[1])) <= 2
    ]
    people_df = create_df(spark, "id INT, name STRING, side BOOLEAN", rows)
    pairs_df = find_similar_pairs(people_df, "id", "name", ["side"], crowded_above)
    assert (
        collect_sorted_rows(
            pairs_df.selectExpr("a.id AS first", "b.id AS second", "distance")
        )
        == expected
    )


@pytest.mark.parametrize("count", [1_000, 4_000])
def test_long_common_prefix_does_not_cause_quadratic_candidate_pairs(spark, count):
    texts_df = spark.range(count).selectExpr(
        "id AS number",
        "0 AS block",
        "'international trading ' || left(md5(string(id)), 12) AS text",
    )
    assert generate_candidate_pairs(texts_df, crowded_above=32).count() < 20 * count


def test_cooccurrence_counts_are_exact_with_large_baskets(spark):
    rng = random.Random(2)
    basket_specs = [(0, 1, 400), (0, 2, 350), (1, 1, 330), (2, 3, 300), (2, 4, 5)]
    basket_specs += [(rng.randint(3, 40), rng.randint(1, 4), 4) for _ in range(150)]
    rows = [
        (buyer, day, item)
        for buyer, day, size in basket_specs
        for item in rng.sample(range(500), size)
    ]
    baskets = defaultdict(set)
    buyers_by_item = defaultdict(set)
    buyers_by_pair = defaultdict(set)
    for buyer, day, item in rows:
        baskets[buyer, day].add(item)
        buyers_by_item[item].add(buyer)
    for (buyer, _), items in baskets.items():
        for pair in combinations(sorted(items), 2):
            buyers_by_pair[pair].add(buyer)
    expected = [
        (a, b, len(pair_buyers), len(buyers_by_item[a]), len(buyers_by_item[b]))
        for (a, b), pair_buyers in buyers_by_pair.items()
        if len(pair_buyers) > 1
    ]
    purchases_df = create_df(spark, "buyer INT, day INT, item INT", rows + rows[:50])
    assert collect_sorted_rows(find_cooccurring_pairs(purchases_df)) == sorted(expected)


def test_cooccurrence_avoids_pair_explosion_for_single_large_basket(spark):
    # Enumerating every item pair in this basket would produce 20 billion pairs.
    large_basket_df = spark.range(200_000).selectExpr(
        "0 AS buyer", "1 AS day", "int(id) AS item"
    )
    small_basket_df = create_df(
        spark, "buyer INT, day INT, item INT", [(1, 9, 5), (1, 9, 6)]
    )
    assert collect_sorted_rows(
        find_cooccurring_pairs(large_basket_df.union(small_basket_df))
    ) == [(5, 6, 2, 2, 2)]


def test_cooccurrence_pairs_only_basket_intersections_for_high_volume_buyers(spark):
    # One buyer's baskets are grid rows and the other's are columns, so they overlap in one item, except for one extra.
    row_baskets_df = spark.range(250_000).selectExpr(
        "0 AS buyer", "id DIV 500 AS day", "id AS item"
    )
    column_baskets_df = spark.range(250_000).selectExpr(
        "1 AS buyer", "id % 500 AS day", "id AS item"
    )
    extra_item_df = create_df(spark, "buyer INT, day LONG, item LONG", [(1, 0, 1)])
    assert collect_sorted_rows(
        find_cooccurring_pairs(
            row_baskets_df.union(column_baskets_df).union(extra_item_df)
        )
    ) == [(0, 1, 2, 2, 2)]


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    retained_ids = {
        row_id
        for (row_id,) in collect_sorted_rows(
            prefilter_by_keys(df, df.where("id % 10 = 0"), "key"), "id"
        )
    }
    assert retained_ids >= set(range(0, 50_000, 10)) and len(retained_ids) < 5_050


def test_deduplication_keeps_first_row_per_new_key(spark):
    batch_df = spark.range(3_000).selectExpr(
        "id", "string(nullif(id % 2000, 7)) AS key"
    )
    deduplicated_df = deduplicate_new_rows(
        batch_df, batch_df.where("id % 5 = 0"), "key", ["id"]
    )
    assert collect_sorted_rows(deduplicated_df, "id") == [
        (row_id,) for row_id in range(2_000) if row_id % 5
    ]
