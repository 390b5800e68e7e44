"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import pytest

from starmart.operators.batches import split_by_time
from starmart.operators.compare import count_row_changes
from starmart.operators.frames import limit_rows_per_task, create_literal_df
from starmart.operators.gapfill import fill_gaps
from starmart.operators.graphs import connected_components, resolve_chains
from starmart.operators.joins import join_salted
from starmart.operators.near_matches import find_one_edit_pairs
from starmart.operators.sampling import sample_by_key
from tests.builders import instant
from tests.comparison import rows
from tests.effort import effort


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_finds_each_one_edit_pair_exactly_once(spark):
    words = [
        "".join(w) for size in range(5) for w in itertools.product("AÉ😀", repeat=size)
    ]
    pairs_df = find_one_edit_pairs(
        create_literal_df(spark, [[word] for word in words], "word string")
    )
    expected = [
        p for p in itertools.combinations(sorted(words), 2) if edit_distance(*p) == 1
    ]
    assert (
        rows(pairs_df, "least(word_a, word_b)", "greatest(word_a, word_b)") == expected
    )


def test_connected_components_handles_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1_050, spoke) for spoke in range(1_000, 1_100)),
    ]
    edges += [tuple(rng.choices(range(2_000, 2_200), k=2)) for _ in range(130)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        create_literal_df(spark, edges, "a int, b int")
    )
    expected = [
        (node, min(group))
        for node, group in component_by_node.items()
        if node != min(group)
    ]
    assert rows(components_df) == sorted(expected)


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(8)
    successors = {node: node + 1 for node in range(130)}
    successors |= {node: rng.randrange(200, 305) for node in range(200, 300)}
    successors |= {400: 400, 401: 400, 500: 501, 501: 502, 502: 503, 503: 500, 504: 500}

    def traverse(start: int) -> tuple:
        node = start
        for hops in range(len(successors) + 1):
            if successors.get(node, node) == node:
                return start, node, hops, False
            node = successors[node]
        return start, None, None, True

    resolved_df = resolve_chains(
        create_literal_df(spark, successors.items(), "node int, successor int")
    )
    assert rows(resolved_df) == [
        traverse(node) for node in sorted(successors) if successors[node] != node
    ]


def test_salted_join_matches_unsalted_left_join(spark):
    skewed_df = spark.range(3_000).selectExpr(
        "if(id < 2000, 0, nullif(id % 7, 6)) AS key", "id"
    )
    labels_df = spark.range(5).selectExpr("id AS key", "id * 10 AS label")
    assert rows(join_salted(skewed_df, labels_df, "key")) == rows(
        skewed_df.join(labels_df, "key", "left")
    )


def test_fill_gaps_zero_fills_and_drops_points_outside_axis(spark):
    counts_df = create_literal_df(
        spark, [("a", 1, 5), (None, 9, 7)], "series string, point int, n bigint"
    )
    axis_df = create_literal_df(spark, [[1], [2], [2]], "point int")
    filled_df = fill_gaps(counts_df, ["series"], axis_df)
    assert rows(filled_df) == [(None, 1, 0), (None, 2, 0), ("a", 1, 5), ("a", 2, 0)]
    assert rows(fill_gaps(counts_df, ["series"], axis_df.limit(0))) == []


def test_split_by_time_assigns_each_row_once_and_keeps_equal_timestamps_together(spark):
    days = [None, "2024-01-01", "2024-01-02", "2024-01-02", "2024-01-03", "2024-01-04"]
    backlog_df = create_literal_df(
        spark, enumerate(map(instant, days)), "n int, at timestamp"
    )
    batches = [
        [n for (n,) in rows(batch_df, "n")]
        for batch_df in split_by_time(backlog_df, "at", 3)
    ]
    assert batches == [[1, 2, 3], [4], [0, 5]]


def test_sample_is_deterministic_by_key_and_seed_and_grows_with_fraction(spark):
    def sample_keys(size: int, fraction: float, seed: int = 7) -> set:
        keys_df = spark.range(size).repartition(3).selectExpr("string(id) AS key")
        return {
            int(key) for (key,) in rows(sample_by_key(keys_df, "key", fraction, seed))
        }

    sample = sample_keys(2_000, 0.1)
    assert sample == {key for key in sample_keys(3_000, 0.1) if key < 2_000}
    assert (
        sample_keys(2_000, 0)
        < sample
        < sample_keys(2_000, 0.2)
        < sample_keys(2_000, 1)
        == set(range(2_000))
    )
    assert sample != sample_keys(2_000, 0.1, seed=8)
    with pytest.raises(ValueError):
        sample_keys(10, 10)


def test_encoded_columns_reduce_shuffle_and_keep_change_counts_exact(spark):
    def make_facts(num_rows: int, num_companies: int):
        key_expr = f"md5(string(nullif(id % 20000 % {num_companies}, 7))) AS key"
        return spark.range(num_rows).selectExpr(
            "nullif(id % 20000, 3) AS id", key_expr, "md5(key) AS n"
        )

    before_df = make_facts(21_000, 3_000)
    after_df = make_facts(20_500, 4_000)
    old = Counter(rows(before_df))
    new = Counter(rows(after_df))
    shuffled_bytes = []
    for encoded_columns in ((), ("key", "n")):
        changes_df = count_row_changes(before_df, after_df, encoded_columns)
        with effort(spark) as metrics:
            assert rows(changes_df) == [
                (new.total(), (new - old).total(), (old - new).total())
            ]
        shuffled_bytes.append(metrics["shuffled_bytes"])
    assert shuffled_bytes[1] < shuffled_bytes[0] / 2


def test_limit_rows_per_task_splits_only_large_partitions_and_preserves_rows(spark):
    source_df = spark.range(0, 600, 1, 2).selectExpr("nullif(id % 50, 0) AS key")
    split_df = limit_rows_per_task(source_df, "key", task_rows=100)
    assert split_df.rdd.getNumPartitions() == 6 and rows(split_df) == rows(source_df)
    assert limit_rows_per_task(source_df, "key", task_rows=300) is source_df
    assert rows(limit_rows_per_task(source_df.limit(0), "key")) == []
