"""Tests that sketch- and sample-based estimates stay within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from starmart.analytics.estimates import (
    estimate_distinct_counts,
    find_frequent_issues,
    build_hll_sketches,
)
from tests.comparison import rows

parametrize_inputs = pytest.mark.parametrize("inputs", ["odd_dir", "sample_dir"])


def assert_distinct_counts_are_close(estimates_df, facts_df) -> None:
    cube_cells = defaultdict(list)
    columns = (
        "trunc(received_date, 'month')",
        "product_group",
        "company_name",
        "zip_code",
    )
    for month, group, *values in rows(
        facts_df.filter("product_group IS NOT NULL"), *columns
    ):
        for grouping_key in [
            (month, group),
            (month, None),
            (None, group),
            (None, None),
        ]:
            cube_cells[grouping_key].append(values)
    estimates = rows(estimates_df)
    assert len(estimates) == len(cube_cells)
    for month, group, count, *distinct_counts in estimates:
        assert count == len(cube_cells[month, group])
        for estimate, values in zip(distinct_counts, zip(*cube_cells[month, group])):
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def assert_frequent_pairs_are_found(estimates_df, facts_df) -> None:
    exact_counts = Counter(rows(facts_df.select("company_name", "issue").dropna()))
    total = exact_counts.total()
    estimates = {row[:2]: row[2:] for row in rows(estimates_df)}
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for pair, (count, total_rows) in estimates.items():
        assert total_rows == total
        assert exact_counts[pair] >= 0.004 * total
        assert abs(count - exact_counts[pair]) <= 0.001 * total


def test_distinct_counts_when_cardinality_exceeds_sketch_capacity(spark):
    facts_df = spark.range(90_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 60)) AS received_date",
        "'Cards' AS product_group",
        "concat('firm ', id % 70001) AS company_name",
        "string(NULL) AS zip_code",
    )
    assert_distinct_counts_are_close(
        estimate_distinct_counts(build_hll_sketches(facts_df)), facts_df
    )


@pytest.mark.parametrize("partitions", [1, 300])
def test_frequent_issues_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark, partitions
):
    company_expr = """CASE WHEN id < 1000 THEN 'early: just heavy'
                      WHEN id >= 199201 THEN 'late: too light'
                      WHEN id % 150 = 0 THEN 'spread: heavy'
                      ELSE string(id) END"""
    facts_df = spark.range(200_000, numPartitions=partitions)
    facts_df = facts_df.selectExpr(
        f"{company_expr} AS company_name", "'fees: 😀' AS issue"
    )
    assert_frequent_pairs_are_found(find_frequent_issues(facts_df), facts_df)
