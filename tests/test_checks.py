"""Tests that each data quality check type detects invalid input and reports the right failure count."""

from datetime import timedelta

import pytest

from starmart.operators import checks
from starmart.operators.compare import RowCountMismatch, require_same_row_count
from starmart.operators.frames import create_literal_df
from starmart.quality.freshness import source_freshness
from tests.builders import make_complaint, instant, make_sources
from tests.comparison import rows

CHECKS = [
    *checks.accepted_values("child", "code", ["a", "it's"]),
    *checks.holds("child", "n > 1"),
    *checks.not_null("child", "code"),
    *checks.relationships("child", "code", "parent", "code"),
    *checks.unique("child", "code", "upper(code)"),
    *checks.unique_combination("child", "code", "n"),
]


@pytest.fixture
def relations(spark):
    child_rows = [
        ("a", 1),
        ("A", 2),
        ("b", 2),
        ("b", 3),
        ("b", 4),
        ("it's", 2),
        *[(None, None)] * 2,
    ]
    return {
        "child": create_literal_df(spark, child_rows, "code string, n int"),
        "parent": create_literal_df(
            spark, [["a"], ["a"], ["it's"], ["unused"], [None]], "code string"
        ),
    }


def test_each_check_type_reports_failure_count(relations):
    assert rows(checks.run_checks(relations.get, CHECKS).drop("relation")) == [
        ("accepted_values", "code", 2, "fail"),
        ("holds", "n > 1", 3, "fail"),
        ("not_null", "code", 2, "fail"),
        ("relationships", "code", 4, "fail"),
        ("unique", "code", 1, "fail"),
        ("unique", "upper(code)", 2, "fail"),
        ("unique_combination", "code,n", 1, "fail"),
    ]


def test_checks_pass_on_empty_relation(relations):
    results_df = checks.run_checks(lambda name: relations[name].limit(0), CHECKS)
    assert rows(results_df, "failures", "status") == [(0, "pass")] * len(CHECKS)


def test_lists_failing_values_with_row_counts(relations):
    foreign_key_check = checks.relationships("child", "code", "parent", "code")
    violations_df = checks.find_failing_values(relations.get, foreign_key_check)
    assert rows(violations_df, "value", "row_count") == [("A", 1), ("b", 3)]


def test_row_count_mismatch_raises(spark):
    require_same_row_count(spark.range(0), spark.range(0), "copy")
    with pytest.raises(RowCountMismatch, match="by -1 rows"):
        require_same_row_count(spark.range(3), spark.range(2), "copy")


def test_freshness_uses_exclusive_thresholds_and_ignores_old_complaints(spark):
    loaded_at = instant("2024-03-15")
    sources = make_sources(
        spark,
        [make_complaint(None), make_complaint(2, "2020-01-01", loaded="2024-03-17")],
    )
    check_times = [
        loaded_at + timedelta(hours=hours) for hours in (-1, 26, 26.5, 72, 73, 24 * 400)
    ]
    assert [
        row[2:] for row in rows(source_freshness(sources.raw_complaints, check_times))
    ] == [
        (-1.0, "pass"),
        (26.0, "pass"),
        (26.5, "warn"),
        (72.0, "warn"),
        (73.0, "error"),
        (None, "error"),
    ]
