"""Test the star schema, reports and audit against hand-calculated results for nine complaints."""

from datetime import date

import pytest

from starmart.models.star import Star
from starmart.operators.checks import run_checks
from starmart.quality import audit, reconciliation
from starmart.quality.suite import ALL_CHECKS
from starmart.settings import Settings
from tests.builders import (
    MONETARY_RELIEF,
    IN_PROGRESS,
    NONMONETARY_RELIEF,
    make_complaint,
    make_sources,
)
from tests.comparison import rows

SETTINGS = Settings(today=date(2024, 3, 15), start_date=date(2024, 1, 1))
HOME_LOAN_FIELDS = {
    "product": "Home loan",
    "sub_product": "Fixed",
    "company": "ACME BANK, N.A.",
}
COMPLAINTS = [
    make_complaint(1, "2024-01-01", "2024-01-02", MONETARY_RELIEF, **HOME_LOAN_FIELDS),
    make_complaint(
        2,
        "2024-01-10",
        "2024-01-12",
        NONMONETARY_RELIEF,
        product=" Home loan ",
        sub_product=" ",
        company="Acme Bank, n.a.",
        state=" xa ",
        timely_response="No",
    ),
    make_complaint(3, "2024-01-20", "2024-01-19", company="Z.E.D. LOANS", state="NONE"),
    make_complaint(
        4,
        "2024-02-29T23:30:00-05:00",
        "2024-03-05",
        IN_PROGRESS,
        company="Zed Loans",
        state="United States Minor Outlying Islands",
    ),
    make_complaint(
        5,
        "2024-03-02",
        None,
        None,
        product="Car loan",
        state="XB",
        timely_response=None,
    ),
    make_complaint(
        6,
        "2024-03-15",
        "2024-03-25",
        "Untimely response",
        company="Zed Loans",
        state="XB",
        timely_response="No",
    ),
    make_complaint(
        7,
        "2024-03-10",
        None,
        "Closed with monetary credit",
        state="XB",
        **HOME_LOAN_FIELDS
    ),
    make_complaint(8, "2023-12-31T23:59:59", "2024-01-01"),
    make_complaint(None, "2024-01-05", "2024-01-05"),
]


@pytest.fixture(scope="module")
def star(spark) -> Star:
    return Star(make_sources(spark, COMPLAINTS), SETTINGS)


def test_staging_drops_early_rows_and_null_ids_and_normalizes_states(star):
    states = ["XA", "XA", None, "UM", "XB", "XB", "XB"]
    assert rows(star.stage_complaints, "complaint_id", "state_code") == list(
        zip("1234567", states)
    )


def test_all_response_types_are_classified(star):
    columns = (
        "complaint_id",
        "response_bucket",
        "is_timely",
        "got_relief",
        "days_to_company",
    )
    assert rows(star.response_flags, *columns) == [
        ("1", "monetary_relief", True, True, 1),
        ("2", "nonmonetary_relief", False, True, 2),
        ("3", "explanation_only", True, False, -1),
        ("4", "in_progress", True, False, 4),
        ("5", "no_response", None, None, None),
        ("6", "other", False, False, 10),
        ("7", "monetary_relief", True, False, None),
    ]


def test_dim_company_counts_distinct_name_variants(star):
    counts = rows(star.dim_company, "company_name", "name_variant_count")
    assert counts == [("Acme", 2), ("Solo Inc", 1), ("Zed Loans", 2)]


def test_dim_date_covers_start_date_through_today(star):
    days = rows(star.dim_date)
    assert len(days) == 75
    assert days[-1][:-1] == (
        SETTINGS.today,
        2024,
        3,
        date(2024, 3, 1),
        date(2024, 1, 1),
        "2024-03",
    )
    assert [day[-1] for day in days[:8]] == [False] * 5 + [True, True, False]


def test_empty_months_have_zero_counts_and_null_rates(star):
    assert rows(star.monthly_trends.drop("month_start_date", "display_order")) == [
        ("2024-01", "Cards", 1, 1.0, 0.0),
        ("2024-01", "Lending", 2, 0.5, 1.0),
        ("2024-02", "Cards", 0, None, None),
        ("2024-02", "Lending", 0, None, None),
        ("2024-03", "Cards", 2, 0.5, 0.0),
        ("2024-03", "Lending", 2, 0.5, 0.0),
    ]


def test_scorecard_treats_null_flags_as_false_and_interpolates_medians(star):
    assert rows(star.company_scorecard.drop("company_key")) == [
        ("Acme", 3, 2 / 3, 2 / 3, 1.5),
        ("Solo Inc", 1, 0.0, 0.0, None),
        ("Zed Loans", 3, 2 / 3, 0.0, 4.0),
    ]


def test_state_summary_includes_every_jurisdiction(star):
    columns = ("state_code", "product_group", "complaint_count", "complaints_per_100k")
    assert rows(star.state_summary, *columns) == [
        ("UM", "Cards", 1, None),
        ("UM", "Lending", 0, None),
        ("XA", "Cards", 0, 0.0),
        ("XA", "Lending", 2, 1.0),
        ("XB", "Cards", 1, 0.33),
        ("XB", "Lending", 2, 0.67),
        ("XC", "Cards", 0, 0.0),
        ("XC", "Lending", 0, 0.0),
    ]


def test_only_null_response_and_null_id_fail_quality_checks(star):
    results = rows(run_checks(star.relation, ALL_CHECKS))
    assert len(results) == 85
    assert rows(star.check(ALL_CHECKS)) == results
    assert [result[:4] for result in results if result[4] == "fail"] == [
        ("fct_complaints", "not_null", "got_relief", 1),
        ("fct_complaints", "not_null", "is_timely", 1),
        ("raw_complaints", "not_null", "complaint_id", 1),
    ]


def test_audit_allows_merged_company_names_but_fails_on_dirty_data(star):
    scope = audit.AuditScope(date(2024, 1, 1), ("Home loan", "Card"))
    audit_args = star.relation, scope
    assert rows(audit.audit_totals(*audit_args)) == [
        ("legacy_monolith", 4, 6, 5, 1),
        ("star_schema", 2, 6, 4, 2),
    ]
    assert rows(audit.audit_verdict(*audit_args), "metric", "difference", "status") == [
        ("companies", 2, "pass"),
        ("complaints", 0, "pass"),
        ("relief_ct", -1, "fail"),
        ("timely_ct", 1, "fail"),
    ]


def test_reconciliation_detects_missing_bucket_counts(star):
    corrupted_df = star.state_summary.selectExpr(
        "* EXCEPT (other_count)", "0L AS other_count"
    )
    results_df = reconciliation.check_bucket_totals(corrupted_df).filter(
        "left_out = 'none'"
    )
    assert rows(results_df) == [("none", 8, 1, 1)]
