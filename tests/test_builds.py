"""Tests for warehouse rebuilds, resumed builds and data quality gates."""

from dataclasses import replace
from datetime import date

import pytest

from starmart.models.calendar import CalendarGapError, validate_date_coverage
from starmart.models.star import Star
from starmart.operators.checks import holds
from starmart.operators.compare import RowCountMismatch
from starmart.plans import build, quarantine
from starmart.plans.gated_build import GATE_REPORT, build_gated
from starmart.plans.stored_star import DIMENSIONS, MARTS
from starmart.plans.trial import preview_lookup_changes
from starmart.quality import audit, reconciliation
from starmart.quality.suite import ALL_CHECKS, GATE_POLICIES
from starmart.settings import Settings
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse
from tests.builders import (
    GROUPS,
    JURISDICTIONS,
    make_complaint,
    get_parquet_mtimes,
    make_sources,
)
from tests.comparison import assert_same_rows, rows
from tests.faults import dying

SETTINGS = Settings(today=date(2024, 3, 15), start_date=date(2024, 1, 1))
VALID_COMPLAINTS = [
    make_complaint(1, company="ACME BANK, N.A."),
    make_complaint(2, "2024-03-01", company="Z.E.D. LOANS", product="Wire"),
]


def get_unsuccessful_statuses(status_df) -> dict[str, str]:
    return dict(rows(status_df.filter("status != 'ok'"), "relation", "status"))


def test_rebuild_overwrites_tables_and_exposes_them_to_sql(spark, warehouse):
    catalog_warehouse = replace(warehouse, catalog_schema="builds_test")
    build.build_warehouse(
        make_sources(spark, VALID_COMPLAINTS), catalog_warehouse, SETTINGS, checks=()
    )
    custom_check = holds("fct_complaints", "days_to_company < 30")
    build.build_warehouse(
        make_sources(spark, VALID_COMPLAINTS[1:]),
        catalog_warehouse,
        SETTINGS,
        custom_check,
    )

    assert rows(spark.table("builds_test.fct_complaints"), "complaint_id") == [("2",)]
    assert rows(spark.table("stage_complaints"), "complaint_id") == [("2",)]
    assert rows(
        catalog_warehouse.read(tables.QUALITY_REPORT), "check_name", "failures"
    ) == [("holds", 1)]


def test_resume_rebuilds_only_incomplete_tables(spark, warehouse):
    sources = make_sources(spark, VALID_COMPLAINTS)
    with dying(
        Warehouse,
        "draft",
        when=lambda _, table, df: table == tables.FCT_COMPLAINTS,
        last_act=lambda write, target, table, df: write(target, table, df.limit(1)),
    ):
        build.build_warehouse(sources, warehouse, SETTINGS)
    dimension_mtimes = [
        get_parquet_mtimes(warehouse.path(table)) for table in DIMENSIONS
    ]

    resumed = build.resume_build(sources, warehouse, checks=())
    assert [
        get_parquet_mtimes(warehouse.path(table)) for table in DIMENSIONS
    ] == dimension_mtimes
    run_by_relation = dict(
        rows(build.summarize_runs(resumed), "relation", "built_in_run")
    )
    assert run_by_relation == {
        mart.name: 1 if mart in DIMENSIONS else 2 for mart in MARTS
    }
    expected_star = Star(sources, SETTINGS)
    for mart in MARTS:
        assert_same_rows(warehouse.read(mart), expected_star.relation(mart.name))

    all_mtimes = get_parquet_mtimes(warehouse.root)
    build.resume_build(sources, warehouse, checks=())
    assert get_parquet_mtimes(warehouse.root) == all_mtimes


def test_resume_raises_on_empty_warehouse(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        build.resume_build(make_sources(spark), warehouse)


def test_failed_quality_gate_preserves_last_valid_tables(spark, warehouse):
    assert (
        get_unsuccessful_statuses(
            build_gated(
                make_sources(spark, VALID_COMPLAINTS), warehouse, SETTINGS, ALL_CHECKS
            )
        )
        == {}
    )
    gated_tables = (tables.DIM_PRODUCT, tables.FCT_COMPLAINTS, *tables.REPORTS)
    mtimes_before = [
        get_parquet_mtimes(warehouse.path(table)) for table in gated_tables
    ]
    assert all(mtimes_before)
    assert get_parquet_mtimes(f"{warehouse.root}/fct_complaints") == mtimes_before[1]

    invalid_sources = make_sources(
        spark, [*VALID_COMPLAINTS, make_complaint(3, product="Novelty")]
    )
    status_df = build_gated(
        invalid_sources, warehouse, SETTINGS, GATE_POLICIES["tripwire"]
    )
    assert get_unsuccessful_statuses(status_df) == {
        t.name: "skipped" for t in gated_tables
    } | {"dim_product": "failed"}
    assert [
        get_parquet_mtimes(warehouse.path(table)) for table in gated_tables
    ] == mtimes_before
    assert warehouse.read(tables.DIM_COMPANY).count() == 3
    assert warehouse.read_draft(tables.DIM_PRODUCT).count() == 3
    failed_checks = rows(
        warehouse.read(GATE_REPORT).filter("status = 'fail'"), "subject", "failures"
    )
    assert failed_checks == [("display_order", 1), ("product_group", 1)]
    with pytest.raises(RuntimeError, match="bypass"):
        build.resume_build(invalid_sources, warehouse)


def test_ignores_checks_referencing_skipped_relations(spark, warehouse):
    sources = make_sources(
        spark,
        [*VALID_COMPLAINTS, make_complaint(3, state="ZZ")],
        jurisdictions=[*JURISDICTIONS, ("XD", "Delta", "Middle", "state", 1)],
    )
    assert get_unsuccessful_statuses(
        build_gated(sources, warehouse, SETTINGS, ALL_CHECKS)
    ) == {
        "jurisdictions": "failed",
        "dim_state": "skipped",
        "state_summary": "skipped",
    }


def test_quarantine_routes_each_fact_to_exactly_one_table(spark, warehouse):
    dirty_complaints = [
        make_complaint(2, "2024-03-16", outcome=None, state="ZZ"),
        make_complaint(3, state="NONE"),
    ]
    star = Star(make_sources(spark, [*VALID_COMPLAINTS, *dirty_complaints]), SETTINGS)
    quarantine.quarantine_facts(
        star.fct_complaints, star.dim_state, warehouse, SETTINGS.today
    )
    assert rows(warehouse.read(quarantine.PASSING_FACTS), "complaint_id") == [
        ("1",),
        ("3",),
    ]
    assert rows(
        warehouse.read(quarantine.QUARANTINED_FACTS), "complaint_id", "reasons"
    ) == [
        ("2", "repeated_id"),
        ("2", "repeated_id,future_date,unknown_state,no_relief_flag"),
    ]


def test_fact_table_is_not_published_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    original_draft = Warehouse.draft

    def write_truncated_draft(target, table, df):
        original_draft(
            target, table, df.limit(1) if table == tables.FCT_COMPLAINTS else df
        )

    monkeypatch.setattr(Warehouse, "draft", write_truncated_draft)
    for run_build in (build.build_warehouse, build_gated):
        with pytest.raises(RowCountMismatch, match="by -1 rows"):
            run_build(make_sources(spark, VALID_COMPLAINTS), warehouse, SETTINGS, ())
    assert not warehouse.has(tables.FCT_COMPLAINTS)


def test_audits_detect_duplicate_and_missing_rows_in_stored_tables(spark, warehouse):
    sources = make_sources(spark, VALID_COMPLAINTS)
    scope = audit.AuditScope(date(2024, 1, 1), ("Card", "Wire"))
    baseline_star = build.build_warehouse(sources, warehouse, SETTINGS, checks=())
    facts_df = baseline_star.relation("fct_complaints")
    products_df = baseline_star.relation("dim_product")

    def run_audits() -> tuple:
        star = build.open_warehouse(sources.raw_complaints, warehouse)
        verdict_df = audit.audit_verdict(star.relation, scope)
        audit_results = verdict_df, audit.audit_warehouse(
            star.relation, star.models, scope
        )
        counts = dict(
            rows(reconciliation.reconcile_row_counts(star.relation, SETTINGS))
        )
        failed_checks = (
            {row[0] for row in rows(df) if row[-1] == "fail"} for df in audit_results
        )
        return *failed_checks, counts["fact"] - counts["staged"]

    count_checks = {"complaints", "timely_ct"}
    assert run_audits() == (set(), set(), 0)
    warehouse.replace(tables.DIM_PRODUCT, products_df.union(products_df.limit(1)))
    assert run_audits() == (count_checks, count_checks, 1)
    baseline_star.rebuild(tables.DIM_PRODUCT)
    warehouse.replace(
        tables.FCT_COMPLAINTS, facts_df.filter("month(received_date) != 3")
    )
    assert run_audits() == (
        count_checks | {"companies"},
        count_checks | {"companies", "all_rows"},
        -1,
    )


def test_lookup_preview_writes_only_affected_tables_outside_production(
    spark, warehouse, tmp_path
):
    sources = make_sources(
        spark, [*VALID_COMPLAINTS, make_complaint(3, product="Novelty")]
    )
    production = build.build_warehouse(sources, warehouse, SETTINGS, checks=())
    mtimes_before = get_parquet_mtimes(warehouse.root)
    target = Warehouse(spark, str(tmp_path / "trial"))
    groups_df = make_sources(
        spark, groups=[*GROUPS, ("Novelty", "Cards", 2)]
    ).product_groups

    assert rows(
        preview_lookup_changes(production, target, {tables.PRODUCT_GROUPS: groups_df})
    ) == [
        ("company_scorecard", 3, 0, 0, 0),
        ("dim_product", 3, 1, 1, 0),
        ("fct_complaints", 3, 0, 0, 0),
        ("monthly_trends", 6, 1, 4, 0),
        ("state_summary", 8, 1, 5, 0),
    ]
    assert get_parquet_mtimes(warehouse.root) == mtimes_before
    assert not any(
        map(target.has, [tables.DIM_COMPANY, tables.DIM_DATE, tables.JURISDICTIONS])
    )
    with pytest.raises(ValueError, match="apart from production"):
        preview_lookup_changes(
            production, warehouse, {tables.PRODUCT_GROUPS: groups_df}
        )


def test_date_dimension_must_cover_received_dates_through_today(spark):
    star = Star(
        make_sources(spark, [*VALID_COMPLAINTS, make_complaint(3, "2030-01-01")]),
        SETTINGS,
    )
    validate_date_coverage(star.dim_date, star.stage_complaints, SETTINGS.today)
    with pytest.raises(CalendarGapError, match="2024-03-01"):
        validate_date_coverage(
            star.dim_date.limit(60), star.stage_complaints, SETTINGS.today
        )
