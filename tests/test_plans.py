"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest

from starmart.operators.checks import run_checks
from starmart.plans.backfill import get_latest_complaints_in_months
from starmart.plans.build import build_warehouse
from starmart.quality.suite import ALL_CHECKS, FACT_CHECKS
from starmart.queries.common import SETTINGS, load_star
from starmart.queries.registry import JOBS
from starmart.sources import scratch
from starmart.sources.inputs import DataFolder
from starmart.sources.tables import FCT_COMPLAINTS


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_fact_table_is_built_without_shuffling_complaints(spark, sample_dir, plan_of):
    operators = extract_operators(plan_of(load_star(spark, sample_dir).fct_complaints))
    assert [op for op in operators if op.endswith("Join")] == ["BroadcastHashJoin"]
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("BroadcastExchange")


def test_lookup_above_size_threshold_is_not_broadcast(spark, sample_dir, plan_of):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        assert "Broadcast" not in plan_of(load_star(spark, sample_dir).labelled_facts)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scorecard_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(load_star(spark, sample_dir).company_scorecard)
    assert "GreaterThanOrEqual(date_received,2025-08-0" in plan
    assert "company_public_response" not in plan


@pytest.mark.parametrize(
    "report", ["monthly_trends", "company_scorecard", "state_summary"]
)
def test_report_scans_complaints_once(spark, sample_dir, plan_of, report):
    assert (
        plan_of(load_star(spark, sample_dir).relation(report)).count(
            "raw_complaints.parquet"
        )
        == 1
    )


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_a_cluster(
    spark, monkeypatch
):
    assert scratch.scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "test")


def test_raw_staging_and_flag_checks_share_one_scan(spark, sample_dir, plan_of):
    relations = ("raw_complaints", "stage_complaints", "response_flags")
    checks = [check for check in ALL_CHECKS if check.relation in relations]
    plan = plan_of(load_star(spark, sample_dir).check(checks))
    assert plan.count("raw_complaints.parquet") == 1
    assert extract_operators(plan).count("Exchange") == 2


def test_latest_complaints_job_shuffles_once(spark, sample_dir, plan_of):
    assert (
        extract_operators(plan_of(JOBS["latest_complaints"](spark, sample_dir))).count(
            "Exchange"
        )
        == 1
    )


def test_backfill_pushes_down_date_filter(spark, sample_dir, plan_of):
    raw_df = DataFolder(spark, sample_dir).raw_complaints
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(
        get_latest_complaints_in_months(raw_df, [date(2026, 6, 1)], SETTINGS.start_date)
    )
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)\nReadSchema: .*zip_code", plan)
    assert re.search(r"LessThan\(date_received,2026-0[67]", pushed_filters)
