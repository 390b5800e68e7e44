"""Test that streaming results are unaffected by out-of-order rows and replayed batches."""

import os
from datetime import date

import pytest

from starmart.plans.incremental import read_current_fact
from starmart.queries.common import stage_raw
from starmart.queries.plain_sql import load_plain_sql
from starmart.sources.tables import RAW_COMPLAINTS
from starmart.sources.upsert import KeyedTable
from starmart.streaming import counts, runner, scorecard, surges
from starmart.streaming.replay import replay
from tests.builders import make_complaint, make_sources
from tests.comparison import rows
from tests.effort import effort
from tests.faults import INJECTED_FAILURE_MESSAGE


def run_with_crashes(module, batches, start_query):
    """Replay the batches, failing the job between each write and its checkpoint commit."""
    spark = batches[0].sparkSession

    def start_failing_job(stream_df, warehouse, name, write_batch, *args, **kwargs):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        return runner.start_job(
            stream_df, warehouse, name, write_and_fail, *args, **kwargs
        )

    def crash_and_restart(input_dir):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match=INJECTED_FAILURE_MESSAGE
        ):
            patch.setattr(module, "start_job", start_failing_job)
            start_query(runner.read_feed(spark, input_dir)).awaitTermination()
        return start_query(runner.read_feed(spark, input_dir))

    replay(batches, crash_and_restart)


def test_late_complaints_create_update_and_retract_alerts(spark, warehouse):
    def make_complaints(count: int, company: str, received: str) -> list[tuple]:
        return [make_complaint(1, received, company=company)] * count

    on_time = [
        row
        for name in ("Kept", "Changed", "Gone")
        for row in make_complaints(10, name, "2024-03-10")
    ]
    on_time += [
        *make_complaints(9, "Raised", "2024-03-10"),
        *make_complaints(10, "Too early", "2020-02-03"),
    ]
    late = [
        *make_complaints(10, "Kept", "2024-02-04"),
        *make_complaints(9, "Changed", "2024-03-03"),
        *make_complaints(5, "Gone", "2024-02-05"),
        *make_complaints(5, "Gone", "2024-03-03"),
        *make_complaints(1, "Raised", "2024-03-04"),
    ]
    overrides_df = make_sources(spark).company_overrides
    batches = [make_sources(spark, batch).raw_complaints for batch in (on_time, late)]
    run_with_crashes(
        surges,
        batches,
        lambda raw_df: surges.monitor_surges(
            stage_raw(raw_df), warehouse, overrides_df
        ),
    )
    assert rows(warehouse.read(surges.SURGE_ALERTS)) == [
        ("Changed", date(2024, 3, 10), 10, 9),
        ("Kept", date(2024, 2, 4), 10, 0),
        ("Kept", date(2024, 3, 10), 10, 0),
        ("Raised", date(2024, 3, 10), 10, 0),
    ]


def test_alerts_are_updated_without_broadcasting_per_company_dates(spark, warehouse):
    sources = make_sources(spark, [make_complaint(1)])
    companies_df = spark.range(20_000).selectExpr(
        "'Firm ' || greatest(id, 9) AS company"
    )
    raw_df = sources.raw_complaints.drop("company").crossJoin(companies_df)

    def start_query(input_dir):
        staged_df = stage_raw(runner.read_feed(spark, input_dir))
        return surges.monitor_surges(staged_df, warehouse, sources.company_overrides)

    with effort(spark) as metrics:
        replay([raw_df], start_query)
    assert rows(warehouse.read(surges.SURGE_ALERTS)) == [
        ("Firm 9", date(2024, 1, 15), 10, 0)
    ]
    assert metrics["largest_result"] < 1_000_000


def test_superseded_state_does_not_accumulate_across_batches(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    overrides_df = make_sources(spark).company_overrides
    versions = [
        make_complaint(1, company=f"Firm {n}", loaded=f"2024-03-{n}")
        for n in range(10, 19)
    ]
    make_sources(spark, versions).raw_complaints.write.option(
        "maxRecordsPerFile", 1
    ).parquet(input_dir)
    reader = runner.create_file_stream_reader(spark, RAW_COMPLAINTS.schema).option(
        "maxFilesPerTrigger", 1
    )
    query = scorecard.maintain_scorecard(
        stage_raw(reader.parquet(input_dir)), warehouse, overrides_df
    )
    query.awaitTermination()

    assert query.lastProgress["batchId"] == len(versions) - 1
    assert rows(warehouse.read(scorecard.LIVE_SCORECARD), "company_name") == [
        ("Firm 18",)
    ]
    state = KeyedTable(warehouse.area("state"), scorecard.CONTRIBUTIONS, "complaint_id")
    assert sum(part.rows for part in state.parts()) < state.parts_per_compaction


def test_reset_checkpoint_is_rejected_to_prevent_double_counting(
    spark, warehouse, monkeypatch
):
    sources = make_sources(spark, [make_complaint(1)])

    def start_query(input_dir):
        staged_df = stage_raw(runner.read_feed(spark, input_dir))
        return counts.count_daily_volume(staged_df, warehouse, sources.product_groups)

    replay([sources.raw_complaints], start_query)
    monkeypatch.setattr(
        runner, "checkpoint_folder", lambda *_: f"{warehouse.root}/another"
    )
    with pytest.raises(Exception, match="under another checkpoint"):
        replay([sources.raw_complaints], start_query)
    assert rows(warehouse.read(counts.DAILY_COUNTS), "complaint_count") == [(1,)]
