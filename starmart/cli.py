"""Command-line interface. Each command returns 1 if any of its checks fail, and 0 otherwise."""

import argparse
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starmart.models.staging import stage_complaints
from starmart.plans import (
    backfill,
    build,
    gated_build,
    incremental,
    load,
    publish,
    snapshot,
)
from starmart.plans.stored_star import StoredStar
from starmart.plans.trial import preview_lookup_changes
from starmart.quality import audit, reconciliation
from starmart.quality.freshness import source_freshness
from starmart.quality.suite import GATE_POLICIES
from starmart.queries.registry import JOBS
from starmart.session import get_session
from starmart.settings import DEFAULT_START_DATE, Settings
from starmart.sources import tables
from starmart.sources.files import exists
from starmart.sources.inputs import DataFolder, Inputs
from starmart.sources.lookups import read_lookup
from starmart.sources.warehouse import Warehouse
from starmart.streaming.ingest import ingest_exports

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    return int(bool(args.run(spark, args)))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the raw table with the CSV exports in a folder."""
    target = _warehouse(spark, args)
    result = load.load_export(
        args.source, target, args.now, args.received_from, args.row_limit
    )
    print(f"loaded {result.rows_loaded:,} rows")


def _load_lookups(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the three lookup tables with the CSV files in a folder."""
    load.load_lookups(args.source, _warehouse(spark, args))


def _build(spark: SparkSession, args: Arguments) -> bool:
    """Rebuild the dimension, fact and report tables."""
    build_args = (
        _read_inputs(spark, args),
        _warehouse(spark, args),
        _build_settings(args),
    )
    if args.gate:
        return _show_and_detect_failures(
            gated_build.build_gated(*build_args, GATE_POLICIES[args.gate]),
            "status != 'ok'",
        )
    return _show_and_detect_failures(
        build.summarize_build(build.build_warehouse(*build_args))
    )


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Resume an interrupted build."""
    _show_and_detect_failures(
        build.summarize_runs(
            build.resume_build(_read_inputs(spark, args), _warehouse(spark, args))
        )
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Load the exports, then rebuild and validate the warehouse using its existing lookup tables."""
    target = _warehouse(spark, args)
    lookups = {table.name: target.read(table) for table in tables.LOOKUPS}
    star = build.refresh_from_export(
        args.source, lookups, target, _build_settings(args), args.now
    )
    _show_and_detect_failures(build.summarize_build(star))


def _check(spark: SparkSession, args: Arguments) -> bool:
    """Run the data quality checks on a built warehouse."""
    star = _open_built_warehouse(spark, args)
    return _show_and_detect_failures(
        star.warehouse.store(tables.QUALITY_REPORT, star.check()), "status = 'fail'"
    )


def _audit(spark: SparkSession, args: Arguments) -> bool:
    """Run a read-only audit of a built warehouse against its raw table."""
    star = _open_built_warehouse(spark, args)
    scope = audit.AuditScope(args.first_date, tuple(args.products))
    _show_and_detect_failures(
        reconciliation.reconcile_row_counts(star.relation, star.settings)
    )
    return _show_and_detect_failures(
        audit.audit_warehouse(star.relation, star.models, scope), "status = 'fail'"
    )


def _try_lookups(spark: SparkSession, args: Arguments) -> None:
    """Preview the effect of the edited lookup files in a folder by building a trial warehouse."""
    edited_lookups = {
        table: read_lookup(spark, args.source, table)
        for table in tables.LOOKUPS
        if exists(spark, f"{args.source}/{table.name}.csv")
    }
    _show_and_detect_failures(
        preview_lookup_changes(
            _open_built_warehouse(spark, args),
            Warehouse(spark, args.trial),
            edited_lookups,
        )
    )


def _freshness(spark: SparkSession, args: Arguments) -> bool:
    """Check source freshness based on the age of the latest load."""
    freshness_df = source_freshness(
        _read_inputs(spark, args).raw_complaints, [args.now]
    )
    return _show_and_detect_failures(freshness_df, "status = 'error'")


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet batch of raw rows into the current fact table and the complaint history."""
    schema = args.catalog_schema and f"{args.catalog_schema}_current"
    inputs = _read_inputs(spark, args)
    target = Warehouse(spark, f"{args.warehouse}/current", schema)
    batch = stage_complaints(_read_raw_complaints(spark, args.source), args.start_date)
    lookups = inputs.company_overrides, inputs.product_groups
    incremental.merge_into_fact(target, batch, args.batch_id, *lookups)
    snapshot.update_snapshot(target, batch, args.batch_id)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill months of the fact table from the raw table and a Parquet folder of later loads."""
    inputs = _read_inputs(spark, args)
    target = _warehouse(spark, args)
    all_loads = inputs.raw_complaints.unionByName(
        _read_raw_complaints(spark, args.source)
    )
    overrides = inputs.company_overrides
    staging_start = build.BuildRecord(target).settings.staging_start
    rebuilt_months = backfill.backfill_months(
        target, all_loads, overrides, *args.months, staging_start
    )
    _show_and_detect_failures(
        backfill.summarize_months(
            target.read(tables.FCT_COMPLAINTS, months=rebuilt_months), rebuilt_months
        )
    )


def _publish(spark: SparkSession, args: Arguments) -> bool:
    """Publish new versions of the stored reports."""
    target = _warehouse(spark, args)
    stored_reports = {table.name: target.read(table) for table in tables.REPORTS}
    reports = {
        schema: stored_reports[schema.report] for schema in publish.PUBLIC_REPORTS
    }
    return _show_and_detect_failures(
        publish.publish_reports(target, reports), "outcome = 'refused'"
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Watch a folder and append new export files to the raw table."""
    ingest_exports(
        args.source, _warehouse(spark, args), args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a registered job on a folder of Parquet tables."""
    result = JOBS[args.name](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_and_detect_failures(result)


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.catalog_schema)


def _read_inputs(spark: SparkSession, args: Arguments) -> Inputs:
    if args.data:
        return DataFolder(spark, args.data)
    source = Warehouse(spark, args.inputs) if args.inputs else _warehouse(spark, args)
    return build.read_warehouse_inputs(source)


def _open_built_warehouse(spark: SparkSession, args: Arguments) -> StoredStar:
    return build.open_warehouse(
        _read_inputs(spark, args).raw_complaints, _warehouse(spark, args)
    )


def _build_settings(args: Arguments) -> Settings:
    today = args.today or args.now.astimezone(timezone.utc).date()
    return Settings(today, args.start_date, args.lookback_days)


def _read_raw_complaints(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(tables.RAW_COMPLAINTS.schema).parquet(path)


def _show_and_detect_failures(
    result: DataFrame, failure_condition: str = "false"
) -> bool:
    result.show(100, truncate=60)
    return not result.filter(failure_condition).isEmpty()


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


_OPTIONS = {
    "source": {"help": "folder to read"},
    "warehouse": {"help": "folder that holds the tables"},
    "trial": {"help": "folder for the trial's tables"},
    "name": {"choices": JOBS, "metavar": "name", "help": "one of: %(choices)s"},
    "folder": {"help": "folder of <table>.parquet inputs"},
    "--catalog-schema": {
        "help": "also list the written tables in this schema of the catalog"
    },
    "--data": {
        "help": "take raw table and lookups from this folder of <table>.parquet inputs"
    },
    "--inputs": {"help": "take raw table and lookups from this other warehouse"},
    "--today": {"type": date.fromisoformat, "help": "last day of the calendar"},
    "--start-date": {"type": date.fromisoformat, "default": DEFAULT_START_DATE},
    "--lookback-days": {
        "type": int,
        "help": "stage only this many days, for development",
    },
    "--gate": {
        "choices": GATE_POLICIES,
        "help": "stop at failed checks under this policy",
    },
    "--received-from": {
        "type": date.fromisoformat,
        "help": "load no earlier complaints",
    },
    "--row-limit": {"type": int, "help": "load at most this many rows; 0 for all"},
    "--first-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "audit from this date",
    },
    "--products": {"nargs": "+", "required": True, "help": "audit these products"},
    "--batch-id": {"required": True, "help": "a name that no other batch has had"},
    "--months": {
        "type": _parse_month,
        "nargs": 2,
        "required": True,
        "help": "first and last, YYYY-MM",
    },
    "--interval": {
        "help": "such as '5 minutes'; without it, take what is there and stop"
    },
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
}
_TARGET_OPTIONS = ("warehouse", "--catalog-schema")
_INPUT_OPTIONS = ("--data", "--inputs")
_DATE_OPTIONS = ("--today", "--start-date", "--lookback-days")
_COMMANDS = {
    "load": (_load, "source", *_TARGET_OPTIONS, "--received-from", "--row-limit"),
    "load-lookups": (_load_lookups, "source", *_TARGET_OPTIONS),
    "build": (_build, *_TARGET_OPTIONS, *_INPUT_OPTIONS, *_DATE_OPTIONS, "--gate"),
    "resume": (_resume, *_TARGET_OPTIONS, *_INPUT_OPTIONS),
    "refresh": (_refresh, "source", *_TARGET_OPTIONS, *_DATE_OPTIONS),
    "check": (_check, *_TARGET_OPTIONS, *_INPUT_OPTIONS),
    "audit": (_audit, *_TARGET_OPTIONS, *_INPUT_OPTIONS, "--first-date", "--products"),
    "try-lookups": (_try_lookups, "source", *_TARGET_OPTIONS, "trial", *_INPUT_OPTIONS),
    "freshness": (_freshness, *_TARGET_OPTIONS, *_INPUT_OPTIONS),
    "merge": (
        _merge,
        "source",
        *_TARGET_OPTIONS,
        *_INPUT_OPTIONS,
        "--batch-id",
        "--start-date",
    ),
    "backfill": (_backfill, "source", *_TARGET_OPTIONS, *_INPUT_OPTIONS, "--months"),
    "publish": (_publish, *_TARGET_OPTIONS),
    "watch": (_watch, "source", *_TARGET_OPTIONS, "--interval"),
    "query": (_query, "name", "folder", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--now",
        type=_parse_timestamp,
        default=datetime.now(timezone.utc),
        help="the time to stamp loads with and to measure freshness at",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
