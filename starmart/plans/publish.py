"""Publish reports under versioned schemas that the dashboard can rely on.

Each version is a data contract covering columns, types, nullability and grain. Adding columns is
backward compatible; any other change is breaking and requires a new version number. Every
publication creates a new edition in its own directory, which becomes visible only after it is
written and validated. Older editions and versions remain readable.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Row

from starmart.functions.text import sql_string
from starmart.operators.checks import (
    RelationResolver,
    not_null,
    run_checks,
    unique_combination,
)
from starmart.operators.frames import create_literal_df, union_all
from starmart.session import run_concurrently
from starmart.sources import tables
from starmart.sources.files import CommitLog
from starmart.sources.parquet import conform_to_schema
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

_OUTCOME_SCHEMA = (
    "report string, version int, outcome string, edition int, reason string"
)


class PublicationRefused(ValueError):
    """Raised when publishing would violate the report's data contract."""


@dataclass(frozen=True, eq=False)
class ReportSchema:
    """The data contract for one version of a report."""

    report: str
    version: int
    columns: dict[str, str]
    key: Sequence[str]
    required: Sequence[str]

    def breaks(self, previous: "ReportSchema") -> list[str]:
        """List the breaking changes from ``previous``; empty if backward compatible."""
        reasons = _find_schema_mismatches(previous.columns, self.columns)
        newly_nullable = (set(previous.required) - set(self.required)) & set(
            self.columns
        )
        reasons += [f"{name} may now be null" for name in sorted(newly_nullable)]
        if set(self.key) != set(previous.key):
            reasons.append(f"the grain is no longer {', '.join(previous.key)}")
        return reasons


def _make_v1_schema(
    table: Table, key: Sequence[str], required: Sequence[str]
) -> ReportSchema:
    return ReportSchema(
        table.name, 1, table.columns, key, (*required, "complaint_count")
    )


PUBLIC_REPORTS = (
    _make_v1_schema(
        tables.MONTHLY_TRENDS,
        key=("month_start_date", "product_group", "display_order"),
        required=("month_start_date", "year_month"),
    ),
    _make_v1_schema(
        tables.COMPANY_SCORECARD,
        key=("company_key",),
        required=("company_key", "company_name", "timely_response_rate", "relief_rate"),
    ),
    _make_v1_schema(
        tables.STATE_SUMMARY,
        key=("state_code", "product_group", "display_order"),
        required=(
            "state_code",
            "state_name",
            "jurisdiction_type",
            *tables.BUCKET_COUNT_COLUMNS,
        ),
    ),
)

# Lossless type widenings allowed when publishing a column.
_TYPE_WIDENINGS = {"int": ("bigint", "double")}


def publish(warehouse: Warehouse, schema: ReportSchema, report_df: DataFrame) -> int:
    """Publish ``report_df`` as the version's next edition and return the edition number.

    Raises :class:`PublicationRefused`, without affecting readers, if the schema is incompatible
    with the version's latest edition or the data violates the schema's constraints.
    """
    edition_log = _get_edition_log(warehouse, schema.report, schema.version)
    latest_edition = edition_log.last_number("edition")
    if latest_edition:
        _raise_if_refused(
            schema.breaks(ReportSchema(**edition_log.get(f"edition-{latest_edition}")))
        )
    elif schema.version != 1:
        previous_log = _get_edition_log(warehouse, schema.report, schema.version - 1)
        _raise_if_refused(
            []
            if previous_log.has("edition-1")
            else ["versions are numbered from 1, without gaps"]
        )
    _raise_if_refused(_find_schema_mismatches(schema.columns, dict(report_df.dtypes)))

    written_df = warehouse.area("published").store(
        _edition_table(schema, latest_edition + 1), report_df
    )
    checks = [
        *unique_combination(schema.report, *schema.key),
        *not_null(schema.report, *schema.required),
    ]
    failed_checks = (
        run_checks(lambda _: written_df, checks).filter("status = 'fail'").collect()
    )
    _raise_if_refused(
        sorted(
            f"{check.check_name} fails on {check.subject}" for check in failed_checks
        )
    )
    edition_log.put(f"edition-{latest_edition + 1}", asdict(schema))
    return latest_edition + 1


def publish_reports(
    warehouse: Warehouse, reports: Mapping[ReportSchema, DataFrame]
) -> DataFrame:
    """Publish reports concurrently and return each outcome. A refusal blocks only that report."""

    def try_publish(schema: ReportSchema, report_df: DataFrame) -> tuple:
        try:
            outcome = "published", publish(warehouse, schema, report_df), None
        except PublicationRefused as error:
            outcome = "refused", None, str(error)
        return schema.report, schema.version, *outcome

    outcomes = run_concurrently(
        warehouse.spark, (partial(try_publish, *item) for item in reports.items())
    )
    return create_literal_df(warehouse.spark, outcomes, _OUTCOME_SCHEMA)


def publish_submissions(
    warehouse: Warehouse, submissions_df: DataFrame, resolve_relation: RelationResolver
) -> DataFrame:
    """Publish the schemas submitted by report owners in revision order, and return each outcome.

    A submission selects columns of a report, in any order, and may widen their types. Submissions
    are written by hand, and are processed sequentially because each depends on the previous ones.
    """
    outcomes = []
    for submission in submissions_df.orderBy("revision_id").toLocalIterator():
        try:
            schema = _build_submission_schema(submission)
            report_df = conform_to_schema(
                Table(schema.report, schema.columns), resolve_relation(schema.report)
            )
            outcome = "published", publish(warehouse, schema, report_df), None
        except PublicationRefused as error:
            outcome = "refused", None, str(error)
        outcomes.append(
            (submission.revision_id, submission.report, submission.version, *outcome)
        )
    return create_literal_df(
        warehouse.spark, outcomes, f"revision_id bigint, {_OUTCOME_SCHEMA}"
    )


def read_published(
    warehouse: Warehouse, report: str, version: int, edition: int | None = None
) -> DataFrame:
    """Read the given schema version of a report, defaulting to its latest edition."""
    edition_log = _get_edition_log(warehouse, report, version)
    edition = edition or edition_log.last_number("edition")
    record = edition_log.get(f"edition-{edition}")
    if record is None:
        raise FileNotFoundError(
            f"no such edition of {report} version {version} was published"
        )
    return warehouse.area("published").read(
        _edition_table(ReportSchema(**record), edition)
    )


def list_published_editions(warehouse: Warehouse, reports: Sequence[str]) -> DataFrame:
    """List every published edition of the reports with its columns and row count."""
    edition_dfs = []
    for report in reports:
        for version in count(1):
            latest_edition = _get_edition_log(warehouse, report, version).last_number(
                "edition"
            )
            if latest_edition == 0:
                break
            for edition in range(1, latest_edition + 1):
                report_df = read_published(warehouse, report, version, edition)
                columns = ", ".join(
                    f"{name} {dtype}" for name, dtype in report_df.dtypes
                )
                labels = (
                    f"{sql_string(report)}, {version}, {edition}, {sql_string(columns)}"
                )
                edition_dfs.append(
                    report_df.selectExpr(f"struct({labels}, count(*)) AS edition")
                )
    summary_df = union_all(edition_dfs).select("edition.*")
    return summary_df.toDF("report", "version", "edition", "columns", "row_count")


def _build_submission_schema(submission: Row) -> ReportSchema:
    base_schema = next(
        (s for s in PUBLIC_REPORTS if s.report == submission.report), None
    )
    _raise_if_refused([] if base_schema else ["there is no such report"])
    column_specs = [
        column or (None, None, None) for column in submission.declared_columns
    ]
    names = [name for name, _, _ in column_specs]
    _raise_if_refused(
        sorted({f"{name} is listed twice" for name in names if names.count(name) > 1})
    )
    _raise_if_refused(
        [
            f"{name} is not fully declared"
            for name, *rest in column_specs
            if None in (name, *rest)
        ]
    )
    columns = {name: dtype for name, dtype, _ in column_specs}
    widened_columns = {
        n: t
        for n, t in columns.items()
        if t in _TYPE_WIDENINGS.get(base_schema.columns.get(n), ())
    }
    _raise_if_refused(
        _find_schema_mismatches(columns, base_schema.columns | widened_columns)
    )
    _raise_if_refused(
        [
            f"{name} is part of the grain"
            for name in base_schema.key
            if name not in columns
        ]
    )
    required = [name for name, _, is_required in column_specs if is_required]
    return ReportSchema(
        base_schema.report, submission.version, columns, base_schema.key, required
    )


def _get_edition_log(warehouse: Warehouse, report: str, version: int) -> CommitLog:
    return warehouse.ledger(f"published/{report}/v{version}")


def _edition_table(schema: ReportSchema, edition: int) -> Table:
    return Table(f"{schema.report}/v{schema.version}/edition-{edition}", schema.columns)


def _find_schema_mismatches(
    expected: Mapping[str, str], actual: Mapping[str, str]
) -> list[str]:
    return [
        (
            f"{name} is {actual[name]}, not {dtype}"
            if name in actual
            else f"{name} is missing"
        )
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]


def _raise_if_refused(reasons: Sequence[str]) -> None:
    if reasons:
        raise PublicationRefused("; ".join(reasons))
