"""Read and rebuild the star schema stored in a warehouse, and define its table lineage."""

import threading
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_count, sum_columns
from starmart.models import reports
from starmart.models.star import Star
from starmart.operators.checks import Check, RelationResolver, run_checks
from starmart.operators.compare import require_same_row_count
from starmart.operators.frames import create_literal_df, union_with_label, union_all
from starmart.quality.suite import ALL_CHECKS
from starmart.settings import Settings
from starmart.sources import tables
from starmart.sources.inputs import Sources
from starmart.sources.scratch import materialize
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

DIMENSIONS = (tables.DIM_COMPANY, tables.DIM_PRODUCT, tables.DIM_DATE, tables.DIM_STATE)
MARTS = (*DIMENSIONS, tables.FCT_COMPLAINTS, *tables.REPORTS)
STORED_TABLES = {table.name: table for table in (*tables.LOOKUPS, *MARTS)}

# Maps each relation to its upstream dependencies. A layer comes after everything its relations or
# their checks reference, which is why the overrides cannot come before staging.
LINEAGE = (
    {"raw_complaints": (), "product_groups": (), "jurisdictions": (), "dim_date": ()},
    {
        "stage_complaints": ("raw_complaints",),
        "company_overrides": (),
        "dim_state": ("jurisdictions",),
    },
    {
        "dim_company": ("stage_complaints", "company_overrides"),
        "dim_product": ("stage_complaints", "product_groups"),
    },
    {"fct_complaints": ("stage_complaints", "dim_company", "dim_product")},
    {
        "monthly_trends": ("fct_complaints", "dim_product", "dim_date"),
        "company_scorecard": ("fct_complaints", "dim_company"),
        "state_summary": ("fct_complaints", "dim_product", "dim_state"),
    },
)

_NAME_COUNT_DEPENDENTS = ("canonical_company_names", "dim_company", "dim_product")


class StoredStar:
    """A raw feed and the warehouse built from it.

    Tables are opened lazily on first access, so access a table only after it has been written.
    """

    def __init__(
        self, raw_df: DataFrame, warehouse: Warehouse, settings: Settings
    ) -> None:
        self.raw = raw_df
        self.warehouse = warehouse
        self.settings = settings
        self._opened: dict[str, DataFrame] = {}
        self._counted: Star | None = None
        self._counting = threading.Lock()

    def relation(self, name: str) -> DataFrame:
        """Return a stored table, or compute a relation that is not persisted, such as staging."""
        if name not in STORED_TABLES:
            return self._model(name)
        if name not in self._opened:
            self._opened[name] = self.warehouse.read(STORED_TABLES[name])
        return self._opened[name]

    def rebuild(self, table: Table) -> None:
        """Overwrite a dimension, fact or report table whose upstream tables are already stored.

        The fact table is promoted only if its row count matches staging.
        """
        if table in tables.REPORTS:
            self.warehouse.draft(
                table, build_report(table, self.warehouse, self.settings)
            )
        else:
            self.warehouse.draft(table.rescanning(), self._model(table.name))
        written_df = self.warehouse.read_draft(table)
        if table == tables.FCT_COMPLAINTS:
            validate_fact_row_count(self.counted_models(), written_df)
        self.warehouse.promote(table)
        self._opened[table.name] = written_df

    def check(self, checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
        """Run checks on the stored data without rebuilding anything."""
        return run_checks(self.relation, checks, self.models.staging_chain)

    @cached_property
    def models(self) -> Star:
        """The star schema models computed from the raw feed and the stored lookup tables."""
        lookups = {table.name: self.relation(table.name) for table in tables.LOOKUPS}
        return Star(Sources(self.raw, **lookups), self.settings)

    def counted_models(self) -> Star:
        """Return :attr:`models` with its name counts, materialized only once across threads."""
        with self._counting:
            if self._counted is None:
                self._counted = with_name_counts(self.models)
            return self._counted

    def _model(self, name: str) -> DataFrame:
        return (
            self.counted_models() if name in _NAME_COUNT_DEPENDENTS else self.models
        ).relation(name)


def with_name_counts(star: Star) -> Star:
    """Return a copy of ``star`` with its name counts materialized in a single scan.

    The company and product dimensions are both derived from this small aggregate.
    """
    grouped = star.stage_complaints.groupBy(
        "company_name_raw", "product", "sub_product"
    )
    return replace(
        star, name_counts=materialize(grouped.agg(row_count("staged_rows")), "names")
    )


def validate_fact_row_count(star: Star, fact_df: DataFrame) -> None:
    """Raise if the fact row count differs from the staging total, summed from the name counts."""
    require_same_row_count(
        star.name_counts, fact_df, tables.FCT_COMPLAINTS.name, "staged_rows"
    )


def get_downstream_relations(relations: Iterable[str]) -> set[str]:
    """Return the relations that depend on the given ones, directly or transitively."""
    reachable = set(roots := frozenset(relations))
    for layer in LINEAGE:
        reachable |= {
            name for name, parents in layer.items() if reachable.intersection(parents)
        }
    return reachable - roots


def build_report(report: Table, warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Build one of the three reports from the warehouse's fact and dimension tables."""
    if report == tables.COMPANY_SCORECARD:
        period_df = warehouse.read(
            tables.FCT_COMPLAINTS, since=settings.scorecard_start
        )
        return reports.company_scorecard(period_df, warehouse.read(tables.DIM_COMPANY))
    products_df = warehouse.read(tables.DIM_PRODUCT)
    fact_df = warehouse.read(tables.FCT_COMPLAINTS).join(products_df, "product_key")
    if report == tables.STATE_SUMMARY:
        return reports.state_summary(fact_df, warehouse.read(tables.DIM_STATE))
    return reports.monthly_trends(
        reports.count_monthly_responses(fact_df), warehouse.read(tables.DIM_DATE)
    )


def get_relation_sizes(
    resolve_relation: RelationResolver, names: Iterable[str]
) -> DataFrame:
    """Return each relation's ``row_count`` and, for reports, the ``complaint_total``."""
    report_flags = {name: STORED_TABLES.get(name) in tables.REPORTS for name in names}
    count_dfs = {
        name: resolve_relation(name).selectExpr(
            "1L AS row_count",
            f"{'complaint_count' if is_report else 'NULL'} AS complaint_total",
        )
        for name, is_report in report_flags.items()
    }
    combined_df = union_with_label(count_dfs, "relation")
    defaults_df = create_literal_df(
        combined_df.sparkSession,
        [(name, 0 if is_report else None) for name, is_report in report_flags.items()],
        "relation string, complaint_total bigint",
    )
    return (
        union_all([combined_df, defaults_df])
        .groupBy("relation")
        .agg(
            *sum_columns("row_count"), F.sum("complaint_total").alias("complaint_total")
        )
    )
