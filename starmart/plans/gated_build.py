"""Build with quality gates: a failed check blocks everything downstream of the failing relation.

Tables follow the write-audit-publish pattern. Each is written once as a draft, validated, and
promoted only if it passes; a failed draft can be inspected with :meth:`Warehouse.read_draft`.
Readers keep the last valid copy of any failed or skipped table, and ``gate_report`` records why.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from starmart.models.staging import STAGING_VIEW
from starmart.models.star import Star
from starmart.operators.checks import Check, run_checks
from starmart.operators.frames import create_literal_df
from starmart.plans.build import BuildRecord, register_staging_view, store_lookup
from starmart.plans.stored_star import (
    LINEAGE,
    MARTS,
    STORED_TABLES,
    validate_fact_row_count,
    get_relation_sizes,
    build_report,
    with_name_counts,
)
from starmart.session import run_concurrently
from starmart.settings import Settings
from starmart.sources.inputs import Inputs
from starmart.sources.tables import (
    FCT_COMPLAINTS,
    LOOKUPS,
    QUALITY_REPORT,
    REPORTS,
    Table,
)
from starmart.sources.warehouse import Warehouse

OK, FAILED, SKIPPED = "ok", "failed", "skipped"

GATE_REPORT = Table("gate_report", QUALITY_REPORT.columns)


def build_gated(
    inputs: Inputs, warehouse: Warehouse, settings: Settings, blocking: Sequence[Check]
) -> DataFrame:
    """Build every relation with no upstream failure. Returns ``relation, status, row_count``."""
    spark = warehouse.spark
    build = _GatedBuild(inputs, warehouse, settings)
    status, results = {}, []
    for layer in LINEAGE:
        for name, parents in layer.items():
            status[name] = (
                OK if all(status[parent] == OK for parent in parents) else SKIPPED
            )
        ready = {name for name in layer if status[name] == OK}
        checks = [
            c
            for c in blocking
            if c.relation in ready and status.get(c.parent) != SKIPPED
        ]
        results += build.draft_and_check(ready, checks)
        status |= {
            result.relation: FAILED for result in results if result.status == "fail"
        }
        run_concurrently(
            spark,
            (partial(build.release, name) for name in ready if status[name] == OK),
        )
    warehouse.replace(
        GATE_REPORT, create_literal_df(spark, results, GATE_REPORT.schema)
    )

    status_df = create_literal_df(
        spark, status.items(), "relation string, status string"
    )
    sizes_df = get_relation_sizes(
        build.relation, [name for name in status if status[name] != SKIPPED]
    )
    return status_df.join(sizes_df.drop("complaint_total"), "relation", "left")


class _GatedBuild:
    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, settings: Settings
    ) -> None:
        self._star = Star(inputs, settings)
        self._warehouse = warehouse
        self._record = BuildRecord.begin(warehouse, settings, is_gated=True)
        self._run = self._record.begin_run()
        self._written: dict[str, DataFrame] = {}

    def relation(self, name: str) -> DataFrame:
        """Return the relation as written by this build, or compute it if not yet written."""
        if name in self._written:
            return self._written[name]
        if STORED_TABLES.get(name) in REPORTS:
            return build_report(
                STORED_TABLES[name], self._warehouse, self._star.settings
            )
        return self._star.relation(name)

    def draft_and_check(
        self, names: Collection[str], checks: Sequence[Check]
    ) -> list[Row]:
        """Write drafts of the named mart tables, run the checks and return their results."""

        def write_draft(mart: Table) -> None:
            self._warehouse.draft(mart, self.relation(mart.name))
            self._written[mart.name] = self._warehouse.read_draft(mart)
            if mart == FCT_COMPLAINTS:
                validate_fact_row_count(self._star, self._written[mart.name])

        run_concurrently(
            self._warehouse.spark,
            (partial(write_draft, m) for m in MARTS if m.name in names),
        )
        return run_checks(self.relation, checks).collect() if checks else []

    def release(self, name: str) -> None:
        """Make a validated relation visible to readers and downstream relations."""
        if name == STAGING_VIEW:
            register_staging_view(self._star, self._warehouse)
            self._star = with_name_counts(self._star)
        elif table := STORED_TABLES.get(name):
            if table in LOOKUPS:
                store_lookup(self._star.inputs, self._warehouse, table)
            else:
                self._warehouse.promote(table)
            self._record.finish(table, self._run)
