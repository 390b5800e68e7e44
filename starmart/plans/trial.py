"""Preview lookup changes in a trial warehouse before merging them into production."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.checks import Check
from starmart.operators.compare import count_row_changes
from starmart.operators.frames import union_with_label
from starmart.plans.stored_star import MARTS, StoredStar, get_downstream_relations
from starmart.quality.suite import ALL_CHECKS
from starmart.session import run_concurrently
from starmart.sources.files import qualify_path
from starmart.sources.tables import (
    FCT_COMPLAINTS,
    LOOKUPS,
    QUALITY_REPORT,
    REPORTS,
    Table,
)
from starmart.sources.warehouse import OverlayWarehouse, Warehouse


def preview_lookup_changes(
    production: StoredStar,
    target: Warehouse,
    edited_lookups: Mapping[Table, DataFrame],
    checks: Sequence[Check] = ALL_CHECKS,
) -> DataFrame:
    """Rebuild and check the marts downstream of ``edited_lookups``, and diff them against production.

    Only those lookups and their dependents are written to ``target``; everything else is read from
    production, which is never modified. Returns ``relation, row_count, added_rows, removed_rows,
    failed_checks`` for each rebuilt mart. A changed row counts as both added and removed.
    """
    spark, base = target.spark, production.warehouse
    if not edited_lookups or not edited_lookups.keys() <= set(LOOKUPS):
        raise ValueError("name at least one edited lookup, and nothing else")
    if qualify_path(spark, target.root) == qualify_path(spark, base.root) or (
        target.catalog_schema and target.catalog_schema == base.catalog_schema
    ):
        raise ValueError("a trial needs a target apart from production")
    affected = get_downstream_relations(table.name for table in edited_lookups)
    overlay_names = frozenset(
        {*affected, *(table.name for table in edited_lookups), QUALITY_REPORT.name}
    )
    overlay = OverlayWarehouse(
        spark, target.root, target.catalog_schema, base=base, own=overlay_names
    )
    overlay.replace_all(edited_lookups)

    trial = StoredStar(production.raw, overlay, production.settings)
    affected_marts = [mart for mart in MARTS if mart.name in affected]
    for is_report in (False, True):
        layer = (mart for mart in affected_marts if (mart in REPORTS) == is_report)
        run_concurrently(spark, (partial(trial.rebuild, mart) for mart in layer))
    affected_checks = [check for check in checks if check.relation in affected]
    report_df = overlay.store(QUALITY_REPORT, trial.check(affected_checks))

    def diff_mart(mart: Table) -> DataFrame:
        surrogate_keys = (
            ("company_key", "product_key") if mart == FCT_COMPLAINTS else ()
        )
        return count_row_changes(
            base.read(mart), overlay.read(mart), numbered=surrogate_keys
        )

    failures_df = report_df.groupBy("relation").agg(
        F.expr("count_if(status = 'fail') AS failed_checks")
    )
    changes = {mart.name: diff_mart(mart) for mart in affected_marts}
    return (
        union_with_label(changes, "relation")
        .join(failures_df, "relation", "left")
        .fillna(0, "failed_checks")
    )
