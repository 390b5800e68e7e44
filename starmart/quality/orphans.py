"""Detect orphaned foreign keys in the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_count
from starmart.operators.checks import RelationResolver
from starmart.operators.frames import union_with_label, union_all
from starmart.quality.suite import FACT_CHECKS, filter_checks_by_name


def find_orphan_keys(get_relation: RelationResolver) -> DataFrame:
    """Return foreign key values with no dimension row, and count the complaints each drops from reports.

    The fact table is scanned once for all keys, and matched to the dimensions in one aggregation.
    """
    fk_checks = filter_checks_by_name("relationships", FACT_CHECKS)
    dimension_keys = {
        check.subject: get_relation(check.parent).selectExpr(
            f"{check.parent_value} AS orphan_value", "true AS is_known"
        )
        for check in fk_checks
    }
    fact_keys_df = (
        get_relation("fct_complaints")
        .selectExpr(
            "received_date AS received",
            *(f"{c.value} AS {c.subject}" for c in fk_checks),
        )
        .unpivot("received", list(dimension_keys), "foreign_key", "orphan_value")
    )
    return (
        union_all([fact_keys_df, union_with_label(dimension_keys, "foreign_key")])
        .groupBy("foreign_key", "orphan_value")
        .agg(
            row_count("row_count"),
            F.expr("min(received) AS first_received"),
            F.expr("max(received) AS last_received"),
            F.expr("count(is_known) = 0 AND orphan_value IS NOT NULL AS is_orphan"),
        )
        .filter("is_orphan")
        .drop("is_orphan")
    )
