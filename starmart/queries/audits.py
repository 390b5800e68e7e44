"""Jobs that reconcile the star schema and its reports with the raw feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.checks import RelationResolver
from starmart.plans.build import build_warehouse
from starmart.plans.stored_star import with_name_counts
from starmart.quality import audit, reconciliation
from starmart.queries.common import SETTINGS, create_temp_warehouse, load_star
from starmart.sources.inputs import DataFolder

AUDITED_PRODUCTS = ("Credit file", "Home loan", "Everyday account")
LEGACY_SCOPE = audit.AuditScope(SETTINGS.days_ago(90), AUDITED_PRODUCTS)
AUDIT_SCOPE = audit.AuditScope(date(2026, 5, 6), AUDITED_PRODUCTS)


def legacy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy 90-day scorecard for three products directly from the uncleaned raw table."""
    return audit.legacy_scorecard(
        DataFolder(spark, data_dir).raw_complaints, LEGACY_SCOPE
    )


def audit_star_vs_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four audit metrics between the raw feed and the star schema."""
    return audit.audit_totals(_get_audit_relation_finder(spark, data_dir), AUDIT_SCOPE)


def audit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass/fail status for each audit metric."""
    return audit.audit_verdict(_get_audit_relation_finder(spark, data_dir), AUDIT_SCOPE)


def audit_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies whose raw and star totals differ."""
    return audit.audit_by_company(
        _get_audit_relation_finder(spark, data_dir), AUDIT_SCOPE
    )


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and reconcile raw row counts with its stored fact table and reports."""
    star = build_warehouse(
        DataFolder(spark, data_dir), create_temp_warehouse(spark), SETTINGS, checks=()
    )
    return reconciliation.reconcile_row_counts(star.relation, SETTINGS)


def bucket_partition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the state summary's six response bucket counts sum to its totals."""
    return reconciliation.check_bucket_totals(load_star(spark, data_dir).state_summary)


def _get_audit_relation_finder(spark: SparkSession, data_dir: str) -> RelationResolver:
    return with_name_counts(
        load_star(spark, data_dir).since(AUDIT_SCOPE.first_date)
    ).relation
