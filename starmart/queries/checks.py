"""Jobs that run data quality checks and help diagnose failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import utc_midnight
from starmart.operators.checks import find_failing_values
from starmart.plans.build import build_warehouse, open_warehouse
from starmart.plans.quarantine import QUARANTINED_FACTS, quarantine_facts
from starmart.plans.stored_star import with_name_counts
from starmart.quality import freshness, lookup_review, orphans, profiles, repeats, suite
from starmart.queries.common import SETTINGS, TODAY, create_temp_warehouse, load_star
from starmart.sources.inputs import DataFolder

FRESHNESS_CHECK_TIMES = tuple(
    utc_midnight(TODAY + timedelta(days=n)) for n in (1, 2, 3, 4)
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, then run all declared checks on the stored tables."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    build_warehouse(inputs, warehouse, SETTINGS, checks=())
    return open_warehouse(inputs.raw_complaints, warehouse).check(suite.ALL_CHECKS)


def checks_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw feed and the staging layer, before any stored table is rebuilt."""
    return load_star(spark, data_dir).check(suite.STAGING_CHECKS)


def checks_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three lookup tables, including for duplicate or unused overrides."""
    return load_star(spark, data_dir).check(suite.LOOKUP_CHECKS)


def checks_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the keys, grain and required columns of the four dimensions."""
    return with_name_counts(load_star(spark, data_dir)).check(suite.DIMENSION_CHECKS)


def checks_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table's grain, required columns, response buckets and foreign keys."""
    return with_name_counts(load_star(spark, data_dir)).check(suite.FACT_CHECKS)


def checks_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the grain and required columns of the three reports."""
    return load_star(spark, data_dir).check(suite.REPORT_CHECKS)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw table's freshness at each of the next four midnights, assuming no new loads."""
    raw_df = DataFolder(spark, data_dir).raw_complaints
    return freshness.source_freshness(raw_df, FRESHNESS_CHECK_TIMES)


def fact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid fact rows separately, and return the invalid rows with failure reasons."""
    star = load_star(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    quarantine_facts(star.fct_complaints, star.dim_state, warehouse, TODAY)
    return warehouse.read(QUARANTINED_FACTS).select(
        "complaint_id", "received_date", "reasons"
    )


def repeated_complaint_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids with multiple raw rows, distinguishing exact duplicates from conflicts."""
    return repeats.find_duplicate_complaint_ids(
        DataFolder(spark, data_dir).raw_complaints
    )


def repeated_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaints filed under multiple ids on the same day, which inflate a company's count."""
    return repeats.find_duplicate_filings(load_star(spark, data_dir).stage_complaints)


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail an ``accepted_values`` check, with their frequencies."""
    checks = suite.filter_checks_by_name("accepted_values")
    invalid_df = find_failing_values(load_star(spark, data_dir).relation, checks)
    return invalid_df.drop("check_name").withColumnRenamed("value", "bad_value")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's foreign key values that have no dimension row, with complaint counts."""
    return orphans.find_orphan_keys(load_star(spark, data_dir).relation)


def override_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company override's matches, and flag conflicting, duplicate or unused entries."""
    star = load_star(spark, data_dir)
    return lookup_review.review_overrides(
        star.stage_complaints, star.inputs.company_overrides
    )


def unmapped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, renamed or misspelt products that are missing from the product group lookup."""
    star = load_star(spark, data_dir)
    return lookup_review.find_unmapped_products(
        star.stage_complaints, star.inputs.product_groups
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's string columns to find sentinel values, padding and missing data."""
    return profiles.profile_columns(DataFolder(spark, data_dir).raw_complaints)


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the last 90 days and the preceding year."""
    start_date = SETTINGS.days_ago(profiles.RECENT_DAYS + profiles.BASELINE_DAYS)
    star = load_star(spark, data_dir).since(start_date)
    return profiles.distribution_drift(star.stage_complaints, TODAY)
