"""Jobs that build the star schema's relations and its three reports individually."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.models.calendar import validate_date_coverage
from starmart.models.facts import with_dimension_names
from starmart.models.staging import STAGING_VIEW
from starmart.models.star import Star
from starmart.plans.stored_star import validate_fact_row_count, with_name_counts
from starmart.queries.common import TODAY, create_temp_warehouse, load_star
from starmart.session import run_concurrently
from starmart.sources import tables

_KEYED_DIMENSIONS = (tables.DIM_COMPANY, tables.DIM_PRODUCT)


def stage_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned feed and register it as the temp view ``stage_complaints``."""
    staged = load_star(spark, data_dir).stage_complaints
    staged.createOrReplaceTempView(STAGING_VIEW)
    return staged


def response_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's timeliness, relief, response bucket and routing delay in days."""
    return load_star(spark, data_dir).response_flags


def canonical_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw company name in the complaints to its canonical display name."""
    return load_star(spark, data_dir).canonical_company_names


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company dimension, with a stable key and a variant count for each name."""
    return _stored(spark, data_dir, tables.DIM_COMPANY)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension, with a stable key and dashboard group per observed pair."""
    return _stored(spark, data_dir, tables.DIM_PRODUCT)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and validate that it covers every complaint's received date."""
    dates = _stored(spark, data_dir, tables.DIM_DATE)
    validate_date_coverage(dates, load_star(spark, data_dir).stage_complaints, TODAY)
    return dates


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the jurisdiction dimension, flagging rows with no population for per-capita rates."""
    return _stored(spark, data_dir, tables.DIM_STATE)


def fct_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, validate its row count against staging, and join dimension names."""
    star = load_star(spark, data_dir)
    warehouse = create_temp_warehouse(spark)

    def store_dimensions() -> Star:
        star_with_counts = with_name_counts(star)
        warehouse.replace_all(
            {
                table: star_with_counts.relation(table.name)
                for table in _KEYED_DIMENSIONS
            }
        )
        return star_with_counts

    store_fact = partial(warehouse.store, tables.FCT_COMPLAINTS, star.fct_complaints)
    fact, star_with_counts = run_concurrently(spark, [store_fact, store_dimensions])
    validate_fact_row_count(star_with_counts, fact)
    return with_dimension_names(fact, *map(warehouse.read, _KEYED_DIMENSIONS))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complaint counts and response rates per month and product group, including zeros."""
    return _stored(spark, data_dir, tables.MONTHLY_TRENDS)


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each company's trailing 365-day complaint count, response rates and median delay."""
    return _stored(spark, data_dir, tables.COMPANY_SCORECARD)


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complaint counts, per-capita rates and response metrics per jurisdiction and group."""
    return _stored(spark, data_dir, tables.STATE_SUMMARY)


def _stored(spark: SparkSession, data_dir: str, table: tables.Table) -> DataFrame:
    return create_temp_warehouse(spark).store(
        table, load_star(spark, data_dir).relation(table.name)
    )
