"""Approximate aggregation and sampling jobs."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import estimates
from starmart.plans.dev_sample import store_dev_sample
from starmart.queries.common import create_temp_warehouse, load_star


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches per month and group, then estimate distinct companies and ZIP codes."""
    sketches = estimates.build_hll_sketches(load_star(spark, data_dir).labelled_facts)
    return estimates.estimate_distinct_counts(
        create_temp_warehouse(spark).store(estimates.DISTINCT_COUNT_SKETCHES, sketches)
    )


def approx_routing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the routing delay per company and channel."""
    return estimates.routing_delay_percentiles(load_star(spark, data_dir).company_facts)


def approx_heavy_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (company, issue) pairs that account for at least 0.5% of all complaints."""
    return estimates.find_frequent_issues(load_star(spark, data_dir).company_facts)


def dev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deterministic 10% sample of complaints for development builds."""
    sample = store_dev_sample(
        load_star(spark, data_dir).stage_complaints, create_temp_warehouse(spark)
    )
    return sample.select("complaint_id", "received_date", "product", "company_name_raw")
