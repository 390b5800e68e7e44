"""Metrics from sketches and other summaries whose size does not grow with complaint volume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.measures import row_count, sum_columns
from starmart.operators.ranking import discrete_percentiles
from starmart.sources.tables import Table, columns_of_type

DISTINCT_COUNT_SKETCHES = Table(
    "reach_sketches",
    {
        "month_start_date": "date",
        "product_group": "string",
        "complaint_count": "bigint",
        **columns_of_type("binary", "companies", "zip_codes"),
    },
)

# 2^14 registers: at most about 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_SKETCH_MERGE_GROUPS = 256


def build_hll_sketches(facts: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of companies and ZIP codes per month and product group."""
    return (
        facts.filter("product_group IS NOT NULL")
        .groupBy(
            month_start("received_date").alias("month_start_date"), "product_group"
        )
        .agg(
            row_count("complaint_count"),
            F.hll_sketch_agg("company_name", _HLL_LG_CONFIG_K).alias("companies"),
            F.hll_sketch_agg("zip_code", _HLL_LG_CONFIG_K).alias("zip_codes"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies and ZIP codes, cubed by month and group. Null marks a total."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("companies", "zip_codes")
    )
    cube = sketches.cube("month_start_date", "product_group")
    return cube.agg(*sum_columns("complaint_count"), *estimates)


def routing_delay_percentiles(facts: DataFrame) -> DataFrame:
    """Return the p50, p90, p99 and maximum routing delay per company and channel."""
    return discrete_percentiles(
        facts.filter("company_name IS NOT NULL"),
        ["company_name", "submission_channel"],
        "days_to_company",
        {"max_days": 100, "p50_days": 50, "p90_days": 90, "p99_days": 99},
    ).withColumnRenamed("value_count", "delay_count")


def find_frequent_issues(
    facts: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the (company, issue) pairs that account for at least ``min_share`` of all complaints.

    Uses frequent-items sketches in a single pass, without shuffling the pairs. With n counters, a
    sketch's error is at most 3.5 / n of the row count, regardless of row order. The sketch is sized
    for half of ``error`` and the threshold is lowered by the other half, so no heavy hitter is
    missed and no pair below ``min_share - error`` is returned.
    """
    num_counters = math.ceil(3.5 / (error / 2))
    threshold = min_share - error / 2
    pairs = facts.filter("company_name IS NOT NULL AND issue IS NOT NULL").selectExpr(
        "concat(length(company_name), ':', company_name, issue) AS pair",
        f"pmod(spark_partition_id(), {_SKETCH_MERGE_GROUPS}) AS merger",
    )
    # Merge in two stages so that no single task receives a sketch from every input split.
    partial_sketches = pairs.groupBy("merger").agg(
        row_count("total_rows"),
        F.expr(f"approx_top_k_accumulate(pair, {num_counters}) AS sketch"),
    )
    combine_sql = f"approx_top_k_combine(sketch, {num_counters})"
    top_pairs = F.expr(
        f"approx_top_k_estimate({combine_sql}, {math.ceil(2 / threshold)}) AS leaders"
    )
    # Group by a constant: a global aggregate would evaluate the sketch even on empty input.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(*sum_columns("total_rows"), top_pairs)
        .selectExpr("total_rows", "inline(leaders) AS (pair, approx_count)")
        .filter(F.col("approx_count") >= F.col("total_rows") * threshold)
        .selectExpr("*", "split(pair, ':', 2) AS parts")
        .selectExpr(
            "left(parts[1], CAST(parts[0] AS INT)) AS company_name",
            "substr(parts[1], CAST(parts[0] AS INT) + 1) AS issue",
            "approx_count",
            "total_rows",
        )
    )
