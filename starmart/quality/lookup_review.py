"""Review reports for lookup table maintainers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_count, sum_columns
from starmart.models.companies import count_spellings


def review_overrides(staged_df: DataFrame, overrides_df: DataFrame) -> DataFrame:
    """Count the complaints each override matches, and flag conflicting, duplicate or unused entries."""
    normalized_df = overrides_df.filter("variant_name IS NOT NULL").selectExpr(
        "variant_name", "canonical_name", "upper(variant_name) AS alike"
    )
    variant_groups_df = normalized_df.groupBy("alike").agg(
        F.expr("collect_set(variant_name) AS variants"),
        row_count("alike_entries"),
        F.expr("CAST(size(collect_set(canonical_name)) AS BIGINT) AS distinct_targets"),
    )
    status = (
        F.when(F.expr("distinct_targets > 1"), "conflict")
        .when(F.expr("alike_entries > 1"), "repeated")
        .when(F.expr("alike_matches = 0"), "unused")
        .when(F.expr("exact_matches = 0"), "other_case_only")
        .otherwise("ok")
    )
    return (
        variant_groups_df.withColumn("variant_name", F.explode("variants"))
        .join(
            count_spellings(staged_df),
            F.expr("alike = upper(company_name_raw)"),
            "left",
        )
        .groupBy("variant_name", "alike_entries", "distinct_targets")
        .agg(
            F.expr(
                "sum(if(company_name_raw = variant_name, complaint_count, 0)) AS exact_matches"
            ),
            F.expr("coalesce(sum(complaint_count), 0) AS alike_matches"),
        )
        .withColumn("status", status)
    )


def find_unmapped_products(
    staged_df: DataFrame, product_groups_df: DataFrame
) -> DataFrame:
    """Return products missing from the product group lookup, with complaint counts and date ranges."""
    return (
        staged_df.filter("product IS NOT NULL")
        .join(product_groups_df, "product", "left_anti")
        .groupBy("product", "sub_product")
        .agg(
            row_count("complaint_count"),
            F.expr("min(received_date) AS first_received"),
            F.expr("max(received_date) AS last_received"),
        )
        .groupBy("product")
        .agg(
            *sum_columns("complaint_count"),
            row_count("dimension_rows"),
            F.expr("min(first_received) AS first_received"),
            F.expr("max(last_received) AS last_received"),
        )
    )
