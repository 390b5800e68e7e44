"""Entity resolution jobs for company names."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import names
from starmart.queries.common import load_star


def company_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of company names that differ only by case, punctuation or one typo."""
    star = load_star(spark, data_dir)
    return names.company_variant_pairs(
        star.stage_complaints, star.inputs.company_overrides
    )


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company name variants and propose a canonical name for each cluster."""
    star = load_star(spark, data_dir)
    return names.company_name_clusters(
        star.stage_complaints, star.inputs.company_overrides
    )


def override_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained overrides to a final name for each variant, flagging cycles."""
    star = load_star(spark, data_dir)
    return names.resolve_override_chains(
        star.stage_complaints, star.inputs.company_overrides
    )
