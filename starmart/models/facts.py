"""The complaints fact table.

Surrogate keys are hashes of the natural keys, so they are computed inline. This requires no
dimension joins or shuffle, and staged rows cannot be dropped or duplicated.
"""

from pyspark.sql import DataFrame

from starmart.models.companies import company_key, with_company_name
from starmart.models.products import product_key
from starmart.models.responses import with_response_flags
from starmart.sources.tables import FCT_COMPLAINTS

NAME_COLUMNS = ("company_name", "product", "sub_product")


def with_fact_columns(staged: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add response flags, the canonical company name and dimension keys to the staged rows."""
    enriched_df = with_company_name(with_response_flags(staged), overrides)
    return enriched_df.withColumns(
        {"company_key": company_key(), "product_key": product_key()}
    )


def fct_complaints(staged: DataFrame, overrides: DataFrame) -> DataFrame:
    """Build the complaints fact table, with one row per staged row."""
    return with_fact_columns(staged, overrides).selectExpr(*FCT_COMPLAINTS.columns)


def with_dimension_names(
    fact: DataFrame, companies: DataFrame, products: DataFrame
) -> DataFrame:
    """Left-join the company and product dimensions to add their name columns to the fact table."""
    return (
        fact.join(
            companies.select("company_key", "company_name"), "company_key", "left"
        )
        .join(
            products.select("product_key", "product", "sub_product"),
            "product_key",
            "left",
        )
        .selectExpr(*fact.columns, *NAME_COLUMNS)
    )
