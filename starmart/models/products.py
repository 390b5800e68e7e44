"""Product dimension and the mapping of products to dashboard groups."""

from pyspark.sql import Column, DataFrame

from starmart.functions.keys import surrogate_key
from starmart.sources.tables import DIM_PRODUCT, PRODUCT_GROUPS


def with_product_group(df: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Add ``product_group`` and ``display_order``, both null for unmapped products."""
    return df.join(
        product_groups.selectExpr(*PRODUCT_GROUPS.columns), "product", "left"
    )


def product_key() -> Column:
    """Return the surrogate key of ``product`` and ``sub_product``; null if ``product`` is null."""
    return surrogate_key("product", "sub_product")


def dim_product(staged: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Build the product dimension, with one row per distinct product and sub-product.

    Unmapped products are kept with a null group so that a data quality check catches them.
    """
    products = (
        staged.filter("product IS NOT NULL").select("product", "sub_product").distinct()
    )
    keyed = with_product_group(products, product_groups).withColumn(
        "product_key", product_key()
    )
    return keyed.select(*DIM_PRODUCT.columns)
