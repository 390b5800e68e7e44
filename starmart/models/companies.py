"""Map raw company names from the source feed to canonical display names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.functions.measures import row_count


def deduplicate_overrides(overrides: DataFrame) -> DataFrame:
    """Return one ``canonical_name`` per ``upper_variant``.

    Overrides are maintained manually and can contain duplicates or conflicts. Taking the minimum
    name makes the join key unique, so the join cannot fan out complaint rows.
    """
    return (
        overrides.filter("variant_name IS NOT NULL AND canonical_name IS NOT NULL")
        .groupBy(F.expr("upper(variant_name) AS upper_variant"))
        .agg(F.expr("min(canonical_name) AS canonical_name"))
    )


def with_company_name(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add ``company_name`` from the matching override, falling back to ``company_name_raw``.

    Matching is case-insensitive, and overrides are not applied recursively.
    """
    join_condition = F.expr("upper(company_name_raw) = upper_variant")
    return (
        df.join(deduplicate_overrides(overrides), join_condition, "left")
        .withColumn(
            "company_name", F.expr("coalesce(canonical_name, company_name_raw)")
        )
        .drop("upper_variant", "canonical_name")
    )


def count_spellings(staged: DataFrame) -> DataFrame:
    """Return the ``complaint_count`` for each non-null ``company_name_raw``."""
    non_null_df = staged.filter("company_name_raw IS NOT NULL")
    return non_null_df.groupBy("company_name_raw").agg(row_count("complaint_count"))


def canonical_company_names(staged: DataFrame, overrides: DataFrame) -> DataFrame:
    """Map each distinct raw company name in the complaints to its canonical name."""
    return with_company_name(count_spellings(staged).drop("complaint_count"), overrides)


def company_key() -> Column:
    """Return the surrogate key for ``company_name``, or null if the name is missing."""
    return surrogate_key("company_name")


def dim_company(name_mapping: DataFrame) -> DataFrame:
    """Build the company dimension: one row per canonical name, with its key and variant count."""
    companies = name_mapping.groupBy("company_name").agg(
        row_count("name_variant_count")
    )
    return companies.select(company_key().alias("company_key"), "*")
