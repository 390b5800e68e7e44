"""Suggesting a dashboard group for unmapped products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_count, sum_columns
from starmart.models.products import with_product_group
from starmart.sources.scratch import materialize


def suggest_product_groups(staged: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Suggest a group for each unmapped product by cosine similarity of their issue counts.

    Product names are not compared, since a renamed or misspelt product keeps the same issues.
    """
    counts = (
        staged.filter("product IS NOT NULL")
        .groupBy("product", "issue")
        .agg(row_count("n"))
    )
    counts = materialize(with_product_group(counts, product_groups), "issue-profiles")
    unmapped = counts.filter("product_group IS NULL").select("product", "issue", "n")
    mapped = counts.filter("product_group IS NOT NULL")
    group_profiles = mapped.groupBy("product_group", "issue").agg(*sum_columns("n"))

    l2_norm = "sqrt(sum(CAST(n AS DECIMAL(16)) * n) FILTER (WHERE issue IS NOT NULL))"
    products = unmapped.groupBy("product").agg(
        F.sum("n").alias("complaint_count"), F.expr(f"{l2_norm} AS product_length")
    )
    group_norms = group_profiles.groupBy("product_group").agg(
        F.expr(f"{l2_norm} AS group_length")
    )
    dot_products = (
        unmapped.join(group_profiles.withColumnRenamed("n", "group_n"), "issue")
        .groupBy("product", "product_group")
        .agg(F.expr("sum(CAST(n AS DECIMAL(16)) * group_n) AS overlap"))
        .join(group_norms, "product_group")
    )
    # Rank on twelve decimals, since equal similarities may differ by floating-point error.
    best_match = F.expr(
        "min(struct(-round(similarity, 12), product_group, similarity)) AS best"
    )
    return (
        products.join(dot_products, "product", "left")
        .selectExpr("*", "overlap / (product_length * group_length) AS similarity")
        .groupBy("product", "complaint_count")
        .agg(best_match)
        .selectExpr(
            "product",
            "complaint_count",
            "best.product_group AS suggested_group",
            "best.similarity",
        )
    )
