"""Detect duplicate complaints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_count, sum_columns
from starmart.sources.scratch import materialize
from starmart.sources.tables import RAW_COMPLAINTS

DUPLICATE_FILING_KEY = (
    "received_date",
    "company_name_raw",
    "product",
    "sub_product",
    "issue",
    "zip_code",
)


def find_duplicate_complaint_ids(raw_df: DataFrame) -> DataFrame:
    """Return ids with multiple raw rows, flagging whether the rows conflict or are exact duplicates."""
    non_null_id_df = raw_df.filter("complaint_id IS NOT NULL")
    return (
        _find_duplicate_candidates(
            non_null_id_df, ["complaint_id"], having="count(*) > 1"
        )
        .groupBy(*RAW_COMPLAINTS.columns)
        .agg(row_count("row_count"))
        .groupBy("complaint_id")
        .agg(*sum_columns("row_count"), row_count("distinct_rows"))
        .filter("row_count > 1")
        .selectExpr("*", "distinct_rows > 1 AS is_conflict")
    )


def find_duplicate_filings(staged_df: DataFrame) -> DataFrame:
    """Return complaints filed under multiple ids on the same day, with the lowest id of each group."""
    numeric_id_df = staged_df.withColumn("id", F.col("complaint_id").cast("bigint"))
    return (
        _find_duplicate_candidates(
            numeric_id_df, DUPLICATE_FILING_KEY, having="min(id) < max(id)"
        )
        .groupBy(*DUPLICATE_FILING_KEY, "id")
        .agg(row_count("row_count"))
        .groupBy(*DUPLICATE_FILING_KEY)
        .agg(
            *sum_columns("row_count"),
            row_count("id_count"),
            F.expr("CAST(min(id) AS STRING) AS first_complaint_id"),
        )
        .filter("id_count > 1")
    )


def _find_duplicate_candidates(
    df: DataFrame, key_columns: Sequence[str], having: str
) -> DataFrame:
    """Group by a hash of ``key_columns`` and return the rows whose group satisfies ``having``.

    Duplicates are rare, so few rows are left to compare in full. Hash collisions only add candidates.
    """
    hashed_df = df.withColumn("fingerprint", F.xxhash64(*key_columns))
    groups_df = hashed_df.groupBy("fingerprint").agg(F.expr(having).alias("is_suspect"))
    candidate_hashes_df = materialize(groups_df.filter("is_suspect"), "suspects")
    return hashed_df.join(candidate_hashes_df, "fingerprint", "left_semi")
