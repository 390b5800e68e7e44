"""Helpers for joining results back to large rows while avoiding unnecessary shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def row_key() -> Column:
    """Return a join key that distinguishes documents even when IDs are null or duplicated.

    Identical rows share a key.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(df: DataFrame, most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has no more than ``most`` rows.

    Expects a narrow, materialized DataFrame and triggers a count. Above the limit, a join shuffles
    both sides.
    """
    return F.broadcast(df) if df.count() <= most else df


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter ``df`` with a ``"semi"`` or ``"anti"`` join of ``key`` to single-column ``keys_df``."""
    key_name = unique_column_name(df, "key")
    return df.join(keys_df.toDF(key_name), key == F.col(key_name), how)
