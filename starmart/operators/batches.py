"""Helpers for splitting a backlog into consecutive batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split all rows into ``num_batches`` disjoint batches of similar size, in timestamp order.

    Rows with the same timestamp share a batch. Rows with a null timestamp go in the last batch.
    """
    if num_batches == 1:
        return [df]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(
        F.percentile_approx(F.unix_micros(timestamp_col), quantiles, 100)
    ).first()[0]
    timestamp = F.col(timestamp_col)
    remaining = df
    batches = []
    for micros in boundaries or [0] * len(quantiles):
        boundary = F.timestamp_micros(F.lit(micros))
        batches.append(remaining.filter(timestamp <= boundary))
        remaining = df.filter((timestamp > boundary) | timestamp.isNull())
    return [*batches, remaining]


def split_off_earliest(
    df: DataFrame, timestamp_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows with the earliest timestamp and all remaining rows."""
    min_micros = df.agg(F.unix_micros(F.min(timestamp_col))).first()[0]
    is_earliest = F.col(timestamp_col).eqNullSafe(
        F.timestamp_micros(F.lit(min_micros or 0))
    )
    return df.filter(is_earliest), df.filter(~is_earliest)
