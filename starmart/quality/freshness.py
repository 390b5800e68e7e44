"""Source freshness check for the raw table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import hours_between


def source_freshness(
    raw_df: DataFrame,
    check_times: Sequence[datetime],
    warn_after_hours: float = 26,
    error_after_hours: float = 72,
    lookback: timedelta = timedelta(days=400),
) -> DataFrame:
    """Return the age and status of the latest load at each of the timezone-aware ``check_times``.

    Only complaints received within ``lookback`` are read, to avoid a full table scan. The default
    warning threshold gives a daily load a two-hour grace period. No recent complaints is an error.
    """
    received = F.col("date_received")

    def build_freshness_struct(check_time: datetime) -> Column:
        max_loaded_at = F.max(
            F.when(received >= check_time - lookback, F.col("loaded_at"))
        )
        return F.struct(
            F.lit(check_time).alias("checked_at"),
            max_loaded_at.alias("newest_loaded_at"),
        )

    age = F.col("age_hours")
    status = (
        F.when(age.isNull() | (age > error_after_hours), "error")
        .when(age > warn_after_hours, "warn")
        .otherwise("pass")
    )
    return (
        raw_df.filter(received >= min(check_times) - lookback)
        .agg(F.array(*map(build_freshness_struct, check_times)).alias("readings"))
        .select(F.inline("readings"))
        .withColumn("age_hours", hours_between("newest_loaded_at", "checked_at"))
        .withColumn("status", status)
    )
