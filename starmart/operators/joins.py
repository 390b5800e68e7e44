"""Null-safe and salted joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    renamed = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    conditions = [left[key].eqNullSafe(renamed[f"right_{key}"]) for key in keys]
    return left.join(renamed, conditions).drop(*(f"right_{key}" for key in keys))


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, num_salts: int = 1024
) -> DataFrame:
    """Left join to a lookup with one row per key, salting to spread skewed keys across tasks.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation. Lookup rows are replicated only for the salts in use, so rare keys add no extra
    cost. ``df`` is read twice.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(*df.columns), F.lit(num_salts)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")
