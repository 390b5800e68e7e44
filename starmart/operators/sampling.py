"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BITS = 53


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each key with probability ``fraction`` and return all rows for the sampled keys.

    Selection uses a hash of the key and seed, so reruns, task retries and new rows never change
    whether a key is sampled, and increasing ``fraction`` only adds keys.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"chance must lie between 0 and 1, not {fraction}")
    key_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), key), 64 - _HASH_BITS
    )
    return df.filter(key_hash < int(fraction * 2**_HASH_BITS))
