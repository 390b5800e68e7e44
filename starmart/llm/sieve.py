"""A Bloom filter for pruning most rows during a scan, before an exact join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 1 << 15
_MAX_BUCKETS = 4095
_BITS_PER_KEY = 64
_PROBE_SHIFTS = (0, 29)


@dataclass(frozen=True)
class BloomFilter:
    """Approximate set membership with occasional false positives but no false negatives."""

    bits: np.ndarray

    def admitted(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the 64-bit keys that the filter might contain."""
        keys = keys.view(np.uint64)
        first_shift, second_shift = _PROBE_SHIFTS
        candidates = np.flatnonzero(self._is_set(keys >> np.uint64(first_shift)))
        return candidates[self._is_set(keys[candidates] >> np.uint64(second_shift))]

    def _is_set(self, probes: np.ndarray) -> np.ndarray:
        bit_indices = probes.astype(np.uint32) % np.uint32(8 * len(self.bits))
        return (
            self.bits[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)
        ) & 1 == 1


def broadcast_bloom_filter(keys_df: DataFrame) -> Broadcast:
    """Build and broadcast a :class:`BloomFilter` from a single materialized column of hashes.

    The filter is capped at 16 MiB, so very large key sets produce more false positives, which the
    downstream join must discard.
    """
    n_buckets = min(keys_df.count() * _BITS_PER_KEY // _BUCKET_BITS + 16, _MAX_BUCKETS)
    probes = [
        F.shiftrightunsigned(keys_df[0], shift).bitwiseAND(0xFFFFFFFF)
        % (n_buckets * _BUCKET_BITS)
        for shift in _PROBE_SHIFTS
    ]
    bitmaps_df = (
        keys_df.select(F.explode(F.array(*probes)).alias("place"))
        .groupBy(F.expr(f"place DIV {_BUCKET_BITS}"))
        .agg(F.bitmap_construct_agg(F.col("place") % _BUCKET_BITS))
    )
    bits = np.zeros((n_buckets, _BUCKET_BITS // 8), np.uint8)
    for bucket, bitmap in bitmaps_df.collect():
        bits[bucket] = np.frombuffer(bitmap, np.uint8)
    return keys_df.sparkSession.sparkContext.broadcast(BloomFilter(bits.ravel()))
