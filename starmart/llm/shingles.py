"""Word shingle sets, encoded as 63-bit tokens that sort rarest first.

A token's high bits encode the shingle's corpus frequency, the next bits its inverted length (long
words tend to be rare), and the low 52 bits its hash. The ordering doesn't affect similarities, but
it keeps boilerplate and common phrases out of each set's prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import ragged
from starmart.llm.batches import Columns, map_batches
from starmart.llm.rows import text_or_empty
from starmart.llm.words import split_on_whitespace, rolling_hashes

_SKETCH_SLOTS = 1 << 20
_HASH_BITS = 52
_LENGTH_BITS = 6
_COMMONNESS_BITS = 5
_HASH_MASK = (1 << _HASH_BITS) - 1
_MAX_LENGTH = (1 << _LENGTH_BITS) - 1


@dataclass(frozen=True)
class Shingler:
    """Converts texts to shingle sets. ``commonness`` is a fixed-size, hash-indexed frequency sketch."""

    width: int
    commonness: np.ndarray

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct tokens in ascending order, along with the row offsets."""
        tokens, offsets = _hash_shingles(texts, self.width)
        tokens |= (
            self.commonness[tokens & _SKETCH_SLOTS - 1].astype(np.int64)
            << _HASH_BITS + _LENGTH_BITS
        )
        return _to_sorted_sets(tokens, offsets)


def fit_shingler(docs_df: DataFrame, width: int) -> Shingler:
    """Build a :class:`Shingler` with a shingle frequency sketch computed over all of ``docs_df``.

    Within each batch, a shingle is counted only from the third text that contains it, so the many
    unique shingles and duplicate pairs don't dominate the sketch.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        repeats = np.zeros(_SKETCH_SLOTS, np.int64)
        for batch in batches:
            tokens = np.sort(_to_sorted_sets(*_hash_shingles(batch["text"], width))[0])
            np.add.at(
                repeats, tokens[2:][tokens[2:] == tokens[:-2]] & _SKETCH_SLOTS - 1, 1
            )
        yield [np.flatnonzero(repeats), repeats[repeats > 0]]

    texts_df = docs_df.select(text_or_empty().alias("text"))
    counts_df = map_batches(texts_df, count_repeats, "slot int, repeats bigint")
    slots, repeats = counts_df.groupBy("slot").agg(F.sum("repeats")).toArrow().columns
    sketch = np.zeros(_SKETCH_SLOTS, np.uint8)
    frequency_levels = np.log2(repeats.to_numpy()) // 2 + 1
    sketch[slots.to_numpy()] = np.minimum(frequency_levels, (1 << _COMMONNESS_BITS) - 1)
    return Shingler(width, sketch)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed length and hash bits of every shingle, along with the row offsets.

    A text with at least one but fewer than ``width`` words is padded to a single shingle.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    pad_positions = np.repeat(words.offsets[1:], padding)
    hashes = rolling_hashes(np.insert(words.hashes(), pad_positions, 0), width).view(
        np.int64
    )
    byte_offsets = ragged.lengths_to_offsets(
        np.insert(words.ends - words.starts, pad_positions, 0)
    )
    inverted_lengths = np.maximum(
        _MAX_LENGTH - (byte_offsets[width:] - byte_offsets[:-width]), 0
    )

    n_shingles = np.maximum(n_words + padding - width + 1, 0)
    positions = ragged.concat_ranges(
        ragged.lengths_to_offsets(n_words + padding)[:-1], n_shingles
    )
    return (inverted_lengths << _HASH_BITS | hashes & _HASH_MASK)[
        positions
    ], ragged.lengths_to_offsets(n_shingles)


def _to_sorted_sets(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return tokens[unique_indices], np.searchsorted(unique_indices, offsets)
