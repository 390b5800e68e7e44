"""Vectorized word splitting, hashing and per-word caching for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmart.llm import ragged

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 48


class WordSpans(NamedTuple):
    """Word byte ranges in ``data``. ``bounds`` delimits texts in bytes, ``offsets`` in words."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``, vectorized in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes ^= lengths.view(np.uint64) * _MULTIPLIER
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD, 8):
        remaining = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a Karp-Rabin hash of each window of ``width`` values, indexed by start position."""
    windows, size = hashes, 1
    for bit in f"{width:b}"[1:]:
        windows = (
            windows[:-size] * np.uint64(pow(int(_MULTIPLIER), size, 1 << 64))
            + windows[size:]
        )
        size *= 2
        if bit == "1":
            windows = windows[:-1] * _MULTIPLIER + hashes[size:]
            size = size + 1
    return mix64(windows)


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts into word spans on ASCII whitespace."""
    data, bounds = ragged.from_binaries(texts)
    return _mask_to_word_spans(data, bounds, (data != 32) & (data - np.uint8(9) > 4))


def count_whitespace_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, as defined by :func:`split_on_whitespace`."""
    return np.diff(split_on_whitespace(texts).offsets)


def find_alphanumeric_words(texts: pa.Array) -> WordSpans:
    """Find runs of Unicode letters, digits and combining marks."""
    data, bounds = ragged.from_binaries(texts)
    return _mask_to_word_spans(data, bounds, _alphanumeric_mask(data))


def alphanumeric_words_to_strings(words: WordSpans) -> pa.Array:
    """Convert the spans from :func:`find_alphanumeric_words` to a string array."""
    offsets = ragged.lengths_to_offsets(words.ends - words.starts)
    return ragged.to_binaries(words.data[_alphanumeric_mask(words.data)], offsets).view(
        pa.string()
    )


def _mask_to_word_spans(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    before = np.concatenate([[False], word_mask])
    after = np.concatenate([word_mask, [False]])
    is_start, is_end = after > before, before > after
    is_start[bounds], is_end[bounds] = after[bounds], before[bounds]
    starts = np.flatnonzero(is_start)
    return WordSpans(
        data, bounds, starts, np.flatnonzero(is_end), np.searchsorted(starts, bounds)
    )


def _alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    mask = ((data | np.uint8(32)) - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    encoded = data[non_ascii_idx]
    offsets = np.append(np.flatnonzero(encoded >= 0xC0), len(encoded))
    characters = pc.dictionary_encode(
        ragged.to_binaries(encoded, offsets).view(pa.string())
    )
    is_alnum = pc.match_substring_regex(characters.dictionary, r"[\pL\pN\pM]")
    is_alnum = is_alnum.to_numpy(zero_copy_only=False)[characters.indices.to_numpy()]
    mask[non_ascii_idx[offsets[0] :]] = np.repeat(is_alnum, np.diff(offsets))
    return mask


class WordCache:
    """Caches per-word results of ``compute``, calling it only on cache misses.

    Lookups use a direct-mapped hash table and compare the full word, so memory is bounded and a
    collision costs only a recomputation. The cache is cleared when it exceeds ``max_bytes``.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = self._values = self._places = None

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(words)
        unique_words = encoded.dictionary
        if len(unique_words) == 0:
            return self._compute(unique_words)
        if (
            self._words is None
            or self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._words, self._values = unique_words[:1], self._compute(
                unique_words[:1]
            )
            self._places = np.zeros(1 << 22, np.int32)
        data, offsets = ragged.from_binaries(unique_words)
        slots = hash_slices(data, offsets[:-1], offsets[1:]) >> np.uint64(42)
        cache_idx = self._places[slots]
        is_miss = pc.not_equal(self._words.take(cache_idx), unique_words)
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        if len(misses):
            new_words = unique_words.take(misses)
            self._values = pa.concat_arrays([self._values, self._compute(new_words)])
            cache_idx[misses] = self._places[slots[misses]] = len(
                self._words
            ) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(cache_idx).take(encoded.indices)
