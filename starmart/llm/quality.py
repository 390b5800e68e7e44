"""Document quality scoring with a line-level conditional random field (CRF).

Each line is represented by its own shape features and those of the adjacent lines. There are no
lexical features, so one model works for all languages with space-delimited words.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm import crf, ragged
from starmart.llm.batches import Columns, with_computed_columns
from starmart.llm.rows import text_or_empty
from starmart.llm.training import Sample
from starmart.llm.words import WordSpans, mix64, split_on_whitespace, rolling_hashes

_TEXTS_PER_BATCH = 500


class LineFeatures(NamedTuple):
    """Features and sizes of the non-blank lines in a batch, with each text's line offset."""

    features: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: line feature weights and the transition cost between good and bad lines."""

    weights: np.ndarray
    switch_cost: float

    def __call__(self, texts: pa.Array) -> Columns:
        features, sizes, offsets = extract_line_features(texts)
        line_scores = crf.Posterior(
            features @ self.weights, offsets, self.switch_cost
        ).marginals
        weighted_sum, total_size = (
            ragged.reduce_rows(np.add, x, offsets) for x in (line_scores * sizes, sizes)
        )
        return [
            (weighted_sum / np.maximum(total_size, 1)).round(crf.DIGITS),
            ragged.to_lists(line_scores, offsets),
        ]


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``line_scores`` columns, both in [0, 1], computed over the full ``text``.

    ``line_scores`` holds each non-blank line's probability of being good, and ``score`` is their
    length-weighted mean. A null, empty or blank text has no lines and scores 0.
    """
    return with_computed_columns(
        docs_df, text_or_empty(), model, "score double, line_scores array<double>"
    )


def fit_quality(sample: Sample, penalty: float = 1.0) -> QualityModel:
    """Fit the model to documents labelled good (1) or bad (0).

    Each line inherits its document's label, unless a per-line logistic regression predicts the
    opposite with high confidence. The flipped labels let the CRF learn that quality can change
    within a document. If the sample is empty, the model scores every line 0.5.
    """
    batch_starts = range(0, max(len(sample.texts), 1), _TEXTS_PER_BATCH)
    batches = [
        extract_line_features(sample.texts[start : start + _TEXTS_PER_BATCH])
        for start in batch_starts
    ]
    features = np.vstack([batch.features for batch in batches])
    line_counts = np.concatenate([np.diff(batch.offsets) for batch in batches])
    labels = np.repeat(sample.labels, line_counts)

    # Whiten the features so that training converges in far fewer iterations.
    eigenvalues, eigenvectors = np.linalg.eigh(
        features.T @ features / max(len(features), 1)
    )
    whitening = eigenvectors / np.sqrt(eigenvalues + 1e-3)
    line_features = features[:, : features.shape[1] // 3]
    line_probs = crf.sigmoid(
        line_features @ crf.fit_logistic(line_features, labels, penalty)
    )
    labels = np.where(np.abs(line_probs - labels) > 0.95, ~labels, labels)

    features = features @ whitening
    penalties = np.full(features.shape[1], penalty)
    offsets = ragged.lengths_to_offsets(line_counts)
    weights, switch_cost = crf.fit(
        features.dot, features.T.dot, labels, offsets, penalties
    )
    return QualityModel(whitening @ weights, switch_cost)


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Concatenate each line's features with the previous and next line's (zeros if absent)."""
    words = split_on_whitespace(texts)
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_line_start[words.offsets] = True
    line_offsets = np.flatnonzero(is_line_start)
    text_offsets = np.searchsorted(line_offsets, words.offsets)

    features, sizes = _compute_shape_features(words, line_offsets)
    is_same_text = (np.diff(ragged.offsets_to_row_indices(text_offsets)) == 0)[:, None]
    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    prev_features[1:], next_features[:-1] = (
        features[:-1] * is_same_text,
        features[1:] * is_same_text,
    )
    return LineFeatures(
        np.hstack([features, prev_features, next_features]), sizes, text_offsets
    )


def _compute_shape_features(
    words: WordSpans, line_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's shape features and non-whitespace byte count, given its word offset."""
    data = words.data
    lengths = words.ends - words.starts
    n_words = np.diff(line_offsets)
    sizes = ragged.reduce_rows(np.add, lengths, line_offsets)
    byte_offsets = np.append(words.starts, len(data))[line_offsets]

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_offsets)) / sizes

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), line_offsets)) / n_words

    is_upper = data - np.uint8(ord("A")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    is_letter = is_upper | (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_symbol = (data > ord(" ")) & ~(is_letter | is_digit | is_period_or_comma)
    last_byte_indices = words.ends - 1
    hashes = words.hashes()
    features = [
        np.ones(len(sizes)),
        np.log(n_words) / 4,
        np.log(sizes / n_words),
        byte_fraction(is_upper),
        byte_fraction(is_digit),
        byte_fraction(is_symbol),
        word_fraction(~is_letter[words.starts]),
        word_fraction(is_symbol[last_byte_indices]),
        word_fraction(is_period_or_comma[last_byte_indices]),
        word_fraction((lengths <= 3) & is_letter[words.starts]),
        is_period_or_comma[last_byte_indices[line_offsets[1:] - 1]],
        *(word_fraction(mask) for mask in _flag_repetitions(hashes, words.offsets)),
    ]
    return np.column_stack(features), sizes


def _flag_repetitions(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of consecutive duplicate words and repeated trigram starts within each text."""
    text_indices = ragged.offsets_to_row_indices(offsets)
    is_repeated_word = np.zeros(len(hashes), bool)
    is_repeated_trigram = np.zeros(len(hashes), bool)
    is_repeated_word[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    # Pack positions into the low bits so that sorting groups equal trigrams, earliest first.
    position_bits = np.uint64(len(hashes).bit_length())
    positions = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_hashes = mix64(
        rolling_hashes(hashes, 3)[positions] + text_indices[positions].view(np.uint64)
    )
    sorted_keys = np.sort(trigram_hashes << position_bits | positions.view(np.uint64))
    duplicates = sorted_keys[1:][
        sorted_keys[1:] >> position_bits == sorted_keys[:-1] >> position_bits
    ]
    is_repeated_trigram[duplicates - (duplicates >> position_bits << position_bits)] = (
        True
    )
    return is_repeated_word, is_repeated_trigram
