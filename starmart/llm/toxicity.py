"""Toxic span tagging and document scoring with a conditional random field (CRF).

Tokens are lowercased alphanumeric runs. A token's features are the word, its prefixes and its
stems, where a stem is a prefix followed by at most a short suffix. Prefixes and stems let the model
generalize to other forms of a word.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import crf, ragged
from starmart.llm.batches import Columns, with_computed_columns
from starmart.llm.rows import text_or_empty, unique_column_name
from starmart.llm.training import Sample
from starmart.llm.words import (
    WordSpans,
    mix64,
    alphanumeric_words_to_strings,
    find_alphanumeric_words,
    hash_slices,
)

THRESHOLD = 0.3

_PREFIX_LENGTHS = range(3, 9)
_MAX_SUFFIX_LENGTH = 4
_LEAST_EVIDENCE = 7.0
_GUILTY = 0.1
_SUSPECT = 0.02
_CONTEXT, _WINDOW, _WINDOW_STRIDE = 2, 8, 12


class Tokens(NamedTuple):
    """A tokenized batch. ``codes`` maps tokens to rows of ``features``, one per distinct word."""

    words: WordSpans
    codes: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their CRF weights. The last weight is the bias term."""

    features: np.ndarray
    weights: np.ndarray
    switch_cost: float

    def __call__(self, texts: pa.Array) -> Columns:
        words, codes, features = tokenize(texts)
        rows, columns = _match_features(features, self.features)
        scores = self.weights[-1] + np.bincount(
            rows, self.weights[columns], len(features)
        )
        p_toxic = crf.Posterior(
            scores[codes], words.offsets, self.switch_cost
        ).marginals
        # Square the probabilities so that many small values don't inflate a long text's score.
        log_p_clean = ragged.reduce_rows(
            np.add, np.log1p(-np.minimum(p_toxic**2, 1 - 1e-9)), words.offsets
        )
        return [
            (1 - np.exp(log_p_clean)).round(crf.DIGITS),
            _extract_toxic_spans(words, p_toxic**2 >= THRESHOLD),
        ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the toxic ``spans`` for the full ``text``.

    The score is ``1 - product(1 - p ** 2)``, where ``p`` is a token's probability of being toxic. A
    span is a run of tokens that each reach ``THRESHOLD`` individually, given as zero-based,
    end-exclusive character offsets. Null or empty text scores 0 and has no spans.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "score double, spans array<struct<start int, end int>>"
    return with_computed_columns(
        docs, text_or_empty(), lambda texts: model_bc.value(texts), schema
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input columns."""
    row_col = unique_column_name(docs, "row")
    scored_docs = score_toxicity(
        docs.select(F.struct("*").alias(row_col), "text"), model
    )
    return scored_docs.filter(F.col("score") < threshold).select(f"{row_col}.*")


def fit_toxicity(sample: Sample, penalty: float = 0.1) -> ToxicityModel:
    """Fit the model on document labels (1 = toxic). With no toxic examples, it flags nothing."""
    tokens = tokenize(sample.texts)
    pa.default_memory_pool().release_unused()
    is_toxic, is_candidate = label_tokens(tokens, sample.labels)
    return fit_tagger(tokens, is_toxic, is_candidate, penalty)


def label_tokens(
    tokens: Tokens, doc_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Infer masks of toxic and candidate (possibly toxic) tokens from document labels.

    A noisy-OR model gives each feature a probability of making a document toxic. Fitting it by
    expectation-maximization attributes toxicity to the few features that explain the labels,
    rather than the many that merely occur in toxic documents.
    """
    words, codes, features = tokens
    token_to_doc = ragged.offsets_to_row_indices(words.offsets)
    doc_idx, word_idx = np.divmod(
        _deduplicate_values(token_to_doc * len(features) + codes), max(len(features), 1)
    )
    is_toxic = doc_labels[doc_idx]

    base_rate = (is_toxic.sum() + 1) / (len(doc_idx) + 2)
    doc_freqs = [
        np.bincount(word_idx[mask], minlength=len(features))
        for mask in (is_toxic, ~is_toxic)
    ]
    # Cap by distinct contexts so duplicates of a toxic document count once for its rare words.
    doc_freqs[0] = np.minimum(
        doc_freqs[0],
        _count_distinct_contexts(codes[doc_labels[token_to_doc]], len(features)),
    )
    selected_features = []
    for column in features.T:
        hashes, inverse = np.unique(column, return_inverse=True)
        n_toxic, n_clean = (np.bincount(inverse, counts) for counts in doc_freqs)
        selected_features.append(
            hashes[_is_toxicity_associated(n_toxic, n_clean, base_rate) & (hashes != 0)]
        )
    rows, columns = _match_features(
        features, _deduplicate_values(np.concatenate(selected_features))
    )

    row_offsets = np.searchsorted(rows, np.arange(len(features) + 1))
    counts = np.diff(row_offsets)[word_idx]
    feature_idx = columns[ragged.concat_ranges(row_offsets[word_idx], counts)]
    feature_probs = _fit_noisy_or(doc_idx.repeat(counts), feature_idx, doc_labels)
    word_probs = 1 - np.exp(
        np.bincount(rows, np.log1p(-feature_probs)[columns], len(features))
    )
    return (word_probs > _GUILTY)[codes] & doc_labels[token_to_doc], (
        word_probs > _SUSPECT
    )[codes]


def fit_tagger(
    tokens: Tokens, is_toxic: np.ndarray, is_candidate: np.ndarray, penalty: float
) -> ToxicityModel:
    """Fit the CRF on labelled tokens, using only features present in at least one toxic token.

    Nearly all tokens are easy negatives, so they are downsampled to one window in twelve. Toxic
    and candidate tokens are always included, along with their context.
    """
    if not is_toxic.any():
        return ToxicityModel(
            np.empty(0, np.uint64), np.array([-crf.CERTAIN_LOG_ODDS]), 0.0
        )
    feature_hashes = np.setdiff1d(tokens.features[tokens.codes[is_toxic]], np.uint64(0))
    positions = np.arange(len(is_toxic))
    context_idx = np.flatnonzero(is_candidate | is_toxic)[:, None] + np.arange(
        -_CONTEXT, _CONTEXT + 1
    )
    is_sampled = positions // _WINDOW % _WINDOW_STRIDE == 0
    is_sampled[np.clip(context_idx, 0, len(is_toxic) - 1)] = True
    sample_idx = positions[is_sampled]
    doc_idx = ragged.offsets_to_row_indices(tokens.words.offsets)[sample_idx]
    offsets = ragged.run_offsets(doc_idx, sample_idx - np.arange(len(sample_idx)))

    vocabulary, codes = np.unique(tokens.codes[sample_idx], return_inverse=True)
    rows, columns = _match_features(tokens.features[vocabulary], feature_hashes)

    def compute_scores(weights: np.ndarray) -> np.ndarray:
        return weights[-1] + np.bincount(rows, weights[columns], len(vocabulary))[codes]

    def compute_gradient(errors: np.ndarray) -> np.ndarray:
        feature_grad = np.bincount(
            columns, np.bincount(codes, errors)[rows], len(feature_hashes)
        )
        return np.append(feature_grad, errors.sum())

    penalties = np.append(np.full(len(feature_hashes), penalty), penalty / 100)
    return ToxicityModel(
        feature_hashes,
        *crf.fit(
            compute_scores, compute_gradient, is_toxic[sample_idx], offsets, penalties
        ),
    )


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize texts and hash the features of each distinct word. Missing features are 0."""
    words = find_alphanumeric_words(pc.utf8_lower(texts))
    encoded = pc.dictionary_encode(alphanumeric_words_to_strings(words))
    data, bounds = ragged.from_binaries(encoded.dictionary)
    char_to_byte = np.append(np.flatnonzero(data >> 6 != 2), len(data))
    char_offsets = np.searchsorted(char_to_byte, bounds)
    lengths = np.diff(char_offsets)

    features = np.empty((len(lengths), 1 + 2 * len(_PREFIX_LENGTHS)), np.uint64)
    features[:, 0] = hash_slices(data, bounds[:-1], bounds[1:])
    for length, prefixes, stems in zip(
        _PREFIX_LENGTHS, features.T[1::2], features.T[2::2]
    ):
        ends = char_to_byte[char_offsets[:-1] + np.minimum(lengths, length)]
        prefixes[:] = mix64(hash_slices(data, bounds[:-1], ends)) * (lengths >= length)
        stems[:] = mix64(prefixes) * (lengths <= length + _MAX_SUFFIX_LENGTH)
    return Tokens(words, encoded.indices.to_numpy(), features)


def _count_distinct_contexts(codes: np.ndarray, n_words: int) -> np.ndarray:
    """Count the distinct (previous word, next word) pairs for each word."""
    codes = codes.astype(np.int64)
    context_hashes = (np.roll(codes, 1) * 1_000_003 + np.roll(codes, -1)) & 0xFFFFFFFF
    return np.bincount(
        _deduplicate_values(codes << 32 | context_hashes) >> 32, minlength=n_words
    )


def _is_toxicity_associated(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Flag features that at least double the odds of toxicity and pass a likelihood-ratio test."""
    rate = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
    llr = n_toxic * np.log(rate / base_rate) + n_clean * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return (n_toxic * (1 - base_rate) >= 2 * n_clean * base_rate) & (
        llr >= _LEAST_EVIDENCE
    )


def _fit_noisy_or(
    doc_idx: np.ndarray, feature_idx: np.ndarray, doc_labels: np.ndarray
) -> np.ndarray:
    """Estimate each feature's probability of making a document toxic.

    Each distinct word in a document that has the feature is one trial. A pseudocount of one clean
    document per feature and a small leak probability keep rare words from overfitting label noise.
    """
    trials = np.bincount(feature_idx) + 1
    doc_idx, feature_idx = (
        doc_idx[doc_labels[doc_idx]],
        feature_idx[doc_labels[doc_idx]],
    )
    probs = np.full(len(trials), 0.01)
    prev_probs = np.zeros(len(trials))
    while np.abs(probs - prev_probs).max(initial=0) > 2e-3:
        p_clean = 0.99 * np.exp(
            np.bincount(doc_idx, np.log1p(-probs)[feature_idx], len(doc_labels))
        )
        weighted_counts = np.bincount(
            feature_idx, (1 / (1 - p_clean))[doc_idx], len(trials)
        )
        probs, prev_probs = probs * weighted_counts / trials, probs
        is_active = probs[feature_idx] > 1e-6
        doc_idx = doc_idx[is_active]
        feature_idx = feature_idx[is_active]
    return probs


def _match_features(
    features: np.ndarray, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``features`` in the sorted ``known_hashes``; return each match's row and hash index."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[known_hashes.astype(np.uint16)] = True
    candidate_idx = np.flatnonzero(prefilter[features.astype(np.uint16)])
    candidates = features.ravel()[candidate_idx]
    columns = np.minimum(
        np.searchsorted(known_hashes, candidates), len(known_hashes) - 1
    )
    is_match = known_hashes[columns] == candidates
    return candidate_idx[is_match] // features.shape[1], columns[is_match]


def _deduplicate_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[ragged.run_offsets(values)[:-1]]


def _extract_toxic_spans(words: WordSpans, is_toxic: np.ndarray) -> pa.ListArray:
    """Return the character spans of consecutive toxic tokens in each document."""
    token_idx = np.flatnonzero(is_toxic)
    doc_idx = np.searchsorted(words.offsets, token_idx, "right") - 1
    runs = ragged.run_offsets(doc_idx, token_idx - np.arange(len(token_idx)))
    doc_idx = doc_idx[runs[:-1]]
    first_tokens = token_idx[runs[:-1]]
    last_tokens = token_idx[runs[1:] - 1]
    offsets = np.stack(
        [words.bounds[doc_idx], words.starts[first_tokens], words.ends[last_tokens]]
    )
    offsets -= np.searchsorted(np.flatnonzero(words.data >> 6 == 2), offsets)
    spans = pa.StructArray.from_arrays(list(offsets[1:] - offsets[0]), ["start", "end"])
    return ragged.to_lists(
        spans, np.searchsorted(doc_idx, np.arange(len(words.offsets)))
    )
