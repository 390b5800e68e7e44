"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from starmart.llm.count_tree import CountVectors, RTreeForest, RTreeLevel, is_similar
from starmart.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    documents,
    generate_words,
    tiny_batches,
    with_conflicting_columns,
)


def brute_force_clusters(
    texts: list[str | None], width: int, threshold_pct: int
) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    start_ranges = [
        range(max(len(words) - width + 1, bool(words))) for words in word_lists
    ]
    shingles = [
        {tuple(words[n : n + width]) for n in starts}
        for words, starts in zip(word_lists, start_ranges)
    ]
    components, n_links = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(range(len(texts)), map(len, shingles), components, n_links))


def make_edge_case_texts() -> list[str | None]:
    """Generate exact and near duplicates, sliding windows, nested prefixes and shared boilerplate."""
    rng = random.Random(8)

    def mutate_words(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for pos in rng.sample(range(len(words)), num_edits):
            words[pos : pos + 1] = generate_words(rng, rng.randint(0, 2))
        return words

    base_doc, window_source, boilerplate, long_doc = (
        generate_words(rng, n) for n in (120, 300, 40, 60_000)
    )
    word_lists = [mutate_words(base_doc, rng.randint(0, 3)) for _ in range(90)]
    word_lists += [window_source[start : start + 100] for start in range(0, 200, 4)]
    word_lists += [boilerplate[:length] for length in range(1, 41)]
    word_lists += [
        boilerplate + generate_words(rng, rng.randint(1, 12)) for _ in range(60)
    ]
    word_lists += [rng.choices("ab", k=rng.randint(1, 9)) for _ in range(40)]
    word_lists += [long_doc, mutate_words(long_doc, 50), mutate_words(long_doc, 5_000)]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tB",
        "a b",
        "É b",
        "é b",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent, block_size", [(3, 90, 768), (5, 80, 16)])
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, block_size
):
    texts = make_edge_case_texts()
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    with tiny_batches(spark):
        actual = jaccard_components(docs, width, percent / 100, block_size=block_size)
    assert rows(actual) == brute_force_clusters(texts, width, percent)


def test_rtree_join_returns_exactly_the_pairs_within_count_bound():
    counts = np.random.default_rng(0).poisson(2, (300, 6))
    sizes = counts.sum(axis=1)
    threshold = Fraction(4, 5)
    forest = RTreeForest(
        RTreeLevel(counts, sizes, sizes, np.zeros((300, 1))),
        np.array([0, 200, 203, 300]),
    )
    joined = forest.join(np.array([0, 1]), np.array([0, 2]), threshold)
    actual = sorted(tuple(sorted(pair)) for a, b in joined for pair in zip(a, b))
    pairs = [*combinations(range(200), 2), *product(range(200, 203), range(203, 300))]
    assert actual == [
        (a, b)
        for a, b in pairs
        if is_similar(
            np.minimum(counts[a], counts[b]).sum(), sizes[a] + sizes[b], threshold
        )
    ]


def test_count_filter_prunes_large_sets_without_false_negatives_on_overflow():
    random_tokens = np.random.default_rng(1).integers(1 << 60, size=60_000)
    colliding_tokens = np.arange(5_000) << 20
    token_sets = [
        random_tokens[:24_000],
        random_tokens[1_000:26_000],
        random_tokens[-24_000:],
    ]
    token_sets += [colliding_tokens, colliding_tokens[1:]]
    vectors = CountVectors.of(
        np.concatenate(token_sets), np.cumsum([0, *map(len, token_sets)])
    )
    is_candidate = vectors.may_be_similar(
        np.array([0, 0, 3]), np.array([1, 2, 4]), Fraction(4, 5)
    )
    assert is_candidate.tolist() == [True, False, True]


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    first, second = (
        " ".join(generate_words(random.Random(seed), 60)) for seed in (1, 2)
    )
    expected = [
        (None, first),
        (1, first),
        (4, None),
        (5, ""),
        (6, ""),
        (7, "other"),
        (7, second),
    ]
    duplicates = [(1, first), (2, f"{first} more"), (3, first), (3, first), (8, second)]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))
    result = drop_near_duplicates(docs)
    assert sorted(rows(result, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )
    assert result.columns == docs.columns


def test_empty_input_has_no_components(spark):
    assert rows(jaccard_components(documents(spark, []))) == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(spark, "ngram_jaccard_join", "documents", sample_dir)
