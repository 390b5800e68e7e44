"""Tests that greedy string tiling flags only documents with intact or reordered benchmark items."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.decontamination import drop_contaminated, flag_contaminated
from starmart.llm.tiling import greedy_string_tiling
from starmart.operators.frames import create_literal_df
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    load_sample_texts,
    with_conflicting_columns,
)

TOKENS = st.lists(st.integers(1, 3), max_size=30)


def brute_force_matches(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, "end"], [*text, None], []
    while True:
        matches = [
            (
                p,
                t,
                next(n for n in range(len(pattern)) if pattern[p + n] != text[t + n]),
            )
            for p in range(len(pattern))
            for t in range(len(text))
        ]
        p, t, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return tiles
        pattern[p : p + length], text[t : t + length] = ["marked"] * length, [
            None
        ] * length
        tiles.append((p, t, length))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiling_matches_brute_force(pattern, text, min_match):
    tiles = greedy_string_tiling(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == brute_force_matches(pattern, text, min_match)


def test_tiling_scales_to_long_runs_of_repeated_tokens():
    pattern = np.repeat(np.uint64([2, 1]), [1, 50_000])
    text = np.ones(100_000, np.uint64)
    assert greedy_string_tiling(pattern, text, 5) == [(1, 0, 50_000)]


def test_detects_reordered_and_reformatted_items_and_handles_edge_cases(spark):
    rng = random.Random(2)
    item = generate_words(rng, 40)
    other_item = generate_words(rng, 20)
    filler = generate_words(rng, 200_000)
    words_by_doc_id = {
        10: [*filler, *item],
        11: [*item[30:], "gap", *item[10:30], "gap", *item[:10]],
        12: [f"«{word.upper()}»,\n" for word in item[:20]],
        13: item[:19] * 5,
        14: item[::-1],
        15: [*other_item, "gap", *item[:30]],
        16: ["too", "short"],
    }
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, " ".join(words)) for n, words in words_by_doc_id.items()),
    ]
    input_rows += [
        (None, " ".join(other_item)),
        (None, "clean"),
        (15, "clean"),
        input_rows[-2],
    ]
    docs = with_conflicting_columns(documents(spark, input_rows))
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (3, " ".join(other_item)),
        (2, " ".join(other_item)),
    ]
    items += [(4, None), (None, ""), (5, "too short")]
    benchmark = create_literal_df(spark, items, "item_id bigint, text string")

    flagged = flag_contaminated(docs, benchmark)
    assert flagged.count() == len(input_rows)
    assert rows(
        flagged.filter("contaminated"), "doc_id", "item_id", "coverage", "n_items"
    ) == [
        (None, 2, 1.0, 2),
        (10, 1, 1.0, 1),
        (11, 1, 1.0, 1),
        (12, 1, 0.5, 1),
        *[(15, 2, 1.0, 3)] * 2,
    ]
    assert flagged.filter("doc_id = 11").first().tiles == [
        (0, 32, 10),
        (10, 11, 20),
        (30, 0, 10),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id", "text") == rows(
        flagged.filter("NOT contaminated"), "doc_id", "text"
    )


def test_empty_inputs_flag_no_contamination(spark):
    docs = documents(spark, [(1, "one two three four five six")])
    benchmark = docs.toDF("item_id", "text")
    assert rows(flag_contaminated(docs, benchmark.limit(0)), "contaminated") == [
        (False,)
    ]
    assert rows(flag_contaminated(docs.limit(0), benchmark)) == []


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = list(
        map(
            normalize_text,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert (
        rows(queries.benchmark_tiling(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)
