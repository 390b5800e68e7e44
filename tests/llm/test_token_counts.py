"""The automaton counts what greedy word-piece tokenization builds."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.llm import queries
from starmart.llm.byte_level import resolve_tokenizer_path
from starmart.llm.token_counts import (
    WordPieceCounter,
    count_tokens,
    read_word_pieces,
    aggregate_token_counts,
)
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    with_conflicting_columns,
)

PIECES = st.text("abc", min_size=1, max_size=4)


@pytest.fixture(scope="module")
def vocabulary() -> list[str]:
    return read_word_pieces(resolve_tokenizer_path(queries.WORD_PIECES_FILE))


def get_reference_token_counts(
    vocabulary: list[str], texts: list[str]
) -> list[tuple[int, int, int]]:
    piece_to_id = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = tokenizer.encode_batch(texts)
    return [(len(set(e.word_ids)), len(e), e.ids.count(0)) for e in encodings]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sets(PIECES), st.sets(PIECES), st.lists(st.text("abc", min_size=1, max_size=12))
)
def test_counter_matches_greedy_tokenization_for_any_vocabulary(
    initial_pieces, continuation_pieces, words
):
    vocabulary = [
        *initial_pieces | {"a", "b"},
        *(f"##{piece}" for piece in continuation_pieces | {"a"}),
    ]
    expected = [
        0 if n_unknown else n
        for _, n, n_unknown in get_reference_token_counts(vocabulary, words)
    ]
    assert list(map(WordPieceCounter(vocabulary).count, words)) == expected


def test_counts_very_long_word_without_truncation():
    assert (
        WordPieceCounter(["a", "##a", "##aaab"]).count("a" * 500_000 + "b") == 499_998
    )


def test_counts_and_aggregates_tokens_for_edge_case_rows(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS[:5], EDGE_CASE_TEXTS[4], "x" * 300 + " \U00020000z"]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    counts_df = count_tokens(docs_df, vocabulary)
    expected = get_reference_token_counts(vocabulary, [text or "" for text in texts])
    assert counts_df.select("n_words", "n_tokens", "n_unknown").collect() == expected
    n_words, n_tokens, n_unknown = map(sum, zip(*expected))
    expected_totals = (
        "extra",
        len(texts),
        n_words,
        n_tokens,
        n_unknown,
        n_tokens / n_words,
    )
    assert rows(aggregate_token_counts(counts_df, "site")) == [expected_totals]
    assert count_tokens(docs_df.limit(0), vocabulary).collect() == []


def test_job_counts_match_reference_tokenizer(spark, sample_dir, vocabulary):
    expected = get_reference_token_counts(
        vocabulary, list(load_sample_texts(sample_dir).values())
    )
    assert [
        row[1:] for row in rows(queries.word_piece_counts(spark, sample_dir))
    ] == expected
