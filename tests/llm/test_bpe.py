"""Tests that BPE encoding and decoding match the reference ``tokenizers`` library."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import bpe, queries, ragged
from starmart.llm.byte_level import read_tokenizer_definition, resolve_tokenizer_path
from starmart.llm.merge_table import MergeTable
from starmart.llm.token_files import LibraryEncoder
from starmart.operators.frames import create_literal_df
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    with_conflicting_columns,
)

TOKENIZER_FILE = resolve_tokenizer_path(queries.BYTE_BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_FILE))

FRAGMENTS = st.sampled_from([*" \n'aé1.<\xa0", "'s", "<|endoftext|>"])


@pytest.fixture(scope="module", params=[bpe.Encoder, LibraryEncoder])
def encoder(request):
    return request.param(read_tokenizer_definition(TOKENIZER_FILE))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), max_size=6))
@example(["\n\n", "0"])
@example(["q\n", "\n", "w"])
def test_batch_encoding_matches_reference_tokenizer(encoder, texts):
    encoded = encoder(pa.array(texts, pa.string())).to_pylist()
    assert encoded == [REFERENCE_TOKENIZER.encode(text).ids for text in texts]


@pytest.mark.parametrize("seed", range(4))
def test_token_pair_is_compatible_iff_reencoding_preserves_it(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    used_ids = [ord("a"), ord("b")]
    while len(merges) < 25:
        left, right = rng.choices(used_ids, k=2)
        if (token := tokens[left] + tokens[right]) not in tokens and len(token) < 7:
            merges.append((left, right))
            used_ids.append(len(tokens))
            tokens.append(token)

    def apply_merges(word: bytes) -> list[int]:
        ids = list(word)
        ranks = {pair: rank for rank, pair in enumerate(merges)}
        while candidates := [
            (ranks[p], pos) for pos, p in enumerate(zip(ids, ids[1:])) if p in ranks
        ]:
            rank, pos = min(candidates)
            ids[pos : pos + 2] = [256 + rank]
        return ids

    table = MergeTable(tokens, merges)
    pairs = list(
        itertools.product(
            [n for n in used_ids if apply_merges(tokens[n]) == [n]], repeat=2
        )
    )
    is_compatible = table.compatible(*np.array(pairs).T)
    assert is_compatible.tolist() == [
        apply_merges(tokens[a] + tokens[b]) == [a, b] for a, b in pairs
    ]
    assert is_compatible.any() and not is_compatible.all()

    words = [bytes(rng.choices(b"ab", k=length)) for length in range(1, 90)]
    ids = table.encode(*ragged.from_binaries(pa.array(words)))
    assert ids[ids >= 0].tolist() == [
        token_id for word in words for token_id in apply_merges(word)
    ]


def test_falls_back_to_merging_only_when_candidate_tokenization_is_invalid(monkeypatch):
    table = bpe.Encoder(read_tokenizer_definition(TOKENIZER_FILE)).table
    merged_lengths = []
    original_merge = table._merge_together
    monkeypatch.setattr(
        table,
        "_merge_together",
        lambda *args: merged_lengths.extend(args[1]) or original_merge(*args),
    )
    table.encode(
        *ragged.from_binaries(pa.array([" tokenization", " theaonat", " house"]))
    )
    assert merged_lengths == [len(" tokenization")]


def test_round_trip_preserves_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "a long text " * 100_000]
    input_rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, input_rows))
    result = bpe.decode(bpe.encode(docs, TOKENIZER_FILE), TOKENIZER_FILE).collect()
    assert [(row.doc_id, row.text) for row in result] == input_rows
    for row in result:
        assert row.token_ids == REFERENCE_TOKENIZER.encode(row.text or "").ids
        assert (row.decoded, row.computed, row["odd.name"]) == (
            row.text or "",
            "extra",
            "extra",
        )
    assert (
        bpe.decode(bpe.encode(docs.limit(0), TOKENIZER_FILE), TOKENIZER_FILE).collect()
        == []
    )


def test_decoding_invalid_and_unknown_ids_matches_reference_tokenizer(spark):
    rng = random.Random(1)
    id_sequences = [rng.choices([*range(256), 50256, 60000], k=12) for _ in range(40)]
    input_rows = [[ids] for ids in [*id_sequences, None, [None, -1, 64]]]
    decoded = bpe.decode(
        create_literal_df(spark, input_rows, "token_ids array<int>"), TOKENIZER_FILE
    ).collect()
    expected = REFERENCE_TOKENIZER.decode_batch(id_sequences, skip_special_tokens=False)
    assert [row.decoded for row in decoded] == [*expected, "", "a"]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = load_sample_texts(sample_dir)
    encodings = REFERENCE_TOKENIZER.encode_batch_fast(list(texts.values()))
    assert rows(queries.bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(encoding),
            compute_digest(",".join(map(str, encoding.ids))),
            compute_digest(text),
        )
        for (doc_id, text), encoding in zip(texts.items(), encodings)
    ]
