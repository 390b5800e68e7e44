"""Tests that token files store the reference tokenizer's IDs in order and support per-frame reads."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from starmart.llm import queries, seekable
from starmart.llm.byte_level import resolve_tokenizer_path
from starmart.llm.token_files import read_token_files, write_token_files
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    tiny_batches,
    with_conflicting_columns,
)

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))


def make_small_token_file(id_bytes: int = 2) -> bytes:
    """Build a token file with documents of 5, 30, 5 and 60 tokens, IDs 0-99 and 10 tokens per frame."""
    sink = io.BytesIO()
    writer = seekable.Writer(sink, id_bytes, frame_tokens=10, level=1)
    writer.append(
        np.array([(1, True, 5), (2, True, 30)], seekable.DOCUMENT_DTYPE), np.arange(35)
    )
    writer.append(
        np.array([(3, True, 5), (4, True, 60)], seekable.DOCUMENT_DTYPE),
        np.arange(35, 100),
    )
    writer.finish()
    return sink.getvalue()


def decompress_file(data: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_reader_decompresses_only_required_frames(monkeypatch, id_bytes):
    reader = seekable.Reader(io.BytesIO(make_small_token_file(id_bytes)))
    frames, decompress = [], zstandard.decompress
    monkeypatch.setattr(
        zstandard, "decompress", lambda f: frames.append(f) or decompress(f)
    )
    assert reader.ids(2, 2).tolist() == list(range(35, 40))
    assert len(frames) == 1
    assert reader.ids(0, 3).tolist() == list(range(100))
    assert (
        decompress_file(make_small_token_file(id_bytes))
        == np.arange(100, dtype=f"<u{id_bytes}").tobytes()
    )


def test_reader_detects_corruption_and_still_reads_intact_frames():
    # Flip one bit to corrupt the first frame.
    corrupted = bytearray(make_small_token_file())
    corrupted[15] ^= 1
    reader = seekable.Reader(io.BytesIO(corrupted))
    with pytest.raises(seekable.CorruptFileError, match="checksum"):
        reader.ids(0, 0)
    assert reader.ids(3, 3).tolist() == list(range(40, 100))
    for truncated_size in (0, 100):
        with pytest.raises(seekable.CorruptFileError):
            seekable.Reader(io.BytesIO(corrupted[:truncated_size]))


def test_writes_edge_case_rows_in_order_and_filters_by_doc_id(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a long text " * 100_000,
        *(f"text {n}" for n in range(150)),
    ]
    sorted_docs = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "no id")]
    output_dir = str(tmp_path / "my tokens")
    docs_df = with_conflicting_columns(documents(spark, sorted_docs[::-1]))
    with tiny_batches(spark):
        write_token_files(
            docs_df,
            output_dir,
            TOKENIZER_PATH,
            end_id=70_000,
            frame_tokens=64,
            file_tokens=20,
        )
    files = sorted(Path(output_dir).rglob("*.zst"))
    token_ids = [
        [*REFERENCE_TOKENIZER.encode(text or "").ids, 70_000] for _, text in sorted_docs
    ]
    assert len(files) > 8
    assert (
        decompress_file(b"".join(map(Path.read_bytes, files)))
        == np.uint32(sum(token_ids, [])).tobytes()
    )

    # Simulate a partial file left by a lost executor.
    (files[0].parent / "0000000-00000-lost.zst").write_bytes(
        make_small_token_file()[:50]
    )
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(sorted_docs, offsets, token_ids)
    ]
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    requested_df = documents(
        spark, [(doc_id, "") for doc_id in (-5, 4, 4, 6, 999, None)]
    )
    filtered_df = read_token_files(spark, output_dir, requested_df)
    assert rows(filtered_df) == [row for row in expected if row[0] in (-5, 4, 6)]


def test_write_supports_alternate_tokenizer_and_empty_input(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    docs_df = documents(spark, [(1, "Some  Words, here")])
    write_token_files(docs_df, str(tmp_path / "a"), tokenizer_path, end_id=1)
    token_ids = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode("Some  Words, here", add_special_tokens=False)
        .ids
    )
    assert rows(read_token_files(spark, str(tmp_path / "a")), "token_ids") == [
        ([*token_ids, 1],)
    ]
    write_token_files(docs_df.limit(0), str(tmp_path / "b"), TOKENIZER_PATH, end_id=1)
    assert read_token_files(spark, str(tmp_path / "b")).collect() == []


def test_job_reports_offsets_and_checksums(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    token_ids = [
        np.uint32([*e.ids, 0])
        for e in REFERENCE_TOKENIZER.encode_batch_fast(list(texts.values()))
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert rows(queries.seekable_token_files(spark, sample_dir)) == list(expected)
