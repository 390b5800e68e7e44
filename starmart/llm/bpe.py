"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm import ragged
from starmart.llm.batches import with_computed_columns
from starmart.llm.byte_level import (
    ChunkedEncoder,
    decoded,
    is_plain_byte_level,
    read_tokenizer_definition,
)
from starmart.llm.merge_table import MergeTable
from starmart.llm.rows import text_or_empty

# Standard byte-level pre-tokenization: contractions, letters, digits, other symbols and whitespace.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Fast path: most chunks are a single word of Latin letters and need no further splitting.
_SINGLE_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# Bytes that map to themselves in a vocabulary file. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CODEPOINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
)


def encode(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Tokenize ``text`` into a new ``token_ids`` column, without padding or truncation.

    Each word is tokenized by greedy longest match, and adjacent token pairs are validated in bulk.
    Only words that fail validation fall back to exact BPE merging; see
    :mod:`starmart.llm.merge_table`. Special tokens are never inserted, but are recognised when they
    appear in the text. Null or empty text produces an empty array.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(read_tokenizer_definition(tokenizer_file))
    )
    return with_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [encoder.value(texts)],
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` column, keeping special tokens.

    Null and unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array
    decodes to an empty string.
    """
    decoder = df.sparkSession.sparkContext.broadcast(
        Decoder(read_tokenizer_definition(tokenizer_file))
    )
    ids = F.col("token_ids").cast("array<int>")
    return with_computed_columns(
        df, ids, lambda id_lists: [decoder.value(id_lists)], "decoded string"
    )


def round_trip(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    definition = read_tokenizer_definition(tokenizer_file)
    codec = docs.sparkSession.sparkContext.broadcast(
        (Encoder(definition), Decoder(definition))
    )

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = codec.value
        ids = encoder(texts)
        return [ids, decoder(ids)]

    schema = "token_ids array<int>, decoded string"
    return with_computed_columns(docs, text_or_empty(), encode_and_decode, schema)


class Decoder:
    """Decodes batches of token id lists into strings."""

    def __init__(self, definition: dict) -> None:
        token_bytes = _spellings(definition)
        for token in definition["added_tokens"]:
            token_bytes[token["id"]] = token["content"].encode()
        self._spellings = pa.array([*token_bytes, b""], pa.binary())
        self._unknown = len(token_bytes)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        data, byte_offsets = ragged.from_binaries(
            self._spellings.take(np.minimum(ids, self._unknown))
        )
        id_offsets = ragged.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = ragged.to_binaries(data, byte_offsets[id_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(decoded(texts))


class Encoder(ChunkedEncoder):
    """Encodes batches of text using a plain byte-level BPE tokenizer definition."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        if not is_plain_byte_level(definition) or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        vocab = model["vocab"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.table = MergeTable(
            _spellings(definition), [(vocab[a], vocab[b]) for a, b in merges]
        )
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        )
        self._agreed = set(map(chr, range(128)))
        self._disputed: set[str] = set()
        super().__init__(self._added)

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        data, chunk_offsets = ragged.from_binaries(chunks)
        word_offsets = self._word_offsets(chunks.view(pa.string()), chunk_offsets)
        words = pc.dictionary_encode(ragged.to_binaries(data, word_offsets))
        ids, id_offsets = ragged.from_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ragged.to_lists(
            ids, id_offsets[np.searchsorted(word_offsets, chunk_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = ragged.from_binaries(words)
        ids = self.table.encode(data, offsets)
        for content, token_id in self._added.items():
            if (word_index := pc.index(words, content.encode()).as_py()) >= 0:
                ids[offsets[word_index] : offsets[word_index + 1]] = -1
                ids[offsets[word_index]] = token_id
        token_starts = np.flatnonzero(ids >= 0)
        return ragged.to_lists(
            ids[token_starts].astype(np.int32), np.searchsorted(token_starts, offsets)
        )

    def _word_offsets(self, chunks: pa.Array, chunk_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the words and added tokens in ``chunks``."""
        is_single_word = pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN)
        for content in self._added:
            is_single_word = pc.and_not(
                is_single_word, pc.match_substring(chunks, content)
            )
        indices_to_split = np.flatnonzero(
            ~is_single_word.to_numpy(zero_copy_only=False)
        )
        texts = chunks.take(indices_to_split).to_numpy(zero_copy_only=False)
        words = pa.array(
            [word for text in texts for word in self._split(text)], pa.string()
        )
        positions = ragged.concat_ranges(
            chunk_offsets[indices_to_split], np.diff(chunk_offsets)[indices_to_split]
        )
        is_boundary = np.zeros(chunk_offsets[-1] + 1, bool)
        is_boundary[chunk_offsets] = is_boundary[
            positions[ragged.from_binaries(words)[1][:-1]]
        ] = True
        return np.flatnonzero(is_boundary)

    def _split(self, text: str) -> list[str]:
        if text in self._added:
            return [text]
        if any(map(text.__contains__, self._added)):
            return [
                word
                for part in self._added_pattern.split(text)
                for word in self._split(part)
            ]
        if self._agreed.issuperset(text) or self._is_undisputed(text):
            return _PRETOKENIZE_PATTERN.findall(text)
        return _pretokenize_with_library(text)

    def _is_undisputed(self, text: str) -> bool:
        """Return whether ``regex`` and ``tokenizers`` classify every character in ``text`` alike.

        The libraries use different Unicode versions, so they differ on recently added letters.
        """
        for character in set(text) - self._agreed - self._disputed:
            probe = f"a{character}1{character}!{character}"
            splits_match = _PRETOKENIZE_PATTERN.findall(
                probe
            ) == _pretokenize_with_library(probe)
            (self._agreed if splits_match else self._disputed).add(character)
        return self._agreed.issuperset(text)


def _pretokenize_with_library(text: str) -> list[str]:
    spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in spans]


def _spellings(definition: dict) -> list[bytes]:
    """Return token bytes indexed by id. Added tokens are never merged, so they are left empty."""
    added_ids = {token["id"] for token in definition["added_tokens"]}
    vocab = definition["model"]["vocab"]
    token_bytes = [b""] * (max([*vocab.values(), *added_ids]) + 1)
    for token, token_id in vocab.items():
        if token_id not in added_ids:
            token_bytes[token_id] = token.translate(_CODEPOINT_TO_BYTE).encode(
                "latin-1"
            )
    return token_bytes
