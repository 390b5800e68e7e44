"""Shared utilities for byte-level BPE tokenizers: definition loading and safe text chunking."""

import json
import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from starmart.llm import ragged
from starmart.llm.words import WordCache

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = b'!"#$%&)*,.:;?'


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / file_name


def read_tokenizer_definition(path: str | Path) -> dict:
    """Read and parse a ``tokenizer.json`` file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer uses only standard byte-level pre-tokenization and BPE merges."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


class ChunkedEncoder:
    """Encodes text chunk by chunk, caching the token ids of each distinct chunk.

    A chunk starts at punctuation that follows a letter, or at a space or newline that is not
    followed by whitespace or an added token. A plain byte-level tokenizer always starts a new word
    at these boundaries and never looks across them, so the result matches encoding the whole text.
    """

    def __init__(self, added_tokens: Iterable[str]) -> None:
        self._added_bytes = [token.encode() for token in added_tokens]
        self._memo: WordCache | None = None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        self._memo = self._memo or WordCache(self.encode_chunks)
        data, text_offsets = ragged.from_binaries(texts)
        is_boundary = self.safe_cuts(data, text_offsets)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = ragged.from_lists(
            self._memo(ragged.to_binaries(data, chunk_offsets))
        )
        return ragged.to_lists(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk. ``chunks`` contains non-empty binary values."""
        raise NotImplementedError

    def safe_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe chunk boundaries, with one entry per byte plus one for the end."""
        can_follow_space = np.arange(256) > ord(" ")
        can_follow_space[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in self._added_bytes)]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[space_positions] = can_follow_space[data[space_positions + 1]]
        follows_letter = (data[:-1] | np.uint8(32)) - np.uint8(ord("a")) < 26
        for punctuation_byte in set(_PUNCTUATION).difference(*self._added_bytes):
            is_boundary[1:-1] |= follows_letter & (data[1:] == punctuation_byte)
        # Don't split at a text's last byte, since its lookahead byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        return is_boundary


def decoded(values: pa.Array) -> list[str]:
    """Decode UTF-8 strings or bytes to Python strings, replacing invalid sequences with U+FFFD."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in encoded]
