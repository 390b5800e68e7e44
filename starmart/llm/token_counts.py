"""Linear-time WordPiece token counting, without materializing the tokens.

Implements the LinMaxMatch automaton of Song et al., "Fast WordPiece Tokenization" (2021), except
that each failure link stores only the number of tokens it pops.
"""

from collections import deque
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import ragged
from starmart.llm.batches import Columns, with_computed_columns
from starmart.llm.byte_level import decoded
from starmart.llm.rows import text_or_empty
from starmart.llm.words import WordCache, split_on_whitespace

CONTINUATION_PREFIX = "##"

# A word is a single punctuation mark or ASCII symbol, or a run of other non-whitespace characters.
_PRETOKENIZE_PATTERN = regex.compile(r"[^\s\p{P}!-/:-@\[-`{-~]+|\S")
_WORD_START, _INSIDE_WORD, _DEAD = 0, 1, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, computed over the full ``text``.

    Words are tokenized by greedy longest-prefix matching, using ``##`` pieces after the first
    match. A word that cannot be fully matched is unknown and counts as one token. There is no
    limit on word length. Null or empty text yields zero counts.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(WordPieceCounter(vocabulary))
    schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return with_computed_columns(
        docs, text_or_empty(), lambda texts: counter_bc.value(texts), schema
    )


def aggregate_token_counts(token_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate :func:`count_tokens` output by ``keys`` into totals and tokens per word."""
    totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    fertility = F.try_divide(F.sum("n_tokens"), F.sum("n_words")).alias(
        "tokens_per_word"
    )
    return token_counts.groupBy(*keys).agg(
        F.count("*").alias("n_documents"), *totals, fertility
    )


def read_word_pieces(path: str | Path) -> list[str]:
    """Load a WordPiece vocabulary from a ``vocab.txt`` or convert a SentencePiece ``.model``.

    SentencePiece marks word-initial pieces rather than continuations. It can also start a word with
    the marker alone, so its single-character pieces are valid in any position.
    """
    if Path(path).suffix != ".model":
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith("▁"):
            pieces.add(piece[1:])
        else:
            pieces.update(
                [CONTINUATION_PREFIX + piece, *([piece] if len(piece) == 1 else [])]
            )
    return sorted(pieces - {""})


class WordPieceCounter:
    """Counts tokens using a trie with separate roots for word-initial and continuation pieces.

    When the next character has no edge, the failure link points to the suffix that remains after
    popping the longest matching pieces, so matching never backtracks over the input.
    """

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure, self._popped = [_DEAD] * len(self._edges), [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                    continue
                fallback = self._failure[parent]
                n_popped = self._popped[parent]
                while fallback != _DEAD and char not in self._edges[fallback]:
                    fallback, n_popped = (
                        self._failure[fallback],
                        n_popped + self._popped[fallback],
                    )
                if fallback != _DEAD:
                    self._failure[node], self._popped[node] = (
                        self._edges[fallback][char],
                        n_popped,
                    )

    def __call__(self, texts: pa.Array) -> Columns:
        words = split_on_whitespace(texts)
        chunks = ragged.to_binaries(
            words.data, np.append(words.starts, len(words.data))
        )
        counts = self._memo(chunks).flatten()
        return [
            ragged.reduce_rows(np.add, count.to_numpy(), words.offsets)
            for count in counts
        ]

    def count(self, word: str) -> int:
        """Return the number of tokens in ``word``, or 0 if it is unknown."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, n_tokens = _WORD_START, 0
        for char in word:
            while char not in edges[node]:
                node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
                if node == _DEAD:
                    return 0
            node = edges[node][char]
        while node > _INSIDE_WORD:
            node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
        return 0 if node == _DEAD else n_tokens

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_chunks)

    def _count_chunks(self, chunks: pa.Array) -> pa.StructArray:
        word_lists = pa.array(
            map(_PRETOKENIZE_PATTERN.findall, decoded(chunks)), pa.list_(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        n_tokens = np.fromiter(map(self.count, unique_words), np.int32)[
            words.indices.to_numpy()
        ]
        word_stats = (np.ones_like(n_tokens), np.maximum(n_tokens, 1), n_tokens == 0)
        sums = [
            ragged.reduce_rows(np.add, stat, offsets).astype(np.int32)
            for stat in word_stats
        ]
        return pa.StructArray.from_arrays(sums, _COUNT_COLUMNS)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node
