"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starmart.llm.words import rolling_hashes


class Tile(NamedTuple):
    """A contiguous run of tokens shared by a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least ``min_match`` tokens.

    Tiles never overlap on either side, and matching passages may appear in any order. Ties in
    length are broken by earliest position in the pattern, then in the text.

    Each pass hashes the unmarked windows of the current search length, which halves between passes.
    """
    tiles: list[Tile] = []
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    max_length = search_length = n_unmarked = min(len(pattern), len(text))
    while min(search_length, n_unmarked) >= min_match:
        # Queue each match by an upper bound on its length, and verify it lazily when popped.
        matches = [
            (-min(len(pattern) - p, len(text) - t, max_length), p, t)
            for p, t in _find_match_starts(
                pattern, pattern_unmarked, text, text_unmarked, search_length
            )
        ]
        heapq.heapify(matches)
        while matches and n_unmarked >= search_length:
            priority, p, t = heapq.heappop(matches)
            p_span = slice(p, p - priority)
            t_span = slice(t, t - priority)
            is_match = (
                (pattern[p_span] == text[t_span])
                & pattern_unmarked[p_span]
                & text_unmarked[t_span]
            )
            if is_match.all():
                pattern_unmarked[p_span] = text_unmarked[t_span] = False
                tiles.append(Tile(p, t, len(is_match)))
                n_unmarked -= len(is_match)
                continue
            runs = np.flatnonzero(
                np.diff(is_match, prepend=False, append=False)
            ).reshape(-1, 2)
            for start, end in runs[runs[:, 1] - runs[:, 0] >= search_length].tolist():
                heapq.heappush(matches, (start - end, p + start, t + start))
        max_length, search_length = search_length - 1, min(
            search_length - 1, max(search_length // 2, min_match)
        )
    return tiles


def _find_match_starts(
    pattern: np.ndarray,
    pattern_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    n: int,
) -> Iterator[tuple[int, int]]:
    """Yield the pattern and text offsets of unmarked ``n``-token windows with equal hashes.

    Matches that can be extended to the left are skipped, which avoids a quadratic number of matches
    between two runs of the same repeated token.
    """
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for t, window_hash, prev_token in _iter_unmarked_windows(text, text_unmarked, n):
        starts_by_hash[window_hash][prev_token].append(t)
    for p, window_hash, prev_token in _iter_unmarked_windows(
        pattern, pattern_unmarked, n
    ):
        for prev_text_token, starts in starts_by_hash.get(window_hash, {}).items():
            if prev_token is None or prev_token != prev_text_token:
                yield from ((p, t) for t in starts)


def _iter_unmarked_windows(
    tokens: np.ndarray, is_unmarked: np.ndarray, n: int
) -> Iterator[tuple]:
    """Iterate over each unmarked window's start, hash and previous token (None if marked or absent)."""
    marked_cumsum = np.concatenate([[0], np.cumsum(~is_unmarked)])
    starts = np.flatnonzero(marked_cumsum[n:] == marked_cumsum[:-n])
    prev_tokens = np.where(
        (starts > 0) & is_unmarked[starts - 1], tokens[starts - 1], None
    )
    return zip(
        starts.tolist(),
        rolling_hashes(tokens, n)[starts].tolist(),
        prev_tokens.tolist(),
    )
