"""Speculative byte-pair encoding (BPE) of words, with exact verification.

A token sequence is a word's encoding if and only if every adjacent pair is *compatible*:
re-encoding the pair's bytes produces the same two tokens. A cheap greedy tokenization can therefore
be verified pairwise, and only words that fail verification fall back to iterative merging.
"""

import heapq
from collections.abc import Sequence

import numpy as np

from starmart.llm import ragged

_NO_MERGE = np.iinfo(np.int32).max
_LONG_WORD = 64


class IntMap:
    """An open-addressing hash table with non-negative integer keys and vectorized lookups."""

    def __init__(self, entries: dict[int, int], default: int) -> None:
        self._bits = (8 * len(entries)).bit_length() + 1
        size = (1 << self._bits) + len(entries) + 1
        self._keys = np.full(size, -1)
        self._values = np.full(size, default, np.int32)
        initial_slots = self._home(np.fromiter(entries, np.int64)).tolist()
        for slot, (key, value) in zip(initial_slots, entries.items()):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._values[slot] = key, value

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


class MergeTable:
    """A BPE vocabulary of byte strings, indexed by token ID, and its merge rules.

    Every byte must be a token. Each merge is a pair of IDs and must create a new token from earlier
    ones, as BPE training guarantees.
    """

    def __init__(
        self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int]]
    ) -> None:
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._size = len(tokens)
        self._lengths = np.array([len(token) for token in tokens])
        self._byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self._made = np.array(
            [token_to_id[tokens[a] + tokens[b]] for a, b in merges], np.int64
        )
        merge_pairs = np.array(merges, np.int64).reshape(-1, 2)
        ranks = np.arange(len(merges))

        self._rank = np.full(self._size, -1)
        self._rank[self._made] = ranks
        if (self._rank[self._made] != ranks).any() or (
            self._rank[merge_pairs] >= ranks[:, None]
        ).any():
            raise ValueError("each merge must make a new token from earlier ones")
        self._head, self._tail = np.arange(self._size), np.arange(self._size)
        self._head[self._made], self._tail[self._made] = merge_pairs.T
        self._pair_ranks = {
            a * self._size + b: rank for rank, (a, b) in enumerate(merges)
        }
        self._pair_map = IntMap(self._pair_ranks, _NO_MERGE)

        # A token whose bytes don't merge back into it is unreachable, so leave it out of the trie.
        reachable = set(self._byte_ids.tolist())
        for rank in np.flatnonzero(
            self.compatible(*merge_pairs.T, before=ranks)
        ).tolist():
            if reachable.issuperset(merges[rank]):
                reachable.add(int(self._made[rank]))
        self._edges, self._token_at = _build_trie(
            {tokens[token_id]: token_id for token_id in reachable}
        )

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode non-empty words, returning each token's ID at its first byte and -1 elsewhere."""
        result = np.full(len(data), -1)
        starts, candidate_ids = self.propose(data, offsets)
        word_indices = ragged.offsets_to_row_indices(offsets)[starts]
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_compatible = self.compatible(
            candidate_ids[pair_starts], candidate_ids[pair_starts + 1]
        )
        failed = np.zeros(len(offsets) - 1, bool)
        failed[word_indices[pair_starts[~is_compatible]]] = True
        result[starts] = np.where(failed[word_indices], -1, candidate_ids)

        lengths = np.diff(offsets)
        failed_short = failed & (lengths <= _LONG_WORD)
        positions, merged_ids = self._merge_together(
            data, offsets[:-1][failed_short], lengths[failed_short]
        )
        result[positions] = merged_ids
        for start, end in zip(
            offsets[:-1][failed & ~failed_short], offsets[1:][failed & ~failed_short]
        ):
            result[start:end] = self._merge_long(data[start:end])
        return result

    def propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest match and return the tokens' start offsets and IDs."""
        longest_ids = self._byte_ids[data]
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        positions = np.flatnonzero(remaining_bytes > 1)
        nodes, depth = data[positions].astype(np.int64), 1
        while len(positions):
            nodes = self._edges[nodes * 256 + data[positions + depth]].astype(np.int64)
            depth += 1
            matched_ids = self._token_at[nodes]
            longest_ids[positions[matched_ids >= 0]] = matched_ids[matched_ids >= 0]
            active = (nodes >= 0) & (remaining_bytes[positions] > depth)
            positions = positions[active]
            nodes = nodes[active]

        # Use pointer doubling over the chain of matches to find every token start.
        match_lengths = self._lengths[longest_ids]
        jumps = np.append(
            np.where(
                match_lengths < remaining_bytes,
                np.arange(len(data)) + match_lengths,
                -1,
            ),
            -1,
        )
        starts = offsets[:-1]
        while (next_starts := jumps[starts]).max(initial=-1) >= 0:
            starts = np.concatenate([starts, next_starts[next_starts >= 0]])
            jumps = jumps[jumps]
        starts = np.sort(starts)
        return starts, longest_ids[starts]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = _NO_MERGE
    ) -> np.ndarray:
        """Check that no merge with rank below ``before`` crosses each ``left``/``right`` boundary.

        The merges that built the two tokens are undone in reverse order. A cross-boundary merge
        would have applied if it takes priority over the last merge undone; ties go to the leftmost.
        """
        result = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            would_merge = self._pair_map[left * self._size + right] < before
            result[pair_indices[would_merge]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(~would_merge & (undo_left | (right_rank >= 0)))
            before = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self._tail[left], left)[active]
            right = np.where(undo_left, right, self._head[right])[active]
            pair_indices = pair_indices[active]
        return result

    def _merge_together(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE on a batch of short words, merging each one's lowest-rank pair per step."""
        positions = ragged.concat_ranges(starts, lengths)
        ids = self._byte_ids[data[positions]]
        output_positions = [positions[:0]]
        output_ids = [ids[:0]]
        while len(lengths):
            offsets = ragged.lengths_to_offsets(lengths)
            ranks = self._pair_map[ids * self._size + np.roll(ids, -1)].astype(np.int64)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < _NO_MERGE
            active = np.repeat(has_merge, lengths)
            output_positions.append(positions[~active])
            output_ids.append(ids[~active])
            merge_ranks, merge_indices = np.divmod(best_merges[has_merge], 1 << 32)
            ids[merge_indices], active[merge_indices + 1] = (
                self._made[merge_ranks],
                False,
            )
            positions = positions[active]
            ids = ids[active]
            lengths = lengths[has_merge] - 1
        return np.concatenate(output_positions), np.concatenate(output_ids)

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Run exact BPE on one word in O(n log n) time, using a heap over a doubly linked list."""
        ids = self._byte_ids[word].tolist()
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def get_pair_rank(pos: int) -> int:
            if pos < 0 or ids[pos] < 0 or next_pos[pos] == len(ids):
                return _NO_MERGE
            return self._pair_ranks.get(
                ids[pos] * self._size + ids[next_pos[pos]], _NO_MERGE
            )

        heap = sorted((get_pair_rank(pos), pos) for pos in range(len(ids)))
        while heap[0][0] < _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self._made[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
        return ids


def _build_trie(token_to_id: dict[bytes, int]) -> tuple[IntMap, np.ndarray]:
    """Return the trie's edges, keyed by ``256 * node + byte``, and the token ID at each node.

    Nodes 0 to 255 represent the corresponding single bytes.
    """
    edges: dict[int, int] = {}
    terminals = {}
    for token, token_id in token_to_id.items():
        node = token[0]
        for byte in token[1:]:
            node = edges.setdefault(256 * node + byte, 256 + len(edges))
        terminals[node] = token_id
    node_token_ids = np.full(257 + len(edges), -1)
    node_token_ids[list(terminals)] = list(terminals.values())
    return IntMap(edges, -1), node_token_ids
