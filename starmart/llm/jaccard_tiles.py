"""Per-task filter and verification stages of the tiled Jaccard similarity join.

A tile pairs one block of a cell with itself or with another block, so its size is bounded.
Candidate pairs are never emitted as rows: each member stores its partners as a bitmap with one bit
per slot in its tile.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starmart.llm import ragged
from starmart.llm.batches import Columns, rebatch_by_key
from starmart.llm.count_tree import CountVectors, RTreeForest, RTreeLevel, is_similar

TILE_TYPE = "struct<token bigint, low int, high int>"
CANDIDATES_SCHEMA = f"tile {TILE_TYPE}, doc_id bigint, digest bigint, copies bigint, slot int, partners binary"
LINKS_SCHEMA = "doc_id bigint, digest bigint, root bigint, n_links bigint"

_COLUMNS_PER_STEP = 1 << 12
_PAIRS_PER_STEP = 1 << 14


def filter_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    """Yield the candidates from the R-tree join as ``CANDIDATES_SCHEMA`` columns.

    The input must be sorted by tile and block.
    """
    for batch in rebatch_by_key(batches, "tile"):
        tile_keys = [key.to_numpy() for key in batch["tile"].flatten()]
        tile_offsets = ragged.run_offsets(*tile_keys)
        block_offsets = ragged.run_offsets(*tile_keys, batch["block"].to_numpy())
        sizes = batch["n_shingles"].to_numpy()
        reach = batch["reach"].to_numpy()
        vectors = CountVectors(*ragged.from_binaries(batch["counts"]), sizes)
        earlier = batch["earlier"].flatten().to_numpy().reshape(len(batch), -1)
        points = RTreeLevel(
            vectors.folded(np.arange(len(batch))), sizes, reach, earlier
        )
        tree_offsets = np.searchsorted(block_offsets, tile_offsets)

        slots = ragged.concat_ranges(0, np.diff(tile_offsets))
        bitmap_offsets = ragged.lengths_to_offsets(
            np.repeat((np.diff(tile_offsets) + 7) // 8, np.diff(tile_offsets))
        )
        partners = np.zeros(8 * bitmap_offsets[-1], bool)
        is_candidate = np.zeros(len(batch), bool)
        for a, b in RTreeForest(points, block_offsets).join(
            tree_offsets[:-1], tree_offsets[1:] - 1, threshold
        ):
            passes_filter = vectors.may_be_similar(a, b, threshold)
            a, b = a[passes_filter], b[passes_filter]
            partners[8 * bitmap_offsets[a] + slots[b]] = is_candidate[a] = is_candidate[
                b
            ] = True
        candidates = batch.select(["tile", "doc_id", "digest", "copies"]).filter(
            is_candidate
        )
        bitmaps = ragged.to_binaries(np.packbits(partners), bitmap_offsets)
        yield [*candidates.columns, slots[is_candidate], bitmaps.filter(is_candidate)]


def verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    """Verify candidate pairs by exact Jaccard similarity and yield ``LINKS_SCHEMA`` columns.

    The input must include ``tokens`` and be sorted by tile and slot. Each linked member produces
    one row with its number of linked documents and the minimum ID in its connected component, both
    local to the tile.
    """
    for batch in rebatch_by_key(batches, "tile"):
        tile_keys = [key.to_numpy() for key in batch["tile"].flatten()]
        tile_offsets = ragged.run_offsets(*tile_keys)
        token_bytes, byte_offsets = ragged.from_binaries(batch["tokens"])
        tokens = token_bytes.view(np.int64)
        token_offsets = byte_offsets // 8
        bitmaps, bitmap_offsets = ragged.from_binaries(batch["partners"])
        ids, slots, copies = (
            batch[name].to_numpy() for name in ("doc_id", "slot", "copies")
        )
        roots = ids.copy()
        n_links = np.zeros(len(batch), np.int64)
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            tile = slice(start, end)
            partners = np.unpackbits(
                bitmaps[bitmap_offsets[start] : bitmap_offsets[end]]
            ).reshape(end - start, -1)
            a, b = np.nonzero(partners[:, slots[tile]])
            sizes = np.diff(token_offsets[start : end + 1])
            tile_tokens = tokens[token_offsets[start] : token_offsets[end]]
            set_ids = np.arange(len(sizes)).repeat(sizes)

            # To avoid double counting, keep a pair only in the cell of its first shared token.
            is_earlier = tile_tokens < tile_keys[0][start]
            is_first = (
                _intersection_sizes(
                    tile_tokens[is_earlier], set_ids[is_earlier], len(sizes), a, b
                )
                == 0
            )
            a, b = a[is_first], b[is_first]
            overlaps = _intersection_sizes(tile_tokens, set_ids, len(sizes), a, b)
            is_link = is_similar(overlaps, sizes[a] + sizes[b], threshold)
            a, b = a[is_link], b[is_link]

            np.add.at(n_links[tile], a, copies[tile][b])
            np.add.at(n_links[tile], b, copies[tile][a])
            roots[tile] = _min_component_ids(ids[tile], a, b)
        has_links = n_links > 0
        yield [
            ids[has_links],
            batch["digest"].filter(has_links),
            roots[has_links],
            n_links[has_links],
        ]


def _intersection_sizes(
    tokens: np.ndarray, set_ids: np.ndarray, n_sets: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, using bitsets of the tokens found in multiple sets."""
    overlaps = np.zeros(len(a), np.int64)
    if len(a) == 0:
        return overlaps
    order = np.argsort(tokens)
    doc_freqs = np.diff(ragged.run_offsets(tokens[order]))
    overlaps += np.count_nonzero(doc_freqs == n_sets)
    in_bitset = (doc_freqs > 1) & (doc_freqs < n_sets)
    set_ids = set_ids[order][in_bitset.repeat(doc_freqs)]
    offsets = ragged.lengths_to_offsets(doc_freqs[in_bitset])
    for first_column in range(0, len(offsets) - 1, _COLUMNS_PER_STEP):
        column_offsets = offsets[first_column : first_column + _COLUMNS_PER_STEP + 1]
        bits = np.zeros((n_sets, (len(column_offsets) + 62) // 64 * 64), bool)
        bits[
            set_ids[column_offsets[0] : column_offsets[-1]],
            ragged.offsets_to_row_indices(column_offsets),
        ] = True
        bits = np.packbits(bits, axis=1).view(np.uint64)
        for start in range(0, len(a), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            overlaps[chunk] += np.bitwise_count(bits[a[chunk]] & bits[b[chunk]]).sum(
                1, np.int64
            )
    return overlaps


def _min_component_ids(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each member's connected component, given edges ``(a, b)``."""
    parents = np.arange(len(ids))
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, parents, ids)
    return min_ids[parents]
