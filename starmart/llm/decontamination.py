"""Detect documents that contain benchmark items, even when the passages are reordered.

A *seed* is an n-gram of ``min_match`` words. Every tile (matched span) consists of seeds shared by
the document and the item, so a single corpus scan keeps only the words covered by seeds that pass
a Bloom filter built from the benchmark. Only those excerpts are joined to the benchmark seeds and
matched by greedy string tiling. Document text is never shuffled, and the benchmark can be any size.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import ragged
from starmart.llm.batches import Columns, map_batches, with_computed_columns
from starmart.llm.rows import (
    broadcast_if_small,
    filter_by_keys,
    row_key,
    text_or_empty,
    unique_column_name,
)
from starmart.llm.sieve import BloomFilter, broadcast_bloom_filter
from starmart.llm.tiling import greedy_string_tiling
from starmart.llm.words import find_alphanumeric_words, rolling_hashes
from starmart.sources.scratch import Materializer, materialize, temporary_tables

MIN_MATCH = 5
MIN_COVERAGE = 0.5

_TILES_TYPE = "array<struct<item_word int, doc_word int, n_words int>>"


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``contaminated, n_items``, and the best-matching item's ``item_id, coverage, tiles``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased alphanumeric
    sequences. A document contains an item if tiles of at least ``min_match`` words cover at least
    ``min_coverage`` of the item's words. The best match has the highest coverage, with ties broken
    by the smallest id.

    Items shorter than ``min_match`` words are insufficient evidence and never match. Null or empty
    text is uncontaminated. Uncontaminated rows have coverage 0 and null ``item_id`` and ``tiles``.
    Rows are evaluated on their text, even if their ids are null or duplicated. Duplicate benchmark
    items are counted once.
    """
    result_col = unique_column_name(docs, "verdict")
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("gap"), "item_id", "coverage", "tiles")
    )
    with temporary_tables(docs.sparkSession, "tiling") as materializer:
        matches = _find_contained_items(
            docs, benchmark, min_match, min_coverage, materializer
        )
        results = matches.groupBy("row").agg(
            best_match.alias("best"), F.count("*").alias("n_items")
        )
        results = materialize(
            results.select(F.struct("*").alias(result_col)), "contamination"
        )
    output_columns = {
        "contaminated": F.col(result_col).isNotNull(),
        "n_items": F.coalesce(f"{result_col}.n_items", F.lit(0)),
        "item_id": F.col(f"{result_col}.best.item_id"),
        "coverage": F.coalesce(f"{result_col}.best.coverage", F.lit(0.0)),
        "tiles": F.col(f"{result_col}.best.tiles"),
    }
    results = broadcast_if_small(results, most=100_000)
    joined = docs.join(results, row_key() == F.col(f"{result_col}.row"), "left")
    return joined.withColumns(output_columns).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the columns unchanged."""
    with temporary_tables(docs.sparkSession, "tiling") as materializer:
        matches = _find_contained_items(
            docs, benchmark, min_match, min_coverage, materializer
        )
        contaminated_keys = materialize(
            matches.select("row").distinct(), "contamination"
        )
    return filter_by_keys(
        docs, row_key(), broadcast_if_small(contaminated_keys), "anti"
    )


def _find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    materializer: Materializer,
) -> DataFrame:
    """Return ``row, item_id, coverage, tiles`` for each benchmark item found in a document."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = with_computed_columns(
        items.withColumn("item", F.xxhash64("item_id", "text")),
        F.col("text"),
        partial(_hash_words_and_seeds, width=min_match),
        "item_words array<bigint>, seeds array<bigint>",
    )
    items = materializer(items.drop("text"))
    item_seeds = items.selectExpr(
        "item", "size(item_words) AS n", "explode(seeds) AS seed"
    )
    bloom_filter = broadcast_bloom_filter(item_seeds.select("seed"))

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _extract_candidate_excerpts(batch, bloom_filter.value, min_match)
            for batch in batches
        )

    excerpts = map_batches(
        docs.select(row_key().alias("row"), text_or_empty().alias("text")),
        extract_excerpts,
        "row struct<id bigint, digest bigint>, words array<bigint>, places array<int>, "
        "seeds array<bigint>",
    )
    excerpts = materializer(excerpts.dropDuplicates(["row"]))

    # Each shared seed covers at most min_match words. This bound prunes most pairs before tiling.
    candidates = (
        excerpts.select("row", F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(item_seeds, "seed")
        .groupBy("row", "item", "n")
        .count()
        .filter(F.col("count") * min_match / F.col("n") >= min_coverage)
    )
    pairs = candidates.join(excerpts.drop("seeds"), "row").join(
        items.drop("seeds"), "item"
    )
    tiled_pairs = with_computed_columns(
        pairs,
        F.struct("item_words", "words", "places"),
        partial(_tile_pairs, min_match=min_match),
        f"coverage double, tiles {_TILES_TYPE}",
    )
    matches = tiled_pairs.filter(F.col("coverage") >= min_coverage)
    return matches.select("row", "item_id", "coverage", "tiles")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_alphanumeric_words(pc.utf8_lower(texts))
    return words.hashes(), words.offsets


def _hash_words_and_seeds(texts: pa.Array, width: int) -> Columns:
    word_hashes, offsets = _hash_words(texts)
    seed_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    seeds = rolling_hashes(word_hashes, width)[
        ragged.concat_ranges(offsets[:-1], seed_counts)
    ]
    return [
        ragged.to_lists(word_hashes.view(np.int64), offsets),
        ragged.to_lists(seeds.view(np.int64), ragged.lengths_to_offsets(seed_counts)),
    ]


def _extract_candidate_excerpts(
    batch: pa.RecordBatch, bloom_filter: BloomFilter, width: int
) -> Columns:
    """Return the row key, covered words, positions and seeds of each document's Bloom filter hits."""
    word_hashes, offsets = _hash_words(batch["text"])
    seeds = rolling_hashes(word_hashes, width)
    hits = bloom_filter.admitted(seeds)
    row_indices = np.searchsorted(offsets, hits, "right") - 1
    is_within_doc = hits + width <= offsets[row_indices + 1]
    hits = hits[is_within_doc]
    matched_rows = np.unique(row_indices[is_within_doc])
    positions = np.unique(hits[:, None] + np.arange(width))
    doc_offsets = np.append(offsets[matched_rows], len(word_hashes))
    excerpt_offsets = np.searchsorted(positions, doc_offsets)
    return [
        batch["row"].take(matched_rows),
        ragged.to_lists(word_hashes[positions].view(np.int64), excerpt_offsets),
        ragged.to_lists(
            positions - np.repeat(doc_offsets[:-1], np.diff(excerpt_offsets)),
            excerpt_offsets,
        ),
        ragged.to_lists(seeds[hits].view(np.int64), np.searchsorted(hits, doc_offsets)),
    ]


def _tile_pairs(pairs: pa.StructArray, min_match: int) -> Columns:
    """Run greedy string tiling on each item-excerpt pair, caching results for repeated passages."""
    cache: dict[tuple[bytes, bytes], Sequence] = {}
    coverages, tilings = [], []
    for fields in zip(*pairs.flatten()):
        item_words, doc_words, positions = (field.values.to_numpy() for field in fields)
        # Insert a non-matching sentinel at each gap in the excerpt so that tiles cannot span it.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        doc_words, positions = np.insert(doc_words, gaps, 0), np.insert(
            positions, gaps, -1
        )
        key = item_words.tobytes(), doc_words.tobytes()
        if key not in cache:
            cache[key] = greedy_string_tiling(
                item_words.view(np.uint64), doc_words.view(np.uint64), min_match
            )
        coverages.append(sum(tile.length for tile in cache[key]) / len(item_words))
        tilings.append(
            [
                (item_start, int(positions[doc_start]), n)
                for item_start, doc_start, n in sorted(cache[key])
            ]
        )
    return [coverages, tilings]
