"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Compute each document's set fingerprint, count vector and *prefix*: enough of its rarest shingles
   that the prefixes of any two similar sets must overlap (prefix filtering).
2. Deduplicate documents with identical shingle sets, regardless of the number of copies.
3. Group sets that share a prefix shingle into a *cell*. Unlike a single R-tree over the corpus,
   cells partition the search without missing any pairs. Large cells are split into blocks.
4. For each pair of blocks, prune candidates using R-trees over the count vectors.
5. Fetch the sets of the remaining candidate pairs only, and verify them exactly.
6. Reduce each task's links to a spanning forest, then merge the forests into connected components.

Document text is never shuffled. Counting all links is quadratic in the number of *distinct* texts
in a near-duplicate cluster, but that work is distributed evenly across tasks.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import jaccard_tiles, ragged
from starmart.llm.batches import Columns, map_batches
from starmart.llm.count_tree import CountVectors
from starmart.llm.rows import broadcast_if_small, filter_by_keys, text_or_empty
from starmart.llm.shingles import fit_shingler
from starmart.llm.sieve import broadcast_bloom_filter
from starmart.operators.graphs import connected_components
from starmart.sources.scratch import Materializer, materialize, temporary_tables

WIDTH = 5
THRESHOLD = 0.8
BLOCK_SIZE = 768

_NUM_PRECEDING_TOKENS = 4
_SHINGLES_PER_MEMBER = 512


def jaccard_components(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every row of ``docs``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A document's shingle set holds
    its distinct n-grams of ``width`` words, or the whole word sequence if it is shorter. Documents
    are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and ``n_links`` counts the other rows directly linked
    to this one.

    Null, empty or blank text has an empty set and no links. Rows with a null id are excluded from
    matching and have a null component. Duplicate rows count as copies of each other, and rows with
    the same id share a component. ``block_size`` affects only speed and memory usage.
    """
    with temporary_tables(docs.sparkSession, "jaccard") as materializer:
        return materialize(
            _compute_components(docs, width, threshold, block_size, materializer),
            "near-copies",
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each component from :func:`jaccard_components`.

    Retained rows are unchanged, and duplicate rows are reduced to one. Rows with a null id or no
    words have no links and are always kept. Distinct texts that share a retained id are also kept.
    """
    with temporary_tables(docs.sparkSession, "jaccard") as materializer:
        duplicates = (
            _compute_components(docs, width, threshold, BLOCK_SIZE, materializer)
            .filter("n_links > 0")
            .groupBy("doc_id")
            .agg(
                F.expr("bool_or(doc_id = component_id) AS stays"),
                F.count("*").alias("rows"),
            )
            .filter("NOT stays OR rows > 1")
        )
        duplicates = materialize(duplicates, "duplicates")
    doc_id = F.col("doc_id")
    unique_docs = filter_by_keys(
        docs, doc_id, broadcast_if_small(duplicates.select("doc_id")), "anti"
    )
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_keys(
        docs, doc_id, broadcast_if_small(repeated_ids), "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def compute_component_ids(docs: DataFrame, materializer: Materializer) -> DataFrame:
    """Materialize one ``doc_id, component_id`` row per id, omitting each component's smallest id."""
    signatures, distinct_sets, links = _run_similarity_join(
        docs, WIDTH, THRESHOLD, BLOCK_SIZE, materializer
    )
    duplicate_sets = distinct_sets.filter("copies > 1").selectExpr(
        "digest", "check", "doc_id AS root"
    )
    duplicate_docs = signatures.join(
        broadcast_if_small(duplicate_sets), ["digest", "check"]
    )
    edges = links.select("doc_id", "root").union(
        duplicate_docs.select("doc_id", "root")
    )
    return materializer(connected_components(edges).toDF("doc_id", "component_id"))


def _compute_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    block_size: int,
    materializer: Materializer,
) -> DataFrame:
    """Compute :func:`jaccard_components`. The result is valid while the temporary tables exist."""
    return _label(
        *_run_similarity_join(docs, width, threshold, block_size, materializer),
        materializer,
    )


def _run_similarity_join(
    docs: DataFrame,
    width: int,
    threshold: float,
    block_size: int,
    materializer: Materializer,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row signatures, the distinct shingle sets, and the links between those sets."""
    threshold = Fraction(threshold).limit_denominator(10_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    shingler = docs.sparkSession.sparkContext.broadcast(fit_shingler(docs, width))
    signatures = materializer(_compute_signatures(docs, shingler, threshold))
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    aggregations = F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    distinct_sets = materializer(
        valid_signatures.groupBy("digest", "check").agg(*aggregations)
    )

    members = materializer(_assign_cells(valid_signatures, distinct_sets, materializer))
    candidates = materializer(
        _filter_candidates(_assign_tiles(members, block_size, materializer), threshold)
    )
    links = materializer(_verify_candidates(candidates, docs, shingler, threshold))
    return signatures, distinct_sets, links


def _compute_signatures(
    docs: DataFrame, shingler: Broadcast, threshold: Fraction
) -> DataFrame:
    """Compute each row's set size, 128-bit fingerprint (``digest, check``), counts and prefix."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            tokens, offsets = shingler.value(batch["text"])
            sizes = np.diff(offsets)
            vectors = CountVectors.of(tokens, offsets)
            min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
            prefix_lengths = np.minimum(sizes - min_overlap + 1, sizes)
            prefix_tokens = tokens[ragged.concat_ranges(offsets[:-1], prefix_lengths)]
            yield [
                batch["doc_id"],
                sizes,
                *_compute_fingerprints(tokens, offsets),
                ragged.to_binaries(vectors.counts, vectors.offsets),
                ragged.to_lists(
                    prefix_tokens, ragged.lengths_to_offsets(prefix_lengths)
                ),
            ]

    return map_batches(
        docs,
        compute_batch_signatures,
        "doc_id bigint, n_shingles bigint, digest bigint, check bigint, "
        "counts binary, prefix array<bigint>",
    )


def _compute_fingerprints(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shingle_sets = (tokens[start:end] for start, end in zip(offsets, offsets[1:]))
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64)
        .reshape(-1, 2)
        .T
    )


def _assign_cells(
    signatures: DataFrame, distinct_sets: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return one row per distinct set that may belong to a cell, with its candidate ``cells``.

    A token needs no cell if it has the same predecessor in every prefix that contains it, because
    those sets are already compared in an earlier cell. This prunes unique tokens and most tokens
    shared by duplicates. Each cell entry includes ``reach``, the number of tokens in the set from
    that position onward, and ``earlier``, the set's preceding cells.
    """
    previous_tokens = F.concat(
        F.array("digest"), F.slice("prefix", 1, F.array_size("prefix") - 1)
    )
    cell_tokens = (
        signatures.select(
            F.inline(F.arrays_zip("prefix", previous_tokens)).alias("token", "before")
        )
        .groupBy("token")
        .agg((F.min("before") != F.max("before")).alias("is_meeting"))
        .filter("is_meeting")
    )
    bloom_filter = broadcast_bloom_filter(materializer(cell_tokens.select("token")))

    def list_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            prefix_tokens, offsets = ragged.from_lists(batch["prefix"])
            positions = bloom_filter.value.admitted(prefix_tokens)
            tokens = prefix_tokens[positions]
            row_indices = np.searchsorted(offsets, positions, "right") - 1
            preceding_cells = np.zeros((len(tokens), _NUM_PRECEDING_TOKENS), np.int64)
            for lag in range(1, _NUM_PRECEDING_TOKENS + 1):
                preceding_cells[lag:, lag - 1] = tokens[:-lag] * (
                    row_indices[lag:] == row_indices[:-lag]
                )
            cells = pa.StructArray.from_arrays(
                [
                    tokens,
                    batch["n_shingles"].to_numpy()[row_indices]
                    - (positions - offsets[row_indices]),
                    ragged.to_lists(
                        preceding_cells.ravel(),
                        np.arange(len(tokens) + 1) * _NUM_PRECEDING_TOKENS,
                    ),
                ],
                ["token", "reach", "earlier"],
            )
            cell_offsets = ragged.run_offsets(row_indices)
            matched_rows = batch.drop_columns("prefix").take(
                row_indices[cell_offsets[:-1]]
            )
            yield [*matched_rows.columns, ragged.to_lists(cells, cell_offsets)]

    assignments = map_batches(
        signatures.select("doc_id", "digest", "n_shingles", "counts", "prefix"),
        list_cells,
        "doc_id bigint, digest bigint, n_shingles bigint, counts binary, "
        "cells array<struct<token bigint, reach bigint, earlier array<bigint>>>",
    )
    join_keys = ["doc_id", "digest"]
    return assignments.dropDuplicates(join_keys).join(
        distinct_sets.drop("check"), join_keys
    )


def _assign_tiles(
    members: DataFrame, block_size: int, materializer: Materializer
) -> DataFrame:
    """Replicate each member to every tile (pair of blocks in a cell) that includes its block.

    A shared passage produces many cells with identical members, so only the first is kept.
    """
    entries = members.select("*", F.inline("cells")).drop("cells")
    previous_token = F.coalesce(F.nullif(F.col("earlier")[0], F.lit(0)), "digest")
    weighted_size = (
        F.sum(F.greatest("n_shingles", F.lit(_SHINGLES_PER_MEMBER)))
        / _SHINGLES_PER_MEMBER
    )
    num_blocks = F.least(F.ceil(weighted_size / block_size), F.count("*")).cast("int")
    membership_hash = F.struct(
        F.bit_xor("digest"), F.bit_xor(F.xxhash64("doc_id", "digest"))
    )
    cells = (
        entries.groupBy("token")
        .agg(
            num_blocks.alias("blocks"),
            membership_hash.alias("membership"),
            (F.min(previous_token) != F.max(previous_token)).alias("is_meeting"),
        )
        .filter("is_meeting")
        .groupBy("membership", "blocks")
        .agg(F.min("token").alias("token"))
    )
    cells = broadcast_if_small(materializer(cells.drop("membership")))
    return (
        entries.join(cells, "token")
        .withColumn("block", F.pmod(F.hash("digest"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(
            "tile",
            F.expr(
                "struct(token, least(block, other) AS low, greatest(block, other) AS high)"
            ),
        )
        .drop("token", "blocks", "other")
    )


def _filter_candidates(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        *_tile_sort_columns("block")
    )
    filter_fn = partial(jaccard_tiles.filter_tiles, threshold=threshold)
    return map_batches(sorted_tiles, filter_fn, jaccard_tiles.CANDIDATES_SCHEMA)


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, shingler: Broadcast, threshold: Fraction
) -> DataFrame:
    """Verify candidates exactly. Recomputing their shingles is cheaper than storing every set."""
    join_keys = ["doc_id", "digest"]
    bloom_filter = broadcast_bloom_filter(candidates.select(F.xxhash64("doc_id")))

    def compute_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch = batch.take(
                bloom_filter.value.admitted(batch["hashed_id"].to_numpy())
            )
            tokens, offsets = shingler.value(batch["text"])
            digests, _ = _compute_fingerprints(tokens, offsets)
            yield [batch["doc_id"], digests, ragged.to_binaries(tokens, 8 * offsets)]

    shingle_sets = map_batches(
        docs.withColumn("hashed_id", F.xxhash64("doc_id")).filter("doc_id IS NOT NULL"),
        compute_shingle_sets,
        "doc_id bigint, digest bigint, tokens binary",
    )
    candidate_sets = candidates.join(shingle_sets.dropDuplicates(join_keys), join_keys)
    sorted_tiles = candidate_sets.repartition("tile").sortWithinPartitions(
        *_tile_sort_columns("slot")
    )
    verify_fn = partial(jaccard_tiles.verify_tiles, threshold=threshold)
    return map_batches(sorted_tiles, verify_fn, jaccard_tiles.LINKS_SCHEMA)


def _tile_sort_columns(last_column: str) -> list[str]:
    return ["tile.token", "tile.low", "tile.high", last_column]


def _label(
    signatures: DataFrame,
    distinct_sets: DataFrame,
    links: DataFrame,
    materializer: Materializer,
) -> DataFrame:
    """Compute link counts and component ids for the distinct sets and join them to all rows."""
    link_counts = links.groupBy("doc_id", "digest").agg(
        F.sum("n_links").alias("n_links")
    )
    linked_sets = distinct_sets.join(
        link_counts, ["doc_id", "digest"], "left"
    ).selectExpr(
        "digest",
        "check",
        "doc_id AS root",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
    )
    linked_sets = broadcast_if_small(materializer(linked_sets.filter("n_links > 0")))
    joined = signatures.join(linked_sets, ["digest", "check"], "left")
    edges = links.select("doc_id", "root").union(joined.select("doc_id", "root"))
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return joined.join(broadcast_if_small(components), "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "if(doc_id IS NULL, 0, coalesce(n_links, 0)) AS n_links",
    )
