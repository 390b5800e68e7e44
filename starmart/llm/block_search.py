"""Exact top-k search by inner product, with block-max pruning.

Each dimension acts as two terms, one for each sign. A block of adjacent vectors stores every term's
maximum, and a query's weighted sum of those maxima is an upper bound on the block's scores. Blocks
are scored from their forward indexes, highest bound first, until bounds fall below the k-th score.
See Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import ragged
from starmart.llm.batches import Columns, map_batches, rebatch_by_key

_LONG = np.iinfo(np.int64)
_EXACT_BITS = {np.float32: 24, np.float64: 53, np.int64: 63}


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each ``embedding`` component to ``floor(scale * x)``.

    Embeddings that are null, or contain a null or non-finite component, are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_size: int = 16,
    shard_size: int = 8192,
    batch_size: int = 8192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` largest inner products.

    Both inputs have ``vec_id`` and an integer array ``vector``. Ties go to the smaller id, and a
    query never matches its own id. Missing and null components count as 0, and scores saturate at
    64 bits. Rows with a null id or vector are ignored. Duplicate candidates are returned once per
    copy. Identical queries are deduplicated; different queries with the same id share one ranking.

    Id ranges are hash-partitioned into shards of about ``shard_size`` vectors and batches of about
    ``batch_size`` queries. A task processes one (shard, batch) cell at a time, so nothing is
    broadcast, and at most ``k`` rows per query and shard reach the final ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _select_valid_vectors(queries).distinct()
    vectors = _select_valid_vectors(vectors)
    num_shards = max(math.ceil(vectors.count() / shard_size), 1)
    num_batches = max(math.ceil(queries.count() / batch_size), 1)

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.expr(f"vec_id DIV {block_size}")), F.lit(num_buckets)
        )

    grid = vectors.withColumns(
        {
            "is_query": F.lit(False),
            "shard": hash_to_bucket(num_shards),
            "batch": explode_buckets(num_batches),
        }
    ).unionByName(
        queries.withColumns(
            {
                "is_query": F.lit(True),
                "shard": explode_buckets(num_shards),
                "batch": hash_to_bucket(num_batches),
            }
        )
    )
    cells = (
        grid.selectExpr(
            f"shard * {num_batches} + batch AS cell", "is_query", "vec_id", "vector"
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "is_query", "vec_id")
    )

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "cell"):
            offsets = ragged.run_offsets(batch["cell"].to_numpy())
            for start, end in zip(offsets, offsets[1:]):
                yield from _search_cell(batch.slice(start, end - start), k, block_size)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        map_batches(cells, search_cells, "query_id bigint, vec_id bigint, score bigint")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class BlockIndex:
    """Vectors sorted by id and split into blocks, each with term maxima and a forward index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> None:
        positions = np.arange(math.ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        self._is_filled = positions < len(ids)
        positions = np.minimum(positions, len(ids) - 1)
        self._ids = ids[positions]
        self._forward = vectors[positions]
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )

    def search(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, excluding ``own_id``."""
        term_weights = np.concatenate([np.maximum(query, 0), np.maximum(-query, 0)])
        upper_bounds = _clip_to_int64(self._maxima @ term_weights)
        pending_blocks = np.argsort(upper_bounds)[::-1]
        ids = scores = np.empty(0, np.int64)
        kth_score, step = _LONG.min, k + 1
        while len(pending_blocks):
            # Growing the step geometrically keeps the work vectorised when bounds are loose.
            blocks = pending_blocks[:step]
            pending_blocks = pending_blocks[step:]
            step = 4 * step
            candidate_scores = _clip_to_int64(
                self._forward[blocks].reshape(-1, len(query)) @ query
            )
            candidate_ids = self._ids[blocks].ravel()
            mask = (
                (candidate_scores >= kth_score)
                & (candidate_ids != own_id)
                & self._is_filled[blocks].ravel()
            )
            ids = np.append(ids, candidate_ids[mask])
            scores = np.append(scores, candidate_scores[mask])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == k:
                kth_score = scores[-1]
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= kth_score
                ]
        return ids, scores


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.transform(
        F.col("vector").cast("array<bigint>"), lambda x: F.coalesce(x, F.lit(0))
    )
    return df.select(F.col("vec_id").cast("long"), vector.alias("vector")).dropna()


def _search_cell(cell: pa.RecordBatch, k: int, block_size: int) -> Iterator[Columns]:
    num_candidates = cell["is_query"].false_count
    if num_candidates in (0, len(cell)):
        return
    ids = cell["vec_id"].to_numpy()
    vectors = _to_exact_matrix(cell["vector"])
    index = BlockIndex(ids[:num_candidates], vectors[:num_candidates], block_size)
    queries = zip(vectors[num_candidates:], ids[num_candidates:])
    match_ids, scores = zip(
        *(index.search(query, own_id, k) for query, own_id in queries)
    )
    query_ids = np.repeat(ids[num_candidates:], [len(matches) for matches in match_ids])
    yield [query_ids, np.concatenate(match_ids), np.concatenate(scores)]


def _to_exact_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a zero-padded matrix in the fastest dtype that represents inner products exactly."""
    values, offsets = ragged.from_lists(vectors)
    lengths = np.diff(offsets)
    width = max(int(lengths.max()), 1)
    max_abs_score = (
        width * max(int(values.max(initial=0)), -int(values.min(initial=0))) ** 2
    )
    dtype = next(
        (dtype for dtype, bits in _EXACT_BITS.items() if max_abs_score < 2**bits),
        object,
    )
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values.astype(dtype)
    return matrix


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, _LONG.min, _LONG.max)
    return scores.astype(np.int64)
