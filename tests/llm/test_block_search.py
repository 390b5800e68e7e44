"""Tests that block-pruned top-k search matches brute-force search."""

import math
import random

import numpy as np

from starmart.llm.block_search import BlockIndex, quantize, top_k
from starmart.operators.frames import create_literal_df
from tests.comparison import rows
from tests.llm.corpus import (
    assert_job_matches_sql,
    tiny_batches,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (
                max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_scores = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    return results


def test_sharded_batched_search_matches_brute_force_on_ties_and_edge_cases(spark):
    rng = random.Random(5)
    lengths = enumerate(rng.choices([0, 3, 4], k=220), -20)
    vectors = [(n, rng.choices(range(-2, 3), k=length)) for n, length in lengths]
    vectors += [(n, [2, 2, 2, 2]) for n in range(200, 300)] + [(201, [2, 2, 2, 2])]
    vectors += [
        (300, [2**13 + 1, 1]),
        (310, [2**30 + 1, 1]),
        (320, [-(2**62)]),
        (330, [2**62]),
    ]
    queries = [row for row in vectors if row[0] % 10 == 0]
    invalid_rows = [(None, [9, 9, 9]), (400, None)]
    inputs = [
        with_conflicting_columns(
            create_literal_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
        )
        for valid_rows in (queries * 2, vectors)
    ]
    with tiny_batches(spark):
        actual = rows(top_k(*inputs, k=7, block_size=2, shard_size=40, batch_size=10))
    assert actual == brute_force_top_k(queries, vectors, 7)


def test_top_k_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    vectors = create_literal_df(spark, [(1, [1]), (2, [-3])], VECTOR_SCHEMA)
    assert rows(top_k(vectors, vectors, k=5)) == [(1, 1, 2, -3), (2, 1, 1, -3)]
    assert rows(top_k(vectors, vectors.limit(0), k=5)) == []
    assert rows(top_k(vectors.limit(0), vectors, k=5)) == []


def test_search_prunes_blocks_with_low_upper_bound():
    index = BlockIndex(np.arange(1000), np.arange(1000.0)[:, None] - 500, block_size=10)
    index._forward[10:] = -1e6
    ids, scores = index.search(np.array([-1.0]), own_id=1, k=3)
    assert (ids.tolist(), scores.tolist()) == ([0, 2, 3], [500, 498, 497])


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    input_df = create_literal_df(
        spark, enumerate(embeddings), "vec_id bigint, embedding array<float>"
    )
    assert rows(quantize(input_df)) == [(0, [128, -1]), (5, [])]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(spark, "block_max_top_k", "embeddings", sample_dir)
