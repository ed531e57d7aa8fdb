"""Tests for the epsilon grid order join, checked against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import array, col, lit

from spendcast.llm.embedding_dedup import (
    find_candidate_block_pairs,
    find_embedding_duplicates,
)
from tests.comparing import rows_of
from tests.llm.corpora import find_connected_components, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def find_duplicates_brute_force(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(range(len(vectors)), edges)
    return [
        (node, degrees[node], component, component == node)
        for node, component in components.items()
    ]


def run_embedding_dedup(spark, vectors, labels, **options):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return rows_of(
        find_embedding_duplicates(table(spark, rows, EMBEDDING_SCHEMA), **options)
    )


def test_matches_brute_force_with_small_blocks_and_many_exact_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 12))[rng.integers(0, 40, 600)]
    vectors += rng.normal(scale=0.27, size=vectors.shape)
    vectors[400:] = vectors[0]
    labels = rng.integers(0, 2, 600)
    assert run_embedding_dedup(
        spark, vectors, labels, block_size=10
    ) == find_duplicates_brute_force(vectors, labels)


def test_matches_brute_force_when_large_blocks_are_split_within_a_task(spark):
    vectors = np.random.default_rng(2).normal(size=(2500, 4))
    labels = np.zeros(2500, int)
    vectors *= [4, 2, 1, 1]
    assert run_embedding_dedup(
        spark, vectors, labels, block_size=1500
    ) == find_duplicates_brute_force(vectors, labels)


def test_similarity_threshold_is_applied_in_double_precision(spark):
    rng, vectors = np.random.default_rng(3), []
    for cosine in [0.93 + 1e-12, 0.93 - 1e-12] * 20:
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    actual = run_embedding_dedup(
        spark, np.array(vectors), np.arange(80) // 2, block_size=1
    )
    assert [n_links for _, n_links, *_ in actual] == [1, 1, 0, 0] * 20


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0, 0.0], 1)]
    rows += [(20, [1e300, 0.0], 1), (21, [1e-300, -0.0], 1), (22, [1.0, 0.1], 1)]
    rows += [(22, [1.0, 0.1], 1), (None, [1.0, 0.0], 1), (15, [1.0, 0.0], 2)]
    assert rows_of(find_embedding_duplicates(table(spark, rows, EMBEDDING_SCHEMA))) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(16)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(find_embedding_duplicates(table(spark, [], EMBEDDING_SCHEMA))) == []


def test_distant_blocks_are_never_paired(spark):
    points_df = spark.range(300).select(
        lit(1).alias("label"),
        lit(1).alias("dimensions"),
        col("id").alias("block"),
        array(col("id") / 10).alias("point"),
    )
    expected_pairs = [(a, b) for a in range(300) for b in (a, a + 1) if b < 300]
    assert (
        rows_of(find_candidate_block_pairs(points_df, 1, 0.15), "left", "right")
        == expected_pairs
    )
