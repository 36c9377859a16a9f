"""Tests for embedding deduplication against all-pairs cosine similarity, and for the estimator's accuracy."""

import math

import numpy as np

from skyweave.llm import linking
from skyweave.llm.embedding_dedup import (
    CosineConfig,
    encode,
    estimate_cosines,
    find_embedding_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import expected_clusters, make_vector_table


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, base_vectors, cosines):
    """Generate a random unit vector with the given cosine similarity to each unit vector in ``base_vectors``."""
    noise = rng.standard_normal(base_vectors.shape)
    noise = normalize_rows(
        noise - base_vectors * np.sum(noise * base_vectors, axis=1, keepdims=True)
    )
    return base_vectors * cosines[:, None] + noise * np.sqrt(1 - cosines[:, None] ** 2)


def test_clusters_match_brute_force_when_a_third_of_vectors_are_near_duplicates(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 64)
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((200, 48)))
    dense_cluster = make_vectors_at_cosine(
        rng, base[:1].repeat(200, axis=0), rng.uniform(0.93, 1, 200)
    )
    matrix = np.vstack(
        [
            base,
            make_vectors_at_cosine(rng, base, rng.uniform(0.88, 0.92, 200)),
            dense_cluster,
            base[:20],
            8 * base[:20],
        ]
    )
    matrix = rng.permutation(matrix).astype(np.float32).astype(float)
    edges = np.argwhere(
        np.triu(normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9, 1)
    ).tolist()
    vectors_df = spark.createDataFrame(
        make_vector_table(enumerate(matrix.tolist()))
    ).repartition(3)
    assert_same_rows(
        find_embedding_duplicates(vectors_df, CosineConfig(cell_size=64)),
        expected_clusters(len(matrix), edges),
    )


def test_invalid_vectors_and_mismatched_dimensions_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e30, 2e30]),
        (21, [1.0, 2.0, 0.0]),
    ]
    expected = [
        *expected_clusters(12, []),
        (20, 2, 20, True),
        (20, 2, 20, True),
        (None, 2, 20, False),
        (21, 0, 21, True),
    ]
    assert_same_rows(
        find_embedding_duplicates(spark.createDataFrame(make_vector_table(rows))),
        expected,
    )


def test_cosine_estimates_are_unbiased_and_bound_prunes_dissimilar_pairs():
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((1500, 64)))
    codes = encode(
        np.vstack(
            [
                base_vectors,
                make_vectors_at_cosine(rng, base_vectors, np.full(1500, 0.9)),
            ]
        ),
        seed=0,
    )
    left = np.arange(1500)
    right = np.arange(1500, 3000)
    assert abs(np.diag(estimate_cosines(codes, left, right)).mean() - 0.9) < 0.003
    candidate_mask = CosineConfig().plausible(codes, left, right)
    assert np.diag(candidate_mask).all()
    assert candidate_mask.sum() - 1500 < 10
