"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyweave.llm import linking
from skyweave.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    compute_exact_jaccard,
    fewest_matches,
    jaccard_join,
    compute_minhashes,
    hash_shingles,
)
from tests.builders import make_df, list_snapshot_dirs
from tests.comparing import assert_same_rows, executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    expected_clusters,
    generate_text,
    words,
)


def shingle_set(text):
    tokens = (text or "").lower().encode().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"w{rng.randrange(10**6)}"
    return " ".join(edited)


def test_clusters_match_brute_force_when_group_spans_many_blocks(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    rng = random.Random(1)
    cluster_words = words(rng, 150)
    chain_words = words(rng, 400)
    shared_passage = generate_text(rng, 70)
    texts = [
        apply_random_edits(rng, cluster_words, rng.randint(0, 4)) for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(rng, rng.randint(3, 40))}\n{shared_passage}" for _ in range(60)
    ]
    texts += (
        [generate_text(rng, rng.randint(1, 60)) for _ in range(60)]
        + EDGE_CASE_TEXTS * 2
        + ["Two  Words", "two words\n"]
    )
    rng.shuffle(texts)
    shingles = list(map(shingle_set, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    assert_same_rows(
        jaccard_join(make_documents_df(spark, texts).repartition(3)),
        expected_clusters(len(texts), edges),
    )


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    base = generate_text(random.Random(2), 100)
    rows = [
        (None, base),
        (3, base),
        (3, base),
        (3, f"{base} more"),
        (7, base.upper()),
        (3, "other"),
    ] + [(9, None)] * 2
    deduped_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    assert_same_rows(
        deduped_df.selectExpr("doc_id", "left(text, 5)"),
        [(3, base[:5]), (3, "other"), (9, None), (9, None)],
    )


def test_similarity_threshold_is_inclusive():
    tokens = [f"w{i}" for i in range(105)]
    texts = pa.array([" ".join(tokens[:count]) for count in (84, 104, 105)])
    match_mask = JaccardConfig().links(
        texts, np.array([0]), np.array([1, 2]), np.ones((1, 2), bool)
    )
    assert match_mask.tolist() == [[True, False]]


@pytest.mark.parametrize("compared", [32, 64, 195])
def test_prunes_pairs_when_posterior_is_below_tolerance(compared):
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(num_matches):
        density = grid**num_matches * (1 - grid) ** (compared - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = fewest_matches(compared, 0.8, 1e-4)
    assert compute_posterior(min_matches - 1) < 1e-4 <= compute_posterior(min_matches)


def test_pruning_keeps_all_similar_pairs_and_drops_dissimilar_pairs():
    rng = random.Random(3)
    base = words(rng, 300)
    hashes, offsets = hash_shingles(
        pa.array(
            [apply_random_edits(rng, base, rng.randrange(30)) for _ in range(200)]
        ),
        5,
    )
    signatures = compute_minhashes(hashes, offsets, 195)
    all_indices = np.arange(200)
    candidate_mask = JaccardConfig().prune(
        signatures, signatures, np.ones((200, 200), bool)
    )
    exact_jaccard = compute_exact_jaccard(hashes, offsets, all_indices, all_indices)
    assert candidate_mask[exact_jaccard >= 0.8].all()
    assert candidate_mask[exact_jaccard < 0.5].mean() < 0.01


def test_cleans_up_intermediate_sketch_and_bucket_snapshots(spark):
    initial_dirs = list_snapshot_dirs(spark)
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, ["one two", "One two", "three"])
    )
    assert (len(list_snapshot_dirs(spark) - initial_dirs), deduped_df.count()) == (1, 2)


def test_deduplication_shuffles_full_rows_once(spark, without_broadcasts):
    deduped_df = drop_near_duplicates(make_documents_df(spark, ["one", "one", "two"]))
    assert executed_plan(deduped_df).count("Exchange hashpartitioning") == 2
