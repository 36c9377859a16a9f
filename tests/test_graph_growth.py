"""Scalability tests for the graph algorithms.

Shuffle volume scales with the number of edges rather than paths or iterations, and processing in blocks does not
change the results.
"""

import random

import pytest
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)
from skyweave.graph.betweenness import betweenness, compute_sample_size
from skyweave.graph.components import with_group_id_and_size
from skyweave.graph.cores import compute_core_numbers
from skyweave.graph.pagerank import pagerank
from skyweave.graph.reach import estimate_reach
from tests import brute_force
from tests.builders import make_edges_df
from tests.comparing import assert_same_rows, collect_stage_metrics


def generate_random_edges(num_vertices: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(21)
    return sorted({tuple(rng.sample(range(num_vertices), 2)) for _ in range(num_edges)})


def test_betweenness_search_between_two_hubs_does_not_expand_their_spokes(spark):
    edge_list = [
        (0, 1),
        *((v % 2, v) for v in range(4, 404)),
        *((v, v + 2) for v in range(4, 404) if v % 4 < 2),
    ]
    edge_list += [edge[::-1] for edge in edge_list]
    actual = {}
    metrics = collect_stage_metrics(
        spark,
        lambda: actual.update(betweenness(make_edges_df(spark, edge_list)).collect()),
    )
    assert actual == pytest.approx(brute_force.betweenness(edge_list), abs=0.01)
    assert metrics["shuffled_rows"] < 50 * compute_sample_size(0.01, 0.999)


def test_reach_estimate_on_small_graph_matches_builtin_hll_sketch(spark):
    edges_df = (
        spark.range(3, 1500)
        .selectExpr("1 + id % 2 AS src", "id AS dst")
        .union(make_edges_df(spark, [(0, 1), (0, 2)]))
    )
    sketches_df = (
        spark.range(1500)
        .groupBy(col("id") % 2)
        .agg(hll_sketch_agg("id", 11).alias("sketch"))
    )
    expected = sketches_df.agg(
        hll_sketch_estimate(hll_union_agg("sketch")) - 1
    ).first()[0]
    assert_same_rows(
        estimate_reach(edges_df, 2, 11).filter("id = 0"), [(0, 2, expected)]
    )
