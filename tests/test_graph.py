"""Tests comparing the graph algorithms with brute-force reference implementations."""

import random
from itertools import pairwise, permutations

import pytest

from skyweave.analytics.duckdb_sql import WITH_NETWORK
from skyweave.graph import components, paths, queries
from skyweave.graph.betweenness import betweenness
from skyweave.graph.communities import detect_communities
from skyweave.graph.cores import compute_core_numbers
from skyweave.graph.cut_vertices import find_cut_vertices
from skyweave.graph.pagerank import pagerank
from tests import brute_force
from tests.builders import make_edges_df, make_df, list_snapshot_dirs
from tests.comparing import as_tuples, assert_same_rows, run_sql


def generate_edge_case_graph() -> list[tuple[int, int]]:
    """Return a sparse random graph with a hub, a directed path into a cycle, a clique and small isolated components."""
    rng = random.Random(9)
    sparse_edges = (tuple(rng.sample(range(60), 2)) for _ in range(85))
    hub_edges = (
        edge
        for spoke in range(40, 75)
        for edge in rng.sample([(0, spoke), (spoke, 0)], rng.randint(1, 2))
    )
    path_and_cycle_edges = pairwise([5, *range(100, 108), 104])
    clique_edges = [*permutations(range(200, 206), 2), (200, 1)]
    small_component_edges = [
        (-1, 2**62),
        *pairwise([300, 301, 302, 300, 303, 304, 300]),
    ]
    return sorted(
        {
            *sparse_edges,
            *hub_edges,
            *path_and_cycle_edges,
            *clique_edges,
            *small_component_edges,
        }
    )


EDGES = generate_edge_case_graph()
SUCCESSORS = brute_force.build_adjacency(EDGES)
NEIGHBOURS = brute_force.build_undirected_adjacency(EDGES)


@pytest.fixture
def edges(spark, without_broadcasts):
    return make_edges_df(spark, EDGES)


@pytest.fixture(scope="module")
def flights(small_dir):
    return as_tuples(run_sql(small_dir, f"{WITH_NETWORK} SELECT src, dst FROM flights"))


def test_shortest_hop_counts_have_no_depth_limit(spark, edges):
    hops = brute_force.bfs_distances(SUCCESSORS, 5)
    predecessors = {
        v: [u for u in hops if v in SUCCESSORS[u] and hops[u] == hops[v] - 1]
        for v in hops
    }
    actual = paths.shortest_hop_counts(make_df(spark, "id bigint", [(5,)]), edges)
    assert_same_rows(
        actual,
        [
            (vertex, hops[vertex], min(predecessors[vertex], default=None))
            for vertex in hops
        ],
    )


def test_connected_components_converge_on_long_path(spark):
    labels_df = components.connected_components(
        make_edges_df(spark, [*pairwise(range(300)), (500, 400)])
    )
    expected = [
        *((vertex, 0, 300) for vertex in range(300)),
        (400, 400, 2),
        (500, 400, 2),
    ]
    assert_same_rows(components.with_group_id_and_size(labels_df), expected)


def test_strongly_connected_components(edges):
    assert_same_rows(
        components.with_group_id_and_size(
            components.strongly_connected_components(edges)
        ),
        brute_force.mutual_groups(SUCCESSORS),
    )


def test_core_numbers(edges):
    expected_cores = brute_force.core_numbers(NEIGHBOURS)
    assert_same_rows(
        compute_core_numbers(edges),
        [
            (vertex, len(NEIGHBOURS[vertex]), core)
            for vertex, core in expected_cores.items()
        ],
    )


def test_cut_vertices(edges):
    assert_same_rows(find_cut_vertices(edges), brute_force.cut_vertices(NEIGHBOURS))


def test_pagerank_counts_parallel_edges_and_isolated_vertices(
    spark, without_broadcasts
):
    vertex_ids = [*SUCCESSORS, 999]
    multigraph_edges = EDGES + EDGES[::3]
    actual = pagerank(
        make_df(spark, "id bigint", zip(vertex_ids)),
        make_edges_df(spark, multigraph_edges),
    )
    assert dict(as_tuples(actual)) == pytest.approx(
        brute_force.pagerank(vertex_ids, multigraph_edges), rel=1e-3
    )


def test_betweenness_weights_shortest_paths_of_a_pair_equally(
    spark, without_broadcasts
):
    # Three of the four shortest paths from 0 to 7 pass through 4, although it is one of only two predecessors of 6.
    edge_list = [
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 4),
        (2, 4),
        (3, 4),
        (3, 5),
        (4, 6),
        (5, 6),
        (6, 7),
        (7, 8),
        (8, 9),
        (9, 10),
    ]
    actual = dict(as_tuples(betweenness(make_edges_df(spark, edge_list))))
    expected = brute_force.betweenness(edge_list)
    assert actual == pytest.approx(expected, abs=0.003)
    assert actual[0] == actual[10] == 0


def test_betweenness_on_sample_network(spark, small_dir, flights):
    actual = dict(as_tuples(queries.approx_betweenness(spark, small_dir)))
    expected = brute_force.betweenness(flights)
    assert actual == pytest.approx(expected, abs=0.01)
    assert not any(actual[airport] for airport, score in expected.items() if score == 0)


def test_betweenness_on_star_graph_larger_than_sample_size(spark):
    # Odd spokes lead to the centre and even ones away from it, so it connects a quarter of all ordered pairs.
    star_df = spark.range(1, 400_001).selectExpr(
        "if(id % 2 = 1, id, 0) AS src", "if(id % 2 = 1, 0, id) AS dst"
    )
    assert as_tuples(betweenness(star_df).filter("betweenness > 0")) == [
        (0, pytest.approx(0.25, abs=0.01))
    ]


@pytest.mark.parametrize("seed", [1, 12, 16])
def test_betweenness_on_path_between_hubs_with_correlated_sampling_errors(spark, seed):
    rng = random.Random(seed)
    vertex_ids = rng.sample(range(1, 10**6), 499)
    edge_list = [
        *pairwise(vertex_ids[:12]),
        *(
            (leaf, rng.choice([vertex_ids[0], vertex_ids[11]]))
            for leaf in vertex_ids[12:]
        ),
    ]
    edge_list += [edge[::-1] for edge in edge_list]
    actual = dict(as_tuples(betweenness(make_edges_df(spark, edge_list))))
    assert actual == pytest.approx(brute_force.betweenness(edge_list), abs=0.01)


def noisy_countries():
    rng = random.Random(1)
    sources = [v for v in range(1000) for _ in range(3)]
    edge_list = [
        (
            v,
            (
                v // 50 * 50 + rng.randrange(50)
                if rng.random() < 0.9
                else rng.randrange(1000)
            ),
        )
        for v in sources
    ]
    return 50, [(src, dst) for src, dst in edge_list if src != dst]


def ring_of_rings():
    ring_edges = [
        (12 * ring + i, 12 * ring + (i + 1) % 12)
        for ring in range(40)
        for i in range(12)
    ]
    return 12, ring_edges + [
        (12 * ring, 12 * ((ring + 1) % 40) + 6) for ring in range(40)
    ]


@pytest.mark.parametrize("build", [noisy_countries, ring_of_rings])
def test_community_modularity_is_at_least_that_of_planted_partition(spark, build):
    community_size, edge_list = build()
    graph = brute_force.build_undirected_adjacency(edge_list)
    actual = dict(
        as_tuples(detect_communities(make_edges_df(spark, edge_list)).drop("degree"))
    )
    assert brute_force.modularity(graph, actual) >= brute_force.modularity(
        graph, {v: v // community_size for v in graph}
    )


def test_graph_query_retains_only_result_snapshot(spark, small_dir):
    snapshots_before = list_snapshot_dirs(spark)
    assert queries.critical_airports(spark, small_dir).count() > 0
    assert len(list_snapshot_dirs(spark) - snapshots_before) == 1


def test_communities_recover_cliques_connected_by_bridges(spark):
    clique_edges = [
        edge
        for start in range(0, 40, 8)
        for edge in permutations(range(start, start + 8), 2)
    ]
    actual = components.with_group_id_and_size(
        detect_communities(
            make_edges_df(spark, [*clique_edges, (0, 9), (10, 17), (18, 25)])
        )
    )
    assert_same_rows(
        actual.drop("degree"),
        [(vertex, vertex - vertex % 8, 8) for vertex in range(40)],
    )


def test_sample_network_communities_are_connected_and_exceed_country_modularity(
    spark, small_dir, flights
):
    graph = brute_force.build_undirected_adjacency(flights)
    actual = dict(
        as_tuples(
            queries.route_communities(spark, small_dir).select(
                "airport_id", "community_id"
            )
        )
    )
    country_by_airport = dict(
        as_tuples(
            run_sql(small_dir, "SELECT airport_id, iso_code FROM loaded_airports")
        )
    )
    assert actual.keys() == graph.keys()
    assert all(
        community in brute_force.bfs_distances(graph, airport)
        for airport, community in actual.items()
    )
    assert brute_force.modularity(graph, actual) > brute_force.modularity(
        graph, country_by_airport
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.round_trip_groups,
        queries.airport_pagerank,
        queries.approx_betweenness,
        queries.network_core,
        queries.critical_airports,
        queries.route_communities,
    ],
)
def test_empty_network_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
