"""Accuracy tests comparing the sketch-based reports with exact results."""

import math

import pytest

from skyweave.analytics import queries
from skyweave.analytics.duckdb_sql import WITH_NETWORK, distance_km
from tests import brute_force
from tests.comparing import as_tuples, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(pairs, min_fraction, typical_rel_error, max_rel_error):
    """Assert that the ``(estimate, exact)`` pairs are within tolerance.

    At least ``min_fraction`` of the estimates must be within ``typical_rel_error`` or an absolute error of 2,
    and all must be within ``max_rel_error`` or an absolute error of 3.
    """
    assert sum(
        abs(estimate - exact) <= max(typical_rel_error * exact, 2)
        for estimate, exact in pairs
    ) >= min_fraction * len(pairs)
    assert all(
        abs(estimate - exact) <= max(max_rel_error * exact, 3)
        for estimate, exact in pairs
    )


def test_country_pair_estimates(spark, data_dir):
    sql = f"""{WITH_NETWORK}
    SELECT source_iso_code, destination_iso_code, count(*), count(DISTINCT airline_id), count(DISTINCT (src, dst))
    FROM crossings GROUP BY ALL"""
    expected = sorted(as_tuples(run_sql(data_dir, sql)))
    actual = sorted(as_tuples(queries.approx_country_pairs(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for col_index in (3, 4):
        assert_estimates_close(
            [
                (actual_row[col_index], expected_row[col_index])
                for actual_row, expected_row in zip(actual, expected)
            ],
            0.99,
            0.05,
            0.2,
        )


def test_distance_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    sql = f"""{WITH_NETWORK}
    SELECT iso_code, list_sort(list({distance_km("a", "b")}))
    FROM legs JOIN places a ON src = a.airport_id JOIN places b ON dst = b.airport_id
    JOIN airports s ON src = s.airport_id WHERE country_name IS NOT NULL GROUP BY ALL"""
    distances_by_country = dict(as_tuples(run_sql(data_dir, sql)))
    actual = as_tuples(queries.approx_distance_quantiles(spark, data_dir))
    assert {code: count for code, count, *_ in actual} == {
        code: len(distances) for code, distances in distances_by_country.items()
    }
    for code, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                distances_by_country[code][min_rank - 1] - 0.001
                <= estimate
                <= distances_by_country[code][max_rank - 1] + 0.001
            )


def test_two_stop_reach_estimates(spark, data_dir):
    graph = brute_force.build_adjacency(
        as_tuples(run_sql(data_dir, f"{WITH_NETWORK} FROM links"))
    )
    hops = {
        airport: brute_force.bfs_distances(graph, airport).values()
        for airport in graph
        if graph[airport]
    }
    actual = {
        airport: counts
        for airport, *counts in as_tuples(
            queries.approx_two_stop_reach(spark, data_dir)
        )
    }
    assert actual.keys() == hops.keys()
    assert all(counts[0] == len(graph[airport]) for airport, counts in actual.items())
    assert all(counts == sorted(counts) for counts in actual.values())
    for max_hops in (2, 3):
        pairs = [
            (
                actual[airport][max_hops - 1],
                sum(0 < n <= max_hops for n in hops[airport]),
            )
            for airport in hops
        ]
        assert_estimates_close(pairs, 0.95, 0.1, 0.3)
