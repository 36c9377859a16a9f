"""Tests of the reports' aggregation logic, on networks small enough to verify by hand."""

import random
from decimal import Decimal

from skyweave.analytics import airlines, airports, competition, countries
from tests.builders import make_network
from tests.comparing import as_tuples, assert_same_rows

COUNTRIES = [("AA", "Alba"), ("BB", "Bryn"), ("CC", "Cyra")]
AIRPORTS = [
    (1, "One", None, "AA"),
    (2, "Two", None, "AA"),
    (3, "Three", None, "BB"),
    (4, "Stateless", None, " "),
]


def test_country_coverage_includes_empty_countries_and_can_count_distinct_ids(spark):
    airline_rows = [
        {"airline_id": n, "iso_code": "BB", "active": flag}
        for n, flag in enumerate("YYyN")
    ]
    network = make_network(
        spark, countries=COUNTRIES, airports=AIRPORTS * 2, airlines=airline_rows
    )
    result_df = countries.country_coverage(network, limit=None, distinct_ids=True)
    assert as_tuples(result_df) == [("Alba", 2, 0), ("Bryn", 1, 2), ("Cyra", 0, 0)]


def test_busiest_airports_counts_self_loops_twice_and_breaks_ties_by_smallest_id(spark):
    network = make_network(
        spark,
        countries=COUNTRIES,
        airports=AIRPORTS,
        routes=[(1, 4, 4), (None, 3, None), (1, 99, 2)],
    )
    result_df = airports.busiest_airports(network, limit=2).drop("iata_code", "city")
    assert as_tuples(result_df) == [
        ("Stateless", None, 1, 1, 2),
        ("Two", "Alba", 0, 1, 1),
    ]


def test_international_share_excludes_routes_to_airports_without_country(spark):
    routes = [(1, 1, 2)] * 31 + [(1, 1, 3), (1, 1, 4)]
    network = make_network(spark, countries=COUNTRIES, airports=AIRPORTS, routes=routes)
    assert as_tuples(countries.international_share(network)) == [
        ("Alba", 32, 31, 1, Decimal("3.13"))
    ]


def test_both_country_pairs_variants_count_each_direction_separately(spark):
    network = make_network(
        spark,
        countries=COUNTRIES,
        airports=AIRPORTS,
        routes=[(1, 1, 3), (2, 1, 3), (1, 3, 1)],
    )
    for report in (countries.country_pairs, countries.country_pairs_staged):
        assert as_tuples(report(network)) == [
            ("Alba", "Bryn", 2, 2, 1),
            ("Bryn", "Alba", 1, 1, 1),
        ]


def test_airline_reach_sums_countries_of_airlines_with_identical_attributes_and_totals(
    spark,
):
    airline_rows = [(1, "Twin"), (2, "Twin"), (3, "Nowhere")]
    network = make_network(
        spark,
        airports=AIRPORTS,
        airlines=airline_rows,
        routes=[(1, 1, 3), (2, 1, 4), (3, 4, 4)],
    )
    assert as_tuples(airlines.airline_reach(network)) == [("Twin", None, None, 3, 1)]


def test_closest_rival_is_exact_when_hot_markets_exceed_bitmask_width(spark):
    rng = random.Random(8)
    markets_by_airline = {
        airline: {
            *rng.sample(range(1, 71), rng.choice([0, 1, 65, 65, 69])),
            *rng.sample(range(100, 400), 2),
        }
        for airline in range(200)
    }
    expected = []
    for airline, markets in markets_by_airline.items():
        rival = min(
            markets_by_airline.keys() - {airline},
            key=lambda other: (-len(markets & markets_by_airline[other]), other),
        )
        shared_count = len(markets & markets_by_airline[rival])
        expected.append(
            (
                airline,
                len(markets),
                rival if shared_count else None,
                shared_count,
                shared_count / len(markets | markets_by_airline[rival]),
            )
        )
    routes = [
        (airline, *rng.sample([0, market], 2))
        for airline, markets in markets_by_airline.items()
        for market in markets
    ]
    assert_same_rows(
        competition.airline_closest_rival(make_network(spark, routes=routes)), expected
    )
