"""Test reports on small synthetic tables, with expected results computed by hand to be independent of the implementation."""

import random

import numpy as np
import pytest

from skyweave.registry import QUERIES
from tests.builders import prepend_row_numbers, write_data_dir
from tests.comparing import as_tuples, assert_same_rows

RAW_TABLES = {
    "raw_countries": [
        ("Alba", "al"),
        (" Alba", "AB"),
        ("Bryn", "AL "),
        ("Bryn", "NA"),
        ("Alba", "al"),
        (" ", "XYZ"),
    ],
    "raw_planes": [("Jet", "J01"), ("\\N", "\\N")],
    "raw_airports": [
        {
            "airport_id": "1",
            "name": "One",
            "latitude": "999.9999995",
            "altitude": "2147483647",
            "country_name": "Alba",
        },
        {
            "airport_id": "2",
            "name": "Two",
            "longitude": "1d",
            "altitude": "2147483648",
            "country_name": "Bryn",
        },
        {"airport_id": "2.0", "name": "Again", "iata_code": "ßß"},
        {"airport_id": "2.5", "name": "n" * 150},
    ],
    "raw_airlines": [("7", "Seven")],
    "raw_routes": [
        ("S", "7", "AAA", "1", "BBB", "2", "", "0", "J01"),
        ("S", "7", "AAA", "1", "BBB", "2", "Y", "0", "J01"),
        ("S", "7", "BBB", "2", "CCC", "1", "", "1", "ZZZ"),
        ("S", "7", " aaa", "\\N", "BBB", "2"),
        ("S", "7", "BBB", "\\N", "AAA", "\\N"),
        ("S", "8", "AAA", "\\N", "BBB", "2"),
        ("S", "7", "CCC", "2", "BBB", "2"),
        ("S", "7", "CCC", "\\N", "BBB", "2"),
    ],
}
LOADED_TABLES = {
    "loaded_airports": [
        (1, "One", "Ayr", "AL", "LHR"),
        (2, "Two", "Ayr", "AL"),
        (3, "Three"),
        (4, "Four"),
    ],
    "loaded_planes": [("J01", "Jet"), ("P02", "Prop")],
    "loaded_routes": prepend_row_numbers(
        [(7, 1, 2, 0), (7, 1, 2, 1), (None, 1, 3), (7, 2, 4), (None, 3, 4), (8, 2, 3)]
    ),
    "loaded_equipment": [(1, "J01"), (1, "J01"), (2, "J01"), (2, "P02")],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    raw_tables = {name: prepend_row_numbers(rows) for name, rows in RAW_TABLES.items()}
    return write_data_dir(
        tmp_path_factory.mktemp("by_hand"), **raw_tables, **LOADED_TABLES
    )


def test_strict_null_parsing_keeps_country_code_na_and_matches_its_airport(
    spark, data_dir
):
    impact_df = QUERIES["null_token_impact"](spark, data_dir)
    changed_df = impact_df.filter(
        "strict_rows <> default_rows OR strict_nulls <> default_nulls"
    )
    expected = [
        ("clean_countries", 3, 4),
        ("clean_airports", 2, 2),
        ("unmatched_airport_countries", 3, 2),
    ]
    assert_same_rows(
        changed_df.select("output_name", "default_rows", "strict_rows"), expected
    )


def test_route_facts_deduplicates_equipment(spark, data_dir):
    facts_df = (
        QUERIES["route_facts"](spark, data_dir).select("route_id", "aircraft").dropna()
    )
    assert_same_rows(facts_df, [(1, "J01"), (2, "J01 P02")])


def test_closest_rivals_are_exact_with_many_skewed_markets(spark, tmp_path):
    rng = random.Random(1)
    incidence_matrix = np.zeros((600, 500), int)
    for market in range(500):
        incidence_matrix[rng.sample(range(600), 220 if market < 200 else 3), market] = 1
    assert 220**2 > incidence_matrix.sum()
    routes = prepend_row_numbers(
        (airline, 0, market + 1)
        for airline, market in np.argwhere(incidence_matrix).tolist()
    )
    shared_markets = incidence_matrix @ incidence_matrix.T - 1000 * np.eye(
        600, dtype=int
    )
    result_df = QUERIES["airline_closest_rival"](
        spark, write_data_dir(tmp_path, loaded_routes=routes)
    )
    expected = zip(
        range(600),
        incidence_matrix.sum(axis=1),
        shared_markets.argmax(axis=1),
        shared_markets.max(axis=1),
    )
    assert sorted(as_tuples(result_df.drop("overlap"))) == list(expected)
