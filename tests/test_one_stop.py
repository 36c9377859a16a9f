"""Tests for the variants of the one-stop query and the differences between them."""

from skyweave.analytics import one_stop, saved
from tests.builders import make_network
from tests.comparing import as_tuples

A, B, C, D, OTHER_A = 5, 2, 3, 4, 1
AIRPORTS = [
    (n, f"Port {code}", None, None, code * 3)
    for n, code in zip((A, B, C, D, OTHER_A), "ABCDA")
]
DIAMOND_LEGS = [(A, B), (A, B), (A, C), (B, C), (B, A), (B, D), (C, D)]
EXPECTED_D_ROW = ("DDD", "Port D", None, None, 2)


def make_network_with_legs(spark, legs):
    return make_network(spark, airports=AIRPORTS, routes=[(1, *leg) for leg in legs])


def test_excludes_direct_destinations_and_counts_distinct_stopovers(spark):
    network = make_network_with_legs(spark, DIAMOND_LEGS)
    assert as_tuples(one_stop.one_stop_destinations(network, "aaa-typed-too-long")) == [
        EXPECTED_D_ROW
    ]
    assert as_tuples(
        one_stop.one_stop_destinations_set(network, ["aaa"], limit=None)
    ) == [("AAA", *EXPECTED_D_ROW)]


def test_unknown_iata_code_returns_empty_result_with_all_columns(spark):
    result_df = one_stop.one_stop_destinations(
        make_network_with_legs(spark, [*DIAMOND_LEGS, (None, B)]), "ZZZ"
    )
    assert (result_df.columns, as_tuples(result_df)) == (
        [*one_stop.DESTINATION_COLUMNS, "possible_stopovers"],
        [],
    )


def test_null_direct_destination_empties_only_single_start_variant(spark):
    network = make_network_with_legs(spark, [*DIAMOND_LEGS, (A, None)])
    assert as_tuples(one_stop.one_stop_destinations(network, "AAA")) == []
    assert as_tuples(one_stop.one_stop_destinations_set(network, ["AAA"])) == [
        ("AAA", *EXPECTED_D_ROW)
    ]


def test_set_variant_combines_direct_routes_and_can_return_another_start_airport(spark):
    network = make_network_with_legs(spark, [*DIAMOND_LEGS, (OTHER_A, D), (OTHER_A, B)])
    assert as_tuples(one_stop.one_stop_destinations(network, "AAA")) == [EXPECTED_D_ROW]
    assert as_tuples(one_stop.one_stop_destinations_set(network, ["AAA"])) == [
        ("AAA", "AAA", "Port A", None, None, 1)
    ]


def test_temp_function_is_replaceable_and_safe_from_sql_injection(spark):
    saved.create_temp_function(spark, make_network_with_legs(spark, []), "via_one_stop")
    function_name = saved.create_temp_function(
        spark, make_network_with_legs(spark, DIAMOND_LEGS), "via_one_stop"
    )
    assert as_tuples(
        saved.call_table_function(spark, function_name, ["aaaa", "') OR ('1' = '1"])
    ) == [("AAA", *EXPECTED_D_ROW)]
