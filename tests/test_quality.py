"""Tests that each load rule detects a deliberately injected violation."""

from skyweave.quality import constraints
from tests.builders import make_network
from tests.comparing import assert_same_rows


def test_invalid_rows_are_counted_once_and_listed_per_violated_rule(spark):
    network = make_network(
        spark,
        countries=[("AA", "Twice"), ("BB", "Twice"), ("CC", "Fine"), ("DD", None)],
        planes=[("320", "Jet"), ("320", "Same code"), ("𝔞𝔟𝔠", "Three code points")],
        airports=[
            (1, "Fine", None, "AA"),
            (2, None, None, "ZZ", "LONG"),
            (None, "No id"),
        ],
        airlines=[(1, "Fine")],
        routes=[(1, 1, 2), (None, None, None), (9, 9, 9)],
        route_equipment=[(3, "320"), (4, "320"), (1, "777")],
    )
    result_df = constraints.check_load_rules(network).drop("null_fields")
    row_counts = {
        "country": 4,
        "plane": 3,
        "airport": 3,
        "airline": 1,
        "route": 3,
        "route_equipment": 3,
    }
    invalid_counts = {
        "country": 3,
        "plane": 2,
        "airport": 2,
        "airline": 0,
        "route": 1,
        "route_equipment": 2,
    }
    assert_same_rows(
        result_df,
        [
            (name, row_count, invalid_counts[name])
            for name, row_count in row_counts.items()
        ],
    )
    assert_same_rows(
        constraints.load_rule_violations(network),
        [
            *(("country", code, "country_name is unique") for code in ("AA", "BB")),
            ("country", "DD", "country_name is required"),
            *[("plane", "320", "plane_iata_code is unique")] * 2,
            ("airport", "2", "airport_name is required"),
            ("airport", "2", "iata_code fits its type"),
            ("airport", "2", "FK_airport_country"),
            ("airport", "", "airport_id is required"),
            *(
                ("route", "3", f"FK_route_{parent}")
                for parent in ("airline", "source_airport", "destination_airport")
            ),
            ("route_equipment", "4|320", "FK_route_equipment_route"),
            ("route_equipment", "1|777", "FK_route_equipment_plane"),
        ],
    )


def test_foreign_key_report_counts_distinct_missing_keys_and_check_lists_orphan_rows(
    spark,
):
    network = make_network(
        spark, airports=[(1, "Blank code", None, "  ")], routes=[(9, 1, None)] * 3
    )
    report_df = constraints.foreign_key_report(network).filter("missing_references > 0")
    assert_same_rows(report_df, [("routes.airline_id -> airlines.airline_id", 1)])
    assert_same_rows(
        constraints.check_foreign_keys(network),
        [("FK_route_airline", n, None, "9") for n in (1, 2, 3)],
    )
