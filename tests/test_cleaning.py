"""Unit tests for the individual cleaning rules. The malformed lines are synthetic."""

from skyweave import Release
from skyweave.cleaning import dimensions, routes
from skyweave.model import STRICT_MISSING_TOKENS
from tests.builders import make_release
from tests.comparing import assert_same_rows


def make_route_line(airline="1", source="1", destination="2", **fields):
    return {
        "airline_id": airline,
        "source_airport_id": source,
        "destination_airport_id": destination,
        **fields,
    }


def make_release_with_routes(spark, *lines):
    return make_release(
        spark,
        airlines=[("1",)],
        airports=[("1",), ("2.0",)],
        planes=[("Jet", "p01")],
        routes=lines,
    )


def test_country_code_na_is_preserved_only_with_strict_missing_tokens(spark):
    release = make_release(
        spark,
        countries=[
            ("Nambu", "NA"),
            (" Alba ", " al"),
            ("Later", "AL"),
            ("None", "\\N"),
        ],
    )
    assert_same_rows(dimensions.clean_countries(release), [("AL", "Alba")])
    strict_release = Release(spark, release.lines, STRICT_MISSING_TOKENS)
    assert_same_rows(
        dimensions.clean_countries(strict_release), [("AL", "Alba"), ("NA", "Nambu")]
    )


def test_numeric_missing_token_applies_to_numeric_columns(spark):
    release = Release(
        spark, make_release(spark, airlines=[("-999",), ("-998",)]).lines, ["-999"]
    )
    assert_same_rows(dimensions.clean_airlines(release).select("airline_id"), [(-998,)])


def test_deduplication_does_not_fill_nulls_from_later_lines(spark):
    release = make_release(
        spark,
        planes=[("First", "007", ""), ("Second", "007 ", "B007"), ("Other", "7", "b7")],
    )
    assert_same_rows(
        dimensions.clean_planes(release), [("007", "First", None), ("7", "Other", "B7")]
    )


def test_unmatched_country_is_reported_without_dropping_airport(spark):
    release = make_release(
        spark,
        countries=[("Alba", "ZZ"), ("Alba", "AL")],
        airports=[
            ("-1", "A", None, "Alba"),
            ("12.0", "B", None, "alba"),
            ("x", "C", None, None),
        ],
    )
    assert_same_rows(
        dimensions.clean_airports(release).select("airport_id", "iso_code"),
        [(-1, "ZZ"), (12, None)],
    )
    unmatched_df = dimensions.unmatched_airport_countries(release)
    assert_same_rows(unmatched_df, [(12, "B", None, "alba"), (None, "C", None, None)])


def test_deduplication_key_excludes_codeshare_and_includes_equipment_string(spark):
    release = make_release_with_routes(
        spark,
        make_route_line(equipment="744 777"),
        make_route_line(destination="3"),
        make_route_line("+1", equipment=" 744 777", codeshare="Y"),
        make_route_line(equipment="777 744"),
        make_route_line(equipment=" "),
        make_route_line(equipment=""),
    )
    actual = routes.build_numbered_routes(release).select("route_id", "equipment")
    assert_same_rows(actual, [(1, "744 777"), (2, "777 744"), (3, ""), (4, None)])


def test_valid_lines_are_deduplicated_and_invalid_lines_are_rejected_individually(
    spark,
):
    invalid_line = make_route_line("\\N", airline_code=" xy", codeshare=" Y")
    valid_df, rejected_df = routes.split_routes(
        make_release_with_routes(
            spark, invalid_line, make_route_line(), invalid_line, make_route_line()
        )
    )
    assert_same_rows(valid_df.select("first_line_no", "line_count"), [(2, 2)])
    assert_same_rows(
        rejected_df,
        [
            (line_no, "XY", None, None, 1, None, 2, " Y", None, None)
            for line_no in (1, 3)
        ],
    )


def test_equipment_splits_into_known_and_unknown_codes(spark):
    release = make_release_with_routes(
        spark,
        *(make_route_line(equipment=text) for text in ("p01\xa0P01 zzz NA", "NA", "\t"))
    )
    known_df, unknown_df = routes.split_equipment_codes(
        routes.extract_equipment_codes(routes.build_numbered_routes(release), release)
    )
    assert_same_rows(known_df, [(1, "P01")])
    assert_same_rows(unknown_df, [(1, "ZZZ"), (1, "NA"), (3, None)])
