"""Tests for the change data capture (CDC) feed and release upserts, using small hand-checkable datasets."""

from datetime import UTC, datetime

import pytest

from skyweave.changes import queries
from skyweave.changes.releases import upsert_rows
from tests.builders import make_df, write_data_dir
from tests.comparing import assert_same_rows

MONDAY, TUESDAY, FRIDAY = (datetime(2025, 3, day, tzinfo=UTC) for day in (3, 4, 7))


def make_change(change_id, route_id, change_kind, changed_at, stops=None):
    return {
        "change_id": change_id,
        "route_id": route_id,
        "change_kind": change_kind,
        "changed_at": changed_at,
        "stops": stops,
    }


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    """Write a change feed covering three routes.

    Route 1 is amended twice at the same timestamp, dropped and re-added. Route 2 has only invalid changes.
    Route 3 is new.
    """
    changes = [
        make_change(1, 1, "add", FRIDAY, stops=4),
        *[make_change(3, 1, "amend", MONDAY, stops=3)] * 2,
        make_change(2, 1, "amend", MONDAY, stops=2),
        make_change(4, 1, "drop", TUESDAY),
        make_change(5, 2, "DROP", MONDAY),
        make_change(6, 2, "drop", None),
        make_change(7, 3, "amend", TUESDAY),
    ]
    initial_routes = [{"route_id": route_id, "stops": 0} for route_id in (1, 2)]
    return write_data_dir(
        tmp_path_factory.mktemp("feed"),
        loaded_routes=initial_routes,
        route_changes=changes,
    )


def test_history_has_one_version_per_effective_change_and_gap_after_drop(
    spark, feed_dir
):
    actual = queries.route_history(spark, feed_dir).select(
        "route_id", "valid_from", "valid_to", "stops"
    )
    route_1_versions = [
        (1, None, MONDAY, 0),
        (1, MONDAY, TUESDAY, 3),
        (1, FRIDAY, None, 4),
    ]
    assert_same_rows(
        actual, [*route_1_versions, (2, None, None, 0), (3, TUESDAY, None, None)]
    )


@pytest.mark.parametrize(
    ("moment", "wanted"),
    [
        ("2025-03-04T00:59+01:00", [(1, 3), (2, 0)]),
        ("2025-03-04", [(2, 0), (3, None)]),
        (None, [(1, 4), (2, 0), (3, None)]),
    ],
)
def test_routes_as_of_applies_changes_up_to_and_including_timestamp(
    spark, feed_dir, moment, wanted
):
    assert_same_rows(
        queries.routes_as_of(spark, feed_dir, moment).select("route_id", "stops"),
        wanted,
    )


def test_upsert_overwrites_all_columns_of_matched_row(spark):
    current_df = make_df(
        spark,
        "id int, name string, city string",
        [(1, "Kept", "Ayr"), (2, "Same"), (3, "Old", "Ayr")],
    )
    incoming_df = make_df(
        spark, "id int, name string, city string", [(2, "Same"), (3, "Old"), (4, "New")]
    )
    expected = [
        (1, "Ayr", "retained"),
        (2, None, "unchanged"),
        (3, None, "updated"),
        (4, None, "inserted"),
    ]
    assert_same_rows(upsert_rows(current_df, incoming_df, "id").drop("name"), expected)
