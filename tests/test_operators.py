"""Tests of the generic operators against plain Python reference implementations."""

import random
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from skyweave.operators import joins, ordering, rows, spatial
from skyweave.operators.concurrency import run_concurrently
from skyweave.operators.similarity import edit_distance_join
from skyweave.operators.skew import HotKeys
from tests.brute_force import distances_km
from tests.builders import make_df, settings
from tests.comparing import as_tuples, assert_same_rows, executed_plan

PLACES_SCHEMA = "id bigint, latitude double, longitude double"


@pytest.mark.parametrize(
    ("threshold", "salted"), [("10m", True), ("-1", False), ("-1", True)]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_shuffles_only_without_broadcast(
    spark, threshold, salted, how
):
    facts_df = make_df(
        spark, "id bigint, key bigint", enumerate([1, 1, None] * 900 + [2, 4])
    )
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(1, "one"), (1, "uno"), (3, "three"), (4, "four"), (None, "none")],
    )
    hot_keys = HotKeys(facts_df, "key") if salted else None
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = joins.lookup_join(facts_df, lookup_df, "key", how, hot_keys)
        expected_df = facts_df.join(lookup_df, "key", how)
        assert result_df.columns == expected_df.columns
        assert_same_rows(result_df, as_tuples(expected_df))
        assert ("hashpartitioning" in executed_plan(result_df)) == (threshold == "-1")


def test_null_aware_anti_join_is_empty_when_right_side_has_null_key(
    spark, without_broadcasts
):
    keys_df = make_df(spark, "key int", [(1,), (2,), (None,)])
    assert_same_rows(
        joins.null_aware_anti_join(keys_df, "key", keys_df.filter("key = 1")), [(2,)]
    )
    assert_same_rows(
        joins.null_aware_anti_join(keys_df, "key", keys_df.filter("key IS NULL")), []
    )


def test_split_rejects_rows_whose_condition_is_null(spark):
    accepted_df, rejected_df = rows.split_rows(
        make_df(spark, "n int", [(1,), (2,), (None,)]), col("n") > 1
    )
    assert (as_tuples(accepted_df), as_tuples(rejected_df)) == ([(2,)], [(1,), (None,)])


def test_keep_first_returns_whole_rows_and_treats_null_as_a_key(spark):
    lines_df = make_df(
        spark,
        "key int, line int, value string",
        [(1, 9, "late"), (1, 2, None), (None, 5, "x"), (None, 6)],
    )
    assert_same_rows(
        rows.keep_first(lines_df.repartition(3), ["key"], ["line"]),
        [(1, 2, None), (None, 5, "x")],
    )


def test_row_numbers_are_consecutive_for_unevenly_spaced_positions(spark):
    rng = random.Random(2)
    sparse_positions = (
        rng.randrange(-(2**bits), 2**bits) for bits in (17, 41, 63) for _ in range(200)
    )
    positions = list({-(2**63), 2**63 - 1, *range(-50, 50), *sparse_positions})
    result_df = ordering.add_row_numbers(
        make_df(spark, "position bigint", zip(positions)).repartition(5),
        "position",
        "n",
    )
    assert_same_rows(result_df, enumerate(sorted(positions), 1))


def test_with_next_time_finds_next_timestamp_within_and_across_hours(spark):
    times = [
        None,
        *(
            datetime(1969, 12, 31, 23, tzinfo=UTC) + timedelta(minutes=m)
            for m in (0, 59, 60, 61, 5000)
        ),
    ]
    events_df = make_df(
        spark,
        "key int, time timestamp",
        [*((1, time) for time in reversed(times)), (2, times[2])],
    )
    expected = [
        (1, time, next_time) for time, next_time in zip(times, [*times[1:], None])
    ] + [(2, times[2], None)]
    assert_same_rows(
        ordering.with_next_time(events_df, ["key"], "time", "next"), expected
    )


def test_rank_by_count_assigns_consecutive_ranks_per_group_by_descending_count(spark):
    items_df = make_df(
        spark, "team int, id int, votes int", [(n % 2, n, n % 7) for n in range(600)]
    )
    ranked = as_tuples(
        ordering.rank_by_count(items_df, ["team"], "votes", "id", "rank")
        .filter("team = 1")
        .sort("rank")
    )
    assert [rank for *_, rank in ranked] == list(range(1, 301))
    assert [votes for _, _, votes, _ in ranked] == sorted(
        (n % 7 for n in range(1, 600, 2)), reverse=True
    )


def test_explode_sequence_spans_page_boundaries(spark):
    result_df = ordering.explode_sequence(
        make_df(spark, "last bigint", [(1,), (6,), (7,)]), "last", "n", page=3
    )
    assert_same_rows(
        result_df, [(last, n) for last in (1, 6, 7) for n in range(1, last + 1)]
    )


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    return min(
        edits(one[1:], other) + 1,
        edits(one, other[1:]) + 1,
        edits(one[1:], other[1:]) + (one[0] != other[0]),
    )


@pytest.mark.parametrize("max_edits", [0, 2])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = random.Random(3)
    words = {"".join(rng.choices("ab𝔠", k=rng.randint(0, 7))) for _ in range(150)}
    texts_df = make_df(spark, "text string", zip(words))
    result_df = edit_distance_join(
        texts_df, "text", texts_df.toDF("target"), "target", max_edits, "edits"
    )
    assert set(as_tuples(result_df)) == {
        (a, b, edits(a, b)) for a in words for b in words if edits(a, b) <= max_edits
    }


def generate_coordinates(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate random coordinates worldwide, with clusters at a pole, on the antimeridian and within one square km."""
    rng = random.Random(seed)
    bounding_boxes = [
        (-90, 90, -180, 180),
        (89.95, 90, -180, 180),
        (0, 0.05, 179.98, 180.02),
        (48, 48.01, 11, 11.01),
    ]
    samples = (
        (rng.uniform(*box[:2]), rng.uniform(*box[2:]))
        for box in rng.choices(bounding_boxes, k=count)
    )
    return [
        (latitude, (longitude + 180) % 360 - 180) for latitude, longitude in samples
    ]


def make_places_df(spark, coordinates):
    return make_df(
        spark, PLACES_SCHEMA, [(n, *point) for n, point in enumerate(coordinates)]
    )


def test_nearest_point_is_exact_and_breaks_ties_by_smallest_id(
    spark, without_broadcasts
):
    targets = generate_coordinates(4, 900) * 2
    points = generate_coordinates(5, 200) + targets[:5]
    result_df = spatial.nearest_point(
        make_places_df(spark, points), make_places_df(spark, targets), "id"
    )
    assert_same_rows(
        result_df,
        [
            (n, int(row.argmin()), row.min())
            for n, row in enumerate(distances_km(points, targets))
        ],
    )


def test_find_pairs_within_radius_returns_all_nearby_pairs_with_equal_keys(spark):
    points = generate_coordinates(6, 300)
    distances = distances_km(points, points)
    result_df = spatial.find_pairs_within_radius(
        make_places_df(spark, points).withColumn("parity", col("id") % 2),
        "id",
        ["parity"],
        2,
    )
    expected = [
        (a, b, distances[a, b])
        for a, b in combinations(range(300), 2)
        if a % 2 == b % 2 and distances[a, b] <= 2
    ]
    assert_same_rows(result_df, expected)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
