"""Tests of the physical plan properties that let jobs handle large tables, data skew and executor loss."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from skyweave import Network, Release
from skyweave.analytics import competition, saved, views
from skyweave.analytics import queries as analytics
from skyweave.cleaning import queries as cleaning
from skyweave.cleaning.repairs import recover_airport_ids
from skyweave.cleaning.routes import build_numbered_routes, valid_lines
from skyweave.graph import paths
from skyweave.learning.airlines import recommend_airports
from skyweave.learning.airports import predict_airport_country
from skyweave.operators.joins import fan_out_join, lookup_join
from skyweave.operators.rows import count_by
from skyweave.operators.similarity import edit_distance_join
from skyweave.operators.skew import HotKeys
from skyweave.operators.spatial import find_pairs_within_radius
from skyweave.quality.constraints import load_rule_violations
from skyweave.storage import scratch
from tests.builders import make_edges_df, settings, write_data_dir, write_part_file
from tests.comparing import as_tuples, assert_same_rows, executed_plan

# Simulate cluster-scale behaviour on small data: disable broadcast joins and lower the partition size thresholds.
SCALED_DOWN_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def hub_dir(tmp_path_factory):
    """Write a skewed dataset with routes in eight part files and return its directory.

    ID 1 is a hot key, making up about a third of each of the airline, source and destination columns.
    """
    data_dir = tmp_path_factory.mktemp("hub")
    rng = random.Random(13)
    ids = range(1, 2000)
    write_data_dir(
        data_dir,
        raw_airlines=[(n, str(n)) for n in ids],
        raw_airports=[(n, str(n)) for n in ids[:-1]],
        loaded_countries=[("AA", "Alba"), ("BB", "Bryn")],
        loaded_airports=[(n, "Port", None, rng.choice(["AA", "BB"])) for n in ids],
    )
    for part in range(8):
        routes = [
            (n, *(rng.choice([1, *rng.choices(ids, k=2)]) for _ in range(3)))
            for n in range(part, 80_000, 8)
        ]
        write_part_file(data_dir, "loaded_routes", routes)
        write_part_file(
            data_dir,
            "raw_routes",
            [
                (n, "", str(airline), "", str(src), "", str(dst))
                for n, airline, src, dst in routes
            ],
        )
    return str(data_dir)


def count_skew_joins(spark, build_df) -> int:
    """Execute the query from ``build_df`` and count the joins in which AQE split a skewed partition."""
    with settings(spark, SCALED_DOWN_CLUSTER_SETTINGS):
        result_df = build_df()
        result_df.toArrow()
        return executed_plan(result_df).count("Join(skew=true)")


def test_aqe_splits_skewed_lookup_join_but_not_plain_join_to_aggregate(spark, hub_dir):
    routes_df = Network.from_parquet(spark, hub_dir).routes
    totals_df = count_by(routes_df, ["airline_id"], "total")
    assert count_skew_joins(spark, lambda: routes_df.join(totals_df, "airline_id")) == 0
    assert (
        count_skew_joins(spark, lambda: lookup_join(routes_df, totals_df, "airline_id"))
        == 1
    )


def test_aqe_splits_skewed_lookup_join_followed_by_aggregate_on_join_key(
    spark, hub_dir
):
    routes_df = Network.from_parquet(spark, hub_dir).routes
    airlines_df = routes_df.select("airline_id").distinct()
    assert (
        count_skew_joins(
            spark,
            lambda: lookup_join(routes_df, airlines_df, "airline_id")
            .groupBy("airline_id")
            .sum(),
        )
        == 1
    )


def max_partition_share(spark, build_df) -> float:
    """Return the fraction of rows in the largest partition after the final shuffle, with AQE disabled."""
    with settings(
        spark, {**SCALED_DOWN_CLUSTER_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        partition_sizes = [
            size
            for _, size in as_tuples(build_df().groupBy(spark_partition_id()).count())
        ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salting_distributes_hot_key_that_skews_plain_join(spark, hub_dir):
    network = Network.from_parquet(spark, hub_dir)
    airport_ids_df = network.airports.selectExpr("airport_id AS destination_airport_id")
    assert (
        max_partition_share(
            spark, lambda: network.routes.join(airport_ids_df, "destination_airport_id")
        )
        > 0.33
    )
    assert (
        max_partition_share(spark, lambda: views.international_routes(network)) < 0.08
    )


def test_route_validation_salts_hot_key(spark, hub_dir):
    assert (
        max_partition_share(
            spark, lambda: valid_lines(Release.from_parquet(spark, hub_dir))
        )
        < 0.08
    )


def test_salting_distributes_hot_composite_keys_and_null_keys(spark):
    facts_df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS one", "one AS other"
    )
    lookup_df = facts_df.selectExpr("id AS one", "id AS other")
    join_keys = ["one", "other"]
    assert (
        max_partition_share(
            spark,
            lambda: lookup_join(
                facts_df, lookup_df, join_keys, "left", HotKeys(facts_df, join_keys)
            ),
        )
        < 0.1
    )


def test_route_ids_are_deterministic_after_shuffle_output_loss(spark, hub_dir):
    with settings(spark, SCALED_DOWN_CLUSTER_SETTINGS):
        routes_df = build_numbered_routes(Release.from_parquet(spark, hub_dir))
        before = as_tuples(routes_df)
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(routes_df, before)


def test_one_stop_route_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(analytics.one_stop_destinations(spark, small_dir))
    scans = re.findall("FileScan.*loaded_routes.*", plan)
    assert any("EqualTo(source_airport_id," in scan for scan in scans)
    assert all(
        scan.endswith("struct<source_airport_id:bigint,destination_airport_id:bigint>")
        for scan in scans
    )


def test_airports_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = executed_plan(cleaning.clean_airports(spark, small_dir))
    assert re.search(r"WindowGroupLimit \[airport_id.*Partial", plan)


@pytest.fixture
def stored_frames(monkeypatch):
    """Capture every DataFrame written to scratch. Snapshot cleanup is disabled so that they can be re-executed."""
    captured_dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch, "_store", lambda df: original_store(captured_dfs.append(df) or df)
    )
    monkeypatch.setattr(scratch, "_remove", lambda spark, folder: None)
    return captured_dfs


def join_task_row_counts(plan):
    """Yield a description of each sort-merge join in a physical plan, with its input plus output row count per task."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    if plan.nodeName() == "SortMergeJoin":
        partition_sizes = [
            [
                partition.size()
                for partition in node.execute().toJavaRDD().glom().collect()
            ]
            for node in (plan, *children)
        ]
        yield plan.simpleString(5), [
            sum(task_counts) for task_counts in zip(*partition_sizes)
        ]
    for child in children:
        yield from join_task_row_counts(child)


def build_saved_function_query(spark, hub_dir):
    network = Network.from_parquet(spark, hub_dir)
    airports_df = spark.range(30_000).selectExpr(
        "id airport_id", "string(id) iata_code", "'' airport_name", "'' city"
    )
    routes_expr = "stack(3, 1L, id, id, 2L, id, id + 10000) AS (source_airport_id, destination_airport_id)"
    airports_with_country_df = airports_df.withColumn("iso_code", lit("AA"))
    routes_df = spark.range(3, 10_000).selectExpr(routes_expr)
    function_name = saved.create_temp_function(
        spark,
        Network.of(
            airports=airports_with_country_df,
            routes=routes_df,
            countries=network.countries,
        ),
    )
    return saved.call_table_function(spark, function_name, ["1"])


def build_skewed_rivals_query(spark, hub_dir):
    routes_expr = "stack(3, 0L, id, -id, id, id, -id, id, 0L, 1L) AS (airline_id, source_airport_id, destination_airport_id)"
    return competition.airline_closest_rival(
        Network.of(routes=spark.range(2, 10_000).selectExpr(routes_expr))
    )


def make_wheel_graph(spark):
    return spark.range(1, 10_000).selectExpr(
        "stack(3, 0L, id, id, 0L, id, id + 1) AS (src, dst)"
    )


def build_skewed_spatial_join(spark, hub_dir):
    points_df = spark.range(900).selectExpr(
        "id", "if(id < 300, 0, id) AS name", "0D AS latitude", "0D AS longitude"
    )
    return find_pairs_within_radius(points_df, "id", ["name"], 1)


def build_skewed_recommendations(spark, hub_dir):
    ids_df = spark.range(10_000)
    routes_df = ids_df.selectExpr(
        "id AS airline_id", "0L AS source_airport_id", "id AS destination_airport_id"
    )
    airports_df = ids_df.selectExpr("id AS airport_id", "'AA' AS iso_code")
    return recommend_airports(
        Network.of(
            airlines=ids_df.toDF("airline_id"), airports=airports_df, routes=routes_df
        )
    )


def build_skewed_country_prediction(spark, hub_dir):
    coordinate_exprs = "id % 100 / 2 AS latitude", "id DIV 100 / 2 AS longitude"
    airports_df = spark.range(10_000).selectExpr(
        "id AS airport_id", "if(id < 5, 'AA', NULL) AS iso_code", *coordinate_exprs
    )
    countries_df = Network.from_parquet(spark, hub_dir).countries
    return predict_airport_country(
        Network.of(airports=airports_df, countries=countries_df)
    )


def build_skewed_id_recovery(spark, hub_dir):
    dimension_rows = [(n, str(n)) for n in range(1, 100)]
    route_rows = [
        (n, "", "1", "HUB", "1" if n % 2 else "", f"D{n % 3 * n}", str(1 + n % 99))
        for n in range(30_000)
    ]
    data_dir = write_data_dir(
        Path(hub_dir, "codes"),
        raw_airlines=dimension_rows,
        raw_airports=dimension_rows,
        raw_routes=route_rows,
    )
    return recover_airport_ids(Release.from_parquet(spark, data_dir))


def build_skewed_edit_distance_join(spark, hub_dir):
    names_df = spark.range(3000).selectExpr(
        "concat('republic of ', left(md5(string(id)), 6)) AS name"
    )
    return edit_distance_join(
        names_df,
        "name",
        names_df.filter("name LIKE '%00'").toDF("known"),
        "known",
        2,
        "edits",
    )


def build_skewed_load_rule_check(spark, hub_dir):
    return load_rule_violations(Network.from_parquet(spark, hub_dir))


def test_fan_out_join_splits_key_with_few_input_rows_but_most_output_rows(spark):
    df = spark.range(30_000).selectExpr("id", "if(id < 500, 0, id) AS key")
    assert (
        max_partition_share(
            spark, lambda: fan_out_join(df, df.toDF("other", "key"), "key", ["id"])
        )
        < 0.1
    )


def test_shortest_hop_counts_joins_only_frontier_to_edges(
    spark, without_broadcasts, stored_frames
):
    paths.shortest_hop_counts(
        spark.range(1), make_edges_df(spark, [(0, 1), (0, 2), (1, 3), (2, 3), (3, 0)])
    )
    frontier_dfs = [
        df for df in stored_frames if {"src", "improved"} <= set(df.columns)
    ]
    assert [sorted(row.src for row in df.collect()) for df in frontier_dfs] == [
        [0],
        [1, 2],
        [3],
    ]
