"""Streaming jobs that consume raw or loaded routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc
from pyspark.sql.types import StructType

from skyweave.analytics import views
from skyweave.cleaning.routes import (
    DEDUP_KEY,
    validate_and_deduplicate_lines,
    split_validated_lines,
)
from skyweave.operators.grouping import repartition_for_grouping
from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import keep_first, union_all
from skyweave.operators.skew import HotKeys
from skyweave.sources.datasets import Release
from skyweave.storage.scratch import snapshot
from skyweave.streaming.job import StreamJob, deduplicate_stream
from skyweave.streaming.tables import IncrementalTable

_DESTINATIONS_SCHEMA = "dst bigint, stopovers bigint, direct boolean"


def clean_routes(lines_df: DataFrame, release: Release, folder: str) -> StreamJob:
    """Build a job that validates raw lines against the release's airlines and airports and counts lines per route."""
    empty_df = lines_df.sparkSession.createDataFrame([], lines_df.schema).limit(0)
    empty_result = split_validated_lines(
        validate_and_deduplicate_lines(empty_df, release), release
    )
    table = IncrementalTable(
        lines_df.sparkSession,
        f"{folder}/routes",
        empty_result.accepted.schema,
        DEDUP_KEY,
        _merge_routes,
    )
    quarantine = IncrementalTable(
        lines_df.sparkSession, f"{folder}/quarantine", empty_result.rejected.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_and_deduplicate_lines(batch_df, release).persist()
        try:
            valid_df, rejected_df = split_validated_lines(validated_df, release)
            quarantine.add(rejected_df, batch_id)
            table.add(valid_df, batch_id)
        finally:
            validated_df.unpersist()

    return StreamJob(lines_df, process_batch, table.read, folder, quarantine)


def _merge_routes(routes: DataFrame) -> DataFrame:
    routes = repartition_for_grouping(routes, DEDUP_KEY, routes.select(*DEDUP_KEY))
    return routes.groupBy(*DEDUP_KEY).agg(
        F.min("first_line_no").alias("first_line_no"),
        F.sum("line_count").alias("line_count"),
    )


def airport_traffic(
    routes: DataFrame, airports_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains route counts per airport. Counts only increase, so the largest total is the latest."""

    def get_latest_counts(rows: DataFrame) -> DataFrame:
        return keep_first(rows, ["airport_id"], [desc("total_routes")])

    counts_df = airports_df.select("airport_id", "airport_name").join(
        views.airport_traffic(routes), "airport_id"
    )
    table = IncrementalTable(
        routes.sparkSession,
        f"{folder}/traffic",
        counts_df.schema,
        ["airport_id"],
        get_latest_counts,
    )
    return StreamJob(counts_df, table.add, table.read, folder)


def one_stop(
    routes: DataFrame, airports_df: DataFrame, start_iata: str, folder: str
) -> StreamJob:
    """Build a job that tracks destinations needing exactly one connection, retracting any that gain a direct route.

    Edges are deduplicated across batches. A path is counted in the batch that contains the later of its two edges,
    so it is counted once regardless of arrival order. Edges from a known stopover are therefore fully processed on
    arrival; the job stores only edges from the start airport and edges that have no matching first leg yet.
    """
    start_id = views.get_start_airport_id(airports_df, start_iata)
    unique_edges_df = deduplicate_stream(
        views.routes_to_edges(views.drop_self_loops(routes)).select("src", "dst"),
        "src",
        "dst",
    )
    edges_table = IncrementalTable(
        routes.sparkSession, f"{folder}/links", unique_edges_df.schema, ["src"]
    )
    destinations_table = IncrementalTable(
        routes.sparkSession,
        f"{folder}/destinations",
        StructType.fromDDL(_DESTINATIONS_SCHEMA),
        ["dst"],
        _merge_destinations,
        shown="NOT direct",
        columns=["dst AS destination_airport_id", "stopovers AS possible_stopovers"],
    )

    def filter_known_destinations(rows: DataFrame) -> DataFrame:
        return rows.join(
            airports_df.selectExpr("airport_id AS dst"), "dst", "left_semi"
        )

    def get_direct_destinations(edges_df: DataFrame) -> DataFrame:
        return filter_known_destinations(
            edges_df.filter(col("src") == start_id).select("dst")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_edges = snapshot(batch_df)
        # Edges are committed last, so a batch replayed after a partial failure sees the same stored edges.
        if not edges_table.has(batch_id):
            old_stopovers_df = get_direct_destinations(
                edges_table.read_buckets_of(
                    views.resolve_iata_code(airports_df, start_iata).toDF("src")
                )
            )
            new_stopovers_df = get_direct_destinations(new_edges.rows)
            onward_legs_df = union_all(
                [
                    edges_table.read_buckets_of(new_stopovers_df.toDF("src")),
                    new_edges.rows,
                ]
            )
            new_direct_df = new_stopovers_df.selectExpr(
                "dst", "0L AS stopovers", "true AS direct"
            )
            updates_df = union_all(
                [
                    _expand_onward_legs(new_stopovers_df, onward_legs_df),
                    _expand_onward_legs(old_stopovers_df, new_edges.rows),
                    new_direct_df,
                ]
            )
            destinations_table.add(
                filter_known_destinations(
                    _merge_destinations(updates_df.filter(col("dst") != start_id))
                ),
                batch_id,
            )
            stopovers_df = union_all([old_stopovers_df, new_stopovers_df]).toDF("src")
            edges_table.add(
                lookup_join(
                    new_edges.rows,
                    stopovers_df,
                    "src",
                    "left_anti",
                    HotKeys(new_edges.rows, "src"),
                ),
                batch_id,
            )
        new_edges.discard()

    return StreamJob(unique_edges_df, process_batch, destinations_table.read, folder)


def _expand_onward_legs(stopovers_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    """Emit a stopover count of 1 for the destination of each leg that departs from an airport in ``stopovers_df``."""
    onward_legs_df = lookup_join(
        legs_df, stopovers_df.toDF("src"), "src", hot=HotKeys(legs_df, "src")
    )
    return onward_legs_df.selectExpr("dst", "1L AS stopovers", "false AS direct")


def _merge_destinations(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dst").agg(
        F.sum("stopovers").alias("stopovers"), bool_or("direct").alias("direct")
    )
