"""Entry points that run a streaming job over all available input in a data directory and return its output table.

Reuse an ``output_dir`` to resume from its checkpoint and process only new files. If it is omitted, the job
starts from scratch in a new shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from skyweave.analytics.views import DEFAULT_START
from skyweave.model import CHANGES_DATASET, CHANGES_SCHEMA, RAW_ROUTES, ROUTE
from skyweave.sources.datasets import Network, Release, dataset_path
from skyweave.storage.scratch import new_output_folder
from skyweave.streaming import changes, routes
from skyweave.streaming.job import read_stream


def _read_route_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, dataset_path(data_dir, ROUTE.dataset), ROUTE.schema)


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, dataset_path(data_dir, CHANGES_DATASET), CHANGES_SCHEMA)


def stream_clean_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally validate and deduplicate raw route lines, quarantining rejected lines."""
    lines_df = read_stream(
        spark, dataset_path(data_dir, RAW_ROUTES.dataset), RAW_ROUTES.schema
    )
    folder = output_dir or new_output_folder(spark, "clean-routes")
    return routes.clean_routes(
        lines_df, Release.from_parquet(spark, data_dir), folder
    ).catch_up()


def stream_airport_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each airport's outgoing and incoming route counts."""
    airports_df = Network.from_parquet(spark, data_dir).airports
    folder = output_dir or new_output_folder(spark, "airport-traffic")
    return routes.airport_traffic(
        _read_route_stream(spark, data_dir), airports_df, folder
    ).catch_up()


def stream_one_stop(
    spark: SparkSession,
    data_dir: str,
    start_iata: str = DEFAULT_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update an airport's one-stop destinations, retracting those that gain a direct route."""
    airports_df = Network.from_parquet(spark, data_dir).airports
    folder = output_dir or new_output_folder(spark, "one-stop")
    return routes.one_stop(
        _read_route_stream(spark, data_dir), airports_df, start_iata, folder
    ).catch_up()


def stream_route_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to a copy of the route table, handling duplicate and late-arriving events."""
    routes_df = Network.from_parquet(spark, data_dir).routes
    folder = output_dir or new_output_folder(spark, "route-upserts")
    return changes.route_upserts(
        _read_change_stream(spark, data_dir), routes_df, folder
    ).catch_up()


def stream_daily_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count added, amended, dropped and late-filed changes per day and source airport."""
    folder = output_dir or new_output_folder(spark, "daily-changes")
    return changes.daily_changes(
        _read_change_stream(spark, data_dir), folder
    ).catch_up()
