"""Change queries over a data directory that contains the loaded tables, a raw release and the change feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyweave.changes import feed, releases
from skyweave.sources.datasets import Network, Release, read_changes


def route_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline routes that the raw release would add, remove or change if it replaced the loaded one."""
    return releases.route_release_diff(
        Network.from_parquet(spark, data_dir), Release.from_parquet(spark, data_dir)
    )


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every route with its validity interval, for point-in-time queries."""
    return feed.route_history(
        Network.from_parquet(spark, data_dir).routes, read_changes(spark, data_dir)
    )


def routes_as_of(
    spark: SparkSession, data_dir: str, moment: str | None = None
) -> DataFrame:
    """Return a point-in-time snapshot of the route table, by default with all changes applied.

    ``moment`` is an ISO 8601 timestamp, such as ``2025-04-01T12:00``, interpreted as UTC unless it has an offset.
    """
    as_of = None if moment is None else datetime.fromisoformat(moment)
    if as_of and not as_of.tzinfo:
        as_of = as_of.replace(tzinfo=UTC)
    return feed.routes_as_of(
        Network.from_parquet(spark, data_dir).routes,
        read_changes(spark, data_dir),
        as_of,
    )
