"""Jobs that read a data directory of Parquet tables. ``output_dir`` defaults to a new shared directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyweave.analytics import one_stop, routes, saved
from skyweave.analytics.views import DEFAULT_START, DEFAULT_STARTS
from skyweave.cleaning.release import (
    clean_release,
    build_connection_network,
    build_review_tables,
)
from skyweave.plans import export, upsert
from skyweave.quality.constraints import row_counts
from skyweave.sources.catalog import (
    DEFAULT_DATABASE,
    Warehouse,
    replace_table,
    using_database,
)
from skyweave.sources.datasets import Network, Release
from skyweave.storage.scratch import frees_scratch, new_output_folder


def raw_to_one_stop(
    spark: SparkSession,
    data_dir: str,
    start_iata: str = DEFAULT_START,
    limit: int | None = 50,
) -> DataFrame:
    """Clean and validate the raw release, then rank the destinations reachable with one connection."""
    return one_stop.one_stop_destinations(
        build_connection_network(Release.from_parquet(spark, data_dir)),
        start_iata,
        limit,
    )


@frees_scratch
def export_clean_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw release, write its six tables as CSV and return a summary of the files."""
    cleaned = clean_release(Release.from_parquet(spark, data_dir))
    return export.write_outputs(
        spark, cleaned.tables, output_dir or new_output_folder(spark, "cleaned")
    )


@frees_scratch
def export_review_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw release, write its four review tables as CSV and describe the files."""
    review_tables = build_review_tables(Release.from_parquet(spark, data_dir))
    return export.write_outputs(
        spark, review_tables, output_dir or new_output_folder(spark, "review")
    )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_DATABASE,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the six tables of a catalog database with the loaded tables and return their row counts."""
    warehouse = Warehouse(
        spark, database, output_dir or new_output_folder(spark, "warehouse")
    )
    return row_counts(warehouse.replace_tables(Network.from_parquet(spark, data_dir)))


def publish_one_stop_function(
    spark: SparkSession,
    data_dir: str,
    start_codes: Sequence[str] = DEFAULT_STARTS,
    database: str = DEFAULT_DATABASE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the loaded tables, register the one-stop query as a permanent SQL function and call it for each code."""
    publish_tables(spark, data_dir, database, output_dir)
    function = saved.create_permanent_function(spark, database)
    with using_database(spark, database):
        return saved.call_table_function(spark, function, start_codes)


def route_facts(
    spark: SparkSession,
    data_dir: str,
    table: str = "default.route_facts",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a denormalised route fact table with airline, airports, countries, distance and aircraft."""
    facts = routes.route_facts(Network.from_parquet(spark, data_dir))
    return replace_table(
        facts, table, output_dir or new_output_folder(spark, "route-facts")
    )


def upsert_airports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the raw release's airports into a stored copy of the loaded table and return each row's outcome."""
    release = Release.from_parquet(spark, data_dir)
    loaded_airports = Network.from_parquet(spark, data_dir).airports
    return upsert.upsert_airports(
        release, loaded_airports, output_dir or new_output_folder(spark, "airports")
    )
