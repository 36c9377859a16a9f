"""Queries that filter and label the loaded routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, lit, when

from skyweave.analytics import one_stop, views
from skyweave.model import (
    ROUTE,
    ROUTE_ENDPOINT_COLUMNS,
    ROUTE_ID_COLUMNS,
    ROUTE_VALUE_COLUMNS,
)
from skyweave.operators.rows import count_by, keep_first, top_n
from skyweave.sources.datasets import Network


def complete_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with non-null airline and airport IDs, without checking referential integrity."""
    return Network.from_parquet(spark, data_dir).routes.dropna(subset=ROUTE_ID_COLUMNS)


def resolvable_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes whose airline and both airports exist in the loaded tables."""
    network = Network.from_parquet(spark, data_dir)
    airline_routes = views.with_airline(network.routes, network, how="left_semi")
    resolved = views.join_endpoint_airports(
        airline_routes, network.airports.select("airport_id"), network.hubs, "left_semi"
    )
    return resolved.select(*ROUTE.column_names)


def nonstop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with zero stops between two different airports."""
    return views.drop_self_loops(Network.from_parquet(spark, data_dir).routes).filter(
        "stops = 0"
    )


def routes_without_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that have no equipment row and are therefore excluded from fleet reports."""
    network = Network.from_parquet(spark, data_dir)
    return network.routes.join(
        network.route_equipment.select("route_id").distinct(), "route_id", "left_anti"
    )


def deduplicated_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate routes that differ only by ID, keeping the smallest ``route_id``."""
    return keep_first(
        Network.from_parquet(spark, data_dir).routes, ROUTE_VALUE_COLUMNS, ["route_id"]
    )


def distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of airline, source and destination, ignoring stops and equipment."""
    return (
        Network.from_parquet(spark, data_dir)
        .routes.select(*ROUTE_ID_COLUMNS)
        .distinct()
    )


def international_route_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return international routes of known airlines, with the airline name and both country names."""
    network = Network.from_parquet(spark, data_dir)
    with_countries = views.with_endpoint_countries(
        views.international_routes(network), network
    )
    with_airlines = views.with_airline(with_countries, network, "airline_name")
    return with_airlines.select(
        "route_id", "airline_name", "source_country", "destination_country"
    )


def route_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each route as domestic or international, or as unknown if an endpoint has no country code."""
    network = Network.from_parquet(spark, data_dir)
    is_domestic = col("source_iso_code") == col("destination_iso_code")
    scope = (
        when(is_domestic, "domestic")
        .when(~is_domestic, "international")
        .otherwise("unknown")
    )
    with_countries = views.join_endpoint_airports(
        network.routes,
        views.get_airports_with_country_code(network),
        network.hubs,
        "left",
    )
    return with_countries.select("route_id", scope.alias("scope"))


def route_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label such as ``LHR-JFK`` for each route. An endpoint without an IATA code is left empty."""
    network = Network.from_parquet(spark, data_dir)
    with_codes = views.join_endpoint_airports(
        network.routes,
        network.airports.select("airport_id", "iata_code"),
        network.hubs,
        "left",
    )
    label = concat_ws("", "source_iata_code", lit("-"), "destination_iata_code")
    return with_codes.select("route_id", label.alias("label"))


def busiest_airport_pairs(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the directed airport pairs with the most routes, excluding self-loops."""
    routes = views.drop_self_loops(Network.from_parquet(spark, data_dir).routes)
    return top_n(
        count_by(routes, ROUTE_ENDPOINT_COLUMNS, "route_count"),
        [desc("route_count"), *ROUTE_ENDPOINT_COLUMNS],
        limit,
    )


def one_stop_connections(
    spark: SparkSession, data_dir: str, start_iata: str = views.DEFAULT_START
) -> DataFrame:
    """Return the distinct pairs of stopover and destination airport IDs used in the one-stop ranking."""
    network = Network.from_parquet(spark, data_dir)
    legs = one_stop.get_second_legs(
        network, views.get_start_airport_id(network.airports, start_iata)
    )
    return legs.selectExpr(
        "src AS stopover_airport_id", "dst AS destination_airport_id"
    ).distinct()
