"""Derived tables shared by the reports and graph jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from skyweave.functions.geo import km_between
from skyweave.model import AIRPORT, ROUTE_ENDPOINT_COLUMNS
from skyweave.operators.joins import prefix_columns, lookup_join
from skyweave.operators.skew import HotKeys
from skyweave.sources.datasets import Network

DEFAULT_START = "LHR"
DEFAULT_STARTS = (DEFAULT_START, "JFK", "CDG", "DXB")

_ENDPOINT_PREFIXES = ("source", "destination")
_VALID_COORDINATES_SQL = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)


def explode_endpoints() -> Column:
    """Explode each route into two rows, with its source and its destination as ``airport_id``."""
    return explode(array(*ROUTE_ENDPOINT_COLUMNS)).alias("airport_id")


def drop_self_loops(routes: DataFrame) -> DataFrame:
    """Keep the routes whose endpoints are non-null and different."""
    return routes.filter("source_airport_id <> destination_airport_id")


def routes_to_edges(routes: DataFrame) -> DataFrame:
    """Rename the route endpoint columns to ``src`` and ``dst``, as graph code expects."""
    return routes.withColumnsRenamed(
        {"source_airport_id": "src", "destination_airport_id": "dst"}
    )


def select_coordinates(airports: DataFrame, *columns: str) -> DataFrame:
    """Select the id, coordinates and ``columns`` of all airports. Both coordinates are null unless both are valid."""
    coordinates = (
        when(expr(_VALID_COORDINATES_SQL), col(axis).cast("double")).alias(axis)
        for axis in ("latitude", "longitude")
    )
    return airports.select("airport_id", *coordinates, *columns)


def filter_valid_coordinates(airports: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the id, coordinates and ``columns`` of the airports whose latitude and longitude are in range."""
    coordinates = (col(axis).cast("double") for axis in ("latitude", "longitude"))
    return airports.filter(_VALID_COORDINATES_SQL).select(
        "airport_id", *coordinates, *columns
    )


def filter_known_countries(df: DataFrame, network: Network) -> DataFrame:
    """Keep the rows whose ``iso_code`` has an exact match in the country table."""
    return lookup_join(df, network.countries, "iso_code", "left_semi")


def with_country_name(df: DataFrame, network: Network) -> DataFrame:
    """Add the ``country_name`` for each row's ``iso_code``, or null if there is no match."""
    return lookup_join(df, network.countries, "iso_code", "left")


def get_airports_in_known_countries(network: Network) -> DataFrame:
    """Return the ``airport_id`` and ``iso_code`` of the airports in a known country."""
    return filter_known_countries(network.airports, network).select(
        "airport_id", "iso_code"
    )


def get_airports_with_country_code(network: Network) -> DataFrame:
    """Return the ``airport_id`` and ``iso_code`` of the airports with a non-blank country code, known or not."""
    return network.airports.filter("rtrim(iso_code) <> ''").select(
        "airport_id", "iso_code"
    )


def join_endpoint_airports(
    routes: DataFrame, airports: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join ``airports`` to both route endpoints, prefixing their columns with ``source_`` and ``destination_``."""
    for prefix in _ENDPOINT_PREFIXES:
        routes = lookup_join(
            routes,
            prefix_columns(airports, prefix),
            f"{prefix}_airport_id",
            how,
            hot_keys,
        )
    return routes


def with_distance(
    routes: DataFrame,
    airport_coordinates: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join ``airport_coordinates`` to both route endpoints and add the ``distance_km`` between them."""
    return join_endpoint_airports(
        routes, airport_coordinates, hot_keys, how
    ).withColumn("distance_km", km_between("source", "destination"))


def with_endpoint_countries(
    routes: DataFrame, network: Network, how: str = "inner"
) -> DataFrame:
    """Add the ``source_country`` and ``destination_country`` names to rows that have both country code columns."""
    country_names = network.countries.withColumnRenamed("country_name", "country")
    for prefix in _ENDPOINT_PREFIXES:
        routes = lookup_join(
            routes, prefix_columns(country_names, prefix), f"{prefix}_iso_code", how
        )
    return routes


def with_airline(
    df: DataFrame, network: Network, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given airline ``columns`` to each row. An inner join drops rows with no matching airline."""
    return lookup_join(
        df,
        network.airlines.select("airline_id", *columns),
        "airline_id",
        how,
        network.hubs,
    )


def international_routes(network: Network) -> DataFrame:
    """Return the routes between two different known countries, with both country codes."""
    routes_with_countries = join_endpoint_airports(
        network.routes, get_airports_in_known_countries(network), network.hubs
    )
    return routes_with_countries.filter("source_iso_code <> destination_iso_code")


def get_valid_edges(network: Network) -> DataFrame:
    """Return the routes between two different known airports as edges."""
    return routes_to_edges(
        join_endpoint_airports(
            drop_self_loops(network.routes),
            network.airports.select("airport_id"),
            network.hubs,
        )
    )


def links(network: Network) -> DataFrame:
    """Return the network as a directed edge list, deduplicated on ``src`` and ``dst``."""
    return get_valid_edges(network).select("src", "dst").distinct()


def airport_traffic(routes: DataFrame) -> DataFrame:
    """Count outgoing, incoming and total routes per airport id in one pass. Supports streaming DataFrames."""
    return (
        routes.select(
            posexplode(array(*ROUTE_ENDPOINT_COLUMNS)).alias("side", "airport_id")
        )
        .filter("airport_id IS NOT NULL")
        .groupBy("airport_id")
        .agg(
            count_if(col("side") == 0).alias("outgoing_routes"),
            count_if(col("side") == 1).alias("incoming_routes"),
            count("*").alias("total_routes"),
        )
    )


def fill_missing_airport_counts(network: Network, counts: DataFrame) -> DataFrame:
    """Left join all airports to ``counts`` on ``airport_id``, filling missing counts with zero."""
    return (
        network.airports.select("airport_id")
        .join(counts, "airport_id", "left")
        .fillna(0)
    )


def start_code(typed: str) -> str:
    """Normalize a user-entered IATA code by uppercasing it and truncating it to the airport table's column length."""
    return typed.upper()[: AIRPORT.column("iata_code").size]


def resolve_iata_code(airports: DataFrame, iata_code: str) -> DataFrame:
    """Return one row with the code's ``airport_id``: the largest if several airports match, null if none does."""
    return airports.filter(col("iata_code") == start_code(iata_code)).agg(
        F.max("airport_id").alias("airport_id")
    )


def get_start_airport_id(airports: DataFrame, iata_code: str) -> Column:
    """Return the ``resolve_iata_code`` result as a literal to enable predicate pushdown. A null id matches no row."""
    return lit(resolve_iata_code(airports, iata_code).first().airport_id)
