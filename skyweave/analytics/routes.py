"""Reports with one row per route."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, sort_array

from skyweave.analytics import views
from skyweave.model import ROUTE_ENDPOINT_COLUMNS, ROUTE_ID_COLUMNS
from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import count_by, top_n
from skyweave.operators.skew import HotKeys
from skyweave.sources.datasets import Network


def route_listing(network: Network, limit: int | None = 10) -> DataFrame:
    """List routes whose airline and airports are all known, with display columns in alphabetical row order."""
    routes = views.with_airline(network.routes, network, "airline_name")
    airports = network.airports.select("airport_id", "iata_code", "city")
    listing = views.join_endpoint_airports(routes, airports, network.hubs).selectExpr(
        "airline_name AS airline",
        "source_iata_code AS from_iata",
        "destination_iata_code AS to_iata",
        "source_city AS from_city",
        "destination_city AS to_city",
    )
    return top_n(listing, listing.columns, limit)


def route_facts(network: Network) -> DataFrame:
    """Denormalize every route with its airline, airports, countries, distance and aircraft, null where unmatched."""
    aircraft = network.route_equipment.groupBy("route_id").agg(
        array_join(sort_array(collect_set("plane_iata_code")), " ").alias("aircraft")
    )
    routes_with_aircraft = network.routes.join(aircraft, "route_id", "left")
    routes_with_airline = views.with_airline(
        routes_with_aircraft, network, "airline_name", how="left"
    )
    airports = views.select_coordinates(network.airports, "iata_code", "iso_code")
    routes_with_distance = views.with_distance(
        routes_with_airline, airports, network.hubs, "left"
    )
    return views.with_endpoint_countries(
        routes_with_distance, network, "left"
    ).selectExpr(
        "route_id",
        "airline_name",
        "source_iata_code AS from_iata",
        "destination_iata_code AS to_iata",
        "source_country",
        "destination_country",
        "source_country <> destination_country AS is_international",
        "distance_km",
        "aircraft",
    )


def routes_without_return(network: Network) -> DataFrame:
    """Find routes with no return route on the same airline, and count the other airlines that operate one."""
    routes = network.routes.dropna(subset=ROUTE_ID_COLUMNS)
    reversed_routes = (
        routes.select("airline_id", *reversed(ROUTE_ENDPOINT_COLUMNS))
        .toDF(*ROUTE_ID_COLUMNS)
        .distinct()
    )
    one_way_routes = lookup_join(
        routes,
        reversed_routes,
        ROUTE_ID_COLUMNS,
        "left_anti",
        HotKeys(routes, ROUTE_ID_COLUMNS),
    )
    airline_counts = count_by(
        reversed_routes, ROUTE_ENDPOINT_COLUMNS, "return_airlines"
    )
    routes_with_counts = lookup_join(
        one_way_routes,
        airline_counts,
        ROUTE_ENDPOINT_COLUMNS,
        "left",
        HotKeys(routes, ROUTE_ENDPOINT_COLUMNS),
    )
    return routes_with_counts.select(
        "route_id", *ROUTE_ID_COLUMNS, "return_airlines"
    ).fillna(0)
