"""Reports over a data directory that contains the loaded tables. A ``limit`` of ``None`` returns every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyweave.analytics import (
    airlines,
    airports,
    competition,
    countries,
    estimates,
    fleet,
    one_stop,
    routes,
    saved,
)
from skyweave.analytics.views import DEFAULT_START, DEFAULT_STARTS
from skyweave.sources.datasets import Network


def one_stop_destinations(
    spark: SparkSession,
    data_dir: str,
    start_iata: str = DEFAULT_START,
    limit: int | None = 50,
) -> DataFrame:
    """Rank the destinations that need exactly one connection from an airport by number of stopovers."""
    return one_stop.one_stop_destinations(
        Network.from_parquet(spark, data_dir), start_iata, limit
    )


def one_stop_destinations_set(
    spark: SparkSession,
    data_dir: str,
    start_codes: Sequence[str] = DEFAULT_STARTS,
    limit: int | None = 50,
) -> DataFrame:
    """Rank the one-stop destinations for each IATA code, starting from all airports with that code."""
    return one_stop.one_stop_destinations_set(
        Network.from_parquet(spark, data_dir), start_codes, limit
    )


def one_stop_saved_query(
    spark: SparkSession, data_dir: str, start_codes: Sequence[str] = DEFAULT_STARTS
) -> DataFrame:
    """Register the one-stop query as the SQL function ``one_stop_destinations`` and call it for each code."""
    function_name = saved.create_temp_function(
        spark, Network.from_parquet(spark, data_dir)
    )
    return saved.call_table_function(spark, function_name, start_codes)


def one_stop_best_connection(
    spark: SparkSession, data_dir: str, start_iata: str = DEFAULT_START
) -> DataFrame:
    """Return the stopover that minimizes the total distance to each one-stop destination."""
    return one_stop.one_stop_best_connection(
        Network.from_parquet(spark, data_dir), start_iata
    )


def one_stop_same_airline(
    spark: SparkSession, data_dir: str, start_iata: str = DEFAULT_START
) -> DataFrame:
    """Count the total and same-airline itineraries for each one-stop destination."""
    return one_stop.one_stop_same_airline(
        Network.from_parquet(spark, data_dir), start_iata
    )


def route_listing(
    spark: SparkSession, data_dir: str, limit: int | None = 10
) -> DataFrame:
    """List routes with their airline name, airport codes and cities, as a sanity check after loading."""
    return routes.route_listing(Network.from_parquet(spark, data_dir), limit)


def routes_without_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with no return route on the same airline, and count the other airlines that operate one."""
    return routes.routes_without_return(Network.from_parquet(spark, data_dir))


def country_coverage(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the countries with the most airports and active airlines."""
    return countries.country_coverage(Network.from_parquet(spark, data_dir), limit)


def country_coverage_distinct(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Compute country coverage from distinct ids, which is correct even before primary keys are validated."""
    return countries.country_coverage(
        Network.from_parquet(spark, data_dir), limit, distinct_ids=True
    )


def international_share(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the countries with the most international departures, with their domestic count and percentage."""
    return countries.international_share(Network.from_parquet(spark, data_dir), limit)


def country_pairs(
    spark: SparkSession, data_dir: str, limit: int | None = 30
) -> DataFrame:
    """Return the ordered country pairs with the most routes, with their airline and airport pair counts."""
    return countries.country_pairs(Network.from_parquet(spark, data_dir), limit)


def country_pairs_staged(
    spark: SparkSession, data_dir: str, limit: int | None = 30
) -> DataFrame:
    """Compute the country pair report in two passes, counting distinct values for the top pairs only."""
    return countries.country_pairs_staged(Network.from_parquet(spark, data_dir), limit)


def top_airports_per_country(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the busiest airports of each country, with their share of its traffic."""
    return countries.top_airports_per_country(
        Network.from_parquet(spark, data_dir), limit
    )


def route_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outgoing route, airline and destination counts by airport, city and country, with a grand total."""
    return countries.route_rollup(Network.from_parquet(spark, data_dir))


def busiest_airports(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the airports with the most outgoing plus incoming routes."""
    return airports.busiest_airports(Network.from_parquet(spark, data_dir), limit)


def airport_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport that each IATA code resolves to, and the routes missed when a code is ambiguous."""
    return airports.airport_code_lookup(Network.from_parquet(spark, data_dir))


def duplicate_airports(
    spark: SparkSession, data_dir: str, within_km: float = 2.0
) -> DataFrame:
    """Find likely duplicate airports: those with the same name and nearly the same location."""
    return airports.duplicate_airports(Network.from_parquet(spark, data_dir), within_km)


def nearest_served_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest airport with outgoing routes for each airport without any, with no distance limit."""
    return airports.nearest_served_airport(Network.from_parquet(spark, data_dir))


def airline_reach(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the airlines that serve the most countries."""
    return airlines.airline_reach(Network.from_parquet(spark, data_dir), limit)


def airline_network_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's network size, main base, and share of routes to or from that base."""
    return airlines.airline_network_profile(Network.from_parquet(spark, data_dir))


def airline_home_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's routes into domestic and international, in its home country and abroad."""
    return airlines.airline_home_share(Network.from_parquet(spark, data_dir))


def aircraft_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes, airlines and airports that use each aircraft type, and the routes that depend on it."""
    return fleet.aircraft_usage(Network.from_parquet(spark, data_dir))


def airline_fleet_mix(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return each airline's top aircraft types by route count."""
    return fleet.airline_fleet_mix(Network.from_parquet(spark, data_dir), limit)


def airline_closest_rival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the competitor that shares the most airport pairs with each airline."""
    return competition.airline_closest_rival(Network.from_parquet(spark, data_dir))


def airport_pair_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the competing airlines on each connected airport pair, and the sole operator if there is only one."""
    return competition.airport_pair_competition(Network.from_parquet(spark, data_dir))


def airport_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the airline market concentration of each airport's outgoing routes."""
    return competition.airport_concentration(Network.from_parquet(spark, data_dir))


def approx_country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route counts and approximate distinct airline and airport pair counts for all country pairs."""
    return estimates.approx_country_pairs(Network.from_parquet(spark, data_dir))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of route distance for each source country."""
    return estimates.approx_distance_quantiles(Network.from_parquet(spark, data_dir))


def approx_two_stop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of airports reachable within one and two stops from each airport with a departure."""
    return estimates.approx_two_stop_reach(Network.from_parquet(spark, data_dir))
