"""Listings and simple aggregations by airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_distinct, desc, when

from skyweave.analytics import one_stop, views
from skyweave.operators.joins import (
    lookup_join,
    null_aware_anti_join,
    materialize_for_size_stats,
)
from skyweave.operators.rows import count_by, union_with_label, top_n
from skyweave.sources.datasets import Network


def airport_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every airport with its IATA code, city and country, if known."""
    network = Network.from_parquet(spark, data_dir)
    airports_with_country = views.with_country_name(network.airports, network)
    return airports_with_country.select(
        "airport_id", "airport_name", "iata_code", "city", "iso_code", "country_name"
    )


def airports_without_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports that match no country because their country code is null, blank or unknown."""
    return (
        airport_directory(spark, data_dir)
        .filter("country_name IS NULL")
        .drop("country_name")
    )


def code_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all airports, airlines and aircraft types that have an IATA code into one lookup table."""
    network = Network.from_parquet(spark, data_dir)
    codes_by_table = {
        "airport": network.airports.selectExpr("iata_code", "airport_name AS name"),
        "airline": network.airlines.selectExpr("iata_code", "airline_name AS name"),
        "plane": network.planes.selectExpr(
            "plane_iata_code AS iata_code", "plane_name AS name"
        ),
    }
    return union_with_label("table_name", codes_by_table).filter(
        "iata_code IS NOT NULL"
    )


def resolve_airport_code(
    spark: SparkSession, data_dir: str, iata_code: str = views.DEFAULT_START
) -> DataFrame:
    """Resolve an IATA code to an airport id: the largest id if several match, or null if none does."""
    return views.resolve_iata_code(
        Network.from_parquet(spark, data_dir).airports, iata_code
    )


def airports_without_direct_route(
    spark: SparkSession, data_dir: str, start_iata: str = views.DEFAULT_START
) -> DataFrame:
    """Return airports with no direct route from the start. As with ``NOT IN``, a null destination yields no rows."""
    network = Network.from_parquet(spark, data_dir)
    direct_destinations = one_stop.direct_destinations(
        network, views.get_start_airport_id(network.airports, start_iata)
    )
    return null_aware_anti_join(
        network.airports.select("airport_id", "airport_name"),
        "airport_id",
        direct_destinations,
    )


def airport_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outgoing, incoming and total routes per airport, including airports with no routes."""
    network = Network.from_parquet(spark, data_dir)
    return views.fill_missing_airport_counts(
        network, views.airport_traffic(network.routes)
    )


def airport_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct destination ids per source airport id."""
    routes = Network.from_parquet(spark, data_dir).routes.dropna(
        subset=["source_airport_id"]
    )
    return routes.groupBy("source_airport_id").agg(
        count_distinct("destination_airport_id").alias("destinations")
    )


def airport_active_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active airlines per source airport id, including zero counts."""
    network = Network.from_parquet(spark, data_dir)
    routes = network.routes.dropna(subset=["source_airport_id"])
    routes_with_airline = views.with_airline(routes, network, "active", how="left")
    active_airline_id = when(col("active") == "Y", col("airline_id"))
    return routes_with_airline.groupBy("source_airport_id").agg(
        count_distinct(active_airline_id).alias("active_airlines")
    )


def airports_above_country_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports whose route count exceeds their country's average, which excludes airports with no routes."""
    network = Network.from_parquet(spark, data_dir)
    airport_traffic = views.get_airports_in_known_countries(network).join(
        views.airport_traffic(network.routes), "airport_id"
    )
    country_averages = airport_traffic.groupBy("iso_code").agg(
        avg("total_routes").alias("country_average")
    )
    above_average = lookup_join(
        airport_traffic, materialize_for_size_stats(country_averages), "iso_code"
    ).filter("total_routes > country_average")
    return above_average.select(
        "airport_id", "iso_code", "total_routes", "country_average"
    )


def cities_with_most_airports(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the cities with the most airports, breaking ties by country code and city name."""
    airports = Network.from_parquet(spark, data_dir).airports.dropna(subset=["city"])
    city_counts = count_by(airports, ["iso_code", "city"], "airport_count")
    return top_n(city_counts, [desc("airport_count"), "iso_code", "city"], limit)
