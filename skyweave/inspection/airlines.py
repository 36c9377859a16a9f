"""Listings and simple aggregations by airline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, zeroifnull

from skyweave.analytics import views
from skyweave.functions.numbers import percentage
from skyweave.model import ROUTE_ENDPOINT_COLUMNS
from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import count_by
from skyweave.quality.constraints import repair_country_codes
from skyweave.sources.datasets import Network


def repaired_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline table used by the constraint checks, with blank country codes set to null."""
    return repair_country_codes(Network.from_parquet(spark, data_dir)).airlines


def airline_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every airline with its active flag and route count, to find inconsistencies between the two."""
    network = Network.from_parquet(spark, data_dir)
    totals = network.airlines.join(
        count_by(network.routes, ["airline_id"], "routes"), "airline_id", "left"
    )
    return totals.select(
        "airline_id",
        "airline_name",
        "active",
        zeroifnull("routes").alias("route_count"),
    )


def airline_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (airline id, route endpoint country code) pairs that the reach report counts."""
    network = Network.from_parquet(spark, data_dir)
    endpoints = _load_routes_with_airline_id(spark, data_dir).select(
        "route_id", "airline_id", views.explode_endpoints()
    )
    endpoints_with_country = lookup_join(
        endpoints,
        views.get_airports_with_country_code(network),
        "airport_id",
        hot=network.hubs,
    )
    return endpoints_with_country.select("airline_id", "iso_code").distinct()


def airline_stop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes by airline id and number of stops."""
    return count_by(
        _load_routes_with_airline_id(spark, data_dir),
        ["airline_id", "stops"],
        "route_count",
    )


def airline_airport_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct (source, destination) airport id pairs per airline id."""
    routes = _load_routes_with_airline_id(spark, data_dir)
    return routes.groupBy("airline_id").agg(
        count_distinct(*ROUTE_ENDPOINT_COLUMNS).alias("airport_pairs")
    )


def airline_route_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count self-loop routes and routes with a null endpoint per airline id."""
    is_self_loop = col("source_airport_id") == col("destination_airport_id")
    return (
        _load_routes_with_airline_id(spark, data_dir)
        .groupBy("airline_id")
        .agg(
            count_if(is_self_loop).alias("loops"),
            count_if(is_self_loop.isNull()).alias("open_ended"),
        )
    )


def airline_nonstop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of routes known to be nonstop per airline id."""
    return (
        _load_routes_with_airline_id(spark, data_dir)
        .groupBy("airline_id")
        .agg(
            count("*").alias("route_count"),
            count_if(col("stops") == 0).alias("nonstop_routes"),
        )
        .withColumn("nonstop_percentage", percentage("nonstop_routes", "route_count"))
    )


def _load_routes_with_airline_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return Network.from_parquet(spark, data_dir).routes.dropna(subset=["airline_id"])
