"""Simple aggregations by country and by country pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from skyweave.analytics import views
from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import count_by
from skyweave.sources.datasets import Network

_OPTIONAL_AIRPORT_COLUMNS = ("city", "iata_code", "icao_code", "timezone_offset")


def country_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct airport and airline IATA codes per country.

    Both tables are aggregated before the join to countries to avoid a many-to-many fan-out.
    """
    network = Network.from_parquet(spark, data_dir)
    usage = network.countries
    for table_df, count_column in (
        (network.airports, "airport_codes"),
        (network.airlines, "airline_codes"),
    ):
        code_counts = table_df.groupBy("iso_code").agg(
            count_distinct("iata_code").alias(count_column)
        )
        usage = usage.join(code_counts, "iso_code", "left")
    return usage.fillna(0)


def country_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airports, and the non-null values of each optional column, per stored country code."""
    non_null_counts = (
        count(column).alias(f"with_{column}") for column in _OPTIONAL_AIRPORT_COLUMNS
    )
    airports = Network.from_parquet(spark, data_dir).airports
    return airports.groupBy("iso_code").agg(
        count("*").alias("airport_count"), *non_null_counts
    )


def country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per known country with routes. A domestic route counts as one of each."""
    network = Network.from_parquet(spark, data_dir)
    return (
        views.get_airports_in_known_countries(network)
        .join(views.airport_traffic(network.routes), "airport_id")
        .groupBy("iso_code")
        .agg(
            F.sum("outgoing_routes").alias("departures"),
            F.sum("incoming_routes").alias("arrivals"),
        )
        .withColumn("movements", col("departures") + col("arrivals"))
    )


def country_operator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct airline ids that depart from each known country."""
    network = Network.from_parquet(spark, data_dir)
    departures = network.routes.dropna(subset=["airline_id"]).withColumnRenamed(
        "source_airport_id", "airport_id"
    )
    departures_with_country = lookup_join(
        departures,
        views.get_airports_in_known_countries(network),
        "airport_id",
        hot=network.hubs,
    )
    return count_by(
        departures_with_country.select("iso_code", "airline_id").distinct(),
        ["iso_code"],
        "airline_count",
    )


def country_pair_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outbound and return routes per country pair served both ways. The smaller code is the source."""
    pair_keys = ["source_iso_code", "destination_iso_code"]
    outbound_counts = count_by(
        views.international_routes(Network.from_parquet(spark, data_dir)),
        pair_keys,
        "outbound_routes",
    )
    return_counts = outbound_counts.toDF(*reversed(pair_keys), "return_routes")
    return outbound_counts.join(return_counts, pair_keys).filter(
        "source_iso_code < destination_iso_code"
    )
