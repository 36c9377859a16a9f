"""Airline-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    nullif,
    posexplode,
)

from skyweave.analytics import views
from skyweave.functions.aggregates import leader
from skyweave.model import ROUTE_ID_COLUMNS
from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import top_n
from skyweave.sources.datasets import Network

_AIRLINE_LABEL_COLUMNS = ["airline_name", "iata_code", "active"]
_ROUTE_CATEGORIES = (
    "home_domestic",
    "home_international",
    "foreign_domestic",
    "foreign_international",
    "unknown",
)
_ROUTE_CATEGORY_SQL = """CASE
    WHEN country_name IS NULL OR source_iso_code IS NULL OR destination_iso_code IS NULL THEN 'unknown'
    WHEN source_iso_code = iso_code AND destination_iso_code = iso_code THEN 'home_domestic'
    WHEN source_iso_code = iso_code OR destination_iso_code = iso_code THEN 'home_international'
    WHEN source_iso_code = destination_iso_code THEN 'foreign_domestic'
    ELSE 'foreign_international'
END"""


def airline_reach(network: Network, limit: int | None = 20) -> DataFrame:
    """Rank airlines by the number of distinct countries among their route endpoints.

    Airlines with the same name, IATA code, active flag and route total are merged, and their country counts summed.
    """
    endpoints_df = network.routes.select(
        "route_id", "airline_id", views.explode_endpoints()
    )
    reach_df = (
        lookup_join(
            endpoints_df,
            views.get_airports_with_country_code(network),
            "airport_id",
            "left",
            network.hubs,
        )
        .groupBy("airline_id")
        .agg(
            count_distinct("iso_code").alias("countries"),
            expr("count(*) DIV 2").alias("total_routes"),
        )
        .filter("countries > 0")
    )
    merged_df = (
        reach_df.join(network.airlines, "airline_id")
        .groupBy(*_AIRLINE_LABEL_COLUMNS, "total_routes")
        .agg(F.sum("countries").alias("countries_served"))
        .select(*_AIRLINE_LABEL_COLUMNS, "countries_served", "total_routes")
    )
    return top_n(
        merged_df,
        [desc("countries_served"), desc("total_routes"), *_AIRLINE_LABEL_COLUMNS],
        limit,
    )


def airline_network_profile(network: Network) -> DataFrame:
    """Return each airline's route count, airport count and base (most frequent endpoint; self-loops count once)."""
    endpoint_ids = array(
        "source_airport_id", nullif("destination_airport_id", "source_airport_id")
    )
    profiles_df = (
        network.routes.dropna(subset=ROUTE_ID_COLUMNS)
        .select("airline_id", posexplode(endpoint_ids).alias("side", "airport_id"))
        .filter("airport_id IS NOT NULL")
        .groupBy("airline_id", "airport_id")
        .agg(count("*").alias("touching"), count_if(col("side") == 0).alias("leaving"))
        .groupBy("airline_id")
        .agg(
            F.sum("leaving").alias("route_count"),
            count("*").alias("airport_count"),
            leader("airport_id", "touching").alias("base_airport_id"),
            (F.max("touching") / F.sum("leaving")).alias("base_share"),
        )
    )
    airlines_df = network.airlines.select("airline_id", "airline_name")
    return airlines_df.join(profiles_df, "airline_id", "left").fillna(
        0, ["route_count", "airport_count"]
    )


def airline_home_share(network: Network) -> DataFrame:
    """Count each airline's routes by category, comparing the endpoint countries with the airline's home country."""
    routes_df = views.with_airline(network.routes, network, "iso_code")
    enriched_df = views.join_endpoint_airports(
        routes_df, views.get_airports_in_known_countries(network), network.hubs, "left"
    )
    return (
        views.with_country_name(enriched_df, network)
        .withColumn("kind", expr(_ROUTE_CATEGORY_SQL))
        .groupBy("airline_id")
        .agg(
            *(
                count_if(col("kind") == category).alias(f"{category}_routes")
                for category in _ROUTE_CATEGORIES
            ),
            count("*").alias("total_routes"),
        )
    )
