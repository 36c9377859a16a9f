"""Airport-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lower, max_by

from skyweave.analytics import views
from skyweave.operators.joins import flag_known
from skyweave.operators.rows import count_by, split_rows, top_n
from skyweave.operators.spatial import nearest_point, find_pairs_within_radius
from skyweave.sources.datasets import Network
from skyweave.storage.scratch import materialize

_ROUTE_COUNT_COLUMNS = ["outgoing_routes", "incoming_routes", "total_routes"]


def busiest_airports(network: Network, limit: int | None = 20) -> DataFrame:
    """Rank airports by incoming plus outgoing routes. Parallel routes count separately and self-loops count twice."""
    airports_df = network.airports.join(
        views.airport_traffic(network.routes), "airport_id", "left"
    ).fillna(0, _ROUTE_COUNT_COLUMNS)
    busiest_df = top_n(
        views.with_country_name(airports_df, network),
        [desc("total_routes"), "airport_id"],
        limit,
    )
    return busiest_df.select(
        "airport_name", "iata_code", "city", "country_name", *_ROUTE_COUNT_COLUMNS
    )


def airport_code_lookup(network: Network) -> DataFrame:
    """Resolve each IATA code to its highest airport id, and count outgoing routes of other airports with that code."""
    outgoing_counts_df = count_by(network.routes, ["source_airport_id"], "routes").toDF(
        "airport_id", "routes"
    )
    resolved_route_count = max_by("routes", "airport_id")
    return (
        network.airports.filter("iata_code IS NOT NULL")
        .join(outgoing_counts_df, "airport_id", "left")
        .fillna(0, ["routes"])
        .groupBy("iata_code")
        .agg(
            F.max("airport_id").alias("airport_id"),
            count("*").alias("airport_count"),
            resolved_route_count.alias("outgoing_routes"),
            (F.sum("routes") - resolved_route_count).alias("hidden_routes"),
        )
    )


def duplicate_airports(network: Network, within_km: float = 2.0) -> DataFrame:
    """Find pairs of airports with the same name (case-insensitive) that are at most ``within_km`` apart."""
    points_df = views.filter_valid_coordinates(
        network.airports, lower("airport_name").alias("name")
    )
    return find_pairs_within_radius(points_df, "airport_id", ["name"], within_km)


def nearest_served_airport(network: Network) -> DataFrame:
    """Find the nearest airport with outgoing routes for each airport with none. Both must have valid coordinates."""
    source_ids_df = network.routes.select("source_airport_id").distinct()
    airports_df = materialize(
        flag_known(
            views.filter_valid_coordinates(network.airports),
            "airport_id",
            source_ids_df,
            "served",
        )
    )
    served_df, unserved_df = split_rows(airports_df, col("served"))
    return nearest_point(unserved_df, served_df, "airport_id")
