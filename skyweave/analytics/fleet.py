"""Reports on the aircraft types used on routes.

Equipment is pre-aggregated to one set of codes per route, so the join on ``route_id`` has no hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    size,
)

from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import count_by, top_n_per_group
from skyweave.sources.datasets import Network


def filter_known_equipment(network: Network) -> DataFrame:
    """Return the equipment rows that reference a known aircraft type."""
    return lookup_join(
        network.route_equipment, network.planes, "plane_iata_code", "left_semi"
    )


def _get_route_aircraft_types(network: Network) -> DataFrame:
    """Return one row per route and distinct known aircraft type. ``types`` counts both known and unknown types."""
    route_codes_df = network.route_equipment.groupBy("route_id").agg(
        collect_set("plane_iata_code").alias("codes")
    )
    routes_df = network.routes.join(route_codes_df, "route_id").withColumn(
        "types", size("codes")
    )
    exploded_df = routes_df.withColumn("plane_iata_code", explode("codes")).drop(
        "codes"
    )
    return lookup_join(exploded_df, network.planes, "plane_iata_code", "left_semi")


def aircraft_usage(network: Network) -> DataFrame:
    """Count routes, airlines and airports per aircraft type, plus the routes that list only that type."""
    route_aircraft_df = _get_route_aircraft_types(network)
    usage_df = (
        route_aircraft_df.selectExpr(
            "plane_iata_code",
            "types = 1 AS sole_type",
            "stack(3, true, airline_id, false, source_airport_id, false, destination_airport_id) AS (is_airline, id)",
        )
        .groupBy("plane_iata_code", "is_airline", "id")
        .agg(count("*").alias("routes"), count_if("sole_type").alias("sole"))
        .groupBy("plane_iata_code")
        .agg(
            expr("sum(routes) FILTER (WHERE is_airline)").alias("route_count"),
            expr("count(id) FILTER (WHERE is_airline)").alias("airline_count"),
            expr("count(id) FILTER (WHERE NOT is_airline)").alias("airport_count"),
            expr("sum(sole) FILTER (WHERE is_airline)").alias("sole_type_routes"),
        )
    )
    return (
        network.planes.drop("plane_icao_code")
        .join(usage_df, "plane_iata_code", "left")
        .fillna(0)
    )


def airline_fleet_mix(network: Network, limit: int = 3) -> DataFrame:
    """Return each airline's most used aircraft types. Routes count once per type, so shares may sum to more than 1."""
    route_aircraft_df = _get_route_aircraft_types(network).filter(
        "airline_id IS NOT NULL"
    )
    totals_df = route_aircraft_df.groupBy("airline_id").agg(
        count_distinct("route_id").alias("equipped_routes")
    )
    type_counts_df = count_by(
        route_aircraft_df, ["airline_id", "plane_iata_code"], "route_count"
    )
    top_types_df = top_n_per_group(
        type_counts_df,
        ["airline_id"],
        [desc("route_count"), "plane_iata_code"],
        limit,
        "type_rank",
    )
    return lookup_join(
        top_types_df.join(totals_df, "airline_id"), network.planes, "plane_iata_code"
    ).selectExpr(
        "airline_id",
        "type_rank",
        "plane_iata_code",
        "plane_name",
        "route_count",
        "route_count / equipped_routes AS route_share",
    )
