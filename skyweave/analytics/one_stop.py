"""Reports on the destinations reachable from a start airport with one connection.

Every variant deduplicates the first leg to distinct stopovers before joining back to the routes, so parallel routes
never cause join fan-out and the cost stays linear even if the start is the largest hub. For a typical airport the
stopovers are small enough to broadcast, so the routes are scanned without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, isnotnull, when, zeroifnull

from skyweave.analytics import views
from skyweave.functions.aggregates import only_value
from skyweave.functions.geo import km_between, km_to
from skyweave.operators.joins import (
    prefix_columns,
    lookup_join,
    null_aware_anti_join,
    materialize_for_size_stats,
)
from skyweave.operators.rows import count_by, keep_first, top_n, top_n_per_group
from skyweave.operators.skew import HotKeys
from skyweave.sources.datasets import Network

# Destinations are grouped by display columns, so airports with identical values are merged into one row.
DESTINATION_COLUMNS = ["reachable_airport", "airport_name", "city", "country_name"]


def direct_destinations(network: Network, start_id: Column) -> DataFrame:
    """Return the distinct ``dst`` of the routes from airport ``start_id``, including null and unknown ids."""
    return materialize_for_size_stats(
        views.routes_to_edges(network.routes)
        .filter(col("src") == start_id)
        .select("dst")
        .distinct()
    )


def get_second_legs(network: Network, start_id: Column) -> DataFrame:
    """Return the edges leaving direct destinations of ``start_id``, except those to the start or a direct destination.

    The exclusion follows SQL ``NOT IN`` semantics. If a route from the start has a null destination, any airport could
    be a direct destination, so the result is empty.
    """
    direct = direct_destinations(network, start_id)
    edges = views.routes_to_edges(network.routes).filter(col("dst") != start_id)
    return null_aware_anti_join(
        lookup_join(edges, direct.toDF("src"), "src", "left_semi", network.hubs),
        "dst",
        direct,
        network.hubs,
    )


def one_stop_destinations(
    network: Network, start_iata: str, limit: int | None = 50
) -> DataFrame:
    """Return the airports that need exactly one connection, ranked by number of possible stopovers."""
    counts = _count_stopovers(
        get_second_legs(
            network, views.get_start_airport_id(network.airports, start_iata)
        ),
        network,
    )
    return top_n(counts, [desc("possible_stopovers"), *DESTINATION_COLUMNS], limit)


def one_stop_destinations_set(
    network: Network, start_codes: Sequence[str], limit: int | None = 50
) -> DataFrame:
    """Rank the one-stop destinations for each IATA code, starting from all airports with that code.

    Airports that share a code have their direct destinations combined. Paths that return to their own start airport
    are excluded, and null endpoints are ignored.
    """
    start_airports = network.airports.filter(
        col("iata_code").isin(*map(views.start_code, start_codes))
    )
    starts = materialize_for_size_stats(
        start_airports.selectExpr("iata_code AS start_iata", "airport_id AS src")
    )
    edges = views.routes_to_edges(network.routes).filter("dst IS NOT NULL")
    # A leg back to a start airport is excluded only if that airport is the only start that reaches the stopover.
    direct = materialize_for_size_stats(
        lookup_join(edges, starts, "src", hot=network.hubs)
        .groupBy("start_iata", "dst")
        .agg(only_value("src").alias("only_start"))
    )
    onward_legs = lookup_join(
        edges, direct.withColumnRenamed("dst", "src"), "src", hot=network.hubs
    )
    indirect_legs = lookup_join(
        onward_legs, direct, ["dst", "start_iata"], "left_anti", network.hubs
    )
    counts = _count_stopovers(
        indirect_legs.filter("dst IS DISTINCT FROM only_start"), network, "start_iata"
    )
    if limit is None:
        return counts
    return top_n_per_group(
        counts,
        ["start_iata"],
        [desc("possible_stopovers"), *DESTINATION_COLUMNS],
        limit,
        "rank",
    ).drop("rank")


def _count_stopovers(
    second_legs: DataFrame, network: Network, *group_keys: str
) -> DataFrame:
    """Join second legs to their destination details and count the distinct stopovers per destination."""
    destinations = network.airports.selectExpr(
        "airport_id AS dst",
        "iata_code AS reachable_airport",
        "airport_name",
        "city",
        "iso_code",
    )
    distinct_legs = second_legs.select(*group_keys, "src", "dst").distinct()
    enriched = views.with_country_name(
        lookup_join(distinct_legs, destinations, "dst", hot=network.hubs), network
    )
    return enriched.groupBy(*group_keys, *DESTINATION_COLUMNS).agg(
        count_distinct("src").alias("possible_stopovers")
    )


def one_stop_best_connection(network: Network, start_iata: str) -> DataFrame:
    """Return the stopover of the shortest trip to each one-stop destination, among airports with valid coordinates."""
    start_id = views.get_start_airport_id(network.airports, start_iata)
    coordinates = views.filter_valid_coordinates(network.airports)
    departures = views.drop_self_loops(network.routes).filter(
        col("source_airport_id") == start_id
    )
    stopovers = materialize_for_size_stats(
        views.with_distance(departures, coordinates, network.hubs)
        .selectExpr(
            "destination_airport_id AS src",
            "destination_latitude AS latitude",
            "destination_longitude AS longitude",
            "source_latitude AS start_latitude",
            "source_longitude AS start_longitude",
            "distance_km AS first_km",
        )
        .distinct()
    )
    onward_legs = _get_onward_legs(network, stopovers, start_id).withColumnRenamed(
        "dst", "destination_airport_id"
    )
    trips = lookup_join(
        onward_legs,
        prefix_columns(coordinates, "destination"),
        "destination_airport_id",
        hot=network.hubs,
    ).select(
        "destination_airport_id",
        col("src").alias("stopover_airport_id"),
        (col("first_km") + km_to("destination")).alias("total_km"),
        km_between("start", "destination").alias("straight_km"),
    )
    return keep_first(
        trips, ["destination_airport_id"], ["total_km", "stopover_airport_id"]
    )


def one_stop_same_airline(network: Network, start_iata: str) -> DataFrame:
    """Count total and same-airline itineraries per one-stop destination from leg counts, without enumerating them."""
    start_id = views.get_start_airport_id(network.airports, start_iata)
    airport_ids = network.airports.selectExpr("airport_id AS dst")
    edges = views.routes_to_edges(views.drop_self_loops(network.routes))
    first_legs = lookup_join(
        edges.filter(col("src") == start_id),
        airport_ids,
        "dst",
        "left_semi",
        network.hubs,
    )
    arrivals = first_legs.selectExpr("dst AS src", "airline_id")
    join_keys = ["src", "airline_id"]
    arrivals_by_airline = materialize_for_size_stats(
        count_by(arrivals, join_keys, "own_arrivals")
    )
    stopovers = arrivals_by_airline.groupBy("src").agg(
        F.sum("own_arrivals").alias("arrivals")
    )
    itineraries = (
        lookup_join(
            _get_onward_legs(network, stopovers, start_id),
            arrivals_by_airline,
            join_keys,
            "left",
            HotKeys(edges, join_keys),
        )
        .groupBy("dst")
        .agg(
            F.sum("arrivals").alias("itineraries"),
            count_distinct("src").alias("possible_stopovers"),
            zeroifnull(F.sum("own_arrivals")).alias("same_airline_itineraries"),
            count_distinct(when(isnotnull("own_arrivals"), col("airline_id"))).alias(
                "through_airlines"
            ),
        )
    )
    return itineraries.join(airport_ids, "dst", "left_semi").withColumnRenamed(
        "dst", "destination_airport_id"
    )


def _get_onward_legs(
    network: Network, stopovers: DataFrame, start_id: Column
) -> DataFrame:
    """Join ``stopovers`` to their outgoing edges, excluding edges that end at a stopover or at the start."""
    outgoing_edges = lookup_join(
        views.routes_to_edges(network.routes).filter(col("dst") != start_id),
        stopovers,
        "src",
        hot=network.hubs,
    )
    return lookup_join(
        outgoing_edges,
        stopovers.selectExpr("src AS dst"),
        "dst",
        "left_anti",
        network.hubs,
    )
