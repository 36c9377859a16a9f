"""Graph algorithms applied to a route network. Self-loops and routes with an unknown endpoint are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyweave.analytics import views
from skyweave.graph import components, paths
from skyweave.graph.betweenness import betweenness
from skyweave.graph.communities import detect_communities
from skyweave.graph.cores import compute_core_numbers
from skyweave.graph.cut_vertices import find_cut_vertices
from skyweave.graph.edges import follow, init_labels
from skyweave.graph.pagerank import pagerank
from skyweave.model import ROUTE_ENDPOINT_COLUMNS
from skyweave.sources.datasets import Network


def fewest_legs(network: Network, start_iata: str) -> DataFrame:
    """Return the minimum number of legs to each reachable airport, and its smallest predecessor id on such a path."""
    hop_counts = paths.shortest_hop_counts(
        _start(network, start_iata), views.links(network)
    )
    return hop_counts.toDF("airport_id", "legs", "previous_airport_id")


def shortest_distance(network: Network, start_iata: str) -> DataFrame:
    """Return the minimum total great-circle distance to each airport reachable via airports with valid coordinates."""
    airport_pairs = (
        views.drop_self_loops(network.routes).select(*ROUTE_ENDPOINT_COLUMNS).distinct()
    )
    legs = views.routes_to_edges(
        views.with_distance(
            airport_pairs,
            views.filter_valid_coordinates(network.airports),
            network.hubs,
        )
    )
    edges = legs.selectExpr("src", "dst", "distance_km AS length")
    return paths.shortest_path_lengths(_start(network, start_iata), edges).toDF(
        "airport_id", "total_km"
    )


def network_components(network: Network) -> DataFrame:
    """Return every airport with the id (smallest member id) and size of its connected component."""
    groups = _assign_airport_groups(
        network, components.connected_components(views.get_valid_edges(network))
    )
    return groups.toDF("airport_id", "component_id", "component_size")


def round_trip_groups(network: Network) -> DataFrame:
    """Return every airport with the id (smallest member id) and size of its strongly connected component."""
    groups = _assign_airport_groups(
        network, components.strongly_connected_components(views.links(network))
    )
    return groups.toDF("airport_id", "group_id", "group_size")


def airport_pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank of every airport, weighting all of an airport's outgoing routes equally."""
    return pagerank(
        _get_airport_vertices(network),
        views.get_valid_edges(network),
        damping,
        tolerance,
    ).toDF("airport_id", "score")


def approx_betweenness(
    network: Network, error: float = 0.01, confidence: float = 0.999
) -> DataFrame:
    """Estimate each non-isolated airport's betweenness centrality, within ``error`` at the given ``confidence``."""
    return betweenness(views.links(network), error, confidence).toDF(
        "airport_id", "betweenness"
    )


def network_core(network: Network) -> DataFrame:
    """Return every airport's neighbour count and core number, the largest k for which it belongs to the k-core."""
    core_numbers = compute_core_numbers(views.get_valid_edges(network))
    return views.fill_missing_airport_counts(
        network,
        core_numbers.selectExpr(
            "id AS airport_id", "degree AS neighbour_count", "int(core) AS core_number"
        ),
    )


def critical_airports(network: Network) -> DataFrame:
    """Find the airports whose closure would disconnect their component.

    ``pieces`` counts the resulting components, and ``stranded_airports`` the airports outside the largest of them.
    """
    return find_cut_vertices(views.get_valid_edges(network)).toDF(
        "airport_id", "pieces", "stranded_airports"
    )


def route_communities(network: Network) -> DataFrame:
    """Return each non-isolated airport with the id (smallest member id) and size of its community."""
    groups = components.with_group_id_and_size(
        detect_communities(views.get_valid_edges(network))
    )
    return groups.toDF(
        "airport_id", "neighbour_count", "community_id", "community_size"
    )


def _get_airport_vertices(network: Network) -> DataFrame:
    return network.airports.select(col("airport_id").alias("id"))


def _start(network: Network, start_iata: str) -> DataFrame:
    return views.resolve_iata_code(network.airports, start_iata).dropna().toDF("id")


def _assign_airport_groups(network: Network, labels: DataFrame) -> DataFrame:
    """Assign a group id and size to every airport. Airports missing from ``labels`` form singleton groups."""
    return components.with_group_id_and_size(
        follow(init_labels(_get_airport_vertices(network)), labels)
    )
