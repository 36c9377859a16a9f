"""Graph queries over the full route network, read from a data directory of loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from skyweave.analytics.views import DEFAULT_START
from skyweave.graph import airports
from skyweave.sources.datasets import Network
from skyweave.storage.scratch import frees_scratch


@frees_scratch
def fewest_legs(
    spark: SparkSession, data_dir: str, start_iata: str = DEFAULT_START
) -> DataFrame:
    """Return the minimum number of flights from the start to each reachable airport, and its predecessor."""
    return airports.fewest_legs(Network.from_parquet(spark, data_dir), start_iata)


@frees_scratch
def shortest_distance(
    spark: SparkSession, data_dir: str, start_iata: str = DEFAULT_START
) -> DataFrame:
    """Return the shortest flight distance from the start to each reachable airport, with unlimited connections."""
    return airports.shortest_distance(Network.from_parquet(spark, data_dir), start_iata)


@frees_scratch
def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's connected component, to identify airports disconnected from the main network."""
    return airports.network_components(Network.from_parquet(spark, data_dir))


@frees_scratch
def round_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly connected components (mutually reachable airports), to identify one-way dead ends."""
    return airports.round_trip_groups(Network.from_parquet(spark, data_dir))


@frees_scratch
def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank: the fraction of time that a random walk over the routes spends there."""
    return airports.airport_pagerank(Network.from_parquet(spark, data_dir))


@frees_scratch
def approx_betweenness(
    spark: SparkSession, data_dir: str, error: float = 0.01, confidence: float = 0.999
) -> DataFrame:
    """Estimate each airport's betweenness centrality (share of fewest-leg paths), to identify transfer hubs."""
    return airports.approx_betweenness(
        Network.from_parquet(spark, data_dir), error, confidence
    )


@frees_scratch
def network_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's degree and k-core number, to distinguish the network's dense core from its periphery."""
    return airports.network_core(Network.from_parquet(spark, data_dir))


@frees_scratch
def critical_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports that are articulation points, and how many others each closure would disconnect."""
    return airports.critical_airports(Network.from_parquet(spark, data_dir))


@frees_scratch
def route_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected airports, which indicate markets regardless of country borders."""
    return airports.route_communities(Network.from_parquet(spark, data_dir))
