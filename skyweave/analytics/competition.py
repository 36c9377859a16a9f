"""Airline competition reports. A market is an unordered pair of distinct airports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
)

from skyweave.analytics import views
from skyweave.functions.aggregates import leader, only_value
from skyweave.model import ROUTE_ENDPOINT_COLUMNS
from skyweave.operators.hubs import hub_set
from skyweave.operators.joins import fan_out_join, prefix_columns, lookup_join
from skyweave.operators.rows import count_by, keep_first, top_n_per_group
from skyweave.operators.skew import HotKeys
from skyweave.sources.datasets import Network
from skyweave.storage.scratch import materialize, snapshot

_MARKET_KEY = ["airport_id", "other_airport_id"]


def _get_market_routes(network: Network) -> DataFrame:
    return views.drop_self_loops(network.routes).select(
        least(*ROUTE_ENDPOINT_COLUMNS).alias("airport_id"),
        greatest(*ROUTE_ENDPOINT_COLUMNS).alias("other_airport_id"),
        expr("source_airport_id < destination_airport_id").alias("outbound"),
        "airline_id",
    )


def airport_pair_competition(network: Network) -> DataFrame:
    """Return each market's route and airline counts, its sole airline (if any), and whether it is bidirectional."""
    route_counts_df = (
        _get_market_routes(network)
        .groupBy(*_MARKET_KEY, "airline_id")
        .agg(count("*").alias("routes"), count_if("outbound").alias("outbound_routes"))
    )
    return (
        views.with_airline(route_counts_df, network, "active", how="left")
        .groupBy(*_MARKET_KEY)
        .agg(
            F.sum("routes").alias("route_count"),
            count("airline_id").alias("airline_count"),
            count_if(col("active") == "Y").alias("active_airline_count"),
            only_value("airline_id").alias("sole_airline_id"),
            expr("sum(outbound_routes) NOT IN (0, sum(routes))").alias("both_ways"),
        )
    )


def airport_concentration(network: Network) -> DataFrame:
    """Return each airport's top airline and the Herfindahl index of airline shares of its outgoing routes."""
    departures_df = network.routes.selectExpr(
        "source_airport_id AS airport_id", "airline_id"
    ).dropna()
    total_routes = F.sum("routes")
    return (
        count_by(departures_df, ["airport_id", "airline_id"], "routes")
        .groupBy("airport_id")
        .agg(
            total_routes.alias("route_count"),
            count("*").alias("airline_count"),
            leader("airline_id", "routes").alias("top_airline_id"),
            (F.max("routes") / total_routes).alias("top_share"),
            (F.sum(F.pow("routes", 2)) / F.pow(total_routes, 2)).alias("concentration"),
        )
    )


def airline_closest_rival(network: Network) -> DataFrame:
    """Find the rival sharing the most markets with each airline. Skewed (hub) markets are joined once per hub set."""
    markets_snapshot = snapshot(
        _get_market_routes(network).drop("outbound").dropna().distinct()
    )
    skewed_markets_df = count_by(markets_snapshot.rows, _MARKET_KEY, "airlines").filter(
        F.pow("airlines", 2) > markets_snapshot.size
    )
    hubs_df = materialize(
        skewed_markets_df.select(
            *_MARKET_KEY, monotonically_increasing_id().alias("hub")
        )
    )
    markets_df = materialize(
        lookup_join(
            markets_snapshot.rows,
            hubs_df,
            _MARKET_KEY,
            "left",
            HotKeys(markets_snapshot.rows, _MARKET_KEY),
        )
    )
    airlines_df = materialize(
        markets_df.groupBy("airline_id").agg(
            count("*").alias("market_count"), *hub_set("hub")
        )
    )
    candidates_df = _find_rivals_in_non_hub_markets(
        markets_df.filter("hub IS NULL"), airlines_df
    )
    candidates_df = candidates_df.unionByName(_find_rivals_in_hub_markets(airlines_df))
    closest_df = materialize(
        keep_first(
            candidates_df, ["airline_id"], [desc("shared_markets"), "rival_airline_id"]
        )
    )
    market_counts_df = airlines_df.select("airline_id", "market_count")
    rivals_df = lookup_join(
        closest_df,
        prefix_columns(market_counts_df, "rival"),
        "rival_airline_id",
        hot=HotKeys(closest_df, "rival_airline_id"),
    )
    return (
        market_counts_df.join(rivals_df, "airline_id", "left")
        .fillna(0, ["shared_markets", "rival_market_count"])
        .selectExpr(
            "airline_id",
            "market_count",
            "rival_airline_id",
            "shared_markets",
            "shared_markets / (market_count + rival_market_count - shared_markets) AS overlap",
        )
    )


def _find_rivals_in_non_hub_markets(
    markets_df: DataFrame, airlines_df: DataFrame
) -> DataFrame:
    """Find airline pairs that share a non-hub market, and count all their shared markets, including hub markets."""
    market_airlines_df = markets_df.select(*_MARKET_KEY, "airline_id")
    joined_df = fan_out_join(
        market_airlines_df,
        market_airlines_df.toDF(*_MARKET_KEY, "rival_airline_id"),
        _MARKET_KEY,
        spread_by=["airline_id"],
    )
    pairs_df = count_by(
        joined_df.filter("airline_id < rival_airline_id"),
        ["airline_id", "rival_airline_id"],
        "ordinary",
    )
    hubs_df = airlines_df.select("airline_id", "hubs")
    hot_keys = HotKeys(markets_df, "airline_id")
    pairs_with_hubs_df = lookup_join(
        lookup_join(pairs_df, hubs_df, "airline_id", hot=hot_keys),
        prefix_columns(hubs_df, "rival"),
        "rival_airline_id",
        hot=hot_keys,
    )
    return pairs_with_hubs_df.selectExpr(
        "stack(2, airline_id, rival_airline_id, rival_airline_id, airline_id) AS (airline_id, rival_airline_id)",
        "ordinary + size(array_intersect(hubs, rival_hubs)) AS shared_markets",
    )


def _find_rivals_in_hub_markets(airlines_df: DataFrame) -> DataFrame:
    """Find each airline's top rival candidates, counting only hub markets.

    Ties are broken by smallest id, so the two smallest ids can represent all airlines with the same hub set. Only two
    rivals are needed per set: the second is the fallback when the first is the airline itself.
    """
    hub_airlines_df = airlines_df.filter("size(hubs) > 0")
    representatives_df = top_n_per_group(
        hub_airlines_df, ["hub_set"], ["airline_id"], 2, "rank"
    )
    exploded_df = materialize(
        representatives_df.select(
            explode("hubs").alias("hub"), "hub_set", "airline_id", "rank"
        )
    )
    rivals_df = exploded_df.selectExpr("hub", "airline_id AS rival_airline_id")
    joined_df = fan_out_join(
        exploded_df.filter("rank = 1"), rivals_df, "hub", spread_by=["hub_set"]
    )
    shared_counts_df = count_by(
        joined_df, ["hub_set", "rival_airline_id"], "shared_markets"
    )
    top_rivals_df = top_n_per_group(
        shared_counts_df,
        ["hub_set"],
        [desc("shared_markets"), "rival_airline_id"],
        2,
        "rank",
    )
    candidates_df = lookup_join(
        hub_airlines_df.select("airline_id", "hub_set"),
        top_rivals_df,
        "hub_set",
        hot=HotKeys(hub_airlines_df, "hub_set"),
    )
    return candidates_df.filter("airline_id <> rival_airline_id").drop(
        "hub_set", "rank"
    )
