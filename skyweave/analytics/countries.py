"""Country-level and country-pair reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    lit,
)

from skyweave.analytics import views
from skyweave.functions.numbers import percentage
from skyweave.model import ROUTE_ENDPOINT_COLUMNS
from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import count_by, union_all, top_n, top_n_per_group
from skyweave.sources.datasets import Network

_COUNTRY_PAIR_KEY = ["source_iso_code", "destination_iso_code"]
_COUNTRY_NAME_COLUMNS = ["source_country", "destination_country"]
# Rollup levels are indexed by the number of rollup columns omitted from the grouping set.
_ROLLUP_COLUMNS = ["iso_code", "city", "airport_id"]
_ROLLUP_LEVELS = ["airport", "city", "country", "world"]


def country_coverage(
    network: Network, limit: int | None = 20, distinct_ids: bool = False
) -> DataFrame:
    """Rank countries by airport and active airline counts. Set ``distinct_ids`` if tables may have duplicate keys.

    Airports and airlines are unioned because joining both on country would multiply the rows.
    """
    active_airlines_df = network.airlines.filter("active = 'Y'")
    count_fn = count_distinct if distinct_ids else count
    counts_df = (
        union_all(
            [
                network.airports.select("iso_code", "airport_id"),
                active_airlines_df.select("iso_code", "airline_id"),
            ]
        )
        .groupBy("iso_code")
        .agg(
            count_fn("airport_id").alias("number_of_airports"),
            count_fn("airline_id").alias("active_airlines"),
        )
    )
    coverage_df = (
        network.countries.join(counts_df, "iso_code", "left").drop("iso_code").fillna(0)
    )
    return top_n(
        coverage_df,
        [desc("number_of_airports"), desc("active_airlines"), "country_name"],
        limit,
    )


def international_share(network: Network, limit: int | None = 20) -> DataFrame:
    """Rank countries by international departures. Both endpoints need a country code; only the source's must be known."""
    is_domestic = col("source_iso_code") == col("destination_iso_code")
    counts_df = (
        views.join_endpoint_airports(
            network.routes, views.get_airports_with_country_code(network), network.hubs
        )
        .groupBy(col("source_iso_code").alias("iso_code"))
        .agg(
            count("*").alias("total_outgoing_routes"),
            count_if(is_domestic).alias("domestic_routes"),
            count_if(~is_domestic).alias("international_routes"),
        )
        .withColumn(
            "international_route_percentage",
            percentage("international_routes", "total_outgoing_routes"),
        )
    )
    shares_df = network.countries.join(counts_df, "iso_code").drop("iso_code")
    return top_n(shares_df, [desc("international_routes"), "country_name"], limit)


def country_pairs(network: Network, limit: int | None = 30) -> DataFrame:
    """Count routes, distinct airlines and distinct airport pairs per ordered country pair.

    Multiple distinct aggregations replicate every route row, so the single-pass plan is only used without a ``limit``.
    """
    if limit is not None:
        return country_pairs_staged(network, limit)
    counts_df = (
        views.international_routes(network)
        .groupBy(*_COUNTRY_PAIR_KEY)
        .agg(count("*").alias("route_count"), *_distinct_count_aggs())
    )
    enriched_df = views.with_endpoint_countries(counts_df, network)
    return _rank_country_pairs(
        enriched_df.select(
            *_COUNTRY_NAME_COLUMNS, *counts_df.drop(*_COUNTRY_PAIR_KEY).columns
        ),
        limit,
    )


def country_pairs_staged(network: Network, limit: int | None = 30) -> DataFrame:
    """Compute ``country_pairs`` in two passes: rank by route count, then count distinct values for the top pairs.

    This scans the routes twice but deduplicates only the top pairs' routes, which is faster when shuffles are costly.
    """
    routes_df = views.international_routes(network)
    top_pairs_df = _rank_country_pairs(
        views.with_endpoint_countries(
            count_by(routes_df, _COUNTRY_PAIR_KEY, "route_count"), network
        ),
        limit,
    )
    return _rank_country_pairs(
        lookup_join(routes_df, top_pairs_df, _COUNTRY_PAIR_KEY)
        .groupBy(*_COUNTRY_NAME_COLUMNS, "route_count")
        .agg(*_distinct_count_aggs()),
        limit,
    )


def _distinct_count_aggs() -> list[Column]:
    return [
        count_distinct("airline_id").alias("number_of_airlines"),
        count_distinct(*ROUTE_ENDPOINT_COLUMNS).alias("airport_pairs"),
    ]


def _rank_country_pairs(pairs_df: DataFrame, limit: int | None) -> DataFrame:
    return top_n(pairs_df, [desc("route_count"), *_COUNTRY_NAME_COLUMNS], limit)


def top_airports_per_country(network: Network, limit: int = 3) -> DataFrame:
    """Return each known country's busiest airports and their share of its routes, breaking ties by smallest id."""
    traffic_df = network.airports.join(
        views.airport_traffic(network.routes), "airport_id"
    )
    totals_df = traffic_df.groupBy("iso_code").agg(
        F.sum("total_routes").alias("country_routes")
    )
    top_airports_df = top_n_per_group(
        traffic_df,
        ["iso_code"],
        [desc("total_routes"), "airport_id"],
        limit,
        "airport_rank",
    )
    return lookup_join(
        top_airports_df.join(totals_df, "iso_code"), network.countries, "iso_code"
    ).selectExpr(
        "country_name",
        "airport_rank",
        "airport_id",
        "airport_name",
        "total_routes",
        "total_routes / country_routes AS country_share",
    )


def route_rollup(network: Network) -> DataFrame:
    """Roll up outgoing route, airline and destination counts by airport, city, country and world.

    Routes are pre-aggregated to each airport's distinct airlines and destinations, so only those rows are expanded
    into the four grouping sets.
    """
    partner_key = ["is_airline", "partner_id"]
    unpivoted_df = network.routes.selectExpr(
        "source_airport_id AS airport_id",
        "stack(2, true, airline_id, false, destination_airport_id) AS (is_airline, partner_id)",
    )
    partner_counts_df = count_by(unpivoted_df, ["airport_id", *partner_key], "routes")
    grouping_sets = [
        [*partner_key, *_ROLLUP_COLUMNS[:depth]] for depth in range(len(_ROLLUP_LEVELS))
    ]
    return (
        lookup_join(
            partner_counts_df,
            network.airports.select(*_ROLLUP_COLUMNS),
            "airport_id",
            hot=network.hubs,
        )
        .groupingSets(grouping_sets, *partner_key, *_ROLLUP_COLUMNS)
        .agg(
            lit(_ROLLUP_LEVELS)[bit_count(grouping_id())].alias("grain"),
            F.sum("routes").alias("routes"),
        )
        .groupBy("grain", *_ROLLUP_COLUMNS)
        .agg(
            expr("sum(if(is_airline, routes, 0))").alias("route_count"),
            expr("count(partner_id) FILTER (WHERE is_airline)").alias("airline_count"),
            expr("count(partner_id) FILTER (WHERE NOT is_airline)").alias(
                "destination_count"
            ),
        )
    )
