"""Cheaper, approximate versions of the exact reports, using fixed-size sketches merged map-side before each shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    xxhash64,
)

from skyweave.analytics import views
from skyweave.graph.reach import estimate_reach
from skyweave.model import ROUTE_ENDPOINT_COLUMNS
from skyweave.sources.datasets import Network

_QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}


def approx_country_pairs(network: Network, precision: int = 13) -> DataFrame:
    """Estimate distinct counts per country pair with HyperLogLog (``2 ** precision`` registers; ~1% error at 13)."""

    def estimate_distinct_count(column: Column | str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, precision))

    return (
        views.international_routes(network)
        .groupBy("source_iso_code", "destination_iso_code")
        .agg(
            count("*").alias("route_count"),
            estimate_distinct_count("airline_id").alias("approx_airlines"),
            estimate_distinct_count(xxhash64(*ROUTE_ENDPOINT_COLUMNS)).alias(
                "approx_airport_pairs"
            ),
        )
    )


def approx_distance_quantiles(network: Network, accuracy: int = 1000) -> DataFrame:
    """Estimate route distance quantiles per source country, with a relative rank error of at most ``1 / accuracy``."""
    distance_quantiles = percentile_approx(
        "distance_km", list(_QUANTILES.values()), accuracy
    )
    quantiles_df = (
        views.with_distance(
            network.routes,
            views.filter_valid_coordinates(network.airports, "iso_code"),
            network.hubs,
        )
        .groupBy(col("source_iso_code").alias("iso_code"))
        .agg(
            count("*").alias("route_count"),
            *(
                distance_quantiles[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            )
        )
    )
    return views.filter_known_countries(quantiles_df, network)


def approx_two_stop_reach(network: Network, precision: int = 11) -> DataFrame:
    """Estimate how many airports are within one, two and three hops of each airport (~2% error at ``precision`` 11)."""
    reach_df = estimate_reach(views.links(network), hops=3, precision=precision)
    return reach_df.toDF(
        "airport_id", "direct_destinations", "within_one_stop", "within_two_stops"
    )
