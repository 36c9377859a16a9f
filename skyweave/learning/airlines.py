"""Airline models: active status classification and airport recommendations."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    isnull,
    least,
    lit,
    log1p,
    trim,
    when,
)

from skyweave.analytics import views
from skyweave.learning.holdout import held_out
from skyweave.operators.joins import lookup_join, materialize_for_size_stats
from skyweave.operators.ordering import rank_by_count, explode_sequence
from skyweave.operators.rows import count_by, top_n_per_group
from skyweave.operators.skew import HotKeys
from skyweave.sources.datasets import Network
from skyweave.storage.scratch import materialize, snapshot

_OPTIONAL_FIELDS = ("iata_code", "icao_code", "callsign", "alias", "iso_code")
_WORLD = "world"
# Both are in units of airports: the prior weight of the world area, and the weight added to it per country served.
_WORLD_WEIGHT = 10.0
_DISCOUNT = 0.9


def predict_airline_active(network: Network) -> DataFrame:
    """Predict whether each airline is active by logistic regression on its route count and populated fields."""
    features = [
        (col("route_count") > 0).cast("double"),
        log1p("route_count"),
        *(when(trim(field) != "", 1.0).otherwise(0.0) for field in _OPTIONAL_FIELDS),
    ]
    subset = (
        when(isnull("label"), "unlabelled")
        .when(held_out("airline_id"), "held_out")
        .otherwise("train")
    )
    airlines = (
        network.airlines.join(
            count_by(network.routes, ["airline_id"], "route_count"),
            "airline_id",
            "left",
        )
        .fillna(0, ["route_count"])
        .withColumn("label", expr("CASE active WHEN 'Y' THEN 1D WHEN 'N' THEN 0D END"))
        .withColumn("subset", subset)
    )
    probability = _fit_logistic(airlines.filter("subset = 'train'"), features)
    return airlines.select(
        "airline_id", "subset", "route_count", probability.alias("active_probability")
    )


def _fit_logistic(train_df: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression and return P(``label`` = 1) as a column expression, or null without training rows.

    Rows with identical features and label are aggregated into one weighted row to keep the solver's input small.
    """
    examples = count_by(
        train_df.withColumn("inputs", array(*features)), ["inputs", "label"], "weight"
    )
    train_snapshot = snapshot(examples, lowest=F.min("label"), highest=F.max("label"))
    if train_snapshot.metrics["lowest"] == train_snapshot.metrics["highest"]:
        return lit(train_snapshot.metrics["lowest"]).cast("double")
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    model = estimator.fit(
        train_snapshot.rows.withColumn("features", array_to_vector(col("inputs")))
    )
    margin = sum(
        feature * weight
        for feature, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-(margin + model.intercept)))


def recommend_airports(network: Network, limit: int = 10) -> DataFrame:
    """Recommend the airports that each airline is most likely to serve next.

    Uses a mixture model: an airline selects an area (one of its countries or the whole world), then an airport in that
    area in proportion to the number of airlines serving it. An airline with k airports in an area needs only that
    area's top ``k + limit`` candidates, so the ranking is exact without a cross join of airlines and airports.
    """
    train_pairs = snapshot(_build_training_pairs(network))
    areas = array(concat_ws(" ", lit("country"), "iso_code"), lit(_WORLD))
    pairs_by_area = train_pairs.rows.withColumn("area", explode(areas))
    popularity = materialize(
        count_by(pairs_by_area, ["area", "airport_id"], "airlines")
    )
    area_weights = _compute_area_weights(pairs_by_area, popularity, train_pairs.size)
    rank_limits = area_weights.select(
        "airline_id",
        "area",
        "pull",
        least(col("own") + limit, "area_size").alias("depth"),
    )
    ranked = rank_by_count(popularity, ["area"], "airlines", "airport_id", "rank")
    candidate_ranks = explode_sequence(materialize(rank_limits), "depth", "rank")
    candidates = (
        lookup_join(
            candidate_ranks,
            materialize_for_size_stats(ranked),
            ["rank", "area"],
            hot=HotKeys(candidate_ranks, ["rank", "area"]),
        )
        .groupBy("airline_id", "airport_id")
        .agg(F.max(col("pull") * col("airlines")).alias("score"))
        .join(train_pairs.rows, ["airline_id", "airport_id"], "left_anti")
    )
    recommendations = top_n_per_group(
        candidates, ["airline_id"], [desc("score"), "airport_id"], limit, "choice"
    )
    return recommendations.select("airline_id", "choice", "airport_id")


def _compute_area_weights(
    pairs_by_area: DataFrame, popularity: DataFrame, pair_count: int
) -> DataFrame:
    """Compute the airport count (``own``) and popularity multiplier (``pull``) for each airline and area.

    Each country's count is reduced by ``_DISCOUNT`` and that weight moves to the world area (Pitman and Yor, 1997), so
    an airline with one airport in each of many countries is expected to expand to a new country.
    """
    area_stats = popularity.groupBy("area").agg(
        F.sum("airlines").alias("area_total"), count("*").alias("area_size")
    )
    airport_counts = count_by(pairs_by_area, ["airline_id", "area"], "own")
    airline_areas = lookup_join(
        airport_counts,
        materialize_for_size_stats(area_stats),
        "area",
        hot=HotKeys(pairs_by_area, "area"),
    )
    is_country = col("area") != _WORLD
    country_count = count_if(is_country).over(Window.partitionBy("airline_id"))
    global_weight = (_WORLD_WEIGHT + _DISCOUNT * country_count) / max(pair_count, 1)
    country_weight = when(
        is_country, (col("own") - _DISCOUNT) / col("area_total")
    ).otherwise(0.0)
    return airline_areas.withColumn("pull", country_weight + global_weight)


def _build_training_pairs(network: Network) -> DataFrame:
    """Return distinct pairs of known airlines and airports served, with country codes, excluding the holdout set."""
    pairs = network.routes.select("airline_id", views.explode_endpoints()).filter(
        ~held_out("airline_id", "airport_id")
    )
    known_airline_pairs = views.with_airline(pairs.distinct(), network)
    return lookup_join(
        known_airline_pairs,
        network.airports.select("airport_id", "iso_code"),
        "airport_id",
        hot=network.hubs,
    )
