"""Location-based airport models: country prediction, UTC offset prediction and clustering."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, percentile, when

from skyweave.analytics import views
from skyweave.functions.geo import km_to, to_degrees, unit_vector
from skyweave.functions.text import blank_to_null
from skyweave.learning.backoff import predict_with_backoff
from skyweave.learning.holdout import held_out
from skyweave.operators.joins import flag_known, lookup_join
from skyweave.operators.rows import count_by, split_rows
from skyweave.operators.skew import HotKeys
from skyweave.operators.spatial import nearest_point
from skyweave.sources.datasets import Network
from skyweave.storage.scratch import materialize, snapshot

_TIME_ZONE_CONTEXTS = [
    ["iso_code", "strip"],
    ["iso_code"],
    ["strip", "belt"],
    ["solar_hour"],
]
# Clustering stops once no centroid moves by more than this cosine distance, which is about 300 m.
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_REMAINING_GAIN = 0.01


def predict_airport_country(network: Network) -> DataFrame:
    """Predict each airport's country with a nearest-neighbour classifier, which handles irregular borders well."""
    airports = views.filter_valid_coordinates(network.airports, "iso_code")
    country_codes = network.countries.select("iso_code")
    flagged = flag_known(
        airports, "iso_code", country_codes, "labelled", HotKeys(airports, "iso_code")
    )
    train_df, query_df = split_rows(
        materialize(flagged), col("labelled") & ~held_out("airport_id")
    )
    neighbours = materialize(
        query_df.join(nearest_point(query_df, train_df, "airport_id"), "airport_id")
    )
    labels = train_df.selectExpr(
        "airport_id AS nearest_airport_id", "iso_code AS predicted_iso_code"
    )
    return lookup_join(
        neighbours,
        labels,
        "nearest_airport_id",
        "left",
        HotKeys(neighbours, "nearest_airport_id"),
    ).select(
        "airport_id",
        when(col("labelled"), col("iso_code")).alias("known_iso_code"),
        "predicted_iso_code",
    )


def predict_timezone_offset(network: Network) -> DataFrame:
    """Predict the UTC offset as the median of the most specific context with training data.

    The backoff order is longitude band within the country, country, grid cell, then solar hour.
    """

    def estimate_median_offset(
        train_df: DataFrame, context: Sequence[str]
    ) -> DataFrame:
        # The column type allows fewer than 20,000 distinct offsets, which bounds the memory of an exact median.
        counts = count_by(train_df, [*context, "known_offset"], "airports")
        median = percentile(col("known_offset").cast("double"), 0.5, col("airports"))
        return counts.groupBy(*context).agg(median.alias("guess"))

    airports = views.filter_valid_coordinates(
        network.airports,
        blank_to_null("iso_code").alias("iso_code"),
        col("timezone_offset").alias("known_offset"),
    ).selectExpr(
        "*",
        "floor(longitude / 2.5) AS strip",
        "floor(latitude / 5) AS belt",
        "floor(longitude / 15 + 0.5) AS solar_hour",
    )
    train_df, query_df = split_rows(
        airports, isnotnull("known_offset") & ~held_out("airport_id")
    )
    predictions = predict_with_backoff(
        query_df,
        train_df,
        _TIME_ZONE_CONTEXTS,
        estimate_median_offset,
        "predicted_offset",
    )
    return predictions.select("airport_id", "known_offset", "predicted_offset")


def cluster_airports(
    network: Network, num_regions: int = 50, seed: int = 1, steps: int = 30
) -> DataFrame:
    """Cluster airports with spherical k-means. On unit vectors, cosine and great-circle distance rank centroids alike.

    Training starts with ``steps`` iterations and doubles the limit until the centroids pass the convergence check.
    """
    features = array_to_vector(array(*unit_vector().values()))
    airports = views.filter_valid_coordinates(network.airports).withColumn(
        "features", features
    )
    positions = snapshot(count_by(airports, ["latitude", "longitude"], "airports"))
    if positions.size:
        points = positions.rows.withColumn("features", features)
        kmeans = KMeans(
            k=num_regions,
            distanceMeasure="cosine",
            weightCol="airports",
            tol=_CONVERGENCE_TOLERANCE,
            seed=seed,
        )
        model = kmeans.setMaxIter(steps).fit(points)
        while not _has_converged(model, points):
            model = kmeans.setMaxIter(2 * kmeans.getMaxIter() + 1).setTol(0).fit(points)
        clustered, centroids = model.transform(airports), [
            to_degrees(*centroid) for centroid in model.clusterCenters()
        ]
    else:
        clustered, centroids = airports.withColumn("prediction", lit(0)), [(0.0, 0.0)]
    latitudes, longitudes = (
        lit(list(values))[col("prediction")] for values in zip(*centroids)
    )
    return clustered.withColumns(
        {"centre_latitude": latitudes, "centre_longitude": longitudes}
    ).select(
        "airport_id",
        col("prediction").alias("region_id"),
        "centre_latitude",
        "centre_longitude",
        km_to("centre").alias("distance_km"),
    )


def _has_converged(model: KMeansModel, points: DataFrame) -> bool:
    """Return whether another centroid update would reduce the sum of squared distances only negligibly."""
    weighted_sums = [F.sum(col("airports") * axis) for axis in unit_vector().values()]
    cluster_stats = np.array(
        model.transform(points)
        .groupBy("prediction")
        .agg(F.sum("airports"), *weighted_sums)
        .collect()
    )
    centroids = np.array(model.clusterCenters())[cluster_stats[:, 0].astype(int)]
    total_weight = cluster_stats[:, 1].sum()
    current_cost = total_weight - np.sum(centroids * cluster_stats[:, 2:])
    updated_cost = total_weight - np.linalg.norm(cluster_stats[:, 2:], axis=1).sum()
    return (
        not current_cost - updated_cost
        > _MAX_REMAINING_GAIN * current_cost + 1e-12 * total_weight
    )
