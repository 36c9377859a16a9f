"""Tests that evaluate the models on held-out rows against simple baselines."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyweave import Network
from skyweave import Network
from skyweave.analytics.duckdb_sql import WITH_NETWORK, distance_km
from skyweave.learning import airlines, airports, queries
from skyweave.model import AIRLINE, AIRPORT, ROUTE_EQUIPMENT
from skyweave.learning.airports import cluster_airports
from tests import brute_force
from tests.comparing import as_tuples, assert_same_rows, run_sql


def query_prediction_metrics(data_dir, sql, predictions_df):
    """Run ``sql`` on the tables in ``data_dir`` and return its single row.

    The query can read ``predictions_df`` as the table ``found``.
    """
    (row,) = as_tuples(run_sql(data_dir, f"{WITH_NETWORK} {sql}", found=predictions_df))
    return row


def test_predicted_country_matches_nearest_training_airport(spark, medium_dir):
    sql = f"""{WITH_NETWORK},
    labelled AS (
        SELECT *, CASE WHEN country_name IS NOT NULL THEN iso_code END AS known,
            known IS NOT NULL AND airport_id % 5 <> 0 AS trains
        FROM places JOIN airports USING (airport_id)
    )
    SELECT a.airport_id, a.known, first(b.known ORDER BY {distance_km("a", "b")}, b.airport_id)
    FROM labelled a, labelled b WHERE NOT a.trains AND b.trains GROUP BY ALL"""
    predictions = as_tuples(queries.predict_airport_country(spark, medium_dir))
    assert_same_rows(predictions, as_tuples(run_sql(medium_dir, sql)))
    assert (
        np.mean([label == predicted for _, label, predicted in predictions if label])
        > 0.5
    )


def test_timezone_model_beats_solar_time_baseline(spark, medium_dir):
    sql = """SELECT count(*), count(predicted_offset), avg(abs(predicted_offset - timezone_offset)),
        avg(abs(longitude / 15 - known_offset))
    FROM places JOIN airports USING (airport_id) FULL JOIN found USING (airport_id)
    WHERE airport_id % 5 = 0 OR timezone_offset IS NULL"""
    row_count, prediction_count, mae, baseline_mae = query_prediction_metrics(
        medium_dir, sql, queries.predict_timezone_offset(spark, medium_dir)
    )
    assert prediction_count == row_count
    assert mae < baseline_mae


def test_airline_activity_model_beats_base_rate(spark, medium_dir):
    sql = """, scored AS (SELECT *, (active = 'Y')::INT AS label FROM found JOIN loaded_airlines USING (airline_id))
    SELECT avg(pow(active_probability - label, 2)),
        avg(pow((SELECT avg(label) FROM scored WHERE subset = 'train') - label, 2)),
        bool_and(airline_id % 5 = 0),
        (SELECT count(active_probability) FROM scored) = (SELECT count(*) FROM loaded_airlines)
    FROM scored WHERE subset = 'held_out'"""
    brier_score, baseline_score, *sanity_checks = query_prediction_metrics(
        medium_dir, sql, queries.predict_airline_active(spark, medium_dir)
    )
    assert brier_score <= 0.75 * baseline_score
    assert all(sanity_checks)


def test_recommendations_exclude_training_airports_and_beat_popularity_baseline(
    spark, medium_dir
):
    sql = """, served AS (
        SELECT DISTINCT airline_id, airport_id, (airline_id + airport_id) % 5 = 0 AS hidden
        FROM (SELECT airline_id, unnest([src, dst]) AS airport_id FROM legs)
        SEMI JOIN loaded_airlines USING (airline_id) SEMI JOIN airports USING (airport_id)
    ),
    training AS (FROM served WHERE NOT hidden),
    candidates AS (
        SELECT airline_id, airport_id,
            row_number() OVER (PARTITION BY airline_id ORDER BY fans DESC, airport_id) AS place
        FROM (SELECT DISTINCT airline_id FROM training)
        CROSS JOIN (SELECT airport_id, count(*) AS fans FROM training GROUP BY ALL)
        ANTI JOIN training USING (airline_id, airport_id)
    )
    SELECT count(choice) FILTER (hidden), count(*) FILTER (hidden AND place <= 10),
        count(choice), count(*) FILTER (place <= 10), (SELECT count(*) FROM found)
    FROM candidates LEFT JOIN found USING (airline_id, airport_id) LEFT JOIN served USING (airline_id, airport_id)"""
    hits, baseline_hits, valid_count, expected_count, actual_count = (
        query_prediction_metrics(
            medium_dir, sql, queries.recommend_airports(spark, medium_dir)
        )
    )
    assert valid_count == expected_count == actual_count
    assert hits > baseline_hits


@pytest.mark.parametrize("first_steps", [0, 30])
def test_clustering_converges_and_assigns_nearest_centroid_regardless_of_initial_steps(
    spark, medium_dir, first_steps
):
    regions_df = cluster_airports(
        Network.from_parquet(spark, medium_dir), steps=first_steps
    )
    sql = "SELECT * FROM found JOIN loaded_airports USING (airport_id)"
    result_pdf = run_sql(medium_dir, sql, found=regions_df).to_pandas()
    coordinates = result_pdf[["latitude", "longitude"]].values
    centroids = result_pdf[["centre_latitude", "centre_longitude"]].values
    assert (
        45 <= result_pdf.region_id.nunique() == len(np.unique(centroids, axis=0)) <= 50
    )
    nearest_km = brute_force.distances_km(
        coordinates, np.unique(centroids, axis=0)
    ).min(axis=1)
    assert result_pdf.distance_km.values == pytest.approx(nearest_km, abs=0.001)
    vectors = brute_force.unit_vectors(coordinates)
    cluster_sums = np.array(
        [
            vectors[result_pdf.region_id == region_id].sum(axis=0)
            for region_id in result_pdf.region_id
        ]
    )
    next_step_cost = (
        (vectors - cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True))
        ** 2
    ).sum()
    assert (
        next_step_cost
        > 0.98 * ((vectors - brute_force.unit_vectors(centroids)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("predict", "table", "label", "other_label"),
    [
        (airports.predict_airport_country, AIRPORT, "iso_code", "CC"),
        (airports.predict_timezone_offset, AIRPORT, "timezone_offset", 3),
        (airlines.predict_airline_active, AIRLINE, "active", "N"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, odd_dir, predict, table, label, other_label
):
    network = Network.from_parquet(spark, odd_dir)
    modified_label = when(col(table.primary_key[0]) % 5 == 0, other_label).otherwise(
        col(label)
    )
    relabelled_network = network.transform(
        lambda df, spec: df.withColumn(label, modified_label) if spec is table else df
    )
    before, after = (
        [(row[0], row[-1]) for row in as_tuples(predict(tables))]
        for tables in (network, relabelled_network)
    )
    assert all(prediction is not None for _, prediction in before)
    assert dict(after) == pytest.approx(dict(before))
