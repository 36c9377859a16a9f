"""Queries that train a model on the loaded tables in a data directory and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from skyweave.learning import airlines, airports
from skyweave.sources.datasets import Network


def predict_airport_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country from coordinates for each airport that is held out or has no known country."""
    return airports.predict_airport_country(Network.from_parquet(spark, data_dir))


def predict_timezone_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the UTC offset from coordinates and country for each airport that is held out or has no offset."""
    return airports.predict_timezone_offset(Network.from_parquet(spark, data_dir))


def cluster_airports(
    spark: SparkSession, data_dir: str, regions: int = 50
) -> DataFrame:
    """Assign each airport a geographic region and its centroid, independently of country codes."""
    return airports.cluster_airports(Network.from_parquet(spark, data_dir), regions)


def predict_airline_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each airline is active, to impute missing flags and detect stale ones."""
    return airlines.predict_airline_active(Network.from_parquet(spark, data_dir))


def recommend_airports(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return ranked recommendations of new airports for each airline, based on all airlines' route networks."""
    return airlines.recommend_airports(Network.from_parquet(spark, data_dir), limit)
