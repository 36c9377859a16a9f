"""Upsert each release into an airport table, retaining airports that older routes still reference."""

from pyspark.sql import DataFrame

from skyweave.changes.releases import validate_incoming_airports, upsert_rows
from skyweave.model import AIRPORT
from skyweave.sources.csv import write_with_header
from skyweave.sources.datasets import Release, csv_path, dataset_path, read_dataset
from skyweave.storage.files import VersionedFolder


def upsert_airports(
    release: Release, initial_airports: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert the release into the table in ``table_dir``, which is seeded from ``initial_airports`` on the first run.

    Each run writes a new table version with an ``outcome`` for every airport, and quarantines invalid incoming
    rows alongside it. The upsert is idempotent: applying the same release again changes no airport.
    """
    spark = initial_airports.sparkSession
    versions = VersionedFolder(spark, table_dir)
    if versions.current_path() is None:
        with versions.writing() as path:
            initial_airports.write.parquet(dataset_path(path, AIRPORT.dataset))
    incoming = validate_incoming_airports(release)
    merged = upsert_rows(
        read_dataset(spark, versions.current_path(), AIRPORT),
        incoming.accepted,
        "airport_id",
    )
    with versions.writing() as path:
        write_with_header(incoming.rejected, csv_path(path, "quarantined_airports"))
        merged.write.parquet(dataset_path(path, AIRPORT.dataset))
    return spark.read.schema(merged.schema).parquet(dataset_path(path, AIRPORT.dataset))
