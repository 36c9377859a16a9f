"""Publish tables to the Spark catalog without exposing partially written data.

Data is written to a new version folder before the table location is updated. Old versions are retained for running
queries and for rollback.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyweave.functions.text import sql_literal
from skyweave.model import TABLES, TableSpec
from skyweave.operators.concurrency import map_concurrently
from skyweave.sources.datasets import Network, dataset_path
from skyweave.storage.files import VersionedFolder, qualify_path

DEFAULT_DATABASE = "skyweave"


class TableConflictError(ValueError):
    """The target table already exists with a different schema, so it cannot come from an earlier run."""


def _check_replaceable(name: str, rows: DataFrame) -> None:
    spark = rows.sparkSession
    if spark.catalog.tableExists(name) and spark.table(name).dtypes != rows.dtypes:
        raise TableConflictError(
            f"Table {name} exists with other columns. Drop it, or publish under another name."
        )


def _point_table(name: str, path: str, rows: DataFrame) -> None:
    """Set the location of table ``name`` to the Parquet ``path``, creating it with the schema of ``rows`` if needed."""
    spark = rows.sparkSession
    location = qualify_path(spark, path)
    if spark.catalog.tableExists(name):
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {sql_literal(location)}",
            {"name": name},
        )
    else:
        spark.catalog.createTable(name, location, "parquet", rows.schema)


def _get_table_location(spark: SparkSession, name: str) -> str:
    return json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )["location"]


@contextmanager
def _catalog_transaction() -> Iterator[Callable[[str, str, DataFrame], None]]:
    """Yield a wrapper around ``_point_table`` whose changes are rolled back if the block raises."""
    with ExitStack() as rollback_stack:

        def set_location(name: str, path: str, rows: DataFrame) -> None:
            spark = rows.sparkSession
            sql_args = {"name": name}
            if spark.catalog.tableExists(name):
                rollback_stack.callback(
                    _point_table, name, _get_table_location(spark, name), rows
                )
            else:
                # The table is external, so dropping it does not delete any data files.
                rollback_stack.callback(
                    spark.sql, "DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args
                )
            _point_table(name, path, rows)

        yield set_location
        rollback_stack.pop_all()


def replace_table(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Write ``rows`` to a new version under ``folder``, publish it as table ``name``, and return that table."""
    _check_replaceable(name, rows)
    with VersionedFolder(rows.sparkSession, folder).writing() as path:
        rows.write.parquet(path)
    _point_table(name, path, rows)
    return rows.sparkSession.table(name)


@contextmanager
def using_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Temporarily set the session's current database to ``database``."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


@dataclass(frozen=True)
class Warehouse:
    """A catalog ``database`` whose six tables are stored under ``folder``, with one data directory per version."""

    spark: SparkSession
    database: str
    folder: str

    def replace_tables(self, network: Network) -> Network:
        """Create the database if needed, write all six tables, and only then update their catalog locations.

        On failure, any updated locations are rolled back and the new version is left uncommitted.
        """
        qualified_names = {table: f"{self.database}.{table.name}" for table in TABLES}
        location = sql_literal(qualify_path(self.spark, self.folder))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {location}",
            {"name": self.database},
        )
        with _catalog_transaction() as set_location, VersionedFolder(
            self.spark, self.folder
        ).writing() as data_dir:

            def write_table(table: TableSpec) -> None:
                _check_replaceable(qualified_names[table], network.table(table))
                network.table(table).write.parquet(
                    dataset_path(data_dir, table.dataset)
                )

            map_concurrently(self.spark, write_table, TABLES)
            for table, name in qualified_names.items():
                set_location(
                    name, dataset_path(data_dir, table.dataset), network.table(table)
                )
        return Network.from_catalog(self.spark, self.database)

    def recover(self) -> None:
        """Roll back a publish whose process was killed while updating table locations.

        Tables that point to an uncommitted version are reset to the latest committed one. Other tables are unchanged.
        """
        versions = VersionedFolder(self.spark, qualify_path(self.spark, self.folder))
        committed_paths = list(versions.complete().values())
        if not committed_paths:
            return
        published = Network.from_parquet(self.spark, committed_paths[-1])
        for table in TABLES:
            if self.spark.catalog.tableExists(name := f"{self.database}.{table.name}"):
                version_path = qualify_path(
                    self.spark, _get_table_location(self.spark, name)
                ).rpartition("/")[0]
                if (
                    version_path.startswith(f"{versions.root}/v")
                    and version_path not in committed_paths
                ):
                    _point_table(
                        name,
                        dataset_path(committed_paths[-1], table.dataset),
                        published.table(table),
                    )

    def data_dir(self) -> str | None:
        """Return the data directory of the published version, for sessions that do not share the catalog."""
        return VersionedFolder(self.spark, self.folder).current_path()
