"""The two table collections used as job inputs: a raw ``Release`` and a typed ``Network``.

Both load Parquet tables lazily, so a data directory only needs the tables that a job reads.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from skyweave import model
from skyweave.model import DEFAULT_MISSING_TOKENS, RawLayout, TableSpec
from skyweave.operators.bitmaps import build_broadcast_bitmap
from skyweave.operators.concurrency import map_concurrently
from skyweave.operators.fields import parse_fields
from skyweave.operators.joins import materialize_for_size_stats
from skyweave.operators.skew import HotKeys
from skyweave.sources import csv
from skyweave.storage.files import VersionedFolder, read_json, write_json

log = logging.getLogger(__name__)

OUTPUTS_FILE = "outputs.json"


def dataset_path(data_dir: str, dataset: str) -> str:
    """Return the path of a dataset in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{dataset}.parquet"


def csv_path(csv_dir: str, file_name: str) -> str:
    """Return the path of a cleaned CSV file in ``csv_dir``."""
    return f"{csv_dir}/{file_name}.csv"


def raw_path(raw_dir: str, layout: RawLayout) -> str:
    """Return the path of a raw file in ``raw_dir``."""
    return f"{raw_dir}/{layout.file_name}.dat"


def read_dataset(
    spark: SparkSession, data_dir: str, spec: TableSpec | RawLayout
) -> DataFrame:
    """Read a Parquet dataset from ``data_dir`` using its declared schema."""
    return spark.read.schema(spec.schema).parquet(dataset_path(data_dir, spec.dataset))


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of added, amended and dropped routes."""
    return spark.read.schema(model.CHANGES_SCHEMA).parquet(
        dataset_path(data_dir, model.CHANGES_DATASET)
    )


def read_current_outputs(spark: SparkSession, csv_dir: str) -> dict[str, dict]:
    """Read the current export manifest: each output's ``path`` relative to ``csv_dir`` and its ``multi_line`` flag."""
    version_path = VersionedFolder(spark, csv_dir).current_path()
    return read_json(spark, f"{version_path}/{OUTPUTS_FILE}") if version_path else {}


def replace_export(
    spark: SparkSession, outputs: Mapping[str, DataFrame], csv_dir: str
) -> dict[str, csv.CsvWriteStats]:
    """Atomically replace the named ``outputs`` in ``csv_dir`` with a new version. Other outputs remain current.

    Each version has a manifest of all output paths, which is also copied to ``csv_dir`` for external tools.
    """
    with VersionedFolder(spark, csv_dir).writing() as version_path:
        log.info("Writing %s to %s", ", ".join(outputs), version_path)
        write_stats = map_concurrently(
            spark,
            lambda name: csv.write_with_header(
                outputs[name], csv_path(version_path, name)
            ),
            outputs,
        )
        manifest = read_current_outputs(spark, csv_dir)
        for name, stats in write_stats.items():
            manifest[name] = {
                "path": csv_path(version_path.rpartition("/")[2], name),
                "multi_line": stats.multi_line,
            }
        write_json(spark, f"{version_path}/{OUTPUTS_FILE}", manifest)
    write_json(spark, f"{csv_dir}/{OUTPUTS_FILE}", manifest)
    return write_stats


class Release:
    """The five raw files of one release, and the tokens that represent missing values in them."""

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[RawLayout], DataFrame],
        missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
    ) -> None:
        self.spark = spark
        self.missing_tokens = missing_tokens
        self._read = cache(read_table)
        self._keys = cache(
            lambda layout: materialize_for_size_stats(
                self._line_keys(layout).distinct()
            )
        )
        self._bitmap = cache(
            lambda layout: build_broadcast_bitmap(
                self._line_keys(layout), self.lines(layout)
            )
        )

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        data_dir: str,
        missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
    ) -> Release:
        """Load a release from Parquet datasets such as ``raw_countries.parquet``."""
        return cls(
            spark, lambda layout: read_dataset(spark, data_dir, layout), missing_tokens
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        raw_dir: str,
        missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
        multi_line: bool = False,
    ) -> Release:
        """Eagerly ingest the headerless files, such as ``countries.dat``, to fail fast on malformed input."""

        def ingest_file(layout: RawLayout) -> DataFrame:
            return csv.read_headerless(
                spark, raw_path(raw_dir, layout), layout.field_names, multi_line
            )

        raw_dfs = map_concurrently(spark, ingest_file, model.LAYOUTS)
        return cls(spark, lambda layout: raw_dfs[layout], missing_tokens)

    def lines(self, layout: RawLayout) -> DataFrame:
        """Return ``line_no`` and the unparsed fields of a raw file."""
        return self._read(layout)

    def parsed(self, layout: RawLayout, *fields: str) -> DataFrame:
        """Return ``line_no`` and the given ``fields`` (all by default), parsed as text, codes and numbers."""
        field_names = fields or layout.field_names
        return parse_fields(
            self.lines(layout).selectExpr("line_no", *field_names),
            layout.pick(field_names),
            self.missing_tokens,
        )

    def keys(self, layout: RawLayout) -> DataFrame:
        """Return the distinct parsed keys of a file. Cleaning keeps one row per non-null key."""
        return self._keys(layout)

    def id_bitmap(self, layout: RawLayout) -> DataFrame | None:
        """Return a file's integer ``keys`` as a bitmap, or None if the bitmap is too large to broadcast."""
        return self._bitmap(layout)

    def _line_keys(self, layout: RawLayout) -> DataFrame:
        return self.parsed(layout, *layout.key).drop("line_no")


class Network:
    """The six tables of a route network."""

    def __init__(self, read_table: Callable[[TableSpec], DataFrame]) -> None:
        self._read = cache(read_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Network:
        """Build a network from DataFrames, with keywords matching this class's table properties."""
        return cls(lambda table: tables[table.file_name])

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Network:
        """Load a network from Parquet datasets such as ``loaded_countries.parquet``."""
        return cls(lambda table: read_dataset(spark, data_dir, table))

    @classmethod
    def from_csv(cls, spark: SparkSession, csv_dir: str) -> Network:
        """Load CSV files with headers, such as ``countries.csv``, from the current export or ``csv_dir`` itself."""
        manifest = read_current_outputs(spark, csv_dir)

        def read_table(table: TableSpec) -> DataFrame:
            if entry := manifest.get(table.file_name):
                return csv.read_typed(
                    spark, f"{csv_dir}/{entry['path']}", table, entry["multi_line"]
                )
            return csv.read_typed(spark, csv_path(csv_dir, table.file_name), table)

        return cls(read_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Network:
        """Load a network from the catalog tables of a published database, such as ``country``."""
        return cls(lambda table: spark.table(f"{database}.{table.name}"))

    def table(self, table: TableSpec) -> DataFrame:
        """Return the DataFrame for a table spec."""
        return self._read(table)

    def transform(self, func: Callable[[DataFrame, TableSpec], DataFrame]) -> Network:
        """Return a new network with ``func`` applied to each table."""
        return Network(lambda table: func(self.table(table), table))

    @cached_property
    def hubs(self) -> HotKeys:
        """The airport and airline ids that account for a large share of routes, used to handle join skew."""
        return HotKeys(self.routes, *model.ROUTE_ID_COLUMNS)

    @property
    def countries(self) -> DataFrame:
        """One row per country code."""
        return self.table(model.COUNTRY)

    @property
    def planes(self) -> DataFrame:
        """One row per aircraft type."""
        return self.table(model.PLANE)

    @property
    def airports(self) -> DataFrame:
        """One row per airport id. IATA codes are not unique."""
        return self.table(model.AIRPORT)

    @property
    def airlines(self) -> DataFrame:
        """One row per airline id, including inactive airlines."""
        return self.table(model.AIRLINE)

    @property
    def routes(self) -> DataFrame:
        """One row per route id. A route is directional and belongs to a single airline."""
        return self.table(model.ROUTE)

    @property
    def route_equipment(self) -> DataFrame:
        """One row per route and aircraft type used on it."""
        return self.table(model.ROUTE_EQUIPMENT)
