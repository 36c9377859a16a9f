"""Builders for small test inputs. Each row is a tuple of leading columns or a dict; omitted columns are null."""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyweave import Network, Release
from skyweave.model import CHANGES_DATASET, CHANGES_SCHEMA, LAYOUTS, TABLES

Rows = Iterable[tuple | dict]

SCHEMAS = {spec.dataset: spec.schema for spec in (*LAYOUTS, *TABLES)} | {
    CHANGES_DATASET: CHANGES_SCHEMA
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(9,6)": pa.decimal128(9, 6),
    "decimal(4,2)": pa.decimal128(4, 2),
}


def table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Decimals may be passed as plain numbers."""
    types = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, re.split(r",\s", schema))
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]

    def build_column(name: str) -> pa.Array:
        values = [record.get(name) for record in records]
        if pa.types.is_decimal(types[name]):
            values = [
                None if value is None else round(Decimal(value), types[name].scale)
                for value in values
            ]
        return pa.array(values, types[name])

    return pa.table({name: build_column(name) for name in types})


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(table(schema, rows))


def make_edges_df(spark: SparkSession, edges: Iterable[tuple[int, int]]) -> DataFrame:
    return make_df(spark, "src bigint, dst bigint", edges)


def prepend_row_numbers(rows: Rows, column_name: str = "line_no") -> list[tuple | dict]:
    """Return the rows with a 1-based row number as the first column."""
    return [
        {column_name: n, **row} if isinstance(row, dict) else (n, *row)
        for n, row in enumerate(rows, 1)
    ]


def make_network(spark: SparkSession, **tables: Rows) -> Network:
    """Build a network from rows keyed by file name. Routes get sequential IDs, and omitted tables are empty."""
    tables["routes"] = prepend_row_numbers(tables.get("routes", []), "route_id")
    return Network(
        lambda spec: make_df(spark, spec.schema, tables.get(spec.file_name, []))
    )


def make_release(spark: SparkSession, **files: Rows) -> Release:
    """Build a release from rows keyed by file name. Rows get sequential line numbers, and omitted files are empty."""
    return Release(
        spark,
        lambda layout: make_df(
            spark, layout.schema, prepend_row_numbers(files.get(layout.file_name, []))
        ),
    )


def write_part_file(folder: Path, dataset: str, rows: Rows) -> None:
    """Append a Parquet part file to a table in a data directory."""
    table_dir = folder / f"{dataset}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table(SCHEMAS[dataset], rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_data_dir(folder: Path, **datasets: Rows) -> str:
    """Write all twelve tables to a data directory and return its path. Omitted tables are empty."""
    for dataset in SCHEMAS:
        write_part_file(folder, dataset, datasets.get(dataset, []))
    return str(folder)


def write_raw_files(folder: Path, **files: str) -> str:
    """Write the five raw files to a new directory and return its path. Omitted files are empty."""
    folder.mkdir()
    for layout in LAYOUTS:
        (folder / f"{layout.file_name}.dat").write_text(
            files.get(layout.file_name, ""), encoding="utf-8"
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def list_snapshot_dirs(spark: SparkSession) -> set[Path]:
    """Return the snapshot directories that currently exist."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("skyweave/*"))
