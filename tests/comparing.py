"""Helpers for querying a data directory with DuckDB and comparing results regardless of row order."""

import math
import uuid
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str, **dataframes: DataFrame) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and the named Spark ``dataframes``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def as_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as plain tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and within float tolerance."""
    rows = as_tuples(actual) if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(rows, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _rows_match(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_rows)} rows differ; found and wanted: {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the result of ``sql``."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"found {_column_types(actual)}, wanted {_column_types(expected)}"
    assert_same_rows(as_tuples(actual), as_tuples(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    types = (
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, types))


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is not None, None if isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _rows_match(left: tuple, right: tuple) -> bool:
    return left == right or all(
        _values_match(*values) for values in zip(left, right, strict=True)
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan. Once it has been collected, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, action) -> dict[str, int]:
    """Run ``action`` and return its total shuffle write bytes and rows, and the bytes returned to the driver."""
    sc = spark.sparkContext
    sc.addJobTag(tag := uuid.uuid4().hex)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    return {
        "shuffled_bytes": sum(stage.shuffleWriteBytes() for stage in stages),
        "shuffled_rows": sum(stage.shuffleWriteRecords() for stage in stages),
        "returned_bytes": sum(stage.resultSize() for stage in stages),
    }
