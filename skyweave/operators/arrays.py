"""Run vectorized Arrow and NumPy code on DataFrame partitions in Spark's Python workers."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def map_partitions(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow record batches and return its output as a DataFrame."""
    configure_workers(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, output_schema) for columns in func(batches)
        ),
        schema,
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def configure_workers(spark: SparkSession) -> None:
    """Set low-memory worker defaults unless already configured, and let workers import this package from a checkout."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    worker_env = spark.sparkContext.environment
    project_root = str(Path(__file__).resolve().parents[2])
    # Use the system allocator so Arrow shares a heap with NumPy instead of retaining a separate memory pool.
    worker_env.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if project_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, project_root])
