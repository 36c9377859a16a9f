"""Run vectorized functions in Spark's Python workers on size-bounded chunks of text."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from skyweave.operators.arrays import (
    Columns,
    arrow_schema,
    map_partitions,
    configure_workers,
)
from skyweave.operators.joins import spread

CHUNK_BYTES = 1 << 19
# Overhead added to the size of each text, which caps the row count of a chunk of very short texts.
_ROW_BYTES = 256


def text_of(column: Column | str) -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def get_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each at most ``max_bytes`` in size excluding its first text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = (np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1).tolist()
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(texts)])
        if start < end
    ]


def with_computed_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    func: Callable[[pa.Array], Columns],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each chunk of ``text_col``.

    Requires no shuffle. Other columns stay in the JVM, and any that share a name with a new column are replaced.
    """
    configure_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(texts[chunk]), output_schema)
            for chunk in get_chunk_slices(texts, chunk_bytes)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(output_schema)
        ).combine_chunks()

    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters and evaluate it twice.
    udf = arrow_udf(compute_columns, schema).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    computed_df = df.withColumn(temp_col, udf(text_of(text_col)))
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def map_texts(
    docs_df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the chunks of the ``text`` column in each partition and return the rows it yields."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(
            batch[0][chunk]
            for batch in batches
            for chunk in get_chunk_slices(batch[0], chunk_bytes)
        )

    return map_partitions(
        docs_df.select(text_of("text").alias("text")), schema, process_partition
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], schema: str, func: Callable[[pa.Table], Columns]
) -> DataFrame:
    """Apply ``func`` to each group. Each group is loaded into memory, so callers must bound the group size."""
    configure_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), output_schema)

    return spread(df, *keys).groupBy(*keys).applyInArrow(process_group, schema)


def broadcast_model(df: DataFrame, model: Any) -> Broadcast:
    """Broadcast a model of bounded size and release the driver memory left over from fitting it."""
    model_broadcast = df.sparkSession.sparkContext.broadcast(model)
    release_memory()
    return model_broadcast


def release_memory() -> None:
    """Return freed memory to the OS, which the Arrow memory pool and the C heap would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
