"""Shared streaming utilities: a file source, deduplication, and a checkpointed job with an always-readable result."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from skyweave.streaming.tables import IncrementalTable


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Emit one row per key, in the first micro-batch that contains it. Rows with equal ``keys`` must be identical.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task. Aggregating over batch timestamps lets
    partial aggregation combine duplicates before the shuffle.
    """
    value_aggs = [
        F.min(name).alias(name) for name in stream_df.columns if name not in keys
    ]
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            *value_aggs, (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
        )
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``updates``, an idempotent ``foreachBatch`` handler ``apply``, and a ``result`` reader.

    The checkpoint is stored in ``folder`` alongside the tables, so a job that reuses the folder resumes where it
    stopped. Jobs that validate their input write rejected rows to ``quarantine``.
    """

    updates: DataFrame
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    folder: str
    quarantine: IncrementalTable | None = None

    def start(self, **trigger_options: Any) -> StreamingQuery:
        """Start the query with ``DataStreamWriter.trigger`` options, such as ``processingTime="1 minute"``."""
        writer = self.updates.writeStream.outputMode("update").foreachBatch(self.apply)
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
