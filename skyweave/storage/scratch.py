"""Intermediate results in the cluster's shared folder, ``spark.checkpoint.dir``.

A snapshot is a Parquet copy of a DataFrame. It cuts lineage and outlives any executor, as a checkpoint does.
Unlike a checkpoint it can be read by column and has a true size, from which the next joins are chosen.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from skyweave.session import is_local
from skyweave.storage.files import resolve_hadoop_path

log = logging.getLogger(__name__)

Arguments = ParamSpec("Arguments")
# Snapshot folders created by the innermost running ``frees_scratch`` job.
_job_folders: ContextVar[list[str]] = ContextVar("job_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyweave-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique default output path for a job, in the warehouse directory and separate from scratch space."""
    folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/skyweave-outputs/{label}-{uuid.uuid4().hex}"
    log.info("Writing %s to %s", label, folder)
    return folder


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame, with its row count and the metrics collected while writing it."""

    rows: DataFrame
    size: int
    metrics: dict[str, Any]
    _own_folder: str

    def discard(self) -> None:
        """Delete the snapshot's folder. ``rows`` must not be used afterwards."""
        _remove(self.rows.sparkSession, self._own_folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a new scratch folder and read them back. The folder is deleted on application exit."""
    return _store(rows)[0]


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``rows``, computing the row count and the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df, folder = _store(
        rows.observe(observation, count("*").alias("size"), *metric_columns)
    )
    metric_values = observation.get
    return Snapshot(materialized_df, metric_values.pop("size"), metric_values, folder)


def frees_scratch(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate snapshots, which must not be reused."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        snapshot_folders: list[str] = []
        token = _job_folders.set(snapshot_folders)
        try:
            rows = job(*args, **kwargs)
        finally:
            _job_folders.reset(token)
        result_df = materialize(rows)
        for folder in snapshot_folders:
            _remove(rows.sparkSession, folder)
        return result_df

    return wrapper


def _remove(spark: SparkSession, own_folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, own_folder)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


def _store(rows: DataFrame) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    folder = f"{shared_folder(spark)}/skyweave/snapshot-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    _job_folders.get([]).append(folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder), folder
