"""Tests for versioned folders and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyweave.operators.iteration import iterate_until_converged
from skyweave.storage.files import VersionedFolder
from skyweave.storage.scratch import shared_folder, snapshot


def test_version_is_committed_only_after_successful_write(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    assert versions.current_path() is None
    with versions.writing() as first_path:
        Path(first_path).mkdir()
    with pytest.raises(InterruptedError), versions.writing() as failed_path:
        Path(failed_path).mkdir()
        raise InterruptedError
    assert versions.current_path() == first_path
    with versions.writing() as retry_path:
        assert not Path(retry_path).exists()
    assert versions.complete() == {1: first_path, 2: retry_path}


def test_snapshot_writes_to_checkpoint_dir_and_collects_metrics(spark):
    result = snapshot(spark.range(10), total=F.sum("id"))
    assert (result.size, result.metrics) == (10, {"total": 45})
    part_file = Path(urlparse(result.rows.inputFiles()[0]).path)
    assert part_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    result.discard()
    assert not part_file.exists()


def test_iteration_keeps_only_final_snapshot(spark):
    scratch_dir = Path(shared_folder(spark))
    snapshots_before = set(scratch_dir.glob("skyweave/*"))
    result_df = iterate_until_converged(
        spark.range(8),
        lambda state_df: state_df.selectExpr("id DIV 2 AS id"),
        col("id") > 0,
    )
    assert result_df.filter("id = 0").count() == 8
    assert len(set(scratch_dir.glob("skyweave/*")) - snapshots_before) == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
