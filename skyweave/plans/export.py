"""Cleaning job: read the five raw files and write six cleaned tables and four review tables as CSV."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyweave.cleaning.release import clean_release
from skyweave.model import DEFAULT_MISSING_TOKENS
from skyweave.operators.concurrency import run_concurrently
from skyweave.quality.constraints import foreign_key_report
from skyweave.sources.datasets import Network, Release, replace_export

log = logging.getLogger(__name__)


class ExportResult(NamedTuple):
    """Export summary: one row per written file, and the missing key count for each foreign key relationship."""

    files: DataFrame
    missing_references: dict[str, int]


def write_outputs(
    spark: SparkSession, outputs: Mapping[str, DataFrame], csv_dir: str
) -> DataFrame:
    """Overwrite the named CSV ``outputs`` in ``csv_dir`` and return one summary row per output."""
    stats_by_file = replace_export(spark, outputs, csv_dir)
    summary = [
        {"file_name": name, **stats._asdict()} for name, stats in stats_by_file.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(summary)).drop("multi_line")


def export_cleaned_files(
    spark: SparkSession,
    raw_dir: str,
    csv_dir: str,
    missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
    multi_line: bool = False,
) -> ExportResult:
    """Clean the raw files in ``raw_dir``, write the results to ``csv_dir`` and report missing keys."""
    cleaned = clean_release(
        Release.from_files(spark, raw_dir, missing_tokens, multi_line)
    )
    file_summary, missing_counts = run_concurrently(
        spark,
        lambda: write_outputs(spark, cleaned.outputs, csv_dir),
        lambda: _report_missing_keys(cleaned.network),
    )
    return ExportResult(file_summary, missing_counts)


def _report_missing_keys(network: Network) -> dict[str, int]:
    missing_counts = dict(foreign_key_report(network).collect())
    for relationship, count in missing_counts.items():
        log.log(
            logging.WARNING if count else logging.INFO,
            "%s: %d missing",
            relationship,
            count,
        )
    return missing_counts
