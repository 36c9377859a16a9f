"""Ingest job: read and profile the five raw files before cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyweave.cleaning.audits import profile_fields
from skyweave.model import DEFAULT_MISSING_TOKENS
from skyweave.sources.datasets import Release
from skyweave.storage.scratch import frees_scratch


@frees_scratch
def ingest_raw_files(
    spark: SparkSession,
    raw_dir: str,
    missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Return one profile row per file and field in ``raw_dir``. A line with too many fields fails the job."""
    return profile_fields(
        Release.from_files(spark, raw_dir, missing_tokens, multi_line)
    )
