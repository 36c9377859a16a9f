"""Constraint checks on the raw release and the loaded tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyweave.quality import constraints, raw_checks
from skyweave.sources.datasets import Network, Release


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in each raw file, with their row counts and first line numbers."""
    return raw_checks.check_primary_key(Release.from_parquet(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate country names in the raw file and flag those that would violate the unique constraint."""
    return raw_checks.check_unique(Release.from_parquet(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required raw field and report the first affected line."""
    return raw_checks.check_not_null(Release.from_parquet(spark, data_dir))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that violate the length, numeric type or range of their target column."""
    return raw_checks.check_column_types(Release.from_parquet(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded rows that violate any of the seven foreign keys, with the unmatched value."""
    return constraints.check_foreign_keys(Network.from_parquet(spark, data_dir))


def load_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every not-null, length, type, uniqueness and foreign key violation in the loaded tables."""
    return constraints.load_rule_violations(
        constraints.repair_country_codes(Network.from_parquet(spark, data_dir))
    )


def missing_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values missing from the parent table for each of the seven foreign keys."""
    return constraints.missing_key_values(Network.from_parquet(spark, data_dir))


def foreign_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct missing keys for each of the six relationships that come from the raw files."""
    return constraints.foreign_key_report(Network.from_parquet(spark, data_dir))


def row_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six loaded tables."""
    return constraints.row_counts(Network.from_parquet(spark, data_dir))
