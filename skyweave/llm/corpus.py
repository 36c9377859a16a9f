"""Read corpus tables, split them into folds, and take bounded samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

_SAMPLE_HASH_RANGE = 1 << 52


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a corpus directory."""
    return f"{data_dir}/{name}.parquet"


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null ids give null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def draw(*columns: str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1). It is deterministic, so retries get the same value."""
    return pmod(xxhash64(*columns), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE


def sample_distinct_rows(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows, independent of partitioning. Rows are filtered before the shuffle."""
    sample_key = draw(*df.columns)
    return (
        df.filter(sample_key * df.count() < 2 * limit)
        .distinct()
        .orderBy(sample_key)
        .limit(limit)
    )
