"""Detect hot keys and salt joins on them to mitigate data skew.

A hot key's rows are distributed across several salts, and the matching rows on the other side are replicated once per
salt. All other keys use salt 0. The choice of hot keys affects only a join's partitioning, never its result.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from skyweave.operators.rows import count_by, union_all
from skyweave.session import get_parallelism

_SAMPLE_FRACTION = 0.01
# Make salt buckets this many times smaller than an average partition, since several may hash to the same partition.
_SPLITS_PER_PARTITION = 4


class HotKeys:
    """The values of any of ``keys`` that have more rows in ``df`` than an average partition.

    Each key is a column name or a list of column names. ``df`` should be cheap to read: it is sampled once, when a join
    first requires a shuffle.
    """

    def __init__(self, df: DataFrame, *keys: str | Sequence[str]) -> None:
        self.rows = df
        self._keys = [[key] if isinstance(key, str) else list(key) for key in keys]

    def salt(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add the join column ``salt_col`` to both sides. The leading columns of ``on`` must correspond to one of ``keys``.

        The salt is a hash of the row's IDs, so it is deterministic across task retries. Null keys never match and are
        distributed across all tasks.
        """
        key_cols = list(on[: len(self._keys[0])])
        hot_keys_df = broadcast(self._salt_counts.toDF(*key_cols, "_salts"))
        n_salts = coalesce("_salts", lit(1))
        n_buckets = when(isnull(key_cols[0]), self.n_partitions).otherwise(n_salts)
        id_cols = [column for column, sql_type in df.dtypes if sql_type == "bigint"]
        salted_df = df.join(hot_keys_df, key_cols, "left").withColumn(
            salt_col, pmod(xxhash64(key_cols[0], *id_cols), n_buckets)
        )
        replicated_df = lookup_df.join(hot_keys_df, key_cols, "left").withColumn(
            salt_col, explode(sequence(lit(0), n_salts - 1))
        )
        return salted_df.drop("_salts"), replicated_df.drop("_salts")

    @property
    def n_partitions(self) -> int:
        """The number of partitions used for a join."""
        return get_parallelism(self.rows.sparkSession)

    @cached_property
    def _salt_counts(self) -> DataFrame:
        """The hot keys and their salt counts, collected eagerly so that both join sides see the same values.

        Each hot key exceeds an average partition, so there are fewer than ``n_partitions`` per entry in ``keys``.
        """
        spark = self.rows.sparkSession
        key_cols = self._keys[0]
        sample_df = self.rows.sample(fraction=_SAMPLE_FRACTION, seed=1)
        counts_df = count_by(
            union_all(sample_df.select(*key).toDF(*key_cols) for key in self._keys),
            key_cols,
            "_rows",
        )
        skew_factor = (
            try_divide("_rows", sample_df.agg(count("*")).scalar()) * self.n_partitions
        )
        hot_keys_df = counts_df.filter(skew_factor > 1)
        n_salts = ceil(skew_factor * _SPLITS_PER_PARTITION).alias("_salts")
        return spark.createDataFrame(hot_keys_df.select(*key_cols, n_salts).toArrow())
