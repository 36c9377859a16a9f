"""Bound the rows per task ahead of operations that buffer an entire partition, such as sorts."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.operators.joins import is_small
from skyweave.operators.rows import count_by
from skyweave.operators.skew import HotKeys
from skyweave.session import get_parallelism

_ROWS_PER_PART = 200_000
_SAMPLE_FRACTION = 0.01


def estimate_partition_count(df: DataFrame) -> int:
    """Return the number of bounded-size partitions needed for ``df``, which should be cheap to count."""
    return 1 if is_small(df) else math.ceil(df.count() / _ROWS_PER_PART)


class BoundedHotKeys(HotKeys):
    """Hot keys for joins whose partition count scales with the size of ``rows``, regardless of session settings.

    A sort-merge join sorts each partition in full, so a key counts as hot once it exceeds the target partition size.
    """

    def salt(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Salt and pre-partition both sides so that the join needs no additional shuffle."""
        salted_dfs = super().salt(df, lookup_df, on, salt_col)
        if self._n_parts <= 1:
            return salted_dfs
        return tuple(
            salted_df.repartition(self.n_partitions, *on, salt_col)
            for salted_df in salted_dfs
        )

    @property
    def n_partitions(self) -> int:
        """The estimated partition count, with the cluster's parallelism as a lower bound."""
        return max(self._n_parts, super().n_partitions)

    @cached_property
    def _n_parts(self) -> int:
        return estimate_partition_count(self.rows)


def repartition_for_grouping(
    df: DataFrame, keys: Sequence[str], source_keys_df: DataFrame
) -> DataFrame:
    """Repartition ``df`` for grouping by ``keys``, scaling the partition count with the row count.

    Spark would otherwise partially aggregate a whole file split in one task, which saves nothing if duplicates are rare.
    ``source_keys_df`` holds the key columns of the source table and should be cheap to read. It is sampled to estimate
    the partition count and detect any key that would exceed the target partition size. If there is such a key, rows
    are partitioned by all columns so that they are partially aggregated before the shuffle by key.
    """
    if is_small(source_keys_df):
        return df
    sample_counts_df = count_by(
        source_keys_df.sample(fraction=_SAMPLE_FRACTION, seed=1),
        source_keys_df.columns,
        "_rows",
    )
    sample_stats = sample_counts_df.agg(F.sum("_rows"), F.max("_rows")).first()
    n_partitions, max_key_partitions = (
        math.ceil((count or 0) / _SAMPLE_FRACTION / _ROWS_PER_PART)
        for count in sample_stats
    )
    if n_partitions <= 1:
        return df
    return df.repartition(
        max(n_partitions, get_parallelism(df.sparkSession)),
        *(keys if max_key_partitions <= 1 else df.columns),
    )
