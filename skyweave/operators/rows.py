"""Split, union, count, rank and deduplicate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)

SortOrder = Sequence[Column | str]


class SplitResult(NamedTuple):
    """Rows that passed a check, and rows rejected for review."""

    accepted: DataFrame
    rejected: DataFrame


def split_rows(df: DataFrame, condition: Column) -> SplitResult:
    """Split ``df`` into accepted and rejected rows. Rows where ``condition`` is null are rejected."""
    return SplitResult(df.filter(condition), df.filter(~condition.eqNullSafe(True)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_by(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the row count for each combination of ``keys``, including nulls, as ``count_col``."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def top_n(df: DataFrame, order_by: SortOrder, limit: int | None) -> DataFrame:
    """Return the top ``limit`` rows using one heap per task, or all rows sorted if ``limit`` is ``None``."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_n_with_index(
    df: DataFrame, order_by: SortOrder, limit: int, index_col: str
) -> DataFrame:
    """Return the top ``limit`` rows with a unique zero-based ``index_col``. Only those rows are gathered in one task."""
    collected_df = top_n(df, order_by, limit).agg(
        sort_array(collect_list(struct("*"))).alias("chosen")
    )
    return collected_df.select(posexplode("chosen").alias(index_col, "row")).select(
        index_col, "row.*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit map-side before the shuffle, so each map task sends at most ``limit`` rows per group,
    regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (``dropDuplicates`` keeps an arbitrary row)."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
