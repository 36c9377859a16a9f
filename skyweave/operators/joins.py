"""Skew-tolerant joins for data where one key, such as a hub airport, accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skyweave.operators.rows import count_by
from skyweave.operators.skew import HotKeys
from skyweave.session import get_parallelism
from skyweave.storage.scratch import materialize

_PAIRS_PER_BLOCK = 1024
_BLOCKS_PER_TASK = 4


def is_small(df: DataFrame) -> bool:
    """Whether the estimated size of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless its estimate is already small enough to broadcast.

    Spark estimates the output of a filter or aggregate to be as large as its input. Materializing exposes the actual
    size, which may let ``lookup_join`` broadcast it and avoid shuffling the other side.
    """
    return df if is_small(df) else materialize(df)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``lookup_df`` without sending all rows of a hot key to one task.

    A small lookup table is broadcast. Otherwise both sides are shuffled, with the ``hot`` keys salted. If hot keys are
    expensive to detect, adaptive query execution (AQE) splits the skewed partitions instead. AQE only does so when the
    shuffle is not shared with an aggregate on the same key, so the join key is duplicated to force a dedicated shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    left_df, right_df = _add_extra_join_key(rows, lookup_df, keys, hot)
    return left_df.join(right_df, [*keys, "_extra_key"], how).drop("_extra_key")


def shuffle_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str,
    hot: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup_join``, but never broadcast. Use for tables that have too many rows or change on every iteration."""
    left_df, right_df = _add_extra_join_key(rows, lookup_df, [on], hot)
    return left_df.join(right_df.hint("merge"), [on, "_extra_key"], how).drop(
        "_extra_key"
    )


def _add_extra_join_key(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], hot: HotKeys | None
) -> Sequence[DataFrame]:
    if hot and not is_small(hot.rows):
        return hot.salt(rows, lookup_df, keys, "_extra_key")
    return [df.withColumn("_extra_key", col(keys[0])) for df in (rows, lookup_df)]


def flag_known(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    flag: str,
    hot: HotKeys | None = None,
    many: bool = False,
) -> DataFrame:
    """Add a boolean ``flag``: whether ``column`` is in ``keys``, one column of distinct values. Nulls yield false.

    Set ``many`` to prevent broadcasting a key set that is known to be large, regardless of its estimated size.
    """
    known_df = keys.toDF(column).withColumn(flag, lit(True))
    joined_df = (
        shuffle_lookup_join(rows, known_df, column, hot, "left")
        if many
        else lookup_join(rows, known_df, column, "left", hot)
    )
    return joined_df.fillna({flag: False})


def flag_mostly_known(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    flag: str,
    hot: HotKeys,
    source: DataFrame,
    many: bool = False,
) -> DataFrame:
    """Like ``flag_known``, but optimized for few unmatched values.

    If ``keys`` is too large to broadcast, the unmatched values are computed first to avoid shuffling ``rows``.
    ``source`` should be cheap to read and must contain every value of ``column``.
    """
    if many:
        keys = keys.hint("merge")
    elif is_small(keys):
        return flag_known(rows, column, keys, flag, hot)
    unmatched_df = materialize(
        source.select(column).distinct().join(keys.toDF(column), column, "left_anti")
    )
    return flag_known(rows, column, unmatched_df, flag, hot).withColumn(
        flag, isnotnull(column) & ~col(flag)
    )


def null_aware_anti_join(
    rows: DataFrame, column: str, keys: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose ``column`` is non-null and not in the single-column DataFrame ``keys``.

    As with SQL's ``NOT IN``, the result is empty if ``keys`` contains a null. Unlike Spark's built-in ``NOT IN``,
    this does not force a broadcast of a large key set.
    """
    keys = keys.toDF(column)
    unmatched_df = lookup_join(
        rows.dropna(subset=[column]), keys, column, "left_anti", hot
    )
    return unmatched_df.filter(~keys.filter(isnull(column)).exists())


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Add ``prefix`` to every column name so that one table can be joined as both source and destination."""
    return df.toDF(*(f"{prefix}_{column}" for column in df.columns))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` at full cluster parallelism before an operation that multiplies rows.

    Spark sizes partitions by input size, so a small table that grows a hundredfold would otherwise run in one task.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def fan_out_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a high fan-out inner join, balancing partitions by output size rather than input size.

    A small lookup table is broadcast. Otherwise the output pairs per key are counted first. The ``rows`` of each skewed
    key are hashed into blocks by ``spread_by``, and the matching lookup rows are replicated to every block.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_small(lookup_df):
        return spread(rows, *spread_by).join(broadcast(lookup_df), keys)
    key_counts_df = (
        count_by(rows, keys, "_left")
        .join(count_by(lookup_df, keys, "_right"), keys, "left")
        .fillna(1, ["_right"])
    )
    target_blocks = ceil(col("_left") / _PAIRS_PER_BLOCK * col("_right"))
    capped_blocks = least(
        target_blocks,
        "_left",
        lit(_BLOCKS_PER_TASK * get_parallelism(rows.sparkSession)),
    )
    skewed_keys_df = materialize(
        key_counts_df.filter(capped_blocks > 1).select(
            *keys, capped_blocks.alias("_blocks")
        )
    )
    left_df, right_df = (
        lookup_join(df, skewed_keys_df, keys, "left", HotKeys(df, keys))
        for df in (rows, lookup_df)
    )
    n_blocks = coalesce("_blocks", lit(1))
    salted_df = left_df.withColumn("_block", pmod(xxhash64(*spread_by), n_blocks)).drop(
        "_blocks"
    )
    replicated_df = right_df.withColumn(
        "_block", explode(sequence(lit(0), n_blocks - 1))
    ).drop("_blocks")
    return (
        spread(salted_df, *keys, "_block")
        .join(replicated_df, [*keys, "_block"])
        .drop("_block")
    )
