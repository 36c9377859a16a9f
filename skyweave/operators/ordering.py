"""Compute order-dependent columns without sorting an entire table or hot key in one task.

Each function splits the sort order into slices, processes the slices in parallel, and combines the results using a
much smaller summary table with one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_seconds,
    when,
    xxhash64,
)

from skyweave.operators.grouping import estimate_partition_count
from skyweave.operators.joins import spread
from skyweave.operators.rows import count_by
from skyweave.session import get_parallelism

# A range spans 2**15 positions and a region 2**24 ranges, which leaves at most 2**25 regions in a bigint.
_RANGE_BITS = 15
_REGION_BITS = 24
_TIE_SALT_BUCKETS = 256
_SECONDS_PER_HOUR = 3600
_NULL_HOUR_SENTINEL = -(2**62)


def _slice_offset(
    partition_by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> Column:
    """Return the total ``_size`` of the preceding slices in the same window partition."""
    return F.sum("_size").over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    ) - col("_size")


def add_row_numbers(
    df: DataFrame, position_col: str, output_col: str, source: DataFrame | None = None
) -> DataFrame:
    """Prepend ``output_col`` with row numbers 1 to N, ordered by the unique bigint ``position_col``.

    Rows are ranked within fixed position ranges, then offset by a two-level prefix sum of the range sizes. Positions
    are unique, so every window is bounded regardless of their distribution. No sampling is involved, so the numbering
    is deterministic across task retries.

    A task sorts all its ranges at once, so the partition count scales with the row count. If ``df`` is expensive to
    count, pass a cheaper ``source`` with at least as many rows.
    """
    ranged_df = df.withColumn("_range", shiftright(position_col, _RANGE_BITS))
    # A null range marks a region subtotal. Prefix sums run across all regions, and across the ranges within each region.
    parent_region = when(isnotnull("_range"), col("_region"))
    slices_df = (
        ranged_df.withColumn("_region", shiftright("_range", _REGION_BITS))
        .groupingSets([["_region", "_range"], ["_region"]], "_region", "_range")
        .agg(count("*").alias("_size"))
        .withColumn("_before", _slice_offset([parent_region], ["_region", "_range"]))
    )
    regions_df = slices_df.filter("_range IS NULL").selectExpr(
        "_region", "_before AS _before_region"
    )
    offsets_df = slices_df.join(regions_df, "_region", "left").selectExpr(
        "_range", "_before_region + _before AS _offset"
    )
    row_number = col("_offset") + F.row_number().over(
        Window.partitionBy("_range").orderBy(position_col)
    )
    if (n_partitions := estimate_partition_count(df if source is None else source)) > 1:
        ranged_df = ranged_df.repartition(
            max(n_partitions, get_parallelism(df.sparkSession)), "_range"
        )
    return ranged_df.join(offsets_df, "_range", "left").select(
        row_number.alias(output_col), *df.columns
    )


def with_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the key's next ``time_col`` value. Timestamps must be unique per key; nulls sort first.

    Each key's rows are sorted within hourly buckets. The last row of a bucket takes the first timestamp of the key's
    next non-empty bucket, so a key with a long history can be distributed over as many tasks as it has buckets.
    """
    hour_bucket = coalesce(
        floor(unix_seconds(time_col) / _SECONDS_PER_HOUR), lit(_NULL_HOUR_SENTINEL)
    )
    hourly_df = df.withColumn("_hour", hour_bucket)
    next_bucket_df = (
        hourly_df.groupBy(*keys, "_hour")
        .agg(F.min(time_col).alias("_first"))
        .withColumn(
            "_later", lead("_first").over(Window.partitionBy(*keys).orderBy("_hour"))
        )
    )
    next_in_bucket = lead(time_col).over(
        Window.partitionBy(*keys, "_hour").orderBy(time_col)
    )
    return hourly_df.join(next_bucket_df, [*keys, "_hour"], "left").select(
        *df.columns, coalesce(next_in_bucket, "_later").alias(output_col)
    )


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows from 1 by descending ``count_col``, breaking ties arbitrarily but deterministically.

    Rows are ranked within each (count, salt) slice, then offset by the cumulative size of the preceding slices. Counts
    that sum to n have fewer than ``sqrt(2n)`` distinct values, so even a very large group has few slices.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(id_col), _TIE_SALT_BUCKETS))
    slice_key = [*keys, count_col, "_salt"]
    offsets_df = count_by(salted_df, slice_key, "_size").withColumn(
        "_offset", _slice_offset(keys, [desc(count_col), "_salt"])
    )
    rank = col("_offset") + F.row_number().over(
        Window.partitionBy(*slice_key).orderBy(id_col)
    )
    return salted_df.join(offsets_df, slice_key, "left").select(
        *df.columns, rank.alias(output_col)
    )


def explode_sequence(
    df: DataFrame, end_col: str, output_col: str, page: int = 4096
) -> DataFrame:
    """Explode each row into the numbers 1 to ``end_col``, in pages so that long sequences are split across tasks."""
    page_start = col("_first")
    pages_df = df.withColumn("_first", explode(sequence(lit(1), end_col, lit(page))))
    numbers = explode(sequence(page_start, least(page_start + (page - 1), end_col)))
    return (
        spread(pages_df, *pages_df.columns)
        .withColumn(output_col, numbers)
        .drop("_first")
    )
