"""Bitmaps for exact membership tests on bigint IDs, compact enough to broadcast.

A broadcast table uses about 60 bytes of task memory per row, regardless of on-disk compression. A bitmap stores one
row per non-empty word of 64 consecutive IDs, so it never has more rows than there are IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, getbit, shiftright

from skyweave.operators.joins import is_small
from skyweave.storage.scratch import snapshot

_MOST_WORDS = 500_000


def build_broadcast_bitmap(ids_df: DataFrame, source: DataFrame) -> DataFrame | None:
    """Build a bitmap from single-column ``ids_df``, or return None if the IDs are too many or too sparse to broadcast.

    Unless the IDs' entire ``source`` table is small, the bitmap is materialized to check its word count and size.
    """
    bits_agg = expr("bit_or(shiftleft(1L, int(id & 63))) AS _bits")
    bitmap_df = (
        ids_df.toDF("id").groupBy(shiftright("id", 6).alias("_word")).agg(bits_agg)
    )
    if is_small(source):
        return bitmap_df
    bitmap_snapshot = snapshot(bitmap_df)
    if bitmap_snapshot.size <= _MOST_WORDS and is_small(bitmap_snapshot.rows):
        return bitmap_snapshot.rows
    bitmap_snapshot.discard()
    return None


def flag_in_bitmap(
    df: DataFrame, column: str, bitmap_df: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean ``flag``: whether ``column`` is in a ``build_broadcast_bitmap`` result. Nulls yield false."""
    joined_df = df.join(
        broadcast(bitmap_df), shiftright(column, 6) == col("_word"), "left"
    )
    bit = getbit("_bits", col(column).bitwiseAND(63).cast("int"))
    return joined_df.withColumn(flag, bit.eqNullSafe(1)).drop("_word", "_bits")
