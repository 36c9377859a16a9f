"""An exact edit-distance similarity join that avoids a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    levenshtein,
    lit,
    sequence,
    substr,
)

from skyweave.operators.joins import fan_out_join


def edit_distance_join(
    df: DataFrame,
    text_col: str,
    targets_df: DataFrame,
    target_text_col: str,
    max_edits: int,
    distance_col: str,
) -> DataFrame:
    """Join rows to targets within a Levenshtein distance of ``max_edits``, adding the distance as ``distance_col``.

    Each target is split into ``max_edits + 1`` segments. By the pigeonhole principle, at least one appears unchanged in
    the other string, shifted by at most ``max_edits`` positions (Li et al., "Pass-Join", 2011), so candidates can be
    found with an equi-join. The result is not deduplicated: a pair appears once per matching segment and shift.
    """
    unshifted_df = targets_df.withColumns(
        {"_length": F.length(target_text_col), "_shift": lit(0)}
    )
    probes_df = (
        df.withColumn("_growth", _explode_range(-max_edits, max_edits))
        .withColumn("_shift", _explode_range(-max_edits, max_edits))
        .filter(expr("abs(_shift) + abs(_growth - _shift)") <= max_edits)
        .withColumn("_length", F.length(text_col) - col("_growth"))
    )
    index_df = _with_segment_substrings(
        unshifted_df, target_text_col, max_edits + 1
    ).drop("_shift")
    return (
        fan_out_join(
            _with_segment_substrings(probes_df, text_col, max_edits + 1),
            index_df,
            ["_length", "_segment", "_piece"],
            spread_by=[text_col],
        )
        .select(
            *df.columns,
            *targets_df.columns,
            levenshtein(text_col, target_text_col, max_edits).alias(distance_col)
        )
        .filter(col(distance_col) >= 0)
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _with_segment_substrings(
    df: DataFrame, text_col: str, n_segments: int
) -> DataFrame:
    """For each ``_segment`` of a target of ``_length``, add the ``text_col`` substring offset by ``_shift`` as ``_piece``."""
    length = col("_length")
    segment = col("_segment")
    start, end = (
        floor(length * boundary / n_segments) + col("_shift")
        for boundary in (segment, segment + 1)
    )
    return (
        df.withColumn("_segment", _explode_range(0, n_segments - 1))
        .filter((start >= 0) & (end <= F.length(text_col)))
        .withColumn("_piece", substr(text_col, start + 1, end - start))
    )
