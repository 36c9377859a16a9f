"""Aggregate functions that Spark lacks, composed from built-ins so they still support map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct, when


def null_count(columns: Sequence[str]) -> Column:
    """Return the total number of nulls across ``columns``."""
    return expr(" + ".join(f"count_if({column} IS NULL)" for column in columns))


def leader(value: str, score: str) -> Column:
    """Return the ``value`` with the highest ``score``. The smallest value breaks ties; ``max_by`` picks arbitrarily."""
    return min_by(value, struct(-col(score), value))


def only_value(column: str) -> Column:
    """Return the group's single distinct non-null value, or null if it has none or more than one."""
    return when(F.min(column) == F.max(column), F.min(column))
