"""Train/holdout split. It depends only on IDs, so it is deterministic across runs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

_NUM_FOLDS = 5


def held_out(*id_cols: str) -> Column:
    """Return whether the sum of ``id_cols`` is divisible by five. Remainders are summed to avoid overflow."""
    return sum(col(column) % _NUM_FOLDS for column in id_cols) % _NUM_FOLDS == 0
