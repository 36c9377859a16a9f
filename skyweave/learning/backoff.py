"""Backoff prediction using the most specific context present in the training data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from skyweave.operators.joins import lookup_join
from skyweave.operators.skew import HotKeys

Estimator = Callable[[DataFrame, Sequence[str]], DataFrame]


def predict_with_backoff(
    df: DataFrame,
    train_df: DataFrame,
    contexts: Sequence[Sequence[str]],
    estimator: Estimator,
    output_col: str,
) -> DataFrame:
    """Add predictions to ``df`` as ``output_col``, trying ``contexts`` in order and falling back to a global estimate.

    ``estimator(train_df, context)`` must return the context columns and a ``guess`` for each distinct context value.
    """
    estimate_cols = [f"_guess_{level}" for level in range(len(contexts))]
    joined = df
    for context, estimate_col in zip(contexts, estimate_cols):
        estimates = estimator(train_df, context).withColumnRenamed(
            "guess", estimate_col
        )
        joined = lookup_join(joined, estimates, context, "left", HotKeys(df, context))
    return joined.select(
        *df.columns,
        coalesce(*estimate_cols, estimator(train_df, []).scalar()).alias(output_col),
    )
