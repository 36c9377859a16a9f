"""Apply a DataFrame transformation iteratively until convergence."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if

from skyweave.storage.scratch import snapshot

Step = Callable[[DataFrame], DataFrame]


def repeated(step: Step, times: int) -> Step:
    """Chain repetitions of ``step`` into one query plan so that they reuse the shuffles of loop-invariant tables."""

    def apply_steps(state_df: DataFrame) -> DataFrame:
        for _ in range(times):
            state_df = step(state_df)
        return state_df

    return apply_steps


def iterate_until_converged(
    state_df: DataFrame, step: Step, unconverged: Column
) -> DataFrame:
    """Apply ``step`` until no row matches the ``unconverged`` condition, and return the final state.

    Each state is checkpointed to shared storage, which truncates lineage and limits recomputation after executor loss
    to part of one step. Matching rows are counted during the write, and each snapshot is deleted once the next is saved.
    """
    previous_snapshot = None
    while True:
        current_snapshot = snapshot(step(state_df), unfinished=count_if(unconverged))
        if previous_snapshot:
            previous_snapshot.discard()
        if not current_snapshot.metrics["unfinished"]:
            return current_snapshot.rows
        state_df = current_snapshot.rows
        previous_snapshot = current_snapshot
