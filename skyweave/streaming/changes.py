"""Streaming jobs that consume the route change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    when,
)

from skyweave.changes.feed import CHANGE_TYPES, latest_changes, validate_changes
from skyweave.model import ROUTE_VALUE_COLUMNS
from skyweave.streaming.job import StreamJob, deduplicate_stream
from skyweave.streaming.tables import INITIAL_BATCH, IncrementalTable

_EVENT_COLUMNS = [
    "route_id",
    "changed_at",
    "change_id",
    "change_kind",
    *ROUTE_VALUE_COLUMNS,
]
_MICROS_PER_DAY = 24 * 60 * 60 * 10**6
_DAILY_KEY = ["change_date", "source_airport_id"]
_COUNTED_KINDS = {"added": "add", "amended": "amend", "dropped": "drop"}


def route_upserts(
    changes_df: DataFrame, routes_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that upserts ``changes_df`` into a stored copy of ``routes_df``.

    The table keeps the latest event per route. Initial routes are stored as adds with a null change id and timestamp.
    Drops are retained as tombstones, so an older, late-arriving change cannot restore a deleted route.
    """
    initial_events_df = routes_df.selectExpr(
        "route_id",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "'add' AS change_kind",
        *ROUTE_VALUE_COLUMNS,
    )
    table = IncrementalTable(
        changes_df.sparkSession,
        f"{folder}/routes",
        initial_events_df.schema,
        ["route_id"],
        latest_changes,
        shown="change_kind <> 'drop'",
        columns=["route_id", *ROUTE_VALUE_COLUMNS, "change_id AS last_change_id"],
    )
    quarantine = IncrementalTable(
        changes_df.sparkSession, f"{folder}/quarantine", changes_df.schema
    )
    if not table.has(INITIAL_BATCH):
        table.add(initial_events_df, INITIAL_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = validate_changes(batch_df)
        quarantine.add(rejected_df, batch_id)
        table.add(latest_changes(valid_df.select(*_EVENT_COLUMNS)), batch_id)

    return StreamJob(changes_df, process_batch, table.read, folder, quarantine)


def daily_changes(changes_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts deduplicated changes by kind, UTC day and source airport, in any session time zone."""
    changed_at_micros = unix_micros("changed_at")
    # The deduplication state stores only these four small values per change id.
    events_df = validate_changes(changes_df).accepted.select(
        "change_id",
        date_from_unix_date(
            floor(changed_at_micros / _MICROS_PER_DAY).cast("int")
        ).alias("change_date"),
        "source_airport_id",
        array_position(lit(list(CHANGE_TYPES)), col("change_kind")).alias("kind"),
        (unix_micros("filed_at") - changed_at_micros > _MICROS_PER_DAY).alias("late"),
    )
    flags = {
        name: col("kind") == CHANGE_TYPES.index(kind) + 1
        for name, kind in _COUNTED_KINDS.items()
    }
    flags["filed_late"] = col("late")
    increments_df = deduplicate_stream(events_df, "change_id").select(
        *_DAILY_KEY,
        *(
            when(flag, 1).otherwise(0).cast("bigint").alias(name)
            for name, flag in flags.items()
        ),
    )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*_DAILY_KEY).agg(
            *(F.sum(name).alias(name) for name in flags)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(sum_counts(batch_df), batch_id)

    table = IncrementalTable(
        changes_df.sparkSession,
        f"{folder}/daily_changes",
        sum_counts(increments_df).schema,
        _DAILY_KEY,
        sum_counts,
    )
    return StreamJob(increments_df, process_batch, table.read, folder)
