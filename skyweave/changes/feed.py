"""The change data capture (CDC) feed of added, amended and dropped routes. Changes may be late or duplicated."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, isnotnull

from skyweave.model import ROUTE_VALUE_COLUMNS
from skyweave.operators.ordering import with_next_time
from skyweave.operators.rows import SplitResult, keep_first, split_rows, union_all

CHANGE_TYPES = ("add", "amend", "drop")


def validate_changes(changes: DataFrame) -> SplitResult:
    """Accept the changes with a route id, a timestamp and a known change type. Supports streaming DataFrames."""
    is_valid = (
        isnotnull("route_id")
        & isnotnull("changed_at")
        & col("change_kind").isin(*CHANGE_TYPES)
    )
    return split_rows(changes, is_valid)


def routes_as_of(
    routes: DataFrame, changes: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the route table after applying changes up to and including ``as_of``, or all changes by default."""
    valid_changes = validate_changes(changes).accepted
    if as_of is not None:
        valid_changes = valid_changes.filter(col("changed_at") <= as_of)
    latest = latest_changes(valid_changes)
    upserts = latest.filter("change_kind <> 'drop'").select(*routes.columns)
    return union_all([routes.join(latest, "route_id", "left_anti"), upserts])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per route, breaking ties by highest id. Null timestamps are treated as oldest."""
    return keep_first(
        changes, ["route_id"], [desc_nulls_last("changed_at"), desc("change_id")]
    )


def route_history(routes: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 route history. ``valid_from`` is null for loaded versions, ``valid_to`` for current ones.

    Changes with the same route and timestamp are deduplicated by highest id, which also removes redeliveries. Loaded
    routes make up most of the rows and are never sorted, since they need only the timestamp of their first change.
    """
    valid_changes = validate_changes(changes).accepted.withColumnRenamed(
        "changed_at", "valid_from"
    )
    deduplicated = keep_first(
        valid_changes, ["route_id", "valid_from"], [desc("change_id")]
    )
    changed_versions = with_next_time(
        deduplicated, ["route_id"], "valid_from", "valid_to"
    ).filter("change_kind <> 'drop'")
    first_change_times = valid_changes.groupBy("route_id").agg(
        F.min("valid_from").alias("valid_to")
    )
    initial_versions = routes.join(first_change_times, "route_id", "left")
    return union_all([changed_versions, initial_versions]).select(
        "route_id", "valid_from", "valid_to", *ROUTE_VALUE_COLUMNS
    )
