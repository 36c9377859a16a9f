"""Compare a new raw release with the loaded tables, or merge it into them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, when

from skyweave.cleaning.dimensions import clean_airports
from skyweave.cleaning.routes import get_distinct_valid_routes
from skyweave.model import AIRPORT, ROUTE_ID_COLUMNS
from skyweave.operators.fields import empty_to_null, to_table_types
from skyweave.operators.rows import SplitResult, split_rows, union_all
from skyweave.quality.constraints import is_valid_row
from skyweave.sources.datasets import Network, Release
from skyweave.storage.scratch import materialize


def route_release_diff(network: Network, release: Release) -> DataFrame:
    """Return airline routes whose row count or minimum stops differ, ignoring route ids as they vary by release."""
    old = network.routes.dropna(subset=ROUTE_ID_COLUMNS).selectExpr(
        *ROUTE_ID_COLUMNS, "true AS is_old", "bigint(stops) AS old_stops"
    )
    new = get_distinct_valid_routes(release).selectExpr(
        *ROUTE_ID_COLUMNS, "true AS is_new", "stops AS new_stops"
    )
    difference = expr(
        "CASE WHEN old_routes = 0 THEN 'added' WHEN new_routes = 0 THEN 'removed' ELSE 'changed' END"
    )
    return (
        union_all([old, new])
        .groupBy(*ROUTE_ID_COLUMNS)
        .agg(
            count("is_old").alias("old_routes"),
            count("is_new").alias("new_routes"),
            F.min("old_stops").alias("old_stops"),
            F.min("new_stops").alias("new_stops"),
        )
        .filter("old_routes <> new_routes OR old_stops IS DISTINCT FROM new_stops")
        .select(
            *ROUTE_ID_COLUMNS,
            difference.alias("difference"),
            "old_routes",
            "new_routes",
            "old_stops",
            "new_stops"
        )
    )


def validate_incoming_airports(release: Release) -> SplitResult:
    """Split cleaned airports into valid rows, cast to the table schema, and rows that lack a name or violate it."""
    valid_rows, invalid_rows = split_rows(
        materialize(empty_to_null(clean_airports(release))), is_valid_row(AIRPORT)
    )
    return SplitResult(to_table_types(valid_rows, AIRPORT), invalid_rows)


def upsert_rows(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert ``incoming`` into ``current`` on ``key``, replacing matched rows entirely, and add an ``outcome`` column."""
    values = struct(*current.drop(key).columns)
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        current.select(key, values.alias("old"))
        .join(incoming.select(key, values.alias("new")), key, "full")
        .select(key, coalesce(new, old).alias("merged"), outcome.alias("outcome"))
        .select(key, "merged.*", "outcome")
    )
