"""Shortest paths of any depth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from skyweave.operators.iteration import iterate_until_converged, repeated
from skyweave.operators.joins import is_small, lookup_join, materialize_for_size_stats
from skyweave.operators.rows import union_all
from skyweave.operators.skew import HotKeys
from skyweave.storage.scratch import materialize

# Each chained step reads the one before it twice, so the plan doubles with every one.
_SMALL_STEPS_PER_BATCH = 2


def propagate_min_label(
    labels: DataFrame, edges: DataFrame, offer: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Give each reachable vertex the smallest ``label`` that any path from one of ``labels`` offers it.

    ``offer`` is an expression over the sender's ``label`` and the edge's columns. Only vertices that improved in the
    last step make offers. ``keys`` separate independent graphs that run together.
    """
    edges = materialize(edges)
    small = is_small(edges)
    on = ["src", *keys]
    hubs = HotKeys(edges, "src")
    best = least(F.min("label"), F.min("offered"))
    outcome = best.alias("label"), (~best.eqNullSafe(F.min("label"))).alias("improved")

    def relax(state: DataFrame) -> DataFrame:
        frontier = state.filter("improved").withColumnRenamed("id", "src")
        # Once stored, a small frontier is broadcast, and a large graph is then only scanned.
        sent = (
            lookup_join(frontier, edges, on)
            if small
            else lookup_join(edges, materialize_for_size_stats(frontier), on, hot=hubs)
        )
        offers = sent.select(*keys, col("dst").alias("id"), offer.alias("offered"))
        return (
            union_all([state.drop("improved"), offers])
            .groupBy(*keys, "id")
            .agg(*outcome)
        )

    start = materialize(
        labels.select(*keys, "id", "label", lit(True).alias("improved"))
    )
    return iterate_until_converged(
        start, repeated(relax, _SMALL_STEPS_PER_BATCH if small else 1), col("improved")
    ).drop("improved")


def shortest_hop_counts(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """``id``, ``hops`` and ``previous``: the smallest vertex before it on a shortest path from ``starts``."""
    labels = starts.selectExpr(
        "id", "struct(0 AS hops, bigint(NULL) AS previous) AS label"
    )
    offer = expr("struct(label.hops + 1 AS hops, src AS previous)")
    return propagate_min_label(labels, edges, offer).select("id", "label.*")


def shortest_path_lengths(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """``id`` and ``length``: the smallest sum of the edges' non-negative ``length`` from ``starts``."""
    lengths = propagate_min_label(
        starts.withColumn("label", lit(0.0)), edges, col("label") + col("length")
    )
    return lengths.withColumnRenamed("label", "length")
