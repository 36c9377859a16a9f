"""Core numbers by iteratively tightening upper bounds (Montresor et al., "Distributed k-core decomposition", 2013)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skyweave.graph.blocks import Block
from skyweave.graph.edges import get_neighbours, join_vertex_attributes, add_self_loops
from skyweave.graph.exchange import Exchange, State
from skyweave.operators.joins import materialize_for_size_stats
from skyweave.operators.rows import count_by, split_rows, union_all
from skyweave.storage.scratch import materialize, snapshot

_STEPS_PER_SNAPSHOT = 8


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Return the ``id``, ``degree`` and ``core`` number of every non-isolated vertex, ignoring edge direction.

    Each bound starts at the degree and is lowered to the largest k such that k neighbours have a bound of at least k.
    If a step lowers no bound below some floor, no later step will. Bounds at or below that floor have converged and
    their vertices are pruned, so the long tail of iterations runs only on the small, dense centre of the graph.
    """
    graph = snapshot(get_neighbours(edges))
    degrees = materialize(
        count_by(graph.rows, ["src"], "degree").withColumnRenamed("src", "id")
    )
    bounds = degrees.toDF("id", "core")
    floor = 0
    converged_dfs = []
    while True:
        exchange = Exchange(add_self_loops(graph.rows, bounds.select("id")), graph.size)
        new_bounds = exchange.run(
            bounds,
            1,
            partial(_tighten_core_bounds, floor),
            _STEPS_PER_SNAPSHOT,
            "core bigint, fell boolean",
        )
        state = snapshot(new_bounds, floor=F.min(when(col("fell"), col("core"))))
        exchange.discard()
        floor = state.metrics["floor"]
        if floor is None:
            return degrees.join(union_all([*converged_dfs, state.rows]), "id").drop(
                "fell"
            )
        converged_df, bounds = split_rows(state.rows.drop("fell"), col("core") <= floor)
        converged_dfs.append(converged_df)
        graph = snapshot(
            join_vertex_attributes(
                graph.rows, materialize_for_size_stats(bounds.select("id"))
            )
        )


def _tighten_core_bounds(
    floor: int, block: Block, state: State, seen: np.ndarray
) -> State:
    """Run one update step and return the new bounds, with a flag for those that decreased.

    No bound exceeds the degree, so each vertex's histogram of neighbour bounds needs only one bin per edge.
    """
    bounds = state[0]
    edge_sources = block.owners()
    offsets = block.bounds[:-1]
    max_bin = np.minimum(bounds, np.diff(block.bounds) - 1)
    histogram = np.bincount(
        offsets[edge_sources] + np.minimum(seen[block.ends, 0], max_bin[edge_sources]),
        minlength=len(edge_sources),
    )
    # For a vertex's bin k, count the neighbours with a bound of at least k. Subtract 1 to exclude its self-loop.
    neighbour_counts = (
        block.bounds[1:][edge_sources] - histogram.cumsum() + histogram - 1
    )
    has_k_neighbours = (
        neighbour_counts >= np.arange(len(edge_sources)) - offsets[edge_sources]
    )
    new_bounds = np.maximum(
        np.add.reduceat(has_k_neighbours, offsets, dtype=np.int64) - 1, floor
    )
    return [new_bounds, new_bounds < bounds]
