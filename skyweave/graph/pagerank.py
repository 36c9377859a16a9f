"""PageRank with a guaranteed error bound, accelerated by reduced rank extrapolation (Sidi, 2008)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, lit

from skyweave.graph.blocks import Block
from skyweave.graph.edges import add_self_loops
from skyweave.graph.exchange import Exchange, State
from skyweave.operators.joins import lookup_join, materialize_for_size_stats
from skyweave.operators.rows import count_by
from skyweave.operators.skew import HotKeys
from skyweave.storage.scratch import snapshot

_STEPS_PER_SNAPSHOT = 12
_RESIDUAL_COLUMNS = [f"wave_{step}" for step in range(1, _STEPS_PER_SNAPSHOT + 1)]
# Regularization that keeps the extrapolation solvable when residuals vanish or repeat.
_RIDGE = 1e-15


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return the ``id`` and PageRank ``score`` of all ``vertices``, each within the relative ``tolerance``.

    Parallel edges add weight. Dangling vertices teleport uniformly like all others, so scores are proportional to the
    expected visits of random walks that start once from each vertex and stop at their first teleport. The state holds
    the accumulated ``visits`` and the residual, ``pending``. Once no residual exceeds e, all visits are within relative
    error e of their limit; normalizing them to sum to 1 at most doubles that error.
    """
    transitions = _moves(vertices, edges, damping)
    state = vertices.select("id", lit(0.0).alias("visits"), lit(1.0).alias("pending"))
    while not state.filter(F.abs("pending") > tolerance / (2 + tolerance)).isEmpty():
        iterates = snapshot(
            _walk(state, transitions), products=_residual_inner_products()
        )
        state = _extrapolate(iterates.rows, np.array(iterates.metrics["products"]))
    return state.select(
        "id", (col("visits") / state.agg(F.sum("visits")).scalar()).alias("score")
    )


def _moves(vertices: DataFrame, edges: DataFrame, damping: float) -> Exchange:
    """Build an exchange over the distinct edges, reversed and weighted by their damped transition probability.

    Every vertex also gets a zero-weight self-loop so that it appears as a ``src``.
    """
    edge_counts = snapshot(count_by(edges, ["src", "dst"], "parallel"))
    out_degrees = materialize_for_size_stats(
        edge_counts.rows.groupBy("src").agg(F.sum("parallel").alias("total"))
    )
    probability = damping * col("parallel") / col("total")
    transitions = lookup_join(
        edge_counts.rows, out_degrees, "src", hot=HotKeys(edge_counts.rows, "src")
    ).select("dst", "src", probability)
    incoming_edges = add_self_loops(
        transitions.toDF("src", "dst", "weight"),
        vertices.select("id", lit(0.0).alias("weight")),
    )
    return Exchange(incoming_edges, edge_counts.size + vertices.count())


def _propagate_residuals(block: Block, state: State, seen: np.ndarray) -> State:
    next_residual = np.add.reduceat(
        seen[block.ends, 0] * block.weights, block.bounds[:-1]
    )
    return [next_residual, *state]


def _walk(state: DataFrame, transitions: Exchange) -> DataFrame:
    """Add the ``pending`` residual to ``visits`` and propagate it, recording the residual after each step."""
    schema = ", ".join(
        f"{name} double" for name in [*reversed(_RESIDUAL_COLUMNS), "pending", "visits"]
    )
    state = state.selectExpr("id", "pending", "visits + pending AS visits")
    state = transitions.run(
        state, 1, _propagate_residuals, _STEPS_PER_SNAPSHOT, schema
    ).drop("pending")
    return state.withColumn(
        "scale", greatest(sum(map(col, ["visits", *_RESIDUAL_COLUMNS])), lit(1.0))
    )


def _residual_inner_products() -> Column:
    """Return the Gram matrix of the residuals, scaling each vertex so that hubs do not dominate."""
    row_exprs = (
        ", ".join(f"sum({left} * {right} / scale)" for right in _RESIDUAL_COLUMNS)
        for left in _RESIDUAL_COLUMNS
    )
    return array(*(expr(f"array({row_expr})") for row_expr in row_exprs))


def _extrapolate(iterates: DataFrame, gram_matrix: np.ndarray) -> DataFrame:
    """Linearly combine the iterates to minimize the residual. Any weights that sum to 1 give a valid state."""
    ridge = (_RIDGE * gram_matrix.trace() or 1.0) * np.eye(len(_RESIDUAL_COLUMNS))
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(_RESIDUAL_COLUMNS)))
    weights /= weights.sum()

    def combine_residuals(coefficients: np.ndarray) -> Column:
        return sum(
            col(name) * coefficient
            for name, coefficient in zip(_RESIDUAL_COLUMNS, coefficients.tolist())
        )

    visits = col("visits") + combine_residuals(1 - weights.cumsum())
    return iterates.select(
        "id", visits.alias("visits"), combine_residuals(weights).alias("pending")
    )
