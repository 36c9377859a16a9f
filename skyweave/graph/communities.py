"""Community detection using the Louvain method (Blondel et al., 2008) with multilevel refinement.

Local moving assigns vertices to communities, which are then contracted into the vertices of a coarser graph. This
repeats until nothing merges. During uncoarsening, each level reruns local moving until modularity stops improving
(Rotta and Noack, 2011), which corrects poor merges made in the early levels.
"""

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skyweave.functions.draws import uniform_draw
from skyweave.graph.blocks import Block
from skyweave.graph.edges import get_neighbours, relabel_edges
from skyweave.graph.exchange import Exchange, State
from skyweave.operators.joins import is_small, lookup_join, shuffle_lookup_join
from skyweave.operators.skew import HotKeys
from skyweave.storage.scratch import Snapshot, materialize, snapshot

# Fraction of vertices that may move per sweep. If all moved at once, neighbours would swap communities indefinitely.
_MOVE_FRACTION = 0.75
# The first and largest level uses a loose tolerance before coarsening, since it is refined again at the end.
_INITIAL_TOLERANCE = 0.03
# Modularity differences below this are treated as rounding errors.
_EPSILON = 1e-12


def detect_communities(edges: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return the ``id``, ``degree`` and community ``label`` of every non-isolated vertex, ignoring edge direction.

    In the result, the modularity gains of each vertex's best individual move sum to less than ``tolerance``.
    """
    graph = snapshot(get_neighbours(edges).withColumn("weight", lit(1).cast("bigint")))
    return _cluster_multilevel(
        graph, max(graph.size, 1), _INITIAL_TOLERANCE, tolerance
    ).rows.select("id", "degree", "label")


def _cluster_multilevel(
    graph: Snapshot, total: int, initial_tolerance: float, tolerance: float
) -> Snapshot:
    """Cluster one level by recursively coarsening and then refining it, and return the evaluated clustering."""
    # A self-loop moves with its vertex, so it gets a negative weight to distinguish it from other edges.
    exchange = Exchange(
        graph.rows.selectExpr("src", "dst", "if(src = dst, -weight, weight) AS weight"),
        graph.size,
    )
    degrees = graph.rows.groupBy(col("src").alias("id")).agg(
        F.sum("weight").alias("degree")
    )
    singletons = _evaluate_communities(
        materialize(degrees.withColumn("label", col("id"))), exchange, total
    )
    if singletons.metrics["to_gain"] <= tolerance:
        return singletons
    clustering = _run_local_moving(singletons, exchange, total, initial_tolerance)
    grouped_edges = relabel_edges(
        graph.rows, clustering.rows.select("id", "label")
    ).groupBy("src", "dst")
    coarse_graph = snapshot(grouped_edges.agg(F.sum("weight").alias("weight")))
    coarse_clustering = _cluster_multilevel(coarse_graph, total, tolerance, tolerance)
    coarse_graph.discard()
    label_mapping = coarse_clustering.rows.selectExpr(
        "id AS label", "label AS new_label"
    )
    projected = lookup_join(
        clustering.rows, label_mapping, "label", hot=HotKeys(clustering.rows, "label")
    )
    unrefined = _evaluate_communities(
        materialize(projected.selectExpr("id", "degree", "new_label AS label")),
        exchange,
        total,
    )
    return _run_local_moving(unrefined, exchange, total, tolerance)


def _run_local_moving(
    best: Snapshot, exchange: Exchange, total: int, tolerance: float
) -> Snapshot:
    """Run local moving sweeps until the remaining modularity gain is at most ``tolerance``.

    A sweep whose moves cancel out is retried with half the move fraction. The highest-gain move is always included and
    always improves modularity when applied alone, which guarantees progress.
    """
    move_fraction = _MOVE_FRACTION
    sweep_counter = count()
    while best.metrics["to_gain"] > tolerance:
        sweep = lit(next(sweep_counter))
        is_selected = (uniform_draw("id", sweep) < move_fraction) | (
            col("id") == best.metrics["keenest"]
        )
        target_label = coalesce("wish", xxhash64("id", "label", sweep))
        label = when(is_selected & (col("gain") > 0), target_label).otherwise(
            col("label")
        )
        candidate = _evaluate_communities(
            best.rows.select("id", "degree", label.alias("label")), exchange, total
        )
        if candidate.metrics["modularity"] > best.metrics["modularity"] + _EPSILON / 2:
            best.discard()
            best, move_fraction = candidate, _MOVE_FRACTION
        else:
            candidate.discard()
            move_fraction /= 2
    return best


def _evaluate_communities(
    vertices: DataFrame, exchange: Exchange, total: int
) -> Snapshot:
    """Compute the modularity of a clustering and each vertex's best move.

    ``gain`` is the move's modularity gain. ``wish`` is its target community, or null for a new singleton community.
    """
    state = _with_community_volume(vertices).selectExpr(
        "id", "label", "volume", "xxhash64(label) AS lot", "degree"
    )
    schema = "degree bigint, label bigint, wish bigint, best double, staying double, surplus double"
    gain = 2 * (greatest("best", lit(0)) - col("staying")) / total
    moves = exchange.run(state, 3, partial(_score_moves, total), 1, schema).select(
        "id",
        "degree",
        "label",
        when(col("best") >= 0, col("wish")).alias("wish"),
        when(gain > _EPSILON, gain).otherwise(0).alias("gain"),
        "surplus",
    )
    max_gain_id = max_by("id", struct("gain", "id"))
    return snapshot(
        moves,
        modularity=F.sum("surplus") / total,
        to_gain=zeroifnull(F.sum("gain")),
        keenest=max_gain_id,
    )


def _with_community_volume(vertices: DataFrame) -> DataFrame:
    """Add the ``volume`` of each vertex's community. Volumes change in every sweep, so they are never broadcast."""
    if is_small(vertices):
        # A window is safe here: no community in a small graph is large enough to overload a task.
        return vertices.withColumn(
            "volume", F.sum("degree").over(Window.partitionBy("label"))
        )
    volumes = vertices.groupBy("label").agg(F.sum("degree").alias("volume"))
    return shuffle_lookup_join(vertices, volumes, "label", HotKeys(vertices, "label"))


def _score_moves(total: int, block: Block, state: State, seen: np.ndarray) -> State:
    """Score each vertex's current and best neighbouring community. Ties go to the higher label hash (``lot``)."""
    label, volume, label_hash, degree = state
    edge_sources = block.owners()
    degree_fraction = degree / total
    _, first_indices, community_indices = np.unique(
        seen[:, 2], return_index=True, return_inverse=True
    )
    candidates, edge_to_candidate = np.unique(
        edge_sources << 32 | community_indices[block.ends], return_inverse=True
    )
    vertex, (labels, volumes, label_hashes) = (
        candidates >> 32,
        seen[first_indices[candidates.astype(np.int32)]].T,
    )
    weights = np.bincount(edge_to_candidate, np.maximum(block.weights, 0))
    is_current = labels == label[vertex]
    scores = weights - degree_fraction[vertex] * (volumes - is_current * degree[vertex])

    internal_weight = np.bincount(vertex, weights * is_current)
    loop_weight = np.bincount(edge_sources, np.maximum(-block.weights, 0))
    current_score = internal_weight - degree_fraction * (volume - degree)
    offsets = vertex.searchsorted(np.arange(len(label)))
    best_score = np.maximum.reduceat(scores, offsets)
    best_index = np.maximum.reduceat(
        np.where(scores == best_score[vertex], np.arange(len(scores)), 0), offsets
    )
    target_label = np.where(
        (current_score > best_score)
        | (current_score == best_score) & (label_hash > label_hashes[best_index]),
        label,
        labels[best_index],
    )
    return [
        degree,
        label,
        target_label,
        np.maximum(best_score, current_score),
        current_score,
        internal_weight + loop_weight - degree_fraction * volume,
    ]
