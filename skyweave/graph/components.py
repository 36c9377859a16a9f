"""Connected and strongly connected components. Each component's ``label`` is the id of one of its members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from skyweave.graph.edges import (
    add_reverse_edges,
    follow,
    relabel_edges,
    init_labels,
    to_undirected,
    get_vertices,
    join_vertex_attributes,
)
from skyweave.graph.paths import propagate_min_label
from skyweave.operators.joins import lookup_join, materialize_for_size_stats
from skyweave.operators.rows import union_all
from skyweave.operators.skew import HotKeys
from skyweave.storage.scratch import materialize, snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``id`` and component ``label`` of every non-isolated vertex, ignoring edge direction.

    Each iteration contracts every vertex into the one with the lowest hash among itself and its neighbours. The graph
    shrinks each time, and hashing keeps the number of iterations logarithmic even on a long chain.
    """
    min_hash_vertex = expr(
        "if(xxhash64(src) < min(xxhash64(dst)), src, min_by(dst, xxhash64(dst)))"
    )
    label_mappings = []
    remaining_edges = snapshot(to_undirected(edges))
    while remaining_edges.size or not label_mappings:
        label_mappings.append(
            materialize_for_size_stats(
                add_reverse_edges(remaining_edges.rows)
                .groupBy("src")
                .agg(min_hash_vertex)
                .toDF("id", "label")
            )
        )
        remaining_edges = snapshot(
            to_undirected(relabel_edges(remaining_edges.rows, label_mappings[-1]))
        )
    return follow(*label_mappings)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``id`` and strongly connected component ``label`` of every vertex. ``edges`` must be distinct.

    Bidirectional edges, which make up most of a route network, are contracted first. The lowest-hash vertex upstream
    and downstream of each remaining vertex is then found by label propagation. If the two match, the vertex is in that
    vertex's component. Otherwise its component lies among the vertices with the same two labels, and the search repeats
    on that subgraph.
    """
    edges = materialize(edges)
    bidirectional_edges = edges.filter("src < dst").join(
        edges.selectExpr("dst AS src", "src AS dst"), ["src", "dst"], "left_semi"
    )
    contracted_labels = materialize(
        follow(
            init_labels(get_vertices(edges)), connected_components(bidirectional_edges)
        )
    )
    remaining_edges = snapshot(
        relabel_edges(edges, contracted_labels).filter("src <> dst").distinct()
    )
    resolved_labels = []
    while remaining_edges.size:
        min_labels = _propagate_min_labels_bidirectionally(remaining_edges.rows)
        resolved_labels.append(
            min_labels.filter("up = down").selectExpr("id", "up AS label")
        )
        unresolved_edges = join_vertex_attributes(
            remaining_edges.rows, min_labels.filter("up <> down")
        )
        remaining_edges = snapshot(
            unresolved_edges.filter("src_up = dst_up AND src_down = dst_down").select(
                "src", "dst"
            )
        )
    return (
        follow(contracted_labels, union_all(resolved_labels))
        if resolved_labels
        else contracted_labels
    )


def _propagate_min_labels_bidirectionally(edges: DataFrame) -> DataFrame:
    initial_labels = get_vertices(edges).selectExpr(
        "explode(array(true, false)) AS forward",
        "id",
        "struct(xxhash64(id) AS hash, id) AS label",
    )
    forward = col("forward")
    label_id = col("label.id")
    return (
        propagate_min_label(
            initial_labels, add_reverse_edges(edges), col("label"), ["forward"]
        )
        .groupBy("id")
        .agg(
            F.max(when(forward, label_id)).alias("up"),
            F.max(when(~forward, label_id)).alias("down"),
        )
    )


def with_group_id_and_size(labels: DataFrame) -> DataFrame:
    """Replace ``label`` with the ``smallest_id`` and ``size`` of the group of vertices that share it."""
    labels = materialize(labels)
    group_stats = labels.groupBy("label").agg(
        F.min("id").alias("smallest_id"), count("*").alias("size")
    )
    return lookup_join(labels, group_stats, "label", hot=HotKeys(labels, "label")).drop(
        "label"
    )
