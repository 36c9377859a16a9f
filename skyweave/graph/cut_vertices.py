"""Cut vertices (articulation points), found without a depth-first search (Tarjan and Vishkin, 1985).

In a spanning forest, each vertex represents the edge to its parent. Tree edges that share a cycle belong to the same
block (biconnected component). Removing a vertex disconnects the subtrees under each block that does not extend above
it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from skyweave.graph.components import connected_components
from skyweave.graph.edges import (
    follow,
    get_neighbours,
    init_labels,
    to_undirected,
    join_vertex_attributes,
)
from skyweave.graph.paths import propagate_min_label
from skyweave.operators.concurrency import run_concurrently
from skyweave.operators.iteration import iterate_until_converged
from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import union_all
from skyweave.operators.skew import HotKeys
from skyweave.storage.scratch import materialize, snapshot


def find_cut_vertices(edges: DataFrame) -> DataFrame:
    """Return the ``id`` of each vertex whose removal disconnects its component.

    ``pieces`` counts the resulting components, and ``stranded`` the vertices outside the largest of them.
    """
    adjacency = materialize(get_neighbours(edges))
    forest = _build_bfs_forest(adjacency)
    block_labels, subtree_sizes = run_concurrently(
        edges.sparkSession,
        lambda: _blocks(adjacency, forest),
        lambda: _compute_subtree_sizes(forest),
    )
    tree = materialize(forest.join(block_labels, "id").join(subtree_sizes, "id"))
    child_block_stats = (
        lookup_join(
            tree,
            tree.selectExpr("id AS parent", "label AS parent_label"),
            "parent",
            hot=HotKeys(tree, "parent"),
        )
        .filter("label <> parent_label")
        .groupBy("root", "parent", "label")
        .agg(F.sum("size").alias("size"))
        .groupBy("root", "parent")
        .agg(
            count("*").alias("branches"),
            F.sum("size").alias("cut_off"),
            F.max("size").alias("largest"),
        )
    )
    roots = tree.filter("parent IS NULL").selectExpr("root", "size - 1 AS others")
    return (
        lookup_join(child_block_stats, roots, "root", hot=HotKeys(tree, "root"))
        .selectExpr(
            "parent AS id",
            "branches + int(others > cut_off) AS pieces",
            "others - greatest(largest, others - cut_off) AS stranded",
        )
        .filter("pieces > 1")
    )


def _build_bfs_forest(adjacency: DataFrame) -> DataFrame:
    """Build a BFS spanning forest with columns ``id``, ``root``, ``depth`` and ``parent``.

    Each tree is rooted at its highest-degree vertex to keep it shallow.
    """
    initial_label = expr(
        "struct(-count(*) AS rank, src AS root, 0 AS depth, bigint(NULL) AS parent)"
    )
    message = expr(
        "struct(label.rank AS rank, label.root AS root, label.depth + 1 AS depth, src AS parent)"
    )
    labels = propagate_min_label(
        adjacency.groupBy("src").agg(initial_label).toDF("id", "label"),
        adjacency,
        message,
    )
    return labels.select("id", "label.*").drop("rank")


def _blocks(adjacency: DataFrame, forest: DataFrame) -> DataFrame:
    """Return each vertex's ``id`` and the ``label`` of the biconnected component that contains its parent edge.

    Each non-tree edge closes a cycle. Its endpoints move up to their lowest common ancestor, and the tree edges they
    traverse are linked in an auxiliary graph. Traversals that reach the same vertex pair are deduplicated.
    """
    is_non_tree_edge = (
        "src_parent IS DISTINCT FROM dst AND dst_parent IS DISTINCT FROM src"
    )
    active_pairs = join_vertex_attributes(adjacency.filter("src < dst"), forest).filter(
        is_non_tree_edge
    )
    auxiliary_edges = [active_pairs.select("src", "dst")]
    while True:
        ancestor_pairs = active_pairs.selectExpr(
            "src AS from_src",
            "dst AS from_dst",
            "if(src_depth >= dst_depth, src_parent, src) AS src",
            "if(dst_depth >= src_depth, dst_parent, dst) AS dst",
        )
        remaining_pairs = snapshot(ancestor_pairs.filter("src <> dst"))
        if not remaining_pairs.size:
            return follow(
                init_labels(forest), connected_components(union_all(auxiliary_edges))
            )
        auxiliary_edges.append(
            remaining_pairs.rows.selectExpr(
                "stack(2, from_src, src, from_dst, dst) AS (src, dst)"
            )
        )
        active_pairs = join_vertex_attributes(
            to_undirected(remaining_pairs.rows), forest
        )


def _compute_subtree_sizes(forest: DataFrame) -> DataFrame:
    """Compute the subtree ``size`` of each ``id`` by pointer doubling: each step doubles the tree levels covered."""

    def double_pointers(state: DataFrame) -> DataFrame:
        active_vertices = state.filter("ancestor IS NOT NULL")
        next_ancestors = active_vertices.selectExpr(
            "id AS ancestor", "ancestor AS next"
        )
        jumps = lookup_join(
            active_vertices,
            next_ancestors,
            "ancestor",
            hot=HotKeys(active_vertices, "ancestor"),
        )
        messages = [
            state.select("id", "size"),
            active_vertices.selectExpr("ancestor AS id", "size"),
            jumps.selectExpr("id", "next AS ancestor"),
        ]
        return (
            union_all(messages)
            .groupBy("id")
            .agg(F.sum("size").alias("size"), F.max("ancestor").alias("ancestor"))
        )

    initial_state = forest.selectExpr("id", "1L AS size", "parent AS ancestor")
    return iterate_until_converged(
        initial_state, double_pointers, isnotnull("ancestor")
    ).drop("ancestor")
