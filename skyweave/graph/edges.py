"""Helpers for transforming edge tables and joining them to vertex attributes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import union_all
from skyweave.operators.skew import HotKeys


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge with ``forward`` set to true, and its reverse with ``forward`` set to false."""
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges with the smaller id as ``src``, dropping self-loops."""
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def get_neighbours(edges: DataFrame) -> DataFrame:
    """Return one row per vertex (``src``) and distinct neighbour (``dst``), ignoring edge direction."""
    return add_reverse_edges(to_undirected(edges)).drop("forward")


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct ``id``s of all edge endpoints."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def add_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a self-loop for each ``id`` in ``vertices``, carrying over its other columns."""
    return union_all(
        [edges, vertices.withColumns({"src": col("id"), "dst": col("id")}).drop("id")]
    )


def rename_for_endpoint(vertices: DataFrame, endpoint: str) -> DataFrame:
    """Rename ``id`` to the join key ``endpoint``, and prefix all other columns with that name."""
    return vertices.toDF(
        *(
            endpoint if column == "id" else f"{endpoint}_{column}"
            for column in vertices.columns
        )
    )


def join_vertex_attributes(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Inner join ``vertices`` to both endpoints of each edge, prefixing their columns with ``src_`` and ``dst_``."""
    hubs = HotKeys(edges, "src", "dst")
    return lookup_join(
        lookup_join(edges, rename_for_endpoint(vertices, "src"), "src", hot=hubs),
        rename_for_endpoint(vertices, "dst"),
        "dst",
        hot=hubs,
    )


def init_labels(vertices: DataFrame) -> DataFrame:
    """Initialize each vertex's ``label`` to its own ``id``."""
    return vertices.selectExpr("id", "id AS label")


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints with their ``label``, which every vertex must have. Other columns pass through."""
    other_columns = edges.drop("src", "dst").columns
    return join_vertex_attributes(edges, labels).selectExpr(
        "src_label AS src", "dst_label AS dst", *other_columns
    )


def follow(*label_mappings: DataFrame) -> DataFrame:
    """Compose ``id``-to-``label`` mappings in order. A label missing from the next mapping is left unchanged.

    The ids in each mapping must be labels of the previous one. Joins start from the last mapping, which is the smallest.
    """

    def compose(acc: DataFrame, mapping: DataFrame) -> DataFrame:
        next_labels = acc.selectExpr("id AS label", "label AS next_label")
        relabelled = lookup_join(
            mapping, next_labels, "label", "left", HotKeys(mapping, "label")
        )
        return relabelled.selectExpr("id", "coalesce(next_label, label) AS label")

    return reduce(compose, reversed(label_mappings))
