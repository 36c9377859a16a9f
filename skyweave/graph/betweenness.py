"""Approximate betweenness centrality, by sampling one shortest path for each of many random vertex pairs.

The error depends on the number of pairs, not on the graph (Riondato and Kornaropoulos, 2016). Each pair runs a balanced
bidirectional BFS that always expands the cheaper side, so the search meets at a hub instead of expanding through it and
visits only a tiny part of the graph (Borassi and Natale, 2016). All pairs are processed together in the same joins.

Each row of the search state is a vertex ``id`` reached by one side of a ``pair``. ``paths`` is the number of shortest
paths to it, ``trail`` is one of those paths, and ``fanout`` is the number of its edges still to be expanded.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    product,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skyweave.functions.draws import uniform_draw, weighted_draw
from skyweave.graph.edges import add_reverse_edges, get_vertices
from skyweave.operators.concurrency import run_concurrently
from skyweave.operators.joins import lookup_join, materialize_for_size_stats
from skyweave.operators.rows import count_by, top_n_with_index, union_all
from skyweave.operators.skew import HotKeys
from skyweave.storage.scratch import Snapshot, materialize, snapshot

# A side whose total fanout is at most this is always expanded, which reduces the number of iterations.
_LOW_FANOUT_THRESHOLD = 64
# A probe may find nothing, so it must be this many times cheaper than the expansion it would avoid.
_PROBE_COST_RATIO = 2


def betweenness(
    edges: DataFrame, error: float = 0.01, confidence: float = 0.999
) -> DataFrame:
    """Estimate the fraction of shortest paths between other vertices that pass through each vertex.

    Returns ``id`` and ``betweenness``. ``edges`` must be distinct and have no self-loops. Each estimate is within
    ``error`` with at least the given ``confidence``.
    """
    edges = materialize(edges)
    hubs = HotKeys(edges, "src", "dst")
    # No shortest path passes through a vertex with a single neighbour, so edges into such vertices can be pruned.
    non_leaf_vertices = (
        add_reverse_edges(edges)
        .groupBy("dst")
        .agg(expr("min(src) < max(src) AS through"))
        .filter("through")
    )
    pruned_edges = materialize(
        lookup_join(
            add_reverse_edges(edges), non_leaf_vertices, "dst", "left_semi", hubs
        )
    )
    degrees = count_by(pruned_edges, ["src", "forward"], "fanout")
    vertices, search_edges = run_concurrently(
        edges.sparkSession,
        lambda: snapshot(get_vertices(edges)),
        lambda: snapshot(
            _with_fanout(pruned_edges, "dst", degrees, hubs).repartition("src", "dst")
        ),
    )
    if vertices.size < 3:
        return vertices.rows.withColumn("betweenness", lit(0.0))
    # A pair only counts as a sample for vertices other than its endpoints, so oversample to compensate.
    n_pairs = math.ceil(
        compute_sample_size(error, confidence) * vertices.size / (vertices.size - 2)
    )
    endpoints = _with_fanout(
        _sample_vertex_pairs(vertices.rows, vertices.size, n_pairs), "id", degrees, hubs
    )
    search = snapshot(
        endpoints.withColumns(
            {"paths": lit(1.0), "trail": array("id"), "met": lit(False)}
        )
    )
    meeting_dfs = []
    while search.size:
        previous_search = search
        meeting_df, search = run_concurrently(
            edges.sparkSession,
            partial(materialize, previous_search.rows.filter("met")),
            partial(_expand_frontiers, previous_search.rows, search_edges, hubs),
        )
        meeting_dfs.append(meeting_df)
        previous_search.discard()
    path_counts = count_by(
        _sample_intermediate_vertices(union_all(meeting_dfs)), ["id"], "passes"
    )
    # Expected number of sampled pairs that do not have a given vertex as an endpoint.
    effective_sample_size = n_pairs * (vertices.size - 2) / vertices.size
    estimate = least(zeroifnull("passes") / effective_sample_size, lit(1.0))
    return lookup_join(vertices.rows, path_counts, "id", "left").select(
        "id", estimate.alias("betweenness")
    )


def compute_sample_size(error: float, confidence: float) -> int:
    """Return the sample size that guarantees this accuracy by Hoeffding's inequality, regardless of graph size."""
    return math.ceil(math.log(2 / (1 - confidence)) / (2 * error**2))


def _with_fanout(
    df: DataFrame, vertex_col: str, degrees: DataFrame, hubs: HotKeys
) -> DataFrame:
    joined = lookup_join(
        df,
        degrees.withColumnRenamed("src", vertex_col),
        [vertex_col, "forward"],
        "left",
        hubs,
    )
    return joined.fillna(0, ["fanout"])


def _sample_vertex_pairs(
    vertices: DataFrame, n_vertices: int, n_pairs: int
) -> DataFrame:
    """Sample vertex pairs and return one row per endpoint of each ``pair``.

    Origins are chosen round-robin from a random pool, and each cycles through all other vertices in the pool.
    """
    pool_size = min(n_vertices, 4 * n_pairs)
    # Every partition sends its top rows to a single task, so first downsample to about twice the number needed.
    candidates = vertices.filter(uniform_draw("id") < 2 * pool_size / n_vertices)
    pool = top_n_with_index(
        candidates.select(xxhash64("id").alias("hash"), "id"),
        ["hash"],
        pool_size,
        "index",
    )
    pair = col("pair")
    origin = pair % pool_size
    offset = (floor(pair / pool_size) + pmod(xxhash64(origin), pool_size - 1)) % (
        pool_size - 1
    )
    endpoints = posexplode(array(origin, (origin + 1 + offset) % pool_size)).alias(
        "side", "index"
    )
    sampled_pairs = (
        vertices.sparkSession.range(n_pairs).toDF("pair").select("pair", endpoints)
    )
    return sampled_pairs.join(broadcast(pool), "index").selectExpr(
        "pair", "side = 0 AS forward", "id"
    )


def _choose_search_sides(search: DataFrame) -> DataFrame:
    """Decide which sides to expand next (``moves``) for each pair that has neither met nor exhausted a frontier.

    An expanding side first ``probes`` for edges between the two frontiers if there could be fewer of those than it
    would have to expand.
    """
    forward = col("forward")
    fanout = col("fanout")
    forward_fanout = F.sum(when(forward, fanout))
    backward_fanout = F.sum(when(~forward, fanout))
    fanout_budget = greatest(
        least(forward_fanout, backward_fanout), lit(_LOW_FANOUT_THRESHOLD)
    )
    probe_cost = count_if(forward & (fanout > 0)) * count_if(~forward & (fanout > 0))
    stack_args = "true, forward_moves, narrow AND forward_moves, false, backward_moves, narrow AND NOT forward_moves"
    return (
        search.groupBy("pair")
        .agg(
            (~bool_or("met") & (least(forward_fanout, backward_fanout) > 0)).alias(
                "open"
            ),
            (forward_fanout <= fanout_budget).alias("forward_moves"),
            (backward_fanout <= fanout_budget).alias("backward_moves"),
            (
                greatest(_PROBE_COST_RATIO * probe_cost, lit(_LOW_FANOUT_THRESHOLD))
                < fanout_budget
            ).alias("narrow"),
            fanout_budget.alias("affordable"),
        )
        .filter("open")
        .selectExpr(
            "pair", "affordable", f"stack(2, {stack_args}) AS (forward, moves, probes)"
        )
    )


def _get_active_frontier(frontier: DataFrame, sides: DataFrame) -> DataFrame:
    # There are at most two sides per pair, so they are always small enough to broadcast.
    active_frontier = frontier.join(broadcast(sides), ["pair", "forward"], "left_semi")
    return active_frontier.selectExpr("pair", "forward", "id AS src", "paths", "trail")


def _get_expansion_edges(
    search: DataFrame, sides: Snapshot, lanes: Snapshot, hubs: HotKeys
) -> DataFrame:
    """Join the active frontier vertices to their outgoing edges in ``lanes``.

    If a probe finds edges directly to the opposite frontier, only those are returned for that pair, ending its search.
    """
    frontier = search.filter("fanout > 0")
    expanding_sides = sides.rows.filter("moves")
    connecting_edges = []
    # Probing costs an extra join against all edges, so it is only worthwhile if it could save more rows than that.
    if sides.metrics["at_stake"] > lanes.size:
        targets = frontier.selectExpr("pair", "NOT forward AS forward", "id AS dst")
        targets = targets.join(
            broadcast(sides.rows.filter("probes")), ["pair", "forward"], "left_semi"
        )
        candidate_edges = materialize(
            _get_active_frontier(frontier, sides.rows.filter("probes")).join(
                targets, ["pair", "forward"]
            )
        )
        connecting_edges = [
            materialize(
                lookup_join(lanes.rows, candidate_edges, ["src", "dst", "forward"])
            )
        ]
        expanding_sides = expanding_sides.join(
            connecting_edges[0].select("pair").distinct(), "pair", "left_anti"
        )
    active_frontier = materialize_for_size_stats(
        _get_active_frontier(frontier, expanding_sides)
    )
    return union_all(
        [
            lookup_join(lanes.rows, active_frontier, ["src", "forward"], hot=hubs),
            *connecting_edges,
        ]
    )


def _expand_frontiers(search: DataFrame, lanes: Snapshot, hubs: HotKeys) -> Snapshot:
    """Advance all unfinished searches by one BFS step.

    A newly reached vertex extends the ``trail`` of one predecessor, sampled in proportion to its path count.
    """
    sides = snapshot(
        _choose_search_sides(search),
        at_stake=expr("coalesce(sum(if(probes, affordable, 0)), 0)"),
    )
    candidates = _get_expansion_edges(search, sides, lanes, hubs).select(
        "pair",
        "forward",
        col("dst").alias("id"),
        "paths",
        array_append("trail", col("dst")).alias("trail"),
        "fanout",
        weighted_draw(col("paths"), "pair", "src", "dst").alias("draw"),
    )
    visited = search.join(broadcast(sides.rows), ["pair", "forward"]).selectExpr(
        "pair",
        "forward",
        "id",
        "paths AS held_paths",
        "trail",
        "if(moves, 0, fanout) AS fanout",
        "-1D AS draw",
    )
    return snapshot(
        union_all([candidates, visited])
        .repartition("pair", "id")
        .groupBy("pair", "id", "forward")
        .agg(
            coalesce(F.max("held_paths"), F.sum("paths")).alias("paths"),
            min_by("trail", "draw").alias("trail"),
            min_by("fanout", "draw").alias("fanout"),
        )
        .withColumn("met", count("*").over(Window.partitionBy("pair", "id")) == 2)
    )


def _sample_intermediate_vertices(meeting_df: DataFrame) -> DataFrame:
    """Sample one shortest path per pair uniformly at random and return the ``id``s of its intermediate vertices.

    Every shortest path crosses exactly one meeting point at a given depth. One of those points is sampled in
    proportion to its path count.
    """
    forward, trail = col("forward"), col("trail")
    meeting_points = meeting_df.groupBy("pair", "id").agg(
        F.max(when(forward, trail)).alias("there"),
        F.max(when(~forward, trail)).alias("back"),
        product("paths").alias("paths"),
    )
    sort_key = struct(
        size("there") + size("back"),
        size("back"),
        weighted_draw(col("paths"), "pair", "id"),
    )
    intermediate_ids = expr(
        "array_except(array_union(there, back), array(there[0], back[0]))"
    )
    sampled_paths = meeting_points.groupBy("pair").agg(
        min_by(intermediate_ids, sort_key).alias("inner")
    )
    return sampled_paths.select(explode("inner").alias("id"))
