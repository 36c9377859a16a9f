"""Exact spatial joins on a sphere, implemented as equi-joins on grid cells.

Inputs have an id column, and ``latitude`` and ``longitude`` as doubles. The grid divides the unit sphere's bounding
cube, so it has no discontinuity at the antimeridian and no singularity at the poles.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from skyweave.functions.geo import EARTH_RADIUS_KM, km_to, unit_vector
from skyweave.operators.joins import fan_out_join, prefix_columns, is_small, lookup_join
from skyweave.operators.rows import keep_first
from skyweave.operators.skew import HotKeys
from skyweave.storage.scratch import frees_scratch, materialize, snapshot

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ("latitude", "longitude")
# Added to every bound so that floating-point error cannot exclude a true match. Equivalent to about 6 mm.
_DISTANCE_TOLERANCE = 1e-9

# Spatial index: each level splits a cell into four along each axis, down to cells of about 12 m.
_LEVELS = 10
_LEVEL_BITS = 2
_AXIS_BITS = _LEVELS * _LEVEL_BITS
_MAX_SITES_PER_LEAF = 128
# Level n has at most 64 ** n cells regardless of the data, so the first three levels can always be broadcast.
_BROADCAST_LEVELS = 3


def find_pairs_within_radius(
    points: DataFrame, id_column: str, keys: list[str], radius_km: float
) -> DataFrame:
    """Return pairs of points with equal ``keys`` that are at most ``radius_km`` apart.

    Each row has the smaller id, ``other_<id>`` and ``distance_km``. A point is joined only to the cells that its
    radius overlaps, so a skewed key is partitioned by location, and a dense cell is split further into blocks.
    """
    chord_radius = (
        2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
        + _DISTANCE_TOLERANCE
    )
    other_id = f"other_{id_column}"

    def cell_index(axis: str, offset: float = 0.0) -> Column:
        return floor((col(axis) + offset) / (4 * chord_radius))

    probes = vectors = points.withColumns(unit_vector())
    for axis in _AXES:
        probes = probes.withColumn(
            axis,
            explode(
                sequence(
                    cell_index(axis, -chord_radius), cell_index(axis, chord_radius)
                )
            ),
        )
    candidates = vectors.withColumns(
        {axis: cell_index(axis) for axis in _AXES}
    ).withColumnsRenamed(
        {column: f"other_{column}" for column in (id_column, *_COORDINATE_COLUMNS)}
    )
    return (
        fan_out_join(probes, candidates, [*_AXES, *keys], spread_by=[id_column])
        .filter(col(id_column) < col(other_id))
        .select(id_column, other_id, km_to("other").alias("distance_km"))
        .filter(col("distance_km") <= radius_km)
    )


@frees_scratch
def nearest_point(points: DataFrame, targets: DataFrame, id_column: str) -> DataFrame:
    """Return each point's id with the ``nearest_<id>`` and ``distance_km`` of its nearest target.

    Ties go to the smallest id. If there are no targets, both columns are null.

    This is a branch-and-bound search over nested grid cells, each with a bounding sphere around its targets. A point
    takes its initial upper bound from the cells that contain it and descends only into cells that could hold a closer
    target, so only the near side of a dense cluster is searched.
    """
    nearest_id = f"nearest_{id_column}"
    sites = materialize(
        _with_grid_code(
            targets.groupBy(*_COORDINATE_COLUMNS).agg(F.min(id_column).alias(id_column))
        )
    )
    tree = snapshot(
        _summarise_cells(sites),
        crowded=F.max(when(col("sites") > _MAX_SITES_PER_LEAF, col("level"))),
    )
    depth = min((tree.metrics["crowded"] or 0) + 1, _LEVELS)

    point_cells = _explode_cell_levels(
        _with_grid_code(points.select(id_column, *_COORDINATE_COLUMNS))
    ).drop("code", "entry")
    frontier = _start_search(point_cells, tree.rows)
    for level in range(1, depth + 1):
        frontier = _search_level(frontier, id_column, tree.rows, level)
    leaves = prefix_columns(sites, "nearest").withColumn(
        "entry", _cell_at(depth, "nearest_code")
    )
    candidates = _join_cell_contents(frontier, leaves).select(
        id_column, nearest_id, km_to("nearest").alias("distance_km")
    )
    return points.select(id_column).join(
        keep_first(candidates, [id_column], ["distance_km", nearest_id]),
        id_column,
        "left",
    )


def _pack_grid_code(*indexes: int) -> int:
    return sum(
        index << (_AXIS_BITS * position) for position, index in enumerate(indexes)
    )


def _level_mask(level: int) -> int:
    """Return the bitmask that extracts the cell at ``level`` from a grid code."""
    axis_mask = (1 << _AXIS_BITS) - (1 << (_AXIS_BITS - level * _LEVEL_BITS))
    return _pack_grid_code(axis_mask, axis_mask, axis_mask)


def _cell_at(level: int, code_column: str) -> Column:
    return col(code_column).bitwiseAND(_level_mask(level))


def _with_grid_code(points: DataFrame) -> DataFrame:
    """Add the unit vector and ``code``, which packs its three indexes in the finest grid into one integer."""
    grid_size = 1 << _AXIS_BITS
    x, y, z = (
        least(floor((col(axis) + 1) * (grid_size // 2)), lit(grid_size - 1))
        for axis in _AXES
    )
    return points.withColumns(unit_vector()).withColumn(
        "code", x + grid_size * (y + grid_size * z)
    )


def _explode_cell_levels(points: DataFrame) -> DataFrame:
    """Return one row per point and ``level``, with its ``cell`` and ``entry`` (the parent cell, or itself at level 1)."""
    masks = lit([_level_mask(max(level, 1)) for level in range(_LEVELS + 1)])
    level, code = col("level"), col("code")
    return points.withColumn(
        "level", explode(sequence(lit(1), lit(_LEVELS)))
    ).withColumns(
        {
            "cell": code.bitwiseAND(masks[level]),
            "entry": code.bitwiseAND(masks[level - 1]),
        }
    )


def _summarise_cells(sites: DataFrame) -> DataFrame:
    """Return each non-empty cell with its ``sites`` count and the centre and ``radius`` of their bounding sphere."""
    diagonal = _length(*(F.max(axis) - F.min(axis) for axis in _AXES))
    return (
        _explode_cell_levels(sites)
        .groupBy("level", "entry", "cell")
        .agg(
            count("*").alias("sites"),
            *(
                ((F.min(axis) + F.max(axis)) / 2).alias(f"centre_{axis}")
                for axis in _AXES
            ),
            (diagonal / 2 + _DISTANCE_TOLERANCE).alias("radius"),
        )
    )


def _length(x: Column, y: Column, z: Column) -> Column:
    return sqrt(x * x + y * y + z * z)


def _with_distance_bounds(pairs: DataFrame) -> DataFrame:
    """For each point-cell pair, add lower and upper bounds on the Euclidean distance to any site in the cell."""
    return pairs.selectExpr(
        "*",
        "sqrt(pow(x - centre_x, 2) + pow(y - centre_y, 2) + pow(z - centre_z, 2)) AS to_centre",
        "to_centre - radius AS least_reach",
        "to_centre + radius AS greatest_reach",
    )


def _start_search(point_cells: DataFrame, tree: DataFrame) -> DataFrame:
    """Pair each point with every top-level cell, and add an upper ``bound`` on the distance to its nearest site."""
    corners = range(0, 1 << _AXIS_BITS, 1 << (_AXIS_BITS - _LEVEL_BITS))
    top_cells = ", ".join(
        f"{_pack_grid_code(*corner)}L" for corner in product(corners, repeat=len(_AXES))
    )
    return (
        _with_distance_bounds(
            lookup_join(
                point_cells,
                tree,
                ["cell", "level"],
                "left",
                HotKeys(point_cells, "cell"),
            )
        )
        .groupBy(*point_cells.drop("cell", "level").columns)
        .agg(coalesce(F.min("greatest_reach"), lit(math.inf)).alias("bound"))
        .withColumn("entry", expr(f"explode(array({top_cells}))"))
    )


def _join_cell_contents(frontier: DataFrame, contents: DataFrame) -> DataFrame:
    """Join each frontier row to the contents of its ``entry`` cell.

    Distant points can probe the same cell, so hot keys are detected from the probe side.
    """
    probes = frontier if is_small(contents) else materialize(frontier)
    return lookup_join(probes, contents, "entry", hot=HotKeys(probes, "entry"))


def _search_level(
    frontier: DataFrame, id_column: str, tree: DataFrame, level: int
) -> DataFrame:
    """Expand the frontier to the cells at ``level``, tighten each point's bound and prune the cells beyond it."""
    cells = tree.filter(col("level") == level)
    expanded = (
        frontier.join(broadcast(cells), "entry")
        if level <= _BROADCAST_LEVELS
        else _join_cell_contents(frontier, cells)
    )
    tightest_bound = least(
        "bound", F.min("greatest_reach").over(Window.partitionBy(id_column))
    )
    return (
        _with_distance_bounds(expanded)
        .filter("least_reach <= bound")
        .withColumns({"bound": tightest_bound, "entry": col("cell")})
        .filter("least_reach <= bound")
        .selectExpr(*frontier.columns)
    )
