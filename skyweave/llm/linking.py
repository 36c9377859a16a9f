"""Compute exact link counts and duplicate groups from candidate buckets, without materializing candidate pairs.

Identical values are first deduplicated into one item. Each item's anchor is the smallest item it shares a bucket with,
so near duplicates usually have the same anchor. Each anchor's items are partitioned into blocks of bounded size, and a
tile is a pair of blocks to compare. An item is replicated to one tile per block of every anchor found in its buckets,
so two items with a common bucket are compared in exactly one tile, however many buckets they share. Each tile emits one
row per linked item, and a very large group of near duplicates is spread over many tiles of bounded size.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    format_string,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from skyweave.graph.components import connected_components
from skyweave.llm.tasks import Columns, map_groups
from skyweave.operators.joins import lookup_join
from skyweave.operators.skew import HotKeys
from skyweave.storage.scratch import materialize

BLOCK_ITEMS = 1024
_BLOCK_BYTES = 2 << 20

# Takes a tile's values, its left and right row indices, and a mask of candidate pairs. Returns a mask of matching pairs.
Comparator = Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def compute_digest(value: Column | str) -> Column:
    """Hash a value to a 128-bit binary shuffle key. Joining on a struct would require a cast and so an extra shuffle."""
    return unhex(format_string("%016x%016x", xxhash64(value), xxhash64(lit(1), value)))


def deduplicate_items(df: DataFrame) -> DataFrame:
    """Materialize one row per ``digest`` with a new ``id``, a ``copies`` count, the minimum ``key`` and other columns."""
    other_aggs = [
        first(name).alias(name) for name in df.columns if name not in ("digest", "key")
    ]
    items_df = df.groupBy("digest").agg(
        count("*").alias("copies"), F.min("key").alias("key"), *other_aggs
    )
    return materialize(items_df.withColumn("id", monotonically_increasing_id()))


def link_items(
    items: DataFrame, buckets: DataFrame, values: DataFrame, compare: Comparator
) -> DataFrame:
    """Return ``digest``, ``n_links``, ``group`` and ``leads`` for each item that has an exact duplicate or a link.

    ``items`` comes from ``deduplicate_items`` and must have a ``bytes`` size column. ``buckets`` has ``id`` and ``bucket``
    columns, and ``values`` has at least one row of ``digest`` and ``value`` per item. ``n_links`` counts input rows, not
    items. ``group`` is the smallest key in the group, and ``leads`` marks the group's single representative item.
    """
    items = items.select("id", "digest", "key", "copies", "bytes")
    tiles_df = values.dropDuplicates(["digest"]).join(
        _assign_items_to_tiles(items, materialize(buckets)), "digest"
    )
    tiles_df = tiles_df.select("id", "copies", "value", inline("tiles"))
    schema = "id bigint, root bigint, links bigint"
    tile_links_df = materialize(
        map_groups(tiles_df, ["tile"], schema, partial(_link_tile, compare))
    )
    components_df = connected_components(
        tile_links_df.selectExpr("id AS src", "root AS dst")
    )
    linked_df = materialize(
        items.join(
            tile_links_df.groupBy("id")
            .agg(F.sum("links").alias("links"))
            .join(components_df, "id"),
            "id",
            "left",
        )
        .selectExpr(
            "digest",
            "key",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(label, id) AS label",
        )
        .filter("n_links > 0")
    )
    leaders_df = linked_df.groupBy("label").agg(
        F.min(struct(isnull("key"), "key", "digest")).alias("leader")
    )
    with_leader_df = lookup_join(
        linked_df, leaders_df, "label", hot=HotKeys(linked_df, "label")
    )
    return with_leader_df.selectExpr(
        "digest", "n_links", "leader.key AS group", "digest = leader.digest AS leads"
    )


def assign_duplicate_groups(df: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Join ``df`` to ``link_items`` output on ``digest`` and return ``key``, ``n_links``, ``group`` and ``kept`` per row."""
    df = materialize(df.select("key", "digest"))
    group = coalesce("group", "key")
    return lookup_join(df, linked_df, "digest", "left", HotKeys(df, "digest")).select(
        "key",
        coalesce("n_links", lit(0)).alias("n_links"),
        group.alias("group"),
        group.eqNullSafe(col("key")).alias("kept"),
    )


def assign_tile(block: Column, other: Column) -> Column:
    """Return the ``tile`` key of two blocks and the ``side`` of ``block`` in it: -1 (left), 1 (right) or 0 (both)."""
    tile = struct(
        least(block, other).alias("low"), greatest(block, other).alias("high")
    )
    return struct(
        tile.alias("tile"),
        when(block < other, -1).when(block > other, 1).otherwise(0).alias("side"),
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask that selects each pair exactly once."""
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    return left, right, (left[:, None] < right) | side.any()


def find_connected_components(
    size: int, src: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Label each of ``size`` vertices with the smallest vertex in its component, given edges from ``src`` to ``other``."""
    labels = np.arange(size)
    while len(src):
        np.minimum.at(labels, np.maximum(src, other), np.minimum(src, other))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        is_unmerged = labels[src] != labels[other]
        src = labels[src[is_unmerged]]
        other = labels[other[is_unmerged]]
    return labels


def _assign_items_to_tiles(items: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return each bucketed item with the array of ``tiles`` it must be replicated to."""
    hot_buckets = HotKeys(buckets, "bucket")
    min_ids_df = buckets.groupBy("bucket").agg(F.min("id").alias("first"))
    anchors_df = (
        lookup_join(buckets, min_ids_df, "bucket", hot=hot_buckets)
        .groupBy("id")
        .agg(F.min("first").alias("anchor"))
    )
    anchored_df = materialize(items.join(anchors_df, "id"))
    block_fraction = least(
        greatest(col("bytes") / _BLOCK_BYTES, lit(1 / BLOCK_ITEMS)), lit(1)
    )
    block_counts_df = anchored_df.groupBy("anchor").agg(
        ceil(F.sum(block_fraction)).alias("blocks")
    )
    members_df = materialize(
        lookup_join(
            anchored_df, block_counts_df, "anchor", hot=HotKeys(anchored_df, "anchor")
        )
    )

    bucket_anchors_df = (
        buckets.join(members_df, "id").select("bucket", "anchor", "blocks").distinct()
    )
    candidate_anchors_df = (
        lookup_join(buckets, bucket_anchors_df, "bucket", hot=hot_buckets)
        .drop("bucket")
        .distinct()
    )
    blocks = expr(
        "transform(sequence(0, blocks - 1), block -> named_struct('anchor', anchor, 'block', block))"
    )
    candidate_blocks_df = candidate_anchors_df.groupBy("id").agg(
        flatten(collect_list(blocks)).alias("others")
    )
    item_block = struct("anchor", pmod(xxhash64("id"), "blocks").alias("block"))
    tiles = transform("others", lambda other: assign_tile(item_block, other))
    return members_df.join(candidate_blocks_df, "id").select(
        "digest", "id", "copies", tiles.alias("tiles")
    )


def _link_tile(compare: Comparator, tile: pa.Table) -> Columns:
    """Compare a tile's pairs and return each linked item's id, local component root and number of linked input rows."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right, pair_mask = split_tile(tile)
    rows, cols = np.nonzero(
        compare(tile["value"].combine_chunks(), left, right, pair_mask)
        if pair_mask.any()
        else pair_mask
    )
    src, dst = left[rows], right[cols]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, src, copies[dst])
    np.add.at(links, dst, copies[src])
    is_linked = links > 0
    return {
        "id": ids[is_linked],
        "root": ids[find_connected_components(len(ids), src, dst)[is_linked]],
        "links": links[is_linked],
    }
