"""Bin-pack tokenised documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Packing uses the sum-of-squares algorithm (Csirik et al., 2006). It keeps open sequences evenly distributed over the
possible gap sizes (remaining capacity), so nearly every later piece finds a gap that it fills.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyweave.llm.tasks import Columns, map_groups, with_computed_columns
from skyweave.llm.texts import to_list_array, sizes_to_bounds, from_buffers, owners
from skyweave.llm.tokenizing import (
    TOKEN_DTYPE,
    TOKENIZER_CHUNK_BYTES,
    broadcast_encoder,
)
from skyweave.operators.joins import lookup_join, materialize_for_size_stats
from skyweave.storage.scratch import snapshot

DEFAULT_CAPACITY = 4096

_NO_SEQUENCE = 1 << 30
_MANY_REPEATS = 1000


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, which holds little-endian uint32 token ids. Every
    piece except a document's last is full. A null or empty text gives one piece containing only ``end_id``. Duplicate
    rows and null ids are processed normally, and extra columns are ignored.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_into_pieces(texts: pa.Array) -> Columns:
        token_ids, token_bounds = encode(texts)
        piece_bounds = sizes_to_bounds(-(-np.diff(token_bounds) // capacity))
        doc_indices = owners(piece_bounds)
        starts = token_bounds[doc_indices] + capacity * (
            np.arange(len(doc_indices)) - piece_bounds[doc_indices]
        )
        pieces = from_buffers(
            token_ids,
            TOKEN_DTYPE.itemsize * np.append(starts, len(token_ids)),
            pa.large_binary(),
        )
        return {"pieces": to_list_array(pieces, piece_bounds)}

    texts_df = docs.select("doc_id", "text")
    tokenized_df = with_computed_columns(
        texts_df,
        "text",
        "pieces array<binary>",
        split_into_pieces,
        TOKENIZER_CHUNK_BYTES,
    )
    return tokenized_df.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {capacity} AS start",
        f"length(ids) DIV {TOKEN_DTYPE.itemsize} AS length",
        "ids",
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = DEFAULT_CAPACITY, pool_size: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``. ``length`` must be from 1 to ``capacity``.

    Pieces are hash-partitioned into pools of about ``pool_size``, so each pool has the corpus's length distribution.
    Pools are packed independently, using lengths rather than full rows. Ties in length are broken by row hash, so the
    result does not depend on input partitioning. Duplicate rows are placed separately. Empty input gives empty output.
    """
    rows_df = pieces_df.drop("sequence_id", "offset").select(struct("*").alias("row"))
    materialized = snapshot(
        rows_df.select(
            "row",
            xxhash64("row").alias("hash"),
            monotonically_increasing_id().alias("id"),
        )
    )
    pools = max(1, math.ceil(materialized.size / pool_size))
    # Heavily duplicated rows are interchangeable, so partition them by row id to avoid skewing one pool.
    hot_hashes_df = materialize_for_size_stats(
        materialized.rows.groupBy("hash").count().filter(col("count") > _MANY_REPEATS)
    )
    partition_key = when(isnull("count"), col("hash")).otherwise(xxhash64("id"))
    lengths_df = lookup_join(
        materialized.rows.select("id", "hash", "row.length"),
        hot_hashes_df,
        "hash",
        "left",
    )
    pooled_df = lengths_df.select(
        "id", "hash", "length", pmod(partition_key, lit(pools)).alias("pool")
    )
    schema = "id bigint, sequence_id bigint, offset bigint"
    assignments_df = map_groups(
        pooled_df, ["pool"], schema, partial(_pack_pool, capacity, pools)
    )
    return materialized.rows.join(assignments_df, "id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        token_ids,
        expr("parts.doc_id AS doc_ids"),
        expr("parts.offset AS offsets"),
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack ``lengths`` in order and return the sequence id and offset of each.

    Let N(g) be the number of open sequences with a gap of g. Each length is placed to minimise the sum of squares of
    N(g), with ties broken by the smallest remaining gap. The standard algorithm would open sequences that never get
    filled, so once the lower bound on the number of sequences is reached, a new one is opened only if no other has room.
    """
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Only lengths from 1 to {capacity} can be packed.")
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares from removing or adding a sequence at each gap. New and full sequences do not count.
    remove_cost = np.full(capacity + 1, _NO_SEQUENCE, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity] = add_cost[0] = 0
    sequence_ids = []
    offsets = []
    n_opened = 0
    min_sequences = math.ceil(sum(lengths) / capacity)
    for length in lengths:
        if n_opened == min_sequences:
            remove_cost[capacity] = _NO_SEQUENCE // 2
        remaining_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        gap = remaining_gap + length
        sequence_ids.append(
            n_opened if gap == capacity else sequences_by_gap[gap].pop()
        )
        offsets.append(capacity - gap)
        n_opened += gap == capacity
        sequences_by_gap[remaining_gap].append(sequence_ids[-1])
        for changed_gap in (gap, remaining_gap):
            if 0 < changed_gap < capacity:
                count = len(sequences_by_gap[changed_gap])
                remove_cost[changed_gap], add_cost[changed_gap] = (
                    1 - 2 * count if count else _NO_SEQUENCE
                ), 2 * count + 1
    return sequence_ids, offsets


def _pack_pool(capacity: int, pools: int, pool: pa.Table) -> Columns:
    pool = pool.sort_by(
        [("length", "descending"), ("hash", "ascending"), ("id", "ascending")]
    )
    sequence_ids, offsets = pack_by_sum_of_squares(pool["length"].to_pylist(), capacity)
    return {
        "id": pool["id"],
        "sequence_id": np.array(sequence_ids) * pools + pool["pool"].to_numpy(),
        "offset": offsets,
    }
