"""Find near-duplicate embeddings by cosine similarity, using binary codes to select candidates for exact comparison.

Vectors are quantized with RaBitQ (Gao and Long, 2024). A unit vector is randomly rotated and reduced to its signs, and
the inner product of the two is stored as a correction factor. Dividing by it makes the code's inner product with any
other vector an unbiased estimate with known variance. Only the codes are shuffled into locality-sensitive hashing (LSH)
cells; a full vector is shuffled only if the confidence bound of one of its pairs reaches the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from skyweave.llm import linking
from skyweave.llm.numerics import GOLDEN_RATIO_MULTIPLIER, splitmix64
from skyweave.llm.tasks import Columns, map_groups, map_partitions
from skyweave.llm.texts import to_list_array, buffers, from_buffers
from skyweave.operators.joins import lookup_join, materialize_for_size_stats
from skyweave.operators.skew import HotKeys
from skyweave.storage.scratch import frees_scratch, materialize

_MIN_CODE_BITS = 128
_QUANTIZATION_LEVELS = 15
_ENCODE_BATCH_SIZE = 1024
_CODE_SCHEMA = "id bigint, signs binary, factor double, levels binary, step double, size int, cells array<bigint>"


class QuantizedVectors(NamedTuple):
    """Quantized codes for a batch of rotated unit vectors."""

    signs: np.ndarray  # one bit per coordinate
    factor: np.ndarray  # inner product of the vector with its normalized sign vector
    levels: np.ndarray  # four bits per coordinate, stochastically rounded to avoid bias
    step: np.ndarray  # quantization step between adjacent levels


@dataclass(frozen=True)
class CosineConfig:
    """Similarity threshold and recall/cost settings for near-duplicate search.

    Random hyperplanes partition the space into cells of about ``cell_size`` vectors. Enough independent hash tables are
    used that a pair at the threshold shares no cell with probability at most ``miss_chance``, at any dataset size. A
    pair is compared exactly unless its estimate is more than ``deviations`` standard deviations below the threshold.
    """

    threshold: float = 0.9
    miss_chance: float = 1e-4
    deviations: float = 5.0
    cell_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")

    def layout(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of LSH tables and the number of hyperplanes per table."""
        n_planes = math.ceil(math.log2(max(n_vectors / self.cell_size, 2)))
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob)),
            n_planes,
        )

    def plausible(
        self, codes: QuantizedVectors, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose estimated cosine is at least the threshold minus the error margin."""
        factor = codes.factor[left]
        n_bits = 8 * codes.signs.shape[1]
        sign_variance = (1 - factor**2) * (1 - self.threshold**2) / (n_bits - 1)
        level_variance = codes.step[right].max(initial=0) ** 2 / 4
        lower_bound = (
            self.threshold
            - self.deviations * np.sqrt(sign_variance + level_variance) / factor
        )
        return (
            estimate_cosines(codes, left, right)
            >= lower_bound.astype(np.float32)[:, None]
        )

    def links(
        self,
        vectors: pa.Array,
        left: np.ndarray,
        right: np.ndarray,
        pair_mask: np.ndarray,
    ) -> np.ndarray:
        """Restrict ``pair_mask`` to the pairs whose double-precision cosine similarity reaches the threshold."""
        matrix = _to_scaled_matrix(vectors)
        squared_norms = np.einsum("ij,ij->i", matrix, matrix)
        cosines = (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(squared_norms[left, None] * squared_norms[right])
        )
        return pair_mask & (cosines >= self.threshold)


def find_embedding_duplicates(
    vectors_df: DataFrame, cosine: CosineConfig = CosineConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows at or above the threshold, including identical vectors and duplicate rows.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's id.
    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked; neither are vectors
    of different lengths. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input gives empty output.
    """
    embedding = col("embedding")
    keyed_df = vectors_df.select(
        col("vec_id").alias("key"),
        when(_is_finite_nonzero(embedding), linking.compute_digest(embedding)).alias(
            "digest"
        ),
        embedding.alias("value"),
    )
    linked_df = _link_similar_vectors(keyed_df.filter("digest IS NOT NULL"), cosine)
    return linking.assign_duplicate_groups(keyed_df, linked_df).toDF(
        "vec_id", "n_links", "component_id", "kept"
    )


def encode(unit_vectors: np.ndarray, seed: int) -> QuantizedVectors:
    """Quantize each row of a matrix of unit vectors."""
    rotated = unit_vectors @ _generate_rotation(unit_vectors.shape[1], seed)
    step = 2 * np.abs(rotated).max(axis=1) / _QUANTIZATION_LEVELS
    # Derive the dither from the coordinates so that a vector gets the same code in any batch.
    dither = (
        splitmix64(
            rotated.astype(np.float32).view(np.uint32).astype(np.uint64)
            + GOLDEN_RATIO_MULTIPLIER
        )
        / 2.0**64
    )
    levels = np.clip(
        rotated / step[:, None] + _QUANTIZATION_LEVELS / 2 + dither,
        0,
        _QUANTIZATION_LEVELS,
    ).astype(np.uint8)
    low_nibbles, high_nibbles = np.split(levels, 2, axis=1)
    factor = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return QuantizedVectors(
        np.packbits(rotated > 0, axis=1), factor, low_nibbles | high_nibbles << 4, step
    )


def estimate_cosines(
    codes: QuantizedVectors, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute unbiased cosine estimates from the signs of the ``left`` vectors and the levels of the ``right`` ones."""
    signs = np.unpackbits(codes.signs[left], axis=1) * np.float32(2) - 1
    signs /= codes.factor[left, None] * math.sqrt(signs.shape[1])
    levels = np.hstack(
        [codes.levels[right] & 15, codes.levels[right] >> 4]
    ) - np.float32(_QUANTIZATION_LEVELS / 2)
    levels *= codes.step[right, None]
    return signs @ levels.T


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so its norm cannot overflow or underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=4)
def _generate_rotation(size: int, seed: int) -> np.ndarray:
    """Generate a uniformly random isometry into a space whose dimension is a multiple of 64."""
    n_bits = max(_MIN_CODE_BITS, -(-size // 64) * 64)
    q, r = np.linalg.qr(
        np.random.default_rng([seed, size]).standard_normal((n_bits, size))
    )
    return (q * np.sign(np.diag(r))).T


@frees_scratch
def _link_similar_vectors(rows: DataFrame, cosine: CosineConfig) -> DataFrame:
    items_df = linking.deduplicate_items(rows.withColumn("bytes", 8 * F.size("value")))
    return linking.link_items(
        items_df,
        _build_candidate_buckets(items_df, cosine),
        items_df.select("digest", "value"),
        cosine.links,
    )


def _build_candidate_buckets(items_df: DataFrame, cosine: CosineConfig) -> DataFrame:
    """Return ``id`` and ``bucket`` rows such that any two items that may reach the threshold share a bucket."""
    encoder = partial(_encode_batches, *cosine.layout(items_df.count()), cosine.seed)
    codes_df = materialize(
        map_partitions(items_df.select("id", "value"), _CODE_SCHEMA, encoder)
    )
    entries_df = codes_df.withColumn("cell", explode("cells")).drop("cells")
    block_counts_df = entries_df.groupBy("cell").agg(
        ceil(F.count("*") / linking.BLOCK_ITEMS).alias("blocks")
    )
    entries_df = lookup_join(
        entries_df,
        materialize_for_size_stats(block_counts_df.filter("blocks > 1")),
        "cell",
        "left",
        HotKeys(entries_df, "cell"),
    )
    n_blocks = coalesce("blocks", lit(1))
    own_block = pmod(xxhash64("id"), n_blocks)
    tile_assignments = transform(
        sequence(lit(0), n_blocks - 1),
        lambda other_block: linking.assign_tile(own_block, other_block),
    )
    tiles_df = entries_df.select(
        "id", *QuantizedVectors._fields, "size", "cell", inline(tile_assignments)
    )
    find_candidates = partial(_find_tile_candidates, cosine)
    return map_groups(
        tiles_df, ["size", "cell", "tile"], "id bigint, bucket bigint", find_candidates
    ).distinct()


def _encode_batches(
    ways: int, planes: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    chunks = (
        batch.slice(offset, _ENCODE_BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _ENCODE_BATCH_SIZE)
    )
    for chunk in chunks:
        sizes = chunk["value"].value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            same_size_rows = chunk.filter(sizes == size)
            matrix = _to_scaled_matrix(same_size_rows["value"])
            codes = encode(matrix / np.linalg.norm(matrix, axis=1, keepdims=True), seed)
            hash_bits = (
                matrix @ _generate_hyperplanes(size, ways * planes, seed) > 0
            ).reshape(-1, ways, planes)
            cells = hash_bits @ (1 << np.arange(planes)) + (np.arange(ways) << planes)
            yield {
                **codes._replace(
                    signs=_to_binary_array(codes.signs),
                    levels=_to_binary_array(codes.levels),
                )._asdict(),
                "id": same_size_rows["id"],
                "size": sizes[sizes == size],
                "cells": to_list_array(
                    cells.ravel(), ways * np.arange(len(same_size_rows) + 1)
                ),
            }


@lru_cache(maxsize=4)
def _generate_hyperplanes(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size, count]).standard_normal((size, count))


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return from_buffers(
        matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1), pa.large_binary()
    )


def _find_tile_candidates(cosine: CosineConfig, tile: pa.Table) -> Columns:
    """Return the tile's items that have a candidate match, bucketed by the smallest id in their connected component."""
    tile = tile.sort_by("id")
    signs, levels = (
        buffers(tile[name].combine_chunks())[0].reshape(len(tile), -1)
        for name in ("signs", "levels")
    )
    codes = QuantizedVectors(
        signs, tile["factor"].to_numpy(), levels, tile["step"].to_numpy()
    )
    left, right, pair_mask = linking.split_tile(tile)
    rows, columns = np.nonzero(pair_mask & cosine.plausible(codes, left, right))
    ids = tile["id"].to_numpy()
    roots = linking.find_connected_components(len(tile), left[rows], right[columns])
    has_candidate = np.bincount(roots)[roots] > 1
    return {"id": ids[has_candidate], "bucket": ids[roots[has_candidate]]}
