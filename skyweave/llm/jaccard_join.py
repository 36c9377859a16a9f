"""Find near-duplicate documents by the Jaccard similarity of their word n-grams (shingles).

MinHash LSH generates candidate pairs, BayesLSH-Lite (Satuluri and Parthasarathy, 2012) prunes them, and the rest are
verified with exact Jaccard similarity, so there are no false positives. With the default settings, the false negative
rate is about one in a million for pairs exactly at the threshold, and far lower for more similar pairs.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from skyweave.llm.linking import (
    assign_duplicate_groups,
    compute_digest,
    deduplicate_items,
    link_items,
)
from skyweave.llm.numerics import GOLDEN_RATIO_MULTIPLIER, splitmix64
from skyweave.llm.tasks import Columns, with_computed_columns
from skyweave.llm.texts import (
    NormalizedWords,
    to_list_array,
    sizes_to_bounds,
    owners,
    split_words,
)
from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import keep_first
from skyweave.operators.skew import HotKeys
from skyweave.storage.scratch import frees_scratch

_CACHED_PRODUCTS = 1 << 17
_MAX_INCIDENCE_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is one shingle.
    ``tolerance`` bounds the probability that a pair at the threshold shares no band. A pair is also pruned once its
    posterior probability of reaching the threshold falls below it, checked every ``hashes_per_test`` MinHash values.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 2e-7
    band_hashes: int = 5
    hashes_per_test: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``tolerance``."""
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-(self.threshold**self.band_hashes))
        )

    def band_keys(self, texts: pa.Array) -> Columns:
        """Compute the LSH ``buckets`` of each text: one key per band, or none if the text has no words."""
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        signatures = compute_minhashes(
            hashes, np.unique(offsets), self.bands * self.band_hashes
        )
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for minhashes in np.split(signatures, self.band_hashes):
            keys = splitmix64(keys * GOLDEN_RATIO_MULTIPLIER + minhashes)
        return {
            "buckets": to_list_array(
                keys.T.ravel().view(np.int64),
                sizes_to_bounds(np.diff(offsets) > 0) * self.bands,
            )
        }

    def links(
        self,
        texts: pa.Array,
        left: np.ndarray,
        right: np.ndarray,
        pair_mask: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidate pairs of ``left`` and ``right`` texts that meet the similarity threshold."""
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        signatures = compute_minhashes(hashes, offsets, self.bands * self.band_hashes)
        pair_mask = self.prune(signatures[:, left], signatures[:, right], pair_mask)
        rows = np.flatnonzero(pair_mask.any(axis=1))
        cols = np.flatnonzero(pair_mask.any(axis=0))
        if len(rows):
            pair_mask[np.ix_(rows, cols)] &= (
                compute_exact_jaccard(hashes, offsets, left[rows], right[cols])
                >= self.threshold
            )
        return pair_mask

    def prune(
        self, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Compare MinHash signatures incrementally and return ``pair_mask`` without the pairs unlikely to match."""
        pair_mask, match_counts = pair_mask.copy(), np.zeros(pair_mask.shape, np.int32)
        for start in range(0, len(left), self.hashes_per_test):
            end = min(start + self.hashes_per_test, len(left))
            rows = np.flatnonzero(pair_mask.any(axis=1))
            cols = np.flatnonzero(pair_mask.any(axis=0))
            matches = (
                left[start:end].take(rows, axis=1)[:, :, None]
                == right[start:end].take(cols, axis=1)[:, None]
            )
            match_counts[np.ix_(rows, cols)] += matches.sum(axis=0, dtype=np.uint16)
            pair_mask &= match_counts >= fewest_matches(
                end, self.threshold, self.tolerance
            )
        return pair_mask


def jaccard_join(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_links``, ``class_id`` and ``kept`` for every row of ``docs``.

    ``n_links`` counts the other rows that meet the Jaccard threshold with this row, including exact duplicates and
    repeated rows. ``class_id`` is the smallest id in the row's connected component, and ``kept`` is true when it equals
    ``doc_id``. A text that is null or has no words matches nothing. Rows with a null id are matched normally, but
    ``class_id`` is null only if every id in the cluster is. Other columns are ignored, and empty input returns no rows.
    """
    digests_df = docs.select(
        col("doc_id").alias("key"), compute_digest("text").alias("digest")
    )
    return assign_duplicate_groups(
        digests_df, _link_similar_texts(docs, similarity)
    ).toDF("doc_id", "n_links", "class_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep exactly one full row per ``jaccard_join`` cluster: one with the smallest id, even if ids are not unique.

    Rows without words are never treated as duplicates and are all kept.
    """
    duplicates_df = (
        _link_similar_texts(docs, similarity).filter("NOT leads").select("digest")
    )
    has_words = coalesce(col("text").rlike(r"\S"), lit(False))
    hashed_df = docs.filter(has_words).select(
        struct("*").alias("row"), compute_digest("text").alias("digest")
    )
    deduped_df = keep_first(
        hashed_df,
        ["digest"],
        [asc_nulls_last("row.doc_id"), xxhash64(col("row").cast("string"))],
    )
    return (
        deduped_df.join(duplicates_df, "digest", "left_anti")
        .select("row.*")
        .union(docs.filter(~has_words))
    )


@cache
def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of MinHash matches for which P(similarity >= threshold) is at least ``tolerance``.

    Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior, whose mass above t equals the
    CDF of Binomial(n + 1, t) at m.
    """
    trials, cdf = compared + 1, 0.0
    for matches in range(compared):
        log_prob = matches * math.log(threshold) + (trials - matches) * math.log1p(
            -threshold
        )
        cdf += math.exp(math.log(math.comb(trials, matches)) + log_prob)
        if cdf >= tolerance:
            return matches
    return compared


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``shingle_size``-word shingle, and the offsets of each text's hashes."""
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.first)
    # Zero-pad each text so that a short text still yields one shingle and no shingle spans two texts.
    padded = np.insert(_hash_words(words), np.repeat(words.first[1:], shingle_size), 0)
    hashes = padded
    for i in range(1, shingle_size):
        hashes = hashes[:-1] * GOLDEN_RATIO_MULTIPLIER + padded[i:]
    offsets = sizes_to_bounds(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    shifts = (
        words.first[:-1] + shingle_size * np.arange(len(word_counts)) - offsets[:-1]
    )
    return (
        splitmix64(
            hashes[np.arange(offsets[-1]) + np.repeat(shifts, np.diff(offsets))]
        ),
        offsets,
    )


def compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Compute a MinHash signature matrix with ``num_perm`` rows and one column per non-empty segment of ``hashes``."""
    multipliers = (
        splitmix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32)[
            :, None
        ]
        | 1
    )
    hashes32 = hashes.astype(np.uint32)
    chunk_size = 1 + _CACHED_PRODUCTS // (2 * len(hashes) + 1)
    chunks = (
        multipliers[start : start + chunk_size] * hashes32
        for start in range(0, num_perm, chunk_size)
    )
    return np.concatenate(
        [np.minimum.reduceat(chunk, offsets[:-1], axis=1) for chunk in chunks]
    )


def compute_exact_jaccard(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the pairwise Jaccard similarity of ``left`` and ``right`` texts by multiplying their incidence matrices."""
    shingle_sets = {
        i: _sorted_unique(hashes[offsets[i] : offsets[i + 1]])
        for i in {*left.tolist(), *right.tolist()}
    }
    sizes = np.array([len(shingle_sets.get(i, ())) for i in range(len(offsets) - 1)])
    shingles = np.concatenate([shingle_sets[i] for i in sorted(shingle_sets)])
    order = np.argsort(shingles)
    shingles = shingles[order]
    text_indices = owners(sizes_to_bounds(sizes))[order]
    # Only shingles that occur in more than one text need a column.
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    cols = np.cumsum(is_run_start[:-1][is_shared]) - 1
    text_indices = text_indices[is_shared]

    overlap = np.zeros((len(left), len(right)))
    num_cols = cols.max(initial=0) + 1
    width = _MAX_INCIDENCE_CELLS // len(sizes)
    for start in range(0, num_cols, width):
        chunk = slice(*np.searchsorted(cols, [start, start + width]))
        incidence = np.zeros((len(sizes), min(width, num_cols - start)), np.float32)
        incidence[text_indices[chunk], cols[chunk] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap / (sizes[left, None] + sizes[right] - overlap)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def _hash_words(words: NormalizedWords) -> np.ndarray:
    """Hash each word from the sum of its bytes, weighted by a pseudorandom multiplier for each position."""
    positions = np.arange(len(words.data)) - np.repeat(
        words.bounds[:-1], np.diff(words.bounds)
    )
    weights = (
        splitmix64(np.arange(1, positions.max(initial=0) + 2, dtype=np.uint64)) | 1
    )
    return splitmix64(
        np.add.reduceat(weights[positions] * words.data, words.bounds[:-1])
    )


@frees_scratch
def _link_similar_texts(docs: DataFrame, similarity: JaccardConfig) -> DataFrame:
    values_df = docs.select(
        col("doc_id").alias("key"),
        compute_digest("text").alias("digest"),
        col("text").alias("value"),
    )
    sized_df = values_df.withColumn("bytes", octet_length("value"))
    sketches_df = with_computed_columns(
        sized_df, "value", "buckets array<bigint>", similarity.band_keys
    )
    items_df = deduplicate_items(sketches_df.drop("value").filter("size(buckets) > 0"))
    exploded_df = items_df.select("id", explode("buckets").alias("bucket"))
    shared_buckets_df = (
        exploded_df.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    candidates_df = lookup_join(
        exploded_df, shared_buckets_df, "bucket", hot=HotKeys(exploded_df, "bucket")
    )
    return link_items(items_df, candidates_df, values_df.drop("key"), similarity.links)
