"""Document-level language identification using sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed 1- to 4-grams within words. The model is trained with FTRL-Proximal (McMahan et
al., 2013) under L1 and L2 regularization, and calibrated by temperature scaling on a holdout set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, isnotnull, lit, row_number, size

from skyweave.llm.corpus import draw
from skyweave.llm.numerics import softmax
from skyweave.llm.tasks import (
    Columns,
    map_texts,
    broadcast_model,
    with_computed_columns,
)
from skyweave.llm.texts import (
    SPACE,
    to_list_array,
    to_code_points,
    normalize_letters,
    owners,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
# Feature 0 collects the n-grams that are not within a word. It is present in every text and has zero weight.
_PADDING = 0
# Training examples pack each feature index into 32 bits with the square root of its value, quantized to this many levels.
_VALUE_LEVELS = (1 << (31 - _FEATURE_BITS)) - 1
_CHUNK_BYTES = 1 << 17
_NGRAMS_PER_EXAMPLE = 1000
_CALIBRATION_INTERVAL = 8
_TEMPERATURES = np.geomspace(0.05, 5, 100)


class SparseRows(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters: the learning rate (alpha), its damping (beta) and the elastic-net penalties."""

    rate: float = 0.5
    damping: float = 0.02
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def weights(self, linear: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Compute the weights that minimize the cumulative linearized loss plus penalties. Most are exactly zero."""
        thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return thresholded / (
            (self.damping + np.sqrt(squared_grads)) / self.rate + self.l2
        )

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, num_classes: int
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix with one update per example per epoch."""
        # The accumulators called z and n in the FTRL-Proximal paper.
        linear, squared_grads = np.zeros((2, _NUM_FEATURES, num_classes), np.float32)
        rng = np.random.default_rng(0)
        for i in np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.epochs)]
        ):
            _, features, values = _unpack_example(examples[i])
            z = linear.take(features, axis=0)
            n = squared_grads.take(features, axis=0)
            weights = self.weights(z, n)
            errors = softmax(values @ weights)
            errors[labels[i]] -= 1
            gradient = np.outer(values, errors)
            squared_grads[features] = new_n = n + gradient**2
            linear[features] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.rate * weights
            )
        return self.weights(linear, squared_grads)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model. Its size depends only on the number of languages."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, tf_idf: SparseRows) -> np.ndarray:
        """Compute the uncalibrated score of each language for each TF-IDF row."""
        return np.add.reduceat(
            self.weights.take(tf_idf.features, axis=0) * tf_idf.values[:, None],
            tf_idf.bounds[:-1],
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language (``lang_pred``) and its probability (``score``) for each text."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        counts = count_ngrams(texts)
        probs = softmax(
            self.logits(compute_tf_idf(counts, self.idf)).astype(float)
            / self.temperature
        )
        has_letter = np.diff(counts.bounds) > 1
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        return {"lang_pred": predictions, "score": probs.max(axis=1) * has_letter}


def fit_identifier(
    labelled_df: DataFrame, max_examples: int = 6000, ftrl: FtrlConfig = FtrlConfig()
) -> LanguageIdentifier:
    """Train a language identifier on the rows with a non-null ``lang`` and a ``text`` that contains a letter.

    Document frequencies are computed over all of these rows. The weights are fitted on a stratified sample of at most
    ``max_examples`` full texts, with an equal quota per language. Sampling for a language stops early once its per-text
    distinct n-gram counts add up to 1,000 times the quota.
    """
    labelled_df = labelled_df.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(max_examples + 1).collect())
    )
    if len(lang_counts) > max_examples:
        raise ValueError(
            f"There are more languages than the {max_examples} examples allowed."
        )
    languages = list(lang_counts)
    idf = _compute_idf(labelled_df)
    if not languages:
        return LanguageIdentifier([], idf, np.zeros((_NUM_FEATURES, 0), np.float32))

    examples, example_langs = _sample_examples(
        labelled_df, lang_counts, max_examples // len(lang_counts), idf
    )
    labels = np.array([languages.index(lang) for lang in example_langs])
    rank = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = rank % _CALIBRATION_INTERVAL == _CALIBRATION_INTERVAL - 1
    weights = ftrl.fit(
        [examples[i] for i in np.flatnonzero(~is_holdout)],
        labels[~is_holdout],
        len(languages),
    )
    uncalibrated = LanguageIdentifier(languages, idf, weights)
    if not is_holdout.any():
        return uncalibrated
    logits = np.concatenate(
        [
            uncalibrated.logits(_unpack_example(examples[i]))
            for i in np.flatnonzero(is_holdout)
        ]
    )
    return LanguageIdentifier(
        languages, idf, weights, fit_temperature(logits, labels[is_holdout])
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, using only each row's full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties go
    to the language that sorts first. Duplicate rows are kept.
    """
    broadcast = broadcast_model(docs, identifier)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs, "text", schema, lambda texts: broadcast.value.predict(texts), _CHUNK_BYTES
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count each text's hashed character n-grams, taken from lowercased words padded with a space on each side."""
    code_points, offsets = to_code_points(texts)
    letters = normalize_letters(code_points)
    is_letter = letters != SPACE
    row_prefixes = owners(offsets).astype(np.uint32) << _FEATURE_BITS
    in_word_masks = [is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]]
    while len(in_word_masks) < _MAX_NGRAM_LENGTH:
        in_word_masks.append(in_word_masks[-1][:-1] & in_word_masks[-1][1:])
    keys = []
    hashes = np.ones(len(letters) + 1, np.uint32)
    for i, in_word in enumerate(in_word_masks):
        hashes = ((hashes ^ hashes >> 15)[:-1] + letters[i:]) * np.uint32(0x9E3779B1)
        keys.append(
            row_prefixes[: len(hashes)]
            | np.maximum(hashes >> (32 - _FEATURE_BITS), 1) * in_word
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    unique_keys = keys[run_starts]
    offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
    return SparseRows(
        offsets, (unique_keys & (_NUM_FEATURES - 1)).astype(np.int32), counts
    )


def compute_tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF with sublinear term frequency scaling and L2-normalized rows."""
    values = (1 + np.log(counts.values)) * idf.take(counts.features)
    norms = np.maximum(np.sqrt(np.add.reduceat(values**2, counts.bounds[:-1])), 1e-9)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss. Label smoothing assumes one unseen error so it cannot go to zero."""
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        )

    return float(min(_TEMPERATURES, key=log_loss))


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(chunks: Iterator[pa.Array]) -> Iterator[Columns]:
        totals = np.zeros(_NUM_FEATURES, np.int64)
        for texts in chunks:
            np.add.at(totals, count_ngrams(texts).features, 1)
        yield {"feature": np.flatnonzero(totals), "texts": totals[totals > 0]}

    partial_counts_df = map_texts(
        docs, "feature bigint, texts bigint", count_doc_freqs, _CHUNK_BYTES
    )
    features, counts = (
        partial_counts_df.groupBy("feature").sum("texts").toArrow().columns
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[features.to_numpy()] = counts.to_numpy()
    idf = 1 + np.log((1 + doc_freqs[_PADDING]) / (1 + doc_freqs))
    idf[_PADDING] = 0
    return idf.astype(np.float32)


def _sample_examples(
    labelled_df: DataFrame, lang_counts: dict[str, int], quota: int, idf: np.ndarray
) -> tuple[list[np.ndarray], list[str]]:
    """Sample up to ``quota`` distinct texts per language. Return their packed features and languages, sorted by language."""

    def featurize(texts: pa.Array) -> Columns:
        tf_idf = compute_tf_idf(count_ngrams(texts), idf)
        quantized = np.rint(np.sqrt(tf_idf.values) * _VALUE_LEVELS).astype(np.int32)
        return {
            "features": to_list_array(
                quantized << _FEATURE_BITS | tf_idf.features, tf_idf.bounds
            )
        }

    lang_count = create_map(*(lit(x) for entry in lang_counts.items() for x in entry))[
        col("lang")
    ]
    candidates_df = (
        labelled_df.withColumn("lot", draw("text"))
        .filter(col("lot") * lang_count < 1.5 * quota)
        .distinct()
    )
    features_df = with_computed_columns(
        candidates_df, "text", "features array<int>", featurize, _CHUNK_BYTES
    )
    lang_window = Window.partitionBy("lang").orderBy("lot")
    preceding_ngrams = F.sum(size("features")).over(lang_window) - size("features")
    within_quota = (row_number().over(lang_window) <= quota) & (
        preceding_ngrams < quota * _NGRAMS_PER_EXAMPLE
    )
    sample = (
        features_df.drop("text")
        .withColumn("fits", within_quota)
        .filter("fits")
        .toArrow()
    )
    order = sorted(
        zip(sample["lang"].to_pylist(), sample["lot"].to_pylist(), range(len(sample)))
    )
    return [sample["features"][i].values.to_numpy() for *_, i in order], [
        lang for lang, *_ in order
    ]


def _unpack_example(example: np.ndarray) -> SparseRows:
    values = ((example >> _FEATURE_BITS).astype(np.float32) / _VALUE_LEVELS) ** 2
    return SparseRows(
        np.array([0, len(example)]), example & (_NUM_FEATURES - 1), values
    )
