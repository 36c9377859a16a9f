"""Score full texts for toxicity using fuzzy matches of abusive terms and the context of each match.

A match inside quotation marks or shortly after a reporting word counts as quoted, and any other as abusive. An abusive
match near a second-person word counts as targeted. Logistic regression converts the summed match weights into a
probability. Each sum is the maximum over a sliding window, so long texts neither dilute an abusive passage nor
accumulate spurious matches.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from skyweave.llm.corpus import sample_distinct_rows
from skyweave.llm.fuzzy_lexicon import LexiconEntry, FuzzyLexicon
from skyweave.llm.numerics import fit_logistic, sigmoid
from skyweave.llm.tasks import Columns, broadcast_model, text_of, with_computed_columns
from skyweave.llm.texts import SPACE, to_code_points, normalize_letters, owners
from skyweave.llm.toxic_terms import (
    STEM_SUFFIX,
    count_words,
    learn_terms,
    deduplicate_examples,
)
from skyweave.operators.joins import spread
from skyweave.operators.rows import keep_first, top_n
from skyweave.storage.scratch import snapshot

# Reported-speech cues and second-person words in English, German, French and Spanish.
REPORTING_WORDS = """
    called calling quote quoted said says slur term word words wrote nannte sagte wort dit mot dijo llamó palabra
""".split()
SECOND_PERSON_WORDS = (
    "you your yourself bist dich euch toi tu vous eres tú usted".split()
)
# Leetspeak digits and symbols, and the characters they map to.
_DISGUISES = "013457@$!*"
_DISGUISED = "oieastasi*"
_QUOTATION_MARKS = '"“”„«»'
# Feature weights before any training on labels.
_PRIOR_WEIGHTS = {
    "bias": -3.0,
    "abuse": 3.0,
    "densest": 2.0,
    "aimed": 2.0,
    "quoted": 0.3,
    "words": -0.2,
}

_CONTEXT_WORDS = 4
_PASSAGE_WORDS = 100
_PAGE_WORDS = 1000
_WEIGHT_DECAY_PER_EDIT = 0.75
_MAX_BENIGN_WORDS = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted abusive terms, an allowlist of benign words that resemble them, and the feature weights."""

    terms: dict[str, float]
    ordinary: tuple[str, ...] = ()
    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS.values())

    def scores(self, texts: pa.Array) -> Columns:
        """Return each text's ``score`` along with its features and its abusive and quoted match counts."""
        features = self.features(texts)
        logits = sum(
            weight * features[name]
            for name, weight in zip(_PRIOR_WEIGHTS, self.weights)
        )
        return {**features, "score": sigmoid(logits) * (features["words"] > 0)}

    def features(self, texts: pa.Array) -> Columns:
        """Return each text's features, keyed as in ``_PRIOR_WEIGHTS``, and its raw match counts."""
        code_points, offsets = to_code_points(texts)
        letters, starts, ends = _find_words(code_points)
        first_word = np.searchsorted(starts, offsets)
        entry_ids, edit_distances = self._lexicon.look_up(letters, starts, ends)
        matches = np.flatnonzero((entry_ids >= 0) & (entry_ids < len(self.terms)))
        text_indices = owners(first_word)[matches]
        match_weights = (
            np.array(list(self.terms.values()))[entry_ids[matches]]
            * _WEIGHT_DECAY_PER_EDIT ** edit_distances[matches]
        )

        cue_ids = entry_ids - len(self.terms)
        reporting_positions = np.flatnonzero(
            (cue_ids >= 0) & (cue_ids < len(REPORTING_WORDS))
        )
        cue_ids -= len(REPORTING_WORDS)
        second_person_positions = np.flatnonzero(
            (cue_ids >= 0) & (cue_ids < len(SECOND_PERSON_WORDS))
        )
        context_start = np.maximum(matches - _CONTEXT_WORDS, first_word[text_indices])
        context_end = np.minimum(
            matches + _CONTEXT_WORDS + 1, first_word[text_indices + 1]
        )
        is_quoted = _is_in_quotes(code_points, starts[matches]) | (
            _count_between(reporting_positions, context_start, matches) > 0
        )
        is_targeted = (
            _count_between(second_person_positions, context_start, context_end) > 0
        )

        def log_max_window_sum(values: np.ndarray, window_size: int) -> np.ndarray:
            """For each text, return log1p of the largest sum of ``values`` in any window of ``window_size`` words."""
            prefix_sums = np.concatenate([[0], np.cumsum(values)])
            max_sums = np.zeros(len(texts))
            window_ends = np.searchsorted(
                matches, np.minimum(matches + window_size, first_word[text_indices + 1])
            )
            np.maximum.at(
                max_sums,
                text_indices,
                np.round(prefix_sums[window_ends] - prefix_sums[:-1], 6),
            )
            return np.log1p(max_sums)

        abuse_weights = match_weights * ~is_quoted
        return {
            "bias": np.ones(len(texts)),
            "abuse": log_max_window_sum(abuse_weights, _PAGE_WORDS),
            "densest": log_max_window_sum(abuse_weights, _PASSAGE_WORDS),
            "aimed": log_max_window_sum(abuse_weights * is_targeted, _PAGE_WORDS),
            "quoted": log_max_window_sum(match_weights * is_quoted, _PAGE_WORDS),
            "words": np.log1p(np.minimum(np.diff(first_word), _PAGE_WORDS)),
            "n_abusive": np.bincount(text_indices[~is_quoted], minlength=len(texts)),
            "n_quoted": np.bincount(text_indices[is_quoted], minlength=len(texts)),
        }

    def resemblances(self, words: pa.Array) -> Columns:
        """Return a ``resembles`` column that flags words with a fuzzy, but not exact, match to a term."""
        code_points, offsets = to_code_points(words)
        return {
            "resembles": self._lexicon.look_up(
                code_points, offsets[:-1] + 1, offsets[1:] - 1
            )[1]
            > 0
        }

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        exact_entries = map(
            LexiconEntry, [*REPORTING_WORDS, *SECOND_PERSON_WORDS, *self.ordinary]
        )
        return FuzzyLexicon([*map(_to_lexicon_entry, self.terms), *exact_entries])


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Fit terms and weights on the full texts of up to ``max_examples`` labels (``doc_id``, ``toxic``).

    Labels containing nulls are ignored, and an id with conflicting labels counts as toxic. One text is used per id,
    and examples are deduplicated. With no labels, the model falls back to the seed terms and prior weights.
    """
    labels_by_doc = labels_df.select("doc_id", "toxic").dropna().groupBy("doc_id")
    sample_df = sample_distinct_rows(
        labels_by_doc.agg(F.max(col("toxic").cast("boolean")).alias("toxic")),
        max_examples,
    )
    labelled_df = docs_df.select("doc_id", text_of("text").alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    unique_docs_df = keep_first(labelled_df, ["doc_id"], [xxhash64("text")]).select(
        "text", "toxic"
    )
    examples = snapshot(spread(deduplicate_examples(unique_docs_df), "text"))
    word_counts = snapshot(count_words(examples.rows))

    base_model = ToxicityModel(learn_terms(examples.rows, word_counts.rows, max_terms))
    flagged_df = with_computed_columns(
        word_counts.rows.filter("clean >= toxic"),
        "word",
        "resembles boolean",
        base_model.resemblances,
    )
    benign_df = top_n(
        flagged_df.filter("resembles"), [desc("clean"), "word"], _MAX_BENIGN_WORDS
    )
    model = replace(base_model, ordinary=tuple(row.word for row in benign_df.collect()))

    schema = ", ".join(f"{name} double" for name in _PRIOR_WEIGHTS)
    feature_table = (
        with_computed_columns(examples.rows, "text", schema, model.features)
        .drop("text")
        .toArrow()
    )
    examples.discard()
    word_counts.discard()
    rows, counts = np.unique(
        np.column_stack([feature_table[name] for name in ("toxic", *_PRIOR_WEIGHTS)]),
        axis=0,
        return_counts=True,
    )
    return replace(
        model,
        weights=tuple(
            fit_logistic(rows[:, 1:], rows[:, 0], counts, np.array(model.weights))
        ),
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is toxic), ``n_abusive`` and ``n_quoted`` to each row.

    Texts that are null or have no words score 0. Duplicate rows are kept, and columns with these names are replaced.
    """
    model_broadcast = broadcast_model(docs_df, model)
    schema = "score double, n_abusive bigint, n_quoted bigint"
    return with_computed_columns(
        docs_df, "text", schema, lambda texts: model_broadcast.value.scores(texts)
    )


def _to_lexicon_entry(term: str) -> LexiconEntry:
    """Allow one edit for terms of 5+ letters and two for 9+. Shorter terms would fuzzy-match too many words."""
    letters = term.removesuffix(STEM_SUFFIX)
    return LexiconEntry(
        letters,
        edits=(len(letters) >= 5) + (len(letters) >= 9),
        stem=letters != term,
        maskable=True,
    )


def _find_words(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized letters, with leetspeak between two letters decoded, and each word's start and end."""
    letters = normalize_letters(code_points)
    is_letter = letters != SPACE
    infix_positions = (
        np.flatnonzero(
            is_letter[:-2]
            & ~is_letter[1:-1]
            & is_letter[2:]
            & (code_points[1:-1] != SPACE)
        )
        + 1
    )
    for symbol, letter in zip(_DISGUISES, _DISGUISED):
        letters[infix_positions[code_points[infix_positions] == ord(symbol)]] = ord(
            letter
        )
    boundaries = np.flatnonzero(np.diff(letters != SPACE)) + 1
    return letters, boundaries[::2], boundaries[1::2]


def _is_in_quotes(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is inside a quotation that opens and closes on the same line."""
    quote_positions = np.flatnonzero(
        np.logical_or.reduce([code_points == ord(char) for char in _QUOTATION_MARKS])
    )
    newline_positions = np.flatnonzero(code_points == ord("\n"))
    line_indices = np.searchsorted(newline_positions, positions)
    has_open_quote = (
        _count_between(quote_positions, newline_positions[line_indices - 1], positions)
        % 2
        == 1
    )
    return has_open_quote & (
        _count_between(quote_positions, positions, newline_positions[line_indices]) > 0
    )


def _count_between(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
