"""Find and redact personal data by weak supervision, with built-in functions only and no shuffle of any text.

E-mail addresses, IP addresses, card numbers and international phone numbers follow fixed rules. For the other kinds no
rule is reliable, so regex, gazetteer and context labelers vote on each candidate. Expectation-maximisation estimates
from their agreement over the whole corpus how far each can be trusted (Dawid and Skene, 1979; Ratner and others,
2016), and the resulting soft labels train the span classifier. Only the count of each pattern of votes is gathered.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    getbit,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from skyweave.llm.numerics import fit_logistic, sigmoid
from skyweave.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind
from skyweave.llm.spans import (
    evaluate_once,
    find_matches,
    replace_spans,
    with_running_max_end,
)
from skyweave.llm.tasks import text_of

# What the classifier sees besides the votes: the part of a match that each regex reads, and the regex.
_SHAPE_FEATURES = {
    "long": ("value", "^.{16}"),
    "grouped": ("value", "[ .-].*[ .-]"),
    "after_label": ("before", r"[:=]\W*$"),
}
_FEATURES = [*LABELERS, *_SHAPE_FEATURES]
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = 0.55, 0.99
# The log-odds of a candidate before any vote. It makes one vote against one fall on the side of leaving text alone.
_PRIOR_LOG_ODDS = -0.5


@dataclass(frozen=True)
class SpanClassifier:
    """How often each labeler is right, and for each kind without a rule a bias and a weight for each feature."""

    reliabilities: dict[str, float]
    weights: dict[str, list[float]]

    def accepts(self, kind: PiiKind, features: Column) -> Column:
        """Whether a candidate with this bit mask of features is more likely personal data than not."""
        if kind.rule:
            return lit(True)
        bias, *weights = self.weights[kind.name]
        return (
            sum(
                (
                    getbit(features, lit(bit)) * weight
                    for bit, weight in enumerate(weights)
                ),
                lit(bias),
            )
            > 0
        )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Learn from the votes on all candidates in all texts. Without any, the labelers keep their prior trust."""

    def patterns(kind: PiiKind, candidates: Column) -> Column:
        return transform(
            candidates,
            lambda span: struct(lit(kind.name).alias("kind"), span["features"]),
        )

    votes = docs.select(inline(_flat_map_kinds(text_of("text"), patterns))).toDF(
        "kind", "features"
    )
    return fit_from_votes(sorted(votes.groupBy("kind", "features").count().collect()))


def fit_from_votes(patterns: list[tuple[str, int, int]]) -> SpanClassifier:
    """Fit both models to rows of a kind, a bit mask of features and the number of such candidates."""
    kinds = np.array([kind for kind, _, _ in patterns], str)
    masks, counts = np.array([row[1:] for row in patterns], np.int64).reshape(-1, 2).T
    features = masks[:, None] >> np.arange(len(_FEATURES)) & 1
    directions = np.array(list(LABELERS.values()))
    certain = np.isin(kinds, [kind.name for kind in PII_KINDS if kind.rule])
    reliabilities, chances = fit_label_model(
        features[:, : len(LABELERS)] * directions, counts, certain
    )

    prior = np.concatenate(
        [
            [_PRIOR_LOG_ODDS],
            directions * _logit(reliabilities),
            np.zeros(len(_SHAPE_FEATURES)),
        ]
    )
    inputs = np.column_stack([np.ones(len(masks)), features])
    # Counts are damped, or a million plain candidates would outweigh the few that labelers speak for.
    importance = _PRIOR_VOTES * np.log1p(counts)
    rows = {kind.name: kinds == kind.name for kind in PII_KINDS if not kind.rule}
    weights = {
        name: fit_logistic(inputs[own], chances[own], importance[own], prior)
        for name, own in rows.items()
    }
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        {k: w.tolist() for k, w in weights.items()},
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, certain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each labeler's reliability, and the chance that each pattern of votes (1, -1 or 0) marks personal data.

    Patterns that are ``certain`` are known to, and one without any vote is ordinary text.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    while True:
        chances = sigmoid(_PRIOR_LOG_ODDS + votes @ _logit(reliabilities)) * votes.any(
            axis=1
        )
        chances[certain] = 1
        # A vote that nothing confirms or contradicts says nothing about its labeler.
        tested = counts * (certain | (np.count_nonzero(votes, axis=1) > 1))
        right = (tested * chances) @ (votes > 0) + (tested * (1 - chances)) @ (
            votes < 0
        )
        estimate = (right + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            tested @ (votes != 0) + _PRIOR_VOTES
        )
        estimate = np.clip(estimate, *_RELIABILITY_RANGE)
        if np.abs(estimate - reliabilities).max() < 1e-7:
            return estimate, chances
        reliabilities = estimate


def detect_pii_spans(text: Column | str, classifier: SpanClassifier) -> Column:
    """The personal data in a whole text, as structs of ``start``, ``end``, ``kind`` and ``by_rule``.

    Offsets count code points and the end is exclusive. Spans are ordered by start, and then as the kinds are listed.
    All that follow a rule are there, also where kinds overlap; any other is left out if an earlier span covers it. A
    null or empty text gives an empty array.
    """

    def accepted(kind: PiiKind, candidates: Column) -> Column:
        def describe(span: Column) -> Column:
            rank = lit(PII_KINDS.index(kind)).alias("rank")
            by_rule = lit(bool(kind.rule)).alias("by_rule")
            start = span["start"].alias("start")
            end = span["end"].alias("end")
            return struct(start, rank, end, lit(kind.name).alias("kind"), by_rule)

        return transform(
            F.filter(
                candidates, lambda span: classifier.accepts(kind, span["features"])
            ),
            describe,
        )

    def uncovered(spans: Column, reach: Callable[[Column], Column]) -> Column:
        kept = F.filter(
            spans, lambda span, i: span["by_rule"] | (span["end"] > reach(i))
        )
        return transform(kept, lambda span: span.dropFields("rank"))

    return with_running_max_end(
        sort_array(_flat_map_kinds(text_of(text), accepted)), uncovered
    )


def add_pii_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add or replace ``pii_spans``, the ``personal_spans`` of ``text``. Every row stays, repeated or not."""
    return docs.withColumn("pii_spans", detect_pii_spans("text", classifier))


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Put a tag such as ``[EMAIL]`` in place of each span of ``text``. A null text stays null, and all rows stay."""

    def tag(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    text = make_valid_utf8("text")
    return docs.withColumn(
        "text",
        evaluate_once(
            detect_pii_spans("text", classifier),
            lambda spans: replace_spans(text, spans, tag),
        ),
    )


def _logit(chances: np.ndarray) -> np.ndarray:
    return np.log(chances / (1 - chances))


def _flat_map_kinds(
    text: Column, convert: Callable[[PiiKind, Column], Column]
) -> Column:
    """The arrays that ``convert`` makes of each kind's candidates, end to end."""
    needs = sorted({kind.needs for kind in PII_KINDS})

    def search(whole: Column, present: Column) -> Column:
        searched = {
            need: when(present[i], whole).otherwise("") for i, need in enumerate(needs)
        }
        return concat(
            *(
                convert(kind, _find_candidates(searched[kind.needs], kind))
                for kind in PII_KINDS
            )
        )

    return evaluate_once(
        text,
        lambda whole: evaluate_once(
            array(*map(whole.rlike, needs)), lambda present: search(whole, present)
        ),
    )


def _find_candidates(text: Column, kind: PiiKind) -> Column:
    """The matches of a kind that its rule allows, with a bit in ``features`` for each vote and shape."""
    tests = [
        ("before" if name.endswith("cue") else "value", getattr(kind, name))
        for name in LABELERS
    ]
    tests += _SHAPE_FEATURES.values()

    def with_features(match: Column) -> Column:
        bits = [
            match[part].rlike(regex).cast("int") * (1 << bit)
            for bit, (part, regex) in enumerate(tests)
            if regex
        ]
        return match.withField("features", reduce(operator.add, bits))

    found = find_matches(text, kind.pattern)
    return transform(
        (
            F.filter(found, lambda match: kind.rule(match["value"]))
            if kind.rule
            else found
        ),
        with_features,
    )
