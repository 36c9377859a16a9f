"""Tests for language identification on held-out texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyweave.llm.language_id import (
    FtrlConfig,
    fit_identifier,
    fit_temperature,
    identify_languages,
    count_ngrams,
)
from skyweave.llm.numerics import softmax
from tests.builders import make_df
from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    collect_by_doc_id,
    generate_text,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    languages = ["aa"] * 400 + ["bb"] * 60 + ["cc"] * 12
    rows = [
        (language, generate_text(rng, rng.randint(3, 60), language))
        for language in languages
    ]
    return make_df(
        spark,
        "lang string, text string",
        [*rows, (None, "kaki"), ("dd", None), ("ee", "123")],
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_identifier(labelled, max_examples=150)


def test_classifies_held_out_texts_including_rare_languages(spark, identifier):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 30
    predictions_df = identify_languages(
        make_documents_df(
            spark, [generate_text(rng, 10, language) for language in languages]
        ),
        identifier,
    )
    assert identifier.languages == list(SYLLABLES)
    assert [
        (lang_pred, 0.5 < score <= 1)
        for lang_pred, score in collect_by_doc_id(predictions_df, "lang_pred", "score")
    ] == [(language, True) for language in languages]


def test_scores_full_text_and_returns_undetermined_for_text_without_letters(
    spark, identifier
):
    rng = random.Random(3)
    texts = [
        f"{'kaki ' * 2000}{generate_text(rng, 50_000, 'bb')}",
        None,
        "",
        "12 + 3 😀",
    ]
    predictions = collect_by_doc_id(
        identify_languages(make_documents_df(spark, texts), identifier),
        "lang_pred",
        "score",
    )
    assert predictions[0][0] == "bb" and predictions[1:] == [("und", 0)] * 3


def test_model_is_independent_of_partitioning_and_l1_penalty_increases_sparsity(
    labelled, identifier
):
    assert np.array_equal(
        fit_identifier(labelled.repartition(5), max_examples=150).weights,
        identifier.weights,
    )
    sparse_model = fit_identifier(labelled, max_examples=150, ftrl=FtrlConfig(l1=0.2))
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(identifier.weights) / 2
    )


def test_ngrams_do_not_cross_word_boundaries():
    padded_words = [f" {word} " for word in ["abab", "é", "abc"]]
    expected = Counter(
        word[i : i + n]
        for word in padded_words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del expected[" "]
    assert sorted(count_ngrams(pa.array(["Abab, É\n12 abc"])).values[1:]) == sorted(
        expected.values()
    )


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(4)
    logits = 4 * rng.standard_normal((5000, 3))
    labels = (softmax(logits / 2).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(2, rel=0.1)
