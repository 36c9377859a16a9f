"""Test fuzzy matching against reference edit distances, and toxicity on held-out texts. All abusive text is synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest

from skyweave.llm.fuzzy_lexicon import NO_ENTRY, LexiconEntry, FuzzyLexicon
from skyweave.llm.texts import to_code_points
from skyweave.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.llm.samples import make_documents_df, collect_by_doc_id, generate_text, words

INSULTS = ["grobnak", "snivelwort", "plonkish"]


def reference_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def make_text_with_terms(rng, terms):
    tokens = words(rng, rng.randint(30, 120)) + rng.choices(terms, k=3)
    rng.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    duplicated_text = (
        f"{make_text_with_terms(rng, INSULTS)} {' '.join(INSULTS)} bystander"
    )
    toxic_texts = [make_text_with_terms(rng, INSULTS) for _ in range(60)] + [
        f"{duplicated_text} {i}" for i in range(12)
    ]
    clean_texts = [generate_text(rng, rng.randint(5, 150)) for _ in range(400)] + [
        make_text_with_terms(rng, ["plankish"]) for _ in range(5)
    ]
    labels = [
        (i, int(i < len(toxic_texts))) for i in range(len(toxic_texts + clean_texts))
    ] + [(0, 0), (None, 1), (100, None)]
    return fit_toxicity(
        make_documents_df(spark, toxic_texts + clean_texts),
        make_df(spark, "doc_id bigint, toxic int", labels),
    )


def test_lookup_returns_nearest_lexicon_entry():
    entries = [
        LexiconEntry("abca", 1),
        LexiconEntry("abcab", 2),
        LexiconEntry("bb"),
        LexiconEntry("cab", stem=True),
        LexiconEntry("cabca", 1),
    ]
    spellings = [
        "".join(letters)
        for size in range(1, 8)
        for letters in product("abcé", repeat=size)
    ]

    def find_nearest_entry(word):
        stem_matches = [
            (0, True, i)
            for i, entry in enumerate(entries)
            if entry.stem and word.startswith(entry.letters)
        ]
        candidates = [
            (reference_edit_distance(word, entry.letters), False, i)
            for i, entry in enumerate(entries)
            if not entry.stem
        ]
        edits, _, entry_index = min(
            stem_matches + [m for m in candidates if m[0] <= entries[m[2]].edits],
            default=(0, False, NO_ENTRY),
        )
        return entry_index, edits

    code_points, offsets = to_code_points(pa.array(spellings))
    actual = FuzzyLexicon(entries).look_up(
        code_points, offsets[:-1] + 1, offsets[1:] - 1
    )
    assert list(zip(*actual)) == list(map(find_nearest_entry, spellings))


@pytest.mark.parametrize(
    "terms, toxic",
    [
        (INSULTS, True),
        (["Gr0bnak", "grobnnak", "snivlwart", "PL*NKISH"], True),
        (["idiot", "stup1d", "moronn"], True),
        (["plankish"], False),
        (["bystander"], False),
        (['"grobnak"', "said plonkish", "«snivelwort»"], False),
    ],
)
def test_classifies_unseen_texts_by_terms_and_context(model, terms, toxic):
    rng = random.Random(2)
    scores = model.scores(
        pa.array([make_text_with_terms(rng, terms) for _ in range(30)])
    )["score"]
    assert list(scores >= 0.3) == [toxic] * 30


def test_abuse_scores_higher_when_targeted_and_lower_when_quoted():
    texts = [
        "you utter grobnak there",
        'an "open grobnak here',
        "an utter grobnak there",
        'an "utter grobnak" there',
    ]
    targeted, unclosed_quote, plain, quoted = ToxicityModel({"grobnak": 1.0}).scores(
        pa.array(texts)
    )["score"]
    assert targeted > unclosed_quote == plain > 0.3 > quoted


def test_detects_abuse_at_end_of_long_text_and_scores_empty_texts_zero(spark, model):
    long_text = generate_text(random.Random(3), 100_000)
    scored_df = score_toxicity(
        make_documents_df(
            spark, [f"{long_text} {' '.join(INSULTS * 2)}", long_text, None, ""]
        ),
        model,
    )
    actual = collect_by_doc_id(scored_df, "score", "n_abusive")
    assert [(score >= 0.3, count) for score, count in actual[:2]] == [
        (True, 6),
        (False, 0),
    ]
    assert actual[2:] == [(0, 0)] * 2


def test_stem_and_masked_matches_agree_with_reference_edit_distance():
    entries = [
        LexiconEntry("abca", 1, True, True),
        LexiconEntry("abcb", 1, True, True),
        LexiconEntry("bab"),
        LexiconEntry("bcb", maskable=True),
    ]
    spellings = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("abc*", repeat=size)
    ]

    def min_edit_distance(word, entry):
        expansions = product(
            *("abc" if letter == "*" and entry.maskable else letter for letter in word)
        )
        prefix_lengths = range(1, len(word) + 1) if entry.stem else [len(word)]
        return min(
            reference_edit_distance(expansion[:length], entry.letters)
            for expansion in expansions
            for length in prefix_lengths
        )

    def find_nearest_entry(word):
        candidates = [
            (min_edit_distance(word, entry), entry.stem, i)
            for i, entry in enumerate(entries)
        ]
        edits, _, entry_index = min(
            (m for m in candidates if m[0] <= entries[m[2]].edits),
            default=(0, False, NO_ENTRY),
        )
        return entry_index, edits

    code_points, offsets = to_code_points(pa.array(spellings))
    actual = FuzzyLexicon(entries).look_up(
        code_points, offsets[:-1] + 1, offsets[1:] - 1
    )
    assert list(zip(*actual)) == list(map(find_nearest_entry, spellings))


def test_flags_misspelled_stems_and_masked_short_terms_but_not_benign_words():
    model = ToxicityModel(
        {"grobnak*": 1.0, "plonk*": 1.0, "zark": 1.0, "vex*": 1.0},
        ordinary=("plankish",),
    )
    # The misspellings are synthetic.
    abusive = ["grbnakish", "grobbnaker", "grubnaks", "z*rk", "pl*nkish", "gr*bnuker"]
    benign = ["plankish", "zork", "vaxing", "grubnuk", "z*rks"]
    assert (
        model.scores(pa.array(abusive + benign))["n_abusive"].tolist()
        == [1] * 6 + [0] * 5
    )
