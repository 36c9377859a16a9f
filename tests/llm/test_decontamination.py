"""Tests for benchmark contamination detection, using brute-force n-gram matching as the reference."""

import random
import re

import pytest

from skyweave.llm.decontamination import find_contamination
from tests.builders import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    generate_text,
    words,
)


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def expected_hits(text, items):
    """Return the positions of the matched words and the IDs of the matching benchmark items."""
    tokens = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize_words(item_text)
        ngram_size = min(13, len(item_tokens))
        ngrams = [
            item_tokens[start : start + ngram_size]
            for start in range(len(item_tokens) - ngram_size + 1)
        ]
        for start in range(len(tokens) - ngram_size + 1) if ngram_size else ():
            if tokens[start : start + ngram_size] in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                item_ids |= {item_id} - {None}
    return sorted(hit_positions), sorted(map(str, item_ids))


@pytest.mark.parametrize("automaton_bytes", [1_000_000, 900])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(1)
    items = [
        (i, generate_text(rng, size, "bb"))
        for i, size in enumerate([2, 5, 12, 13, 14, 20, 30, 30, 40, 40, 3, 25])
    ]
    items += [(3, items[3][1]), (12, items[6][1].split(" ", 9)[-1]), (None, "no id")]
    items += [(13, None), (14, "?!"), (15, "中文")]

    def sample_passage():
        item_words = (rng.choice(items)[1] or "").split()
        excerpt = item_words[rng.choice([0, 0, 1, 4]) :][: rng.randint(10, 40)]
        return "".join(
            rng.choice([word, word.capitalize()]) + rng.choice([" ", ", ", "\n", "_"])
            for word in excerpt
        )

    texts = [
        "".join(
            f"{generate_text(rng, rng.randrange(4), 'cc')} {sample_passage()}"
            for _ in range(3)
        )
        for _ in range(150)
    ]
    texts += EDGE_CASE_TEXTS
    benchmark_df = make_df(spark, "item_id bigint, text string", items)
    for row in find_contamination(
        make_documents_df(spark, texts), benchmark_df, automaton_bytes=automaton_bytes
    ).collect():
        tokens, (hit_positions, item_ids) = tokenize_words(row.text), expected_hits(
            row.text, items
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(tokens),
            len(hit_positions),
            item_ids,
        )
        assert [
            n for start, end in row.hit_words for n in range(start, end)
        ] == hit_positions
        assert [
            word
            for start, end in row.hit_spans
            for word in tokenize_words(row.text[start:end])
        ] == [tokens[n] for n in hit_positions]


def test_flags_five_percent_overlap_and_matches_fields_separately(spark):
    filler = words(random.Random(2), 39)
    benchmark_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q1", "Which one?", "That one.")],
    )
    texts = [
        " ".join([*filler[:38], "that one"]),
        " ".join([*filler, "which ONE"]),
        "one that",
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, fields=["question", "answer"]
    )
    assert collect_by_doc_id(result_df, "n_hit", "contaminated") == [
        (2, True),
        (2, False),
        (0, False),
    ]
