"""Test the unigram baseline against reference counts, and the context-mixing model against probability invariants."""

import math
import pickle
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from skyweave.llm import context_mixing, context_store, lm_scoring
from skyweave.llm.context_mixing import (
    CompactCounts,
    Contexts,
    Counts,
    Mixer,
    Predictions,
    Stream,
    predict_bits,
)
from skyweave.llm.lm_scoring import fit_language_model, score_texts
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    generate_text,
)

TRAINING_TEXTS = [
    generate_text(random.Random(seed), 150) for seed in range(300)
] + EDGE_CASE_TEXTS * 2


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, TRAINING_TEXTS).repartition(3),
        table_bits=16,
        common_words=100,
    )


def compute_bits(model, stream, mixer=None):
    return (mixer or model.scorer.mixer).bits(
        stream, model.scorer.predictions, model.scorer.contexts
    )


def test_baseline_uses_add_one_smoothing_for_common_rare_and_unknown_words(
    spark, model, without_broadcasts
):
    rng = random.Random(-1)
    texts = [generate_text(rng, 80).title() for _ in range(20)] + [
        generate_text(rng, 30, "bb"),
        generate_text(rng, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text))
    denominator = counts.total() + len(counts) + 1
    expected = [
        (
            i,
            len(tokens),
            sum(t in counts for t in tokens),
            math.fsum(math.log10((counts[t] + 1) / denominator) for t in tokens),
        )
        for i, tokens in enumerate(map(tokens_of, texts))
    ]
    assert (
        model.n_tokens == counts.total() and 0 < len(model.scorer.common_words) <= 100
    )
    assert_same_rows(
        score_texts(make_documents_df(spark, texts), model).drop(
            "score", "bits_per_byte"
        ),
        expected,
    )


def test_oversized_word_is_counted_but_not_broadcast(spark):
    docs = make_documents_df(spark, [f"{'x' * 50_000} y"] * 3)
    model = fit_language_model(docs, table_bits=12)
    assert model.scorer.common_words.to_pylist() == ["y "]
    expected = [(3, 3 * math.log10(4 / 13))] * 3
    assert_same_rows(score_texts(docs, model).select("n_known", "base_score"), expected)


def test_in_domain_text_costs_fewer_bits_than_shuffled_text(spark, model):
    rng = random.Random(1000)
    in_domain_text = generate_text(rng, 300)
    scored_df = score_texts(
        make_documents_df(
            spark,
            [in_domain_text, "".join(rng.sample(in_domain_text, len(in_domain_text)))],
        ),
        model,
    )
    (score, bits_per_byte), (_, shuffled_bits_per_byte) = collect_by_doc_id(
        scored_df, "score", "bits_per_byte"
    )
    assert bits_per_byte < 2.1 and shuffled_bits_per_byte > 4
    assert score == pytest.approx(
        -bits_per_byte * len(f"{in_domain_text} \n") * math.log10(2)
    )


@pytest.mark.parametrize("length", [0, 3, 700])
def test_next_byte_probabilities_sum_to_one(model, length):
    stream = Stream.of(
        pa.array([generate_text(random.Random(1001), 200)[:length]] * 256)
    )
    data = stream.data.copy()
    data[stream.ends - 1] = np.arange(256)
    next_byte_bits = compute_bits(model, stream._replace(data=data)) - compute_bits(
        model, stream._replace(ends=stream.ends - 1)
    )
    assert np.exp2(-next_byte_bits).sum() == pytest.approx(1, abs=1e-3)


def reference_match_predictions(text):
    padded, next_byte_by_context, match_length = f"{' ' * 8}{text}\n".encode(), {}, 0
    for pos in range(8, len(padded)):
        predicted = next_byte_by_context.get(context := padded[pos - 8 : pos])
        yield (
            0
            if predicted is None
            else predicted
            + 256 * (1 + sum(match_length >= threshold for threshold in (1, 2, 4, 8)))
        )
        next_byte_by_context[context], match_length = padded[pos], (
            match_length + 1 if predicted == padded[pos] else 0
        )


def test_match_model_predicts_from_latest_occurrence_of_context_in_same_text():
    rng = random.Random(1004)
    texts = [
        "".join(rng.choices("ab", k=size)) for size in (0, 5, 900, 40_000, 300)
    ] + ["so on " * 9, "é" * 30] * 2
    stream = Stream.of(pa.array(texts))
    expected = [value for text in texts for value in reference_match_predictions(text)]
    assert np.delete(stream.recalled, stream.gaps()).tolist() == expected


def test_frequent_bytes_use_one_nibble_and_every_predictor_counts_every_nibble():
    contexts = Contexts.of(np.bincount(list(b"ab \n"), minlength=256))
    stream = Stream.of(pa.array(["ab ba ", "", "z "]))
    counts = contexts.count(stream).values
    assert len(contexts.nibbles(stream)) == 7 + 1 + (4 + 2)
    assert counts.sum() == 4 * 14


def test_repeated_passage_costs_fewer_bits_when_trained_on_repetitive_corpus(spark):
    model = fit_language_model(
        make_documents_df(
            spark, [f"{text} {text[:200]}" for text in TRAINING_TEXTS[:300]]
        ),
        table_bits=16,
    )
    passage = generate_text(random.Random(1005), 200)
    single_bits, repeated_bits = compute_bits(
        model, Stream.of(pa.array([passage, f"{passage} {passage}"]))
    )
    assert repeated_bits < 1.3 * single_bits


def test_score_is_independent_of_other_texts_in_batch(model):
    rng = random.Random(1002)
    texts = [generate_text(rng, rng.randrange(400)) for _ in range(40)]
    unbatched_bits = [
        compute_bits(model, Stream.of(pa.array([text])))[0] for text in texts
    ]
    assert compute_bits(model, Stream.of(pa.array(texts))) == pytest.approx(
        unbatched_bits, rel=1e-9
    )


def test_mixer_improves_with_training_and_adapts_online_within_a_text(model):
    rng = random.Random(1003)
    in_domain_stream = Stream.of(pa.array([generate_text(rng, 30) for _ in range(100)]))
    out_of_domain_text = generate_text(rng, 300)[::-1]
    assert (
        compute_bits(model, in_domain_stream).sum()
        < compute_bits(model, in_domain_stream, Mixer.untrained()).sum()
    )
    single_bits, repeated_bits = compute_bits(
        model,
        Stream.of(
            pa.array([out_of_domain_text, f"{out_of_domain_text} {out_of_domain_text}"])
        ),
    )
    assert repeated_bits < 1.95 * single_bits


@pytest.mark.parametrize("table_bits", [0, 8])
def test_scores_are_independent_of_broadcast_table_size(spark, table_bits, monkeypatch):
    monkeypatch.setattr("skyweave.llm.lm_scoring._WAVE_BYTES", 1000)
    monkeypatch.setattr("skyweave.llm.lm_scoring._MOST_WAVES", 2)
    train_df = make_documents_df(spark, TRAINING_TEXTS)
    docs = make_documents_df(
        spark,
        [
            *TRAINING_TEXTS[:20],
            generate_text(random.Random(1006), 500, "bb"),
            *EDGE_CASE_TEXTS,
        ]
        * 2,
    )
    broadcast_model = fit_language_model(train_df)
    join_model = fit_language_model(train_df.repartition(5), table_bits=table_bits)
    assert_same_rows(
        score_texts(docs, join_model), score_texts(docs, broadcast_model).collect()
    )
    assert (
        len(join_model.scorer.predictions.index.contexts) - 1
        <= 2**table_bits
        < join_model.store.size
    )


def test_counts_stay_exact_when_contexts_exceed_task_capacity(spark):
    # Use synthetic random letters so that nearly every context is unique.
    rng = random.Random(1007)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30_000)) + " "
        for _ in range(30)
    ]
    model = fit_language_model(make_documents_df(spark, texts).coalesce(1))
    stream = Stream.of(pa.array(texts))
    contexts = model.scorer.contexts
    keys, counts = np.unique(
        contexts.keys(stream, contexts.nibbles(stream)[None]), return_counts=True
    )
    stored = model.store.most_frequent(model.store.size)
    assert model.store.size > 2**21
    assert np.array_equal(stored.keys, keys) and np.array_equal(stored.values, counts)


def test_tuning_excludes_all_duplicates_of_tuning_texts_from_counts(spark):
    # Every text is in the tuning set, so no counts remain to predict from and the mixer should stay untrained.
    docs = make_documents_df(
        spark, TRAINING_TEXTS[:100] * 2 + TRAINING_TEXTS[:50]
    ).filter("pmod(hash(text), 8) = 0")
    model = fit_language_model(docs)
    untrained = Mixer.untrained()
    assert model.n_texts > 10
    assert np.array_equal(model.scorer.mixer.weights, untrained.weights)
    assert np.array_equal(model.scorer.mixer.gains, untrained.gains)


def test_tuning_learns_from_long_texts(spark):
    texts = [generate_text(random.Random(seed), 6000) for seed in range(6)]
    mixer = fit_language_model(make_documents_df(spark, texts)).scorer.mixer
    untrained = Mixer.untrained()
    assert min(map(len, texts)) > 20_000
    assert not np.array_equal(mixer.weights, untrained.weights)
    assert not np.array_equal(mixer.gains, untrained.gains)


def test_tuning_visits_every_nibble_of_a_long_stream_once(model, monkeypatch):
    stream = Stream.of(pa.array(TRAINING_TEXTS[:9]))
    contexts = model.scorer.contexts
    original_keys = Contexts.keys
    visited = []
    monkeypatch.setattr("skyweave.llm.context_mixing._STRETCH_NIBBLES", 700)
    monkeypatch.setattr(
        Contexts,
        "keys",
        lambda *args: visited.extend(args[-1].ravel()) or original_keys(*args),
    )
    Mixer.untrained().trained(stream, model.scorer.predictions, contexts)
    assert sorted(visited) == contexts.nibbles(stream).tolist()


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_full_bucket_counts(n_contexts):
    rng = np.random.default_rng(1008)
    contexts = np.unique(rng.integers(0, 2**60 - 1, n_contexts, np.uint64)) << 4
    keys = (contexts[:, None] | np.arange(16, dtype=np.uint64)).ravel()
    return Counts(keys, rng.integers(3, 200, len(keys)))


def test_summing_counts_has_low_memory_overhead():
    keys, values = make_full_bucket_counts(40_000)
    partials = [(keys, values), (keys[:0], values[:0]), (keys[::2], values[::2])]
    total, peak = measure_peak_memory(lambda: Counts.sum(partials))
    assert np.array_equal(total.keys, keys) and np.array_equal(
        total.values, values * np.resize([2, 1], len(keys))
    )
    assert peak < 1.5 * sum(column.nbytes for partial in partials for column in partial)


def test_lookup_returns_each_counter_once_per_partition_in_bounded_batches():
    page = make_full_bucket_counts(100_000)
    contexts = page.keys[::16].repeat(3)
    partition_ids = np.resize([7, 300, 7], 300_000)
    requests = pa.record_batch(
        context_store._pack(
            np.zeros(len(partition_ids), np.int32), contexts, partition_ids
        )
    )
    responses = [
        pa.record_batch(response)
        for response in context_store._lookup_counts(page, [requests])
    ]
    assert (
        max(response["size"].to_numpy().sum() for response in responses)
        < len(page.keys) / 3
    )
    for partition_id in (7, 300):
        partition_counts = context_store._unpack(
            response.filter(response["part"].to_numpy() == partition_id)
            for response in responses
        )
        keys, values = map(np.concatenate, zip(*partition_counts))
        assert np.array_equal(keys, page.keys) and np.array_equal(values, page.values)


def test_leave_one_out_subtracts_held_out_counts_without_copying_corpus_counts():
    keys, values = make_full_bucket_counts(200_000)
    is_frequent = keys >> 4 & 1 == 1
    frequent, rare = (
        Counts(keys[mask], values[mask]) for mask in (is_frequent, ~is_frequent)
    )
    held_out_counts = Counts(keys[5::16].copy(), np.full(len(keys) // 16, 3))
    predictions, peak = measure_peak_memory(
        lambda: lm_scoring._predict_leave_one_out(held_out_counts, frequent, rare)
    )
    values[5::16] -= 3
    assert np.array_equal(
        predictions.take(keys), predict_bits(values.astype(np.float32))
    )
    assert peak < 0.5 * (keys.nbytes + values.nbytes)


def test_counting_keeps_one_copy_of_stream_keys_in_memory():
    contexts = Contexts.of(np.ones(256))
    stream = Stream.of(pa.array(["so on " * 30_000]))
    counts, peak = measure_peak_memory(lambda: contexts.count(stream))
    assert counts.values.sum() == 4 * len(contexts.nibbles(stream))
    assert peak < 1.5 * 8 * counts.values.sum()


def test_unpickling_predictions_allocates_only_one_table():
    counts = make_full_bucket_counts(50_000)
    serialized = pickle.dumps(Predictions.of(counts), pickle.HIGHEST_PROTOCOL)
    deserialized, peak = measure_peak_memory(lambda: pickle.loads(serialized))
    assert np.array_equal(deserialized.take(counts.keys), predict_bits(counts.values))
    assert deserialized.table.ctypes.data % 64 == 0
    assert peak < 1.1 * len(serialized)


@pytest.mark.parametrize("largest", [200, 70_000, 2**40])
def test_compact_counts_are_lossless_and_match_table_predictions(largest):
    keys, values = make_full_bucket_counts(5000)
    values[::3], values[:16], values[160:320], values[-16:], values[17] = (
        0,
        0,
        0,
        0,
        largest,
    )
    counts = Counts(keys[values > 0], values[values > 0])
    compact = CompactCounts.of(counts)
    empty_counts = Counts.sum([])
    assert np.array_equal(compact.buckets(keys[::16]).ravel(), values)
    assert len(pickle.dumps(compact)) < (
        np.min_scalar_type(largest).itemsize + 2.5
    ) * len(counts.keys)
    compact_predictions = replace(Predictions.of(empty_counts), further=compact)
    assert np.array_equal(
        compact_predictions.take(keys), Predictions.of(counts).take(keys)
    )
    assert not CompactCounts.of(empty_counts).predict(keys).any()


def test_scoring_deduplicates_counter_lookups(model, monkeypatch):
    stream = Stream.of(pa.array(TRAINING_TEXTS[:50] * 3))
    original_find = context_mixing.ContextIndex.find
    requested_keys = []
    monkeypatch.setattr(
        context_mixing.ContextIndex,
        "find",
        lambda *args: requested_keys.extend(args[-1]) or original_find(*args),
    )
    compute_bits(model, stream)
    assert np.array_equal(
        np.sort(requested_keys), model.scorer.contexts.count(stream).keys
    )


def test_score_is_independent_of_sort_batch_size(model, monkeypatch):
    stream = Stream.of(pa.array(TRAINING_TEXTS[:9]))
    expected = compute_bits(model, stream)
    monkeypatch.setattr("skyweave.llm.context_mixing._SORTED_AT_ONCE", 333)
    assert np.array_equal(compute_bits(model, stream), expected)


@pytest.mark.parametrize("size", [0, 1, 4096])
@pytest.mark.parametrize(
    "highest", [300, 2**64 - 1], ids=["same leading bits", "any bits"]
)
def test_key_runs_match_numpy_unique(size, highest):
    rng = np.random.default_rng(1009)
    keys = rng.choice(rng.integers(0, highest, 500, np.uint64), size)
    weights = rng.integers(1, 4, size)
    runs, (unique_keys, inverse) = context_mixing.KeyRuns.of(keys), np.unique(
        keys, return_inverse=True
    )
    assert np.array_equal(runs.keys, unique_keys) and np.array_equal(
        runs.spread(unique_keys), keys
    )
    assert np.array_equal(runs.counts(weights).values, np.bincount(inverse, weights))


def test_leave_one_out_predictor_excludes_all_duplicates_of_held_out_texts(model):
    contexts = model.scorer.contexts
    texts = [*TRAINING_TEXTS[:3], ""]
    copy_counts = [1, 300, 2, 5]
    other_texts = TRAINING_TEXTS[3:40]
    held_out_texts = np.repeat(texts, copy_counts).tolist()
    (keys, values), expected_counts = (
        contexts.count(Stream.of(pa.array(corpus)))
        for corpus in (other_texts + held_out_texts, other_texts)
    )
    frequent, rare = (
        CompactCounts.of(Counts(keys[keys & 16 == bit], values[keys & 16 == bit]))
        for bit in (0, 16)
    )
    stream = Stream.of(pa.array(texts))
    weights = lm_scoring._get_nibble_copy_counts(
        pa.table({"copies": copy_counts}), stream, contexts
    )
    for predictor_keys in contexts.all_keys(stream, contexts.nibbles(stream)):
        actual = lm_scoring._LeaveOneOutPredictor(frequent, rare, weights).take(
            predictor_keys
        )
        assert np.array_equal(
            actual, Predictions.of(expected_counts).take(predictor_keys)
        )
