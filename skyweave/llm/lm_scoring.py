"""Score documents with a context-mixing language model and a unigram baseline.

Both models split text on ASCII whitespace, lowercase A-Z, and append an end-of-text token. Both are trained on every
training text. The vocabulary and contexts grow with the corpus, so they are stored in tables: only the most frequent
entries, which would also skew a join, are broadcast, and the rest are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from skyweave.llm.context_mixing import (
    CompactCounts,
    ContextIndex,
    Contexts,
    Counts,
    LazyPredictions,
    KeyRuns,
    Mixer,
    Predictions,
    Stream,
)
from skyweave.llm.context_store import ContextStore, freeing_shuffles
from skyweave.llm.tasks import (
    Columns,
    get_chunk_slices,
    map_texts,
    release_memory,
    broadcast_model,
    text_of,
    with_computed_columns,
)
from skyweave.llm.texts import to_list_array, buffers, owners, split_words
from skyweave.operators.joins import lookup_join, spread
from skyweave.operators.rows import count_by, top_n
from skyweave.operators.skew import HotKeys
from skyweave.session import get_parallelism
from skyweave.storage.scratch import materialize, snapshot

_CHUNK_BYTES = 3 << 20
_JOINED_CHUNK_BYTES = 1 << 20
_PART_BYTES = 2 << 20
_WAVE_BYTES = 64 << 20
_MOST_WAVES = 6
_SCORE_SCHEMA = (
    "n_words bigint, common_log double, rare array<string>, n_bytes bigint, bits double"
)
_TUNING_SCHEMA = "number int, value double, size bigint"
_TUNING_PART_BYTES = 1 << 20
_MIN_TUNING_PARTS = 8
_MAX_COMMON_WORD_LENGTH = 100


@dataclass(frozen=True)
class Scorer:
    """The broadcast part of a language model: the most frequent contexts and words, and the mixer."""

    contexts: Contexts
    predictions: Predictions
    mixer: Mixer
    common_words: pa.Array
    common_logs: np.ndarray

    def rare_contexts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the contexts missing from this scorer, each paired with the index of a text that contains it."""
        return self.contexts.lacking(
            Stream.of(split_words(texts).texts()), self.predictions.index
        )

    def score(self, texts: pa.Array) -> Columns:
        """Return each text's code length, the sum of log10(count + 1) over its common words, and its rare words."""
        words = split_words(texts)
        word_strings = words.strings()
        stream = Stream.of(words.texts())
        vocab_indices = (
            pc.index_in(word_strings, self.common_words).fill_null(-1).to_numpy()
        )
        rare_positions = np.flatnonzero(vocab_indices < 0)
        return {
            "n_words": np.diff(words.first),
            "common_log": np.bincount(
                owners(words.first),
                np.append(self.common_logs, 0)[vocab_indices],
                len(texts),
            ),
            "rare": to_list_array(
                word_strings.take(rare_positions),
                np.searchsorted(rare_positions, words.first),
            ),
            "n_bytes": stream.ends - stream.starts,
            "bits": self.mixer.bits(stream, self.predictions, self.contexts),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the scorer, context store, vocabulary (``word``, ``count``) and training corpus statistics."""

    scorer: Scorer
    store: ContextStore
    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_language_model(
    train_df: DataFrame, table_bits: int = 20, common_words: int = 200_000
) -> LanguageModel:
    """Fit a language model by counting the words and contexts in the ``text`` column.

    Null texts are treated as empty, and duplicates are counted each time. Each context has its own counts. At most
    ``2**table_bits`` contexts (88 bytes each) are broadcast, which bounds memory without affecting scores. The mixer's
    initial weights and confidence map are tuned on the full content of every distinct text.
    """
    train_df = train_df.select(text_of("text").alias("text"))
    partial_counts = map_texts(
        train_df, "word string, count bigint", _count_words, 3 * _CHUNK_BYTES
    )
    metrics = {
        "tokens": F.sum("count"),
        "bytes": F.sum(col("count") * octet_length("word")),
    }
    word_counts = snapshot(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), **metrics
    )
    top_words = _select_most_frequent_words(word_counts.rows, common_words).toArrow()
    common_vocab = top_words["word"].combine_chunks().cast(pa.large_string())
    frequencies = top_words["count"].to_numpy()
    word_bytes, offsets = buffers(common_vocab)
    contexts = Contexts.of(np.bincount(word_bytes, frequencies[owners(offsets)], 256))

    store = ContextStore.of(train_df, contexts, word_counts.metrics["bytes"] or 0)
    frequent_counts = store.most_frequent(1 << table_bits)
    release_memory()
    mixer = _fit_mixer(
        train_df, word_counts.metrics["bytes"] or 0, contexts, store, frequent_counts
    )
    scorer = Scorer(
        contexts,
        Predictions.of(frequent_counts),
        mixer,
        common_vocab,
        np.log10(frequencies + 1.0),
    )
    n_texts = train_df.count()
    n_tokens = (word_counts.metrics["tokens"] or 0) + n_texts
    return LanguageModel(
        scorer,
        store,
        word_counts.rows,
        n_texts,
        n_tokens,
        word_counts.size + bool(n_texts),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``bits_per_byte`` for every row.

    Both scores are log10 probabilities of the full text including its end-of-text token: ``base_score`` uses a unigram
    model with add-one smoothing, and ``score`` uses context mixing. A null or empty text is scored as the end-of-text
    token alone. Duplicate rows and null ids are scored normally, extra columns are ignored, and empty input gives empty
    output. A model trained on no texts gives 8 bits per byte.
    ``docs`` may be evaluated more than once, so it must be deterministic.
    """
    scored_df = _score_contexts(docs.select("doc_id", "text"), model)
    scored_df = materialize(
        scored_df.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
    )

    rare_words_df = scored_df.select("row", explode("rare").alias("word"))
    # Sum as decimals so the result does not depend on row order.
    rare_log = F.sum(log10(col("count") + 1).cast("decimal(18,15)")).cast("double")
    matched = lookup_join(
        rare_words_df, model.vocabulary, "word", hot=HotKeys(rare_words_df, "word")
    ).groupBy("row")
    matched = matched.agg(count("*").alias("n_found"), rare_log.alias("rare_log"))
    n_tokens = col("n_words") + 1
    log_numerator = col("common_log") + col("rare_log") + math.log10(model.n_texts + 1)
    return (
        scored_df.join(matched, "row", "left")
        .fillna(0, ["n_found", "rare_log"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            expr(f"n_words - n_rare + n_found + {min(model.n_texts, 1)} AS n_known"),
            (
                log_numerator
                - n_tokens * math.log10(model.n_tokens + model.n_distinct + 1)
            ).alias("base_score"),
            (col("bits") * -math.log10(2)).alias("score"),
            expr("bits / n_bytes AS bits_per_byte"),
        )
    )


def _score_contexts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the scorer output for each text, joining non-broadcast contexts to each partition."""
    scorer_bc = broadcast_model(docs, model.scorer)
    if model.store.size < len(model.scorer.predictions.index.contexts):
        return with_computed_columns(
            docs,
            "text",
            _SCORE_SCHEMA,
            lambda chunk: scorer_bc.value.score(chunk),
            _CHUNK_BYTES,
        ).drop("text")

    def score_partition(
        rare_counts: Counts, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        compact_counts = CompactCounts.of(rare_counts)
        del rare_counts
        release_memory()
        scorer = replace(
            scorer_bc.value,
            predictions=replace(scorer_bc.value.predictions, further=compact_counts),
        )
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in get_chunk_slices(batch["text"], _JOINED_CHUNK_BYTES)
        ):
            yield {"doc_id": chunk["doc_id"], **scorer.score(chunk["text"])}

    def score_wave(wave_index: int) -> DataFrame:
        wave_df = docs.filter(
            pmod(xxhash64("doc_id", "text"), lit(n_waves)) == wave_index
        )
        partitioned_df = wave_df.select(
            "doc_id", text_of("text").alias("text"), partition_id.alias("part")
        )
        scored_df = model.store.map_joined(
            partitioned_df,
            n_partitions,
            lambda chunk: scorer_bc.value.rare_contexts(chunk),
            schema,
            score_partition,
        )
        with freeing_shuffles(docs.sparkSession):
            return materialize(scored_df)

    # The join shuffles several times the input size, so run it in sequential waves that reuse the same disk space.
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_waves = min(_MOST_WAVES, 1 + n_bytes // _WAVE_BYTES)
    n_partitions = max(
        get_parallelism(docs.sparkSession), math.ceil(n_bytes / n_waves / _PART_BYTES)
    )
    partition_id = pmod(F.hash("doc_id", "text"), lit(n_partitions))
    schema = f"{docs.select('doc_id').schema.toNullable().toDDL()}, {_SCORE_SCHEMA}"
    return reduce(DataFrame.unionByName, map(score_wave, range(n_waves)))


def _fit_mixer(
    train_df: DataFrame,
    n_bytes: int,
    contexts: Contexts,
    store: ContextStore,
    frequent_counts: Counts,
) -> Mixer:
    """Train a mixer per partition of the distinct texts and average them, weighted by bytes (McDonald et al., 2010).

    Each partition is predicted from the counts of all other partitions, so a text's own counts and those of its
    duplicates never leak into its tuning.
    """
    n_partitions = max(_MIN_TUNING_PARTS, math.ceil(n_bytes / _TUNING_PART_BYTES))
    n_waves = min(_MOST_WAVES, 1 + n_bytes // _WAVE_BYTES)
    index_bc = broadcast_model(train_df, ContextIndex.of(frequent_counts))
    counts_bc = broadcast_model(train_df, CompactCounts.of(frequent_counts))

    def find_rare_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return contexts.lacking(Stream.of(split_words(texts).texts()), index_bc.value)

    def tune_partition(
        rare_counts: Counts, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        partition = pa.Table.from_batches(batches).sort_by(
            [("lot", "ascending"), ("text", "ascending")]
        )
        stream = Stream.of(split_words(partition["text"].combine_chunks()).texts())
        predictor = _LeaveOneOutPredictor(
            counts_bc.value,
            CompactCounts.of(rare_counts),
            _get_nibble_copy_counts(partition, stream, contexts),
        )
        del rare_counts
        mixer = Mixer.untrained().trained(stream, predictor, contexts)
        params = np.append(mixer.weights, mixer.gains).astype(float)
        sizes = np.full(len(params), (stream.ends - stream.starts).sum())
        yield {"number": np.arange(len(params)), "value": params, "size": sizes}

    def tune_wave(wave_index: int) -> DataFrame:
        partition_id = pmod(F.hash("text"), lit(n_partitions))
        texts_df = spread(
            count_by(
                train_df.filter(partition_id % n_waves == wave_index),
                ["text"],
                "copies",
            ),
            "text",
        )
        texts_df = texts_df.withColumns(
            {"lot": xxhash64("text"), "part": floor(partition_id / n_waves).cast("int")}
        )
        params_df = store.map_joined(
            texts_df,
            math.ceil(n_partitions / n_waves),
            find_rare_contexts,
            _TUNING_SCHEMA,
            tune_partition,
        )
        with freeing_shuffles(train_df.sparkSession):
            return materialize(params_df)

    params_df = reduce(DataFrame.unionByName, map(tune_wave, range(n_waves)))
    index_bc.destroy()
    counts_bc.destroy()
    # Sum as decimals so the result does not depend on row order.
    weighted_avg = expr(
        "double(sum(cast(value * size AS decimal(28,9)))) / sum(size) AS value"
    )
    params = (
        params_df.groupBy("number")
        .agg(weighted_avg)
        .toArrow()
        .sort_by("number")["value"]
        .to_numpy()
        .astype(np.float32)
    )
    untrained = Mixer.untrained()
    weights, gains = np.split(params, [untrained.weights.size])
    return (
        Mixer(weights.reshape(untrained.weights.shape), gains)
        if len(params)
        else untrained
    )


@dataclass(frozen=True)
class _LeaveOneOutPredictor:
    """Predicts a whole partition from the global counts minus its own, with each nibble weighted by ``copies``."""

    frequent: CompactCounts
    rare: CompactCounts
    copies: np.ndarray

    def take(self, keys: np.ndarray) -> np.ndarray:
        """Return predictions for ``keys``, which must hold one predictor's key for every nibble in the partition."""
        runs = KeyRuns.of(keys)
        return runs.spread(
            _predict_leave_one_out(
                runs.counts(self.copies), self.frequent, self.rare
            ).take(runs.keys)
        )


def _get_nibble_copy_counts(
    partition: pa.Table, stream: Stream, contexts: Contexts
) -> np.ndarray:
    """Return the ``copies`` of each nibble's source text. ``stream`` holds each text in the partition once."""
    copies = partition["copies"].to_numpy()
    nibble_ends = contexts.nibbles(stream).searchsorted(4 * stream.ends)
    return copies.astype(np.min_scalar_type(copies.max())).repeat(
        np.diff(nibble_ends, prepend=0)
    )


def _predict_leave_one_out(
    held_out_counts: Counts,
    frequent_counts: Counts | CompactCounts,
    rare_counts: Counts | CompactCounts,
) -> LazyPredictions:
    """Predict the held-out contexts from the counts of all other texts. Each context is either frequent or rare."""

    def get_buckets(contexts: np.ndarray) -> np.ndarray:
        buckets = frequent_counts.buckets(contexts)
        buckets += rare_counts.buckets(contexts)
        buckets -= held_out_counts.buckets(contexts)
        return buckets

    return LazyPredictions(get_buckets)


def _count_words(chunks: Iterator[pa.Array]) -> Iterator[Columns]:
    for texts in chunks:
        words, counts = pc.value_counts(split_words(texts).strings()).flatten()
        yield {"word": words, "count": counts}


def _select_most_frequent_words(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent words, excluding overly long ones.

    A count threshold avoids sorting the vocabulary, and is cheap to find because there are few distinct counts.
    """
    vocabulary = vocabulary.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    histogram = top_n(
        vocabulary.groupBy("count").agg(count("*")), [desc("count")], limit + 1
    ).toArrow()
    exceeds_limit = np.cumsum(histogram[1].to_numpy()) > limit
    return vocabulary.filter(
        col("count") > int(histogram[0].to_numpy()[exceeds_limit].max(initial=0))
    )
