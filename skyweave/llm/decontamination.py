"""Find benchmark passages in a corpus by scanning each text once with an Aho-Corasick automaton."""

import math
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from skyweave.llm.spans import merged
from skyweave.llm.tasks import Columns, broadcast_model, text_of, with_computed_columns
from skyweave.llm.texts import (
    NormalizedWords,
    to_list_array,
    sizes_to_bounds,
    buffers,
    wrap_texts,
    owners,
    split_words,
)
from skyweave.storage.scratch import snapshot

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_RANGES_TYPE = "array<struct<start: int, end: int>>"
_MATCH_COLUMN_TYPES = {
    "hit_words": _RANGES_TYPE,
    "hit_spans": _RANGES_TYPE,
    "item_ids": "array<string>",
}


class PassageMatcher:
    """Match the normalized word n-grams of benchmark items. Items shorter than ``ngram_size`` are matched whole."""

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, ngram_size: int
    ) -> None:
        ids_by_pattern = defaultdict(set)
        for item_id, text in zip(
            item_ids, _to_search_strings(split_words(texts, _SEPARATORS))
        ):
            words = text.split(" ")[1:-1]
            for start in range(max(len(words) - ngram_size + 1, bool(words))):
                ids_by_pattern[f" {' '.join(words[start : start + ngram_size])} "].add(
                    item_id
                )
        self._windows = [
            (pattern.count(" ") - 1, tuple(ids - {None}))
            for pattern, ids in ids_by_pattern.items()
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> Columns:
        """Return each text's word count, matched word and character ranges, and matched item ids."""
        words = split_words(texts, _SEPARATORS)
        matches = [
            self._scan_text(text, words, text_index)
            for text_index, text in enumerate(_to_search_strings(words))
        ]
        bounds = sizes_to_bounds([len(word_ranges) for word_ranges, _ in matches])
        word_ranges = np.array(
            [word_range for word_ranges, _ in matches for word_range in word_ranges],
            np.int64,
        ).reshape(-1, 2)
        return {
            "n_words": np.diff(words.first),
            "hit_words": _to_range_lists(word_ranges, bounds),
            "hit_spans": _to_range_lists(
                _to_code_point_ranges(word_ranges, owners(bounds), words, texts), bounds
            ),
            "item_ids": [list(item_ids) for _, item_ids in matches],
        }

    def _scan_text(
        self, text: str, words: NormalizedWords, text_index: int
    ) -> tuple[list[tuple[int, int]], set[str]]:
        word_ranges = []
        matched_patterns = set()
        first_word = words.first[text_index]
        for last_space, pattern_id in (
            self._automaton.iter(text) if self._windows else ()
        ):
            end = (
                words.bounds.searchsorted(words.bounds[first_word] + last_space)
                - first_word
            )
            start = end - self._windows[pattern_id][0]
            while word_ranges and word_ranges[-1][1] > start:
                start = min(start, word_ranges.pop()[0])
            word_ranges.append((start, end))
            matched_patterns.add(pattern_id)
        return word_ranges, {
            item_id
            for pattern_id in matched_patterns
            for item_id in self._windows[pattern_id][1]
        }


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 13,
    max_words_per_hit: int = 20,
    automaton_bytes: int = 300_000,
) -> DataFrame:
    """Annotate each document with the overlap between its full ``text`` and the ``fields`` of the benchmark items.

    Text is split into words on non-alphanumeric ASCII characters, and A to Z are lowercased. Each field, such as a
    question or an answer, is split into n-grams separately, and a word inside any matching n-gram counts as a hit. The
    added columns, which replace any of the same name, are ``n_words``, ``n_hit``, ``hit_words`` (word index ranges),
    ``hit_spans`` (code point ranges in the original text), ``item_ids`` (sorted, as strings), and ``contaminated``,
    which is true if there are hits and at least one in every ``max_words_per_hit`` words is a hit.

    A null text has no words, and an item without words has no n-grams. Duplicate documents are kept. Item ids are
    deduplicated and null ids are omitted, though their words still count as hits. An empty benchmark matches nothing.

    An automaton needs about 600 times the memory of its text, so a benchmark larger than ``automaton_bytes`` is
    sharded across several. Each shard costs one pass over the corpus, and the result is the same. Set the limit as
    high as worker memory allows.
    """
    texts = explode(array(*map(text_of, fields)))
    items_df = benchmark_df.select(
        col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    n_shards = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / automaton_bytes
        ),
    )
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))

    scanned_df = _scan_documents(docs_df, items_df.filter(shard_id == 0), ngram_size)
    previous_snapshot = None
    for shard in range(1, n_shards):
        current_snapshot = snapshot(scanned_df.select(struct("*").alias("row")))
        if previous_snapshot:
            previous_snapshot.discard()
        rescanned_df = _scan_documents(
            current_snapshot.rows.select("row", "row.text"),
            items_df.filter(shard_id == shard),
            ngram_size,
        )
        combined_matches = [
            concat(f"row.{name}", name).alias(name) for name in _MATCH_COLUMN_TYPES
        ]
        scanned_df = rescanned_df.select(
            col("row").dropFields(*_MATCH_COLUMN_TYPES).alias("row"), *combined_matches
        ).select("row.*", *_MATCH_COLUMN_TYPES)
        previous_snapshot = current_snapshot

    merged_ranges = {name: merged(col(name)) for name in ("hit_words", "hit_spans")}
    n_hit = aggregate(
        "hit_words",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        scanned_df.withColumns(
            {**merged_ranges, "item_ids": sort_array(array_distinct("item_ids"))}
        )
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (max_words_per_hit * col("n_hit") >= col("n_words")),
        )
    )


def _scan_documents(
    docs_df: DataFrame, items_df: DataFrame, ngram_size: int
) -> DataFrame:
    table = items_df.filter("text <> ''").toArrow()
    matcher = PassageMatcher(
        table["item_id"].to_pylist(), table["text"].combine_chunks(), ngram_size
    )
    broadcast_matcher = broadcast_model(docs_df, matcher)
    schema = ", ".join(
        [
            "n_words bigint",
            *(f"{name} {data_type}" for name, data_type in _MATCH_COLUMN_TYPES.items()),
        ]
    )
    return with_computed_columns(
        docs_df, "text", schema, lambda texts: broadcast_matcher.value.scan(texts)
    )


def _to_search_strings(words: NormalizedWords) -> list[str]:
    """Decode each normalized text to one character per byte, with a space on both sides of every word."""
    all_text = " " + words.data.tobytes().decode("latin-1")
    bounds = words.bounds[words.first].tolist()
    return [all_text[start : end + 1] for start, end in zip(bounds, bounds[1:])]


def _to_code_point_ranges(
    word_ranges: np.ndarray,
    text_indices: np.ndarray,
    words: NormalizedWords,
    texts: pa.Array,
) -> np.ndarray:
    """Convert word index ranges to code point ranges, each relative to the text given by ``text_indices``."""
    raw_bytes, text_bounds = buffers(wrap_texts(texts, "", "\n"))
    first_word = words.first[text_indices] + word_ranges[:, 0]
    last_word = words.first[text_indices] + word_ranges[:, 1] - 1
    ends = (
        words.origins[last_word]
        + words.bounds[last_word + 1]
        - words.bounds[last_word]
        - 1
    )
    byte_offsets = np.column_stack(
        [text_bounds[text_indices], words.origins[first_word], ends]
    )
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(raw_bytes & 0xC0 == 0x80), byte_offsets
    )
    return char_offsets[:, 1:] - char_offsets[:, :1]


def _to_range_lists(ranges: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_list_array(
        pa.StructArray.from_arrays(list(ranges.T.astype(np.int32)), ["start", "end"]),
        bounds,
    )
