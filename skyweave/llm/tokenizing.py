"""Tokenize texts with a per-word cache, which is several times faster than calling the tokenizer directly."""

import os
import re
from collections.abc import Callable
from functools import cache, lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyweave.llm.numerics import splitmix64
from skyweave.llm.texts import sizes_to_bounds, buffers, from_buffers

TOKEN_DTYPE = np.dtype("<u4")
# Larger chunks contain more repeated words, so they benefit more from deduplication.
TOKENIZER_CHUNK_BYTES = 1 << 20

# The cache is direct-mapped by word hash and uses 100 MB with 16-bit token ids.
_CACHE_BITS = 21
_KEY_BYTES = 24
_IDS_PER_ENTRY = 11
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  a test.\n\nOf the  naïve,\u00a0 split:\n (x\ty) 12 345!? of the U.S. 中文 \u0301e. \n"
# Words that the byte-level pre-tokenizer never splits: an optional space followed by Latin, Greek or Cyrillic letters,
# whose classification is stable across Unicode versions.
_PLAIN_WORD_PATTERN = re.compile(
    f" ?[{''.join(filter(str.isalpha, map(chr, range(0x530))))}]*"
)

# Returns the concatenated token ids of all texts and the offsets of each text's ids.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def get_vocabulary_size(path: str) -> int:
    """Return the tokenizer's largest token id plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Encoder:
    """Return an encoder for Spark tasks that appends ``end_id`` to each text. Only the driver needs the file."""
    definition_broadcast = spark.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )
    return lambda texts: _get_worker_tokenizer(definition_broadcast.value).encode(
        texts, end_id
    )


class CachingTokenizer:
    """A tokenizer with a fixed-size cache of token ids per word.

    Texts are split only where word-level and byte-level BPE never merge: before whitespace, and between a letter and
    punctuation. If splitting changes the token ids of a probe text, whole texts are passed to the tokenizer instead.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        entry_dtype = [
            ("key", np.uint64, _KEY_BYTES // 8),
            ("ids", id_dtype, _IDS_PER_ENTRY),
            ("count", id_dtype),
        ]
        self._cache = np.zeros(1 << _CACHE_BITS, entry_dtype)
        self._cuts_words, self._passes_plain_words = True, _passes_plain_words(
            self._tokenizer
        )
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_words = (
            self.encode(pa.array([_PROBE_TEXT]), 0)[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        data, text_offsets = buffers(texts)
        is_boundary = (
            _find_word_starts(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_buffers(data, word_offsets).dictionary_encode()
        first_word = np.searchsorted(word_offsets, text_offsets)
        encoded_words, positions = self._spell(words.dictionary)
        indices = np.insert(
            positions[words.indices.to_numpy()], first_word[1:], len(positions)
        )
        ids, byte_offsets = buffers(
            pa.concat_arrays(
                [*encoded_words, _serialize_token_ids(np.array([end_id]), [1])]
            ).take(indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            byte_offsets[first_word + np.arange(len(first_word))]
            // TOKEN_DTYPE.itemsize,
        )

    def _spell(self, words: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """Encode distinct words and update the cache.

        Returns the token ids of the cache hits and of the misses, and each word's index in their concatenation.
        """
        keys, slots = _compute_cache_keys(words)
        entries = self._cache.take(slots)
        is_hit = (entries["key"] == keys).all(axis=1)
        counts = entries["count"] * is_hit
        cached_ids = _serialize_token_ids(
            entries["ids"][np.arange(_IDS_PER_ENTRY) < counts[:, None]], counts[is_hit]
        )

        misses = np.flatnonzero(~is_hit)
        ids, counts = self._tokenize(words.take(misses).to_numpy(False))
        is_cacheable = (counts <= _IDS_PER_ENTRY) & (
            keys[misses].view(np.uint8)[:, -1] < _KEY_BYTES
        )
        new_entries = np.empty(np.count_nonzero(is_cacheable), self._cache.dtype)
        new_entries["key"], new_entries["count"] = (
            keys[misses[is_cacheable]],
            counts[is_cacheable],
        )
        new_entries["ids"] = _windows(ids, _IDS_PER_ENTRY)[
            sizes_to_bounds(counts)[:-1][is_cacheable]
        ]
        self._cache[slots[misses[is_cacheable]]] = new_entries
        positions = (
            np.where(is_hit, np.cumsum(is_hit), len(cached_ids) + np.cumsum(~is_hit))
            - 1
        )
        return [cached_ids, _serialize_token_ids(ids, counts)], positions

    def _tokenize(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        is_plain = np.array(
            [
                self._passes_plain_words and bool(_PLAIN_WORD_PATTERN.fullmatch(word))
                for word in words
            ],
            bool,
        )
        counts = np.zeros(len(words), np.int64)
        plain_ids, counts[is_plain] = self._merge(words[is_plain].tolist())
        other_ids, counts[~is_plain] = self._split_and_merge(words[~is_plain].tolist())
        ids = np.empty(counts.sum(), TOKEN_DTYPE)
        in_plain_word = np.repeat(is_plain, counts)
        ids[in_plain_word], ids[~in_plain_word] = plain_ids, other_ids
        return ids, counts

    def _merge(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Apply BPE merges directly to plain words. The earlier steps are no-ops that would take twice as long."""
        tokenize = self._tokenizer.model.tokenize
        byte_alphabet = _build_byte_alphabet()
        ids = []
        counts = []
        for word in words:
            tokens = tokenize(word.encode().decode("latin-1").translate(byte_alphabet))
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return ids, counts

    def _split_and_merge(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return ids, counts


def _passes_plain_words(tokenizer: Tokenizer) -> bool:
    """Return whether byte-to-character mapping is the only preprocessing applied to plain words before merging."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and not pre_tokenizer.add_prefix_space
    )
    return is_byte_level and not any(
        _PLAIN_WORD_PATTERN.fullmatch(token.content) for token in added_tokens
    )


@cache
def _build_byte_alphabet() -> list[str]:
    """Map each byte to its byte-level BPE character: itself if printable, otherwise the next unused one from U+0100."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = map(chr, range(256, 512))
    return [
        char if char in alphabet else next(substitutes) for char in map(chr, range(256))
    ]


def _serialize_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return from_buffers(
        ids.astype(TOKEN_DTYPE),
        TOKEN_DTYPE.itemsize * sizes_to_bounds(counts),
        pa.large_binary(),
    )


def _windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding window of ``width`` values at each position, zero-padded past the end."""
    return sliding_window_view(np.pad(values, (0, width)), width)


def _compute_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's fixed-width key (bytes and length) and cache slot. Words too long for a key always miss."""
    data, offsets = buffers(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = _windows(data, _KEY_BYTES)[offsets[:-1]] * np.tri(
        _KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8
    ).take(lengths, 0)
    keys[:, -1] = lengths
    hashes = reduce(
        lambda acc, key_part: splitmix64(acc + key_part), keys.view(np.uint64).T, 0
    )
    return keys.view(np.uint64), (hashes >> (64 - _CACHE_BITS)).astype(np.intp)


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> CachingTokenizer:
    """Return one tokenizer per worker process, so that its cache is reused across tasks."""
    return CachingTokenizer(definition)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including the end offset, at which the text can safely be split."""
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_indices = np.flatnonzero(
        (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
    )
    is_boundary[whitespace_indices + 2] = ~_build_whitespace_suffix_table()[
        data[whitespace_indices], data[whitespace_indices + 1]
    ]
    punctuation_indices = np.flatnonzero(
        np.logical_or.reduce([data[1:] == byte for byte in b".,;:!?"])
    )
    previous_lowercase = data[punctuation_indices] | 0x20
    is_boundary[punctuation_indices + 1] = (previous_lowercase >= ord("a")) & (
        previous_lowercase <= ord("z")
    )
    return is_boundary


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that can end a whitespace character."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code_point).encode()
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table
