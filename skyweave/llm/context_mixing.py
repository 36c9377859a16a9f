"""A byte-level language model: bit predictors on hashed contexts, mixed in the logistic domain (Mahoney, 2005).

Each byte is prefix-coded as 4-bit nibbles, with a single nibble for frequent bytes. For each predictor and nibble, the
context maps to a bucket of sixteen counts, which determine the log-odds of all four bits. A gate selects the mixer's
weight set, and an adaptive map calibrates the confidence of its output. Within each text the weights are updated
online, and one predictor uses a match model over the preceding bytes. Both use only bytes that have already been
scored, so the result is a valid probability that is independent of the other texts being scored.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from skyweave.llm.numerics import GOLDEN_RATIO_MULTIPLIER, splitmix64
from skyweave.llm.texts import SPACE, sizes_to_bounds, buffers, wrap_texts, owners

# Context length in bytes of each fixed-order predictor. There are two more predictors: one uses two bytes plus the
# match model's prediction, and the last uses the current word, up to eight bytes back.
ORDERS = (4, 6)
NUM_PREDICTORS = len(ORDERS) + 2

_END_OF_TEXT = "\n"
_HISTORY_BYTES = 8
_SHIFTS = np.array([64 - 8 * order for order in ORDERS], np.uint64)[:, None]
_HASH_MULTIPLIERS = (
    splitmix64(np.arange(1, NUM_PREDICTORS + 1, dtype=np.uint64))[:, None] | 1
)
# Number of byte values encoded with one, two, three and four nibbles. These sizes form a complete prefix code.
_BYTES_BY_NIBBLES = (14, 31, 3, 208)
_NO_NIBBLE = 0xFFFF
# A counter key holds the context hash in its high 60 bits and the nibble value in its low 4 bits.
_CONTEXT_MASK = ~np.uint64(15)
_BYTE_NIBBLE_KEYS = (
    splitmix64(np.arange(1, 257, dtype=np.uint64))[:, None] << 4
    | np.arange(16, dtype=np.uint64)
).ravel()
_BUCKET_BYTES = 64
_PSEUDO_COUNT = 0.05
_FREQUENT_CONTEXT_COUNT = 100
_STEPS_PER_LOGIT = 16
_NUM_GATES = 2
_CONFIDENCE_LEVELS = 16
# Mixed log-odds are quantized into bins symmetric about 0, so that errors and code lengths can use lookup tables.
_BINS_PER_LOGIT = 64
_CENTER_BIN = _CONFIDENCE_LEVELS * _BINS_PER_LOGIT - 1
_BIN_LOGITS = np.arange(-_CENTER_BIN, _CENTER_BIN + 1) / _BINS_PER_LOGIT
_BIN_CONFIDENCE_LEVELS = np.abs(_BIN_LOGITS).astype(np.intp)
_BIN_ERRORS = (1 / (1 + np.exp(_BIN_LOGITS))).astype(np.float32)
_MIXER_LEARNING_RATE = 1e-3
_REFINER_LEARNING_RATE = 3e-4
_BLOCK_NIBBLES = 320
_STRETCH_NIBBLES = 1000 * _BLOCK_NIBBLES
_TEXT_BATCH_SIZE = 40
_COUNT_BATCH_SIZE = 8192
_MERGE_BATCH_SIZE = 32_768
_SORTED_AT_ONCE = 655_360
_MATCH_BATCH_SIZE = 16_384
_MAX_MATCH_CONFIDENCE = 5 << 8


class Stream(NamedTuple):
    """Texts concatenated into a byte stream for prediction. A position is the index of a byte to predict."""

    data: np.ndarray
    history: (
        np.ndarray
    )  # the eight bytes before each position, with the latest as the most significant
    word_shift: (
        np.ndarray
    )  # number of history bits preceding the current word and its leading space
    recalled: np.ndarray  # see ``predict_from_matches``
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Stream":
        """Build a stream from texts without newlines. Each is left-padded with spaces and terminated by a newline."""
        padded, bounds = buffers(wrap_texts(texts, " " * _HISTORY_BYTES, _END_OF_TEXT))
        history = np.ndarray(
            len(padded) - _HISTORY_BYTES, "<u8", padded, strides=(1,)
        ).copy()
        in_word = np.ones(len(history), bool)
        word_shift = np.full(len(history), 56, np.uint8)
        for lag in range(1, _HISTORY_BYTES):
            in_word &= padded[_HISTORY_BYTES - lag : -lag] != SPACE
            word_shift -= in_word * np.uint8(8)
        data = padded[_HISTORY_BYTES:]
        return cls(
            data,
            history,
            word_shift,
            predict_from_matches(data, history, bounds),
            bounds[:-1],
            bounds[1:] - _HISTORY_BYTES,
        )

    def gaps(self) -> np.ndarray:
        """Return the padding positions between texts, which only reset the history for the next text."""
        return (self.ends[:-1, None] + np.arange(_HISTORY_BYTES)).ravel()


class Counts(NamedTuple):
    """Counters sorted by unique key, so that the counters of each context are contiguous."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def sum(cls, parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> "Counts":
        """Sum values by key. Each part must be sorted by key."""
        return cls._merged(parts, run_sums)

    @classmethod
    def union(cls, parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> "Counts":
        """Merge subsets of the same counts, deduplicating by key. Each part must be sorted by key."""
        return cls._merged(parts, lambda values, bounds: values.take(bounds[:-1]))

    @classmethod
    def _merged(
        cls,
        parts: Iterable[tuple[np.ndarray, np.ndarray]],
        combine: Callable[..., np.ndarray],
    ) -> "Counts":
        """Merge parts one key range at a time. Keys are hashes, so equal-width ranges are roughly balanced."""
        parts = [cls(*part) for part in parts if len(part[0])]
        capacity = sum(len(part.keys) for part in parts)
        size = 0
        merged = cls(np.empty(capacity, np.uint64), np.empty(capacity, np.int64))
        if not parts:
            return merged
        min_key = min(part.keys[0] for part in parts)
        max_key = max(part.keys[-1] for part in parts)
        num_ranges = 1 + capacity // _MERGE_BATCH_SIZE
        starts = min_key + (max_key - min_key) // num_ranges * np.arange(
            num_ranges, dtype=np.uint64
        )
        for ranges in zip(
            *(pairwise([*part.keys.searchsorted(starts), None]) for part in parts)
        ):
            chunks = [
                (part.keys[start:end], part.values[start:end])
                for part, (start, end) in zip(parts, ranges)
            ]
            keys, values = map(np.concatenate, zip(*chunks))
            order = np.argsort(keys, kind="stable")
            keys = keys.take(order)
            bounds = find_run_bounds(keys)
            out_slice = slice(size, size := size + len(bounds) - 1)
            merged.keys[out_slice], merged.values[out_slice] = keys.take(
                bounds[:-1]
            ), combine(values.take(order), bounds)
        for column in merged:
            column.resize(size, refcheck=False)
        return merged

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct contexts and the total count of each."""
        contexts = self.keys & _CONTEXT_MASK
        bounds = find_run_bounds(contexts)
        return contexts.take(bounds[:-1]), run_sums(self.values, bounds)

    def select(self, contexts: np.ndarray) -> tuple["Counts", np.ndarray]:
        """Return the counters of ``contexts`` in the order given, and each counter's index into ``contexts``."""
        starts = self.keys.searchsorted(contexts)
        counter_indices, context_indices = _expand_runs(
            starts, self.keys.searchsorted(contexts | 15, "right") - starts
        )
        return (
            Counts(self.keys.take(counter_indices), self.values.take(counter_indices)),
            context_indices,
        )

    def buckets(self, contexts: np.ndarray) -> np.ndarray:
        """Return a row of sixteen counts per context. The cost scales with the key range that ``contexts`` spans."""
        min_key = contexts.min(initial=_CONTEXT_MASK)
        max_key = contexts.max(initial=0) | 15
        span = slice(
            self.keys.searchsorted(min_key), self.keys.searchsorted(max_key, "right")
        )
        return CompactCounts.of(Counts(self.keys[span], self.values[span])).buckets(
            contexts
        )


@dataclass(frozen=True)
class CompactCounts:
    """Memory-efficient counts for caching in a task. Each context is stored once and integers are downcast."""

    contexts: np.ndarray  # sorted, followed by a sentinel for unknown contexts
    bounds: np.ndarray  # offsets of each context's counters
    nibbles: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, counts: Counts) -> "CompactCounts":
        """Compact ``counts`` losslessly."""
        bounds = find_run_bounds(counts.keys & _CONTEXT_MASK)
        contexts = np.append(
            counts.keys.take(bounds[:-1]) & _CONTEXT_MASK, _CONTEXT_MASK
        )
        nibbles = counts.keys.astype(np.uint8) & 15
        return cls(
            contexts,
            _downcast_counts(np.append(bounds, bounds[-1])),
            nibbles,
            _downcast_counts(counts.values),
        )

    def buckets(self, contexts: np.ndarray) -> np.ndarray:
        """Return a row of sixteen counts per context."""
        first, last = self.contexts.searchsorted(
            [contexts.min(initial=_CONTEXT_MASK), contexts.max(initial=0)]
        )
        indices = first + self.contexts[first:last].searchsorted(contexts)
        starts = self.bounds.take(indices).astype(np.intp)
        is_present = self.contexts.take(indices) == contexts
        counter_indices, row_indices = _expand_runs(
            starts, self.bounds.take(indices + is_present).astype(np.intp) - starts
        )
        buckets = np.zeros(16 * len(contexts), np.int64)
        buckets[row_indices << 4 | self.nibbles.take(counter_indices)] = (
            self.values.take(counter_indices)
        )
        return buckets.reshape(-1, 16)

    def predict(self, keys: np.ndarray) -> np.ndarray:
        """Compute each key's prediction on demand. Contexts that rarely repeat are not worth precomputing."""
        return LazyPredictions(self.buckets).take(keys)


@dataclass(frozen=True)
class Contexts:
    """The prefix code of each byte, used to derive its counter keys.

    Each nibble of a code is stored as ``16 * prefix_id + value``, where ``prefix_id`` identifies the preceding nibbles
    and is part of the nibble's context.
    """

    spellings: np.ndarray

    @classmethod
    def of(cls, byte_counts: np.ndarray) -> "Contexts":
        """Build a complete prefix code that assigns the shortest codes to the most frequent bytes."""
        codes, prefixes, prefix_ids = [], [()], count()
        for num_codes in _BYTES_BY_NIBBLES:
            extended = [
                (*prefix, 16 * prefix_id + nibble)
                for prefix, prefix_id in zip(prefixes, prefix_ids)
                for nibble in range(16)
            ]
            codes, prefixes = codes + extended[:num_codes], extended[num_codes:]
        code_table = np.full((256, len(_BYTES_BY_NIBBLES)), _NO_NIBBLE, np.uint16)
        for byte, code in zip(
            np.argsort(-byte_counts, kind="stable"), codes, strict=True
        ):
            code_table[byte, : len(code)] = code
        return cls(code_table)

    def nibbles(self, stream: Stream) -> np.ndarray:
        """Return the index of every nibble of every text in order, as ``4 * byte position + offset in the code``."""
        nibble_mask = (self.spellings != _NO_NIBBLE).view(np.uint32).take(stream.data)
        nibble_mask[stream.gaps()] = 0
        return np.flatnonzero(nibble_mask.view(bool))

    def keys(self, stream: Stream, nibbles: np.ndarray) -> np.ndarray:
        """Return the counter keys of the observed values for rows of nibbles, with shape (row, predictor, nibble)."""
        positions = nibbles >> 2
        offsets = nibbles.astype(np.uint16) & 3
        history = stream.history.take(positions)
        matches = stream.recalled.take(positions)
        actual = self.spellings.take(
            stream.data.take(positions).astype(np.uint16) << 2 | offsets
        )
        match_diff = actual ^ self.spellings.take((matches & 255) << 2 | offsets)
        # All long matches share the first bucket, which counts the XOR of the actual and predicted nibbles.
        is_long_match = (matches >= _MAX_MATCH_CONFIDENCE) & (match_diff < 16)
        keys = np.empty((len(nibbles), NUM_PREDICTORS, nibbles.shape[1]), np.uint64)
        np.right_shift(history[:, None], _SHIFTS, out=keys[:, :-2])
        np.right_shift(history, stream.word_shift.take(positions), out=keys[:, -1])
        keys[:, -2] = history >> 48 << 16 | matches
        # Add 1 so that an all-zero history does not hash to the same value for every predictor.
        keys += 1
        keys *= _HASH_MULTIPLIERS
        keys &= _CONTEXT_MASK
        keys ^= _BYTE_NIBBLE_KEYS.take(actual, mode="clip")[:, None]
        np.copyto(keys[:, -2], match_diff, where=is_long_match)
        return keys

    def blocks(
        self, stream: Stream, block_size: int = _COUNT_BATCH_SIZE
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a stream's nibbles in blocks of ``block_size``, each with its keys as a single row."""
        nibbles = self.nibbles(stream)
        for block in np.split(nibbles, range(block_size, len(nibbles), block_size)):
            yield block, self.keys(stream, block[None])

    def all_keys(self, stream: Stream, nibbles: np.ndarray) -> np.ndarray:
        """Compute the keys for any number of nibbles in batches, with shape (predictor, nibble)."""
        keys = np.empty((NUM_PREDICTORS, len(nibbles)), np.uint64)
        for batch in _slices(len(nibbles), _COUNT_BATCH_SIZE):
            keys[:, batch] = self.keys(stream, nibbles[None, batch])[0]
        return keys

    def count(self, stream: Stream) -> Counts:
        """Count every nibble of a stream in each of its contexts."""
        keys = self.all_keys(stream, self.nibbles(stream)).ravel()
        keys.sort()
        bounds = find_run_bounds(keys)
        return Counts(keys.take(bounds[:-1]), np.diff(bounds))

    def lacking(
        self, stream: Stream, index: "ContextIndex"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and text index for every occurrence of a context missing from ``index``."""
        contexts, positions = [], []
        for nibbles, keys in self.blocks(stream):
            _, misses = index.guess(keys.ravel())
            contexts.append(keys.take(misses) & _CONTEXT_MASK)
            positions.append(nibbles.take(misses, mode="wrap") >> 2)
        contexts = np.concatenate(contexts)
        positions = np.concatenate(positions)
        runs = KeyRuns.of(contexts)
        is_missing = runs.spread(
            index.contexts.take(index.contexts.searchsorted(runs.keys)) != runs.keys
        )
        return contexts.compress(is_missing), stream.ends.searchsorted(
            positions.compress(is_missing), "right"
        )


@dataclass(frozen=True)
class ContextIndex:
    """Sorted contexts plus a sentinel, with a table mapping each hash prefix to its most frequent context's index."""

    contexts: np.ndarray
    guesses: np.ndarray

    @classmethod
    def of(cls, counts: Counts) -> "ContextIndex":
        """Index all contexts of ``counts``."""
        contexts, totals = counts.totals()
        prefix_bits = max(len(contexts) - 1, 0).bit_length() + 2
        order = np.argsort(totals)
        prefix_table = np.zeros(1 << prefix_bits, np.int32)
        prefix_table[contexts.take(order) >> 64 - prefix_bits] = order
        return cls(np.append(contexts, _CONTEXT_MASK), prefix_table)

    def guess(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each key's candidate context index by hash prefix, and also return the indices of the misses."""
        prefixes = keys >> 65 - len(self.guesses).bit_length()
        indices = self.guesses.take(prefixes.view(np.int64), mode="clip").astype(
            np.intp
        )
        return indices, np.flatnonzero(
            self.contexts.take(indices, mode="clip") ^ keys > 15
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's context index and the indices of keys mapped to the sentinel. Fastest on sorted keys."""
        indices, misses = self.guess(keys)
        missed_contexts = keys.take(misses) & _CONTEXT_MASK
        indices[misses] = insertion_points = self.contexts.searchsorted(missed_contexts)
        not_found = misses[self.contexts.take(insertion_points) != missed_contexts]
        indices[not_found] = len(self.contexts) - 1
        return indices, not_found


class Predictor(Protocol):
    """Interface for looking up ``predict_bits`` results by counter key."""

    def take(self, keys: np.ndarray) -> np.ndarray:
        """Return the prediction for each key."""


class KeyRuns(NamedTuple):
    """Key occurrences sorted into runs, so that each distinct key is processed once with sequential memory access."""

    keys: np.ndarray  # distinct and sorted
    bounds: np.ndarray  # offsets of each key's run
    uses: np.ndarray  # original index of each run element

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeyRuns":
        """Group keys by sorting packed (hash prefix, nibble, index) integers, several times faster than an argsort."""
        index_bits = len(keys).bit_length()
        packed = np.arange(len(keys), dtype=np.uint64)
        for batch in _slices(len(keys), _MERGE_BATCH_SIZE):
            packed[batch] |= (
                keys[batch] >> index_bits & _CONTEXT_MASK | keys[batch] & 15
            ) << index_bits
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed.view(np.int64)
        sorted_keys = keys.take(order, mode="clip")
        # Contexts that share a hash prefix may still be interleaved.
        if (sorted_keys[1:] < sorted_keys[:-1]).any():
            order = order.take(np.argsort(sorted_keys, kind="stable"))
            sorted_keys = keys.take(order)
        bounds = find_run_bounds(sorted_keys)
        return cls(sorted_keys.take(bounds[:-1]), bounds, order)

    def counts(self, weights: np.ndarray) -> Counts:
        """Sum the ``weights`` of each key's occurrences. Optimized for the case where most weights are 1."""
        weights = weights.take(self.uses, mode="clip")
        sums = np.diff(self.bounds)
        non_unit = np.flatnonzero(weights != 1)
        np.add.at(
            sums,
            self.bounds.searchsorted(non_unit, "right") - 1,
            weights.take(non_unit).astype(np.int64) - 1,
        )
        return Counts(self.keys, sums)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter each key's value to all of its occurrences, in the original order."""
        scattered = np.empty(len(self.uses), values.dtype)
        scattered[self.uses] = values.repeat(np.diff(self.bounds))
        return scattered


@dataclass(frozen=True)
class LazyPredictions:
    """Predictions computed on demand. Adjacent keys with the same context share one bucket lookup."""

    buckets_of: Callable[[np.ndarray], np.ndarray]

    def take(self, keys: np.ndarray) -> np.ndarray:
        """Return the prediction for each key."""
        predictions = np.empty(len(keys), np.uint32)
        for batch in _slices(len(keys), _COUNT_BATCH_SIZE):
            contexts = keys[batch] & _CONTEXT_MASK
            bounds = find_run_bounds(contexts)
            slots = owners(bounds) << 4 | keys[batch].view(np.int64) & 15
            predictions[batch] = _predict_bits_at_slots(
                self.buckets_of(contexts.take(bounds[:-1])), slots
            )
        return predictions


@dataclass(frozen=True)
class Predictions:
    """Precomputed ``predict_bits`` results for indexed contexts. Others fall back to ``further``, then to even odds."""

    index: ContextIndex
    table: np.ndarray
    further: CompactCounts | None = None

    @classmethod
    def of(cls, counts: Counts) -> "Predictions":
        """Precompute predictions for all contexts of ``counts``."""
        index = ContextIndex.of(counts)
        contexts = index.contexts[:-1]
        table = allocate_aligned_table(16 * len(index.contexts))
        for start in range(0, len(contexts), _COUNT_BATCH_SIZE):
            buckets = counts.buckets(contexts[start : start + _COUNT_BATCH_SIZE])
            table[16 * start :][: buckets.size] = predict_bits(buckets)
        return cls(index, table)

    def __getstate__(self) -> dict:
        # Pad the table so that it can be aligned in place after unpickling, without allocating a second one.
        return vars(self) | {"table": np.pad(self.table, (0, _BUCKET_BYTES))}

    def __setstate__(self, state: dict) -> None:
        table = _align_to_cache_line(state["table"])
        table[:] = state["table"][: len(table)]
        vars(self).update(state, table=table)

    def take(self, keys: np.ndarray) -> np.ndarray:
        """Return the prediction for each key."""
        runs = KeyRuns.of(keys.ravel())
        slots, not_found = self.index.find(runs.keys)
        slots <<= 4
        slots |= runs.keys.view(np.int64) & 15
        predictions = self.table.take(slots, mode="clip")
        if self.further and len(not_found):
            predictions[not_found] = self.further.predict(runs.keys.take(not_found))
        return runs.spread(predictions).reshape(keys.shape)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the n + 1 offsets that delimit the n runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run of integers. Runs must be non-empty."""
    return np.diff(np.cumsum(values, dtype=np.int64).take(bounds[1:] - 1), prepend=0)


def _slices(length: int, batch_size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + batch_size, length))
        for start in range(0, length, batch_size)
    )


def _expand_runs(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in the runs with the given starts and sizes, and the run index of each position."""
    bounds = sizes_to_bounds(sizes)
    run_indices = owners(bounds)
    return (
        np.arange(len(run_indices)) + (starts - bounds[:-1]).take(run_indices),
        run_indices,
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def predict_from_matches(
    data: np.ndarray, history: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Predict each byte as the one that last followed the same history in the same text.

    Each result is ``256 * confidence + byte``. Confidence starts at 1 and increases by one for each window of the last
    1, 2, 4 and 8 bytes that was predicted entirely correctly. The result is 0 if the history is new to the text.
    """
    split_points = np.unique(
        [
            *np.searchsorted(bounds, range(0, bounds[-1], _MATCH_BATCH_SIZE)),
            len(bounds) - 1,
        ]
    )
    batches = (bounds[first : last + 1] for first, last in pairwise(split_points))
    return np.concatenate(
        [
            _predict_match_batch(
                data[batch[0] : batch[-1]], history[batch[0] : batch[-1]], batch
            )
            for batch in batches
        ]
    )


def _predict_match_batch(
    data: np.ndarray, history: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    hashes = owners(bounds)[: len(data)].view(np.uint64)
    hashes += history
    hashes *= GOLDEN_RATIO_MULTIPLIER
    # Sorting by (hash of text index and history, position) puts each position right after its previous occurrence.
    positions = _find_candidate_duplicates(hashes)
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    keys = hashes.take(positions) & ~position_mask | positions.view(np.uint64)
    keys.sort()
    same_hash = np.flatnonzero(keys[:-1] ^ keys[1:] <= position_mask)
    previous, current = (
        (keys[indices] & position_mask).view(np.int64)
        for indices in (same_hash, same_hash + 1)
    )
    matches = np.zeros(len(data), np.uint16)
    matches[current] = (data[previous] + np.uint16(256)) * (
        history[previous] == history[current]
    )

    is_correct = np.concatenate([[False], matches == data + np.uint16(256)])[:-1]
    confidence = is_correct.astype(np.uint8)
    for lag in (1, 2, 4):
        is_correct[lag:] &= is_correct[:-lag]
        confidence += is_correct
    confidence *= matches > 0
    return matches + (confidence.astype(np.uint16) << 8)


def _find_candidate_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Return the positions of hashes that share a prefix with another. Most do not, and so can skip the sort."""
    prefix_bits = len(hashes).bit_length() + 2
    prefixes = (hashes >> (64 - prefix_bits)).view(np.int64)
    positions = np.arange(len(hashes), dtype=np.uint32)
    position_by_prefix = np.empty(1 << prefix_bits, np.uint32)
    position_by_prefix[prefixes] = positions
    stored_positions = position_by_prefix.take(prefixes)
    has_collision = stored_positions != positions
    has_collision[stored_positions.compress(has_collision)] = True
    return np.flatnonzero(has_collision)


def allocate_aligned_table(size: int) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned uint32 array, so that reading a bucket touches one line instead of two."""
    return _align_to_cache_line(np.zeros(size + _BUCKET_BYTES, np.uint32))


def _align_to_cache_line(padded: np.ndarray) -> np.ndarray:
    return padded[-padded.ctypes.data % _BUCKET_BYTES // padded.itemsize :][
        : len(padded) - _BUCKET_BYTES
    ]


def predict_bits(counts: np.ndarray) -> np.ndarray:
    """Return the conditional log-odds of each counter's four nibble bits, packed into four signed bytes.

    Each bit is conditioned on the preceding bits. A byte is odd if its context is frequent, which the log-odds alone
    would not indicate.
    """
    sums = counts.reshape(-1, 16).T.astype(np.float32, order="C")
    table = np.zeros(sums.shape, np.uint32)
    for bit in (3, 2, 1, 0):
        zero_counts, one_counts = sums[0::2], sums[1::2]
        sums = zero_counts + one_counts
        log_odds = _quantize_log_odds(zero_counts, one_counts)
        packed = (
            np.stack([log_odds, -log_odds], axis=1).view(np.uint8).astype(np.uint32)
            << 8 * bit
        )
        by_prefix = table.reshape(len(log_odds), 2, 8 >> bit, table.shape[1])
        by_prefix |= packed[:, :, None]
    return table.T.ravel()


def _predict_bits_at_slots(counts: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Compute ``predict_bits`` for ``slots`` only, as most contexts are queried for just one or two nibble values."""
    sums = counts.astype(np.float32).ravel()
    predictions = np.empty((len(slots), 4), np.int8)
    for bit in (3, 2, 1, 0):
        log_odds = _quantize_log_odds(sums.take(slots & ~1), sums.take(slots | 1))
        predictions[:, bit] = log_odds * (1 - 2 * (slots.astype(np.int8) & 1))
        sums, slots = sums[0::2] + sums[1::2], slots >> 1
    return predictions.view(np.uint32).ravel()


def _quantize_log_odds(zero_counts: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
    is_frequent = (zero_counts + one_counts >= _FREQUENT_CONTEXT_COUNT).astype(
        np.float32
    )
    scaled_log_odds = (
        _STEPS_PER_LOGIT
        * np.log((zero_counts + _PSEUDO_COUNT) / (one_counts + _PSEUDO_COUNT))
    ).clip(-126, 126)
    return (2 * np.rint((scaled_log_odds - is_frequent) / 2) + is_frequent).astype(
        np.int8
    )


@dataclass(frozen=True)
class Mixer:
    """Mixing weights by gate and predictor, and a calibration gain for each confidence level."""

    weights: np.ndarray
    gains: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Return a mixer that weights all predictors equally."""
        weights = np.full((_NUM_GATES, NUM_PREDICTORS), 1 / NUM_PREDICTORS, np.float32)
        return cls(weights, np.ones(_CONFIDENCE_LEVELS, np.float32))

    def trained(
        self, stream: Stream, predictor: Predictor, contexts: Contexts
    ) -> "Mixer":
        """Return a new mixer after one online training pass over texts held out of the counts in ``predictor``.

        ``predictor.take`` is called once per context type, with the keys of all nibbles in order. A long stream is
        split into segments that are processed in lockstep, and their updates are averaged at each step.
        """
        weights, gains = self.weights, self.gains.copy()
        inputs = np.stack(
            [
                predictor.take(keys)
                for keys in contexts.all_keys(stream, contexts.nibbles(stream))
            ]
        )
        num_segments = 1 + inputs.shape[1] // _STRETCH_NIBBLES
        remainder = inputs.shape[1] % num_segments
        segments = np.ascontiguousarray(
            inputs[:, remainder:]
            .reshape(NUM_PREDICTORS, num_segments, -1)
            .swapaxes(0, 1)
        )
        blocks = [inputs[None, :, :remainder]] if remainder else []
        blocks += np.split(
            segments, range(_BLOCK_NIBBLES, segments.shape[2], _BLOCK_NIBBLES), axis=2
        )
        for step, block in enumerate(blocks):
            # Decay the learning rate linearly towards zero, so that the last texts do not dominate the weights.
            decay = 1 - step / len(blocks)
            segment_weights = np.repeat(weights[None], len(block), axis=0)
            bins = _mix_and_update_weights(
                block, segment_weights, decay * _MIXER_LEARNING_RATE
            )
            weights = segment_weights.mean(axis=0)
            bin_counts = np.bincount(
                bins.ravel().clip(0, len(_BIN_LOGITS) - 1), minlength=len(_BIN_LOGITS)
            ) / len(block)
            gradients = (
                bin_counts
                * _BIN_LOGITS
                / (1 + np.exp(_BIN_LOGITS * gains.take(_BIN_CONFIDENCE_LEVELS)))
            )
            gains += (
                decay
                * _REFINER_LEARNING_RATE
                * np.bincount(_BIN_CONFIDENCE_LEVELS, gradients, _CONFIDENCE_LEVELS)
            )
        return Mixer(weights, gains)

    def bits(
        self, stream: Stream, predictor: Predictor, contexts: Contexts
    ) -> np.ndarray:
        """Return the code length in bits of each text, including its terminator.

        Texts of similar length are batched together and scored one block at a time.
        """
        nibbles = contexts.nibbles(stream)
        starts, ends = nibbles.searchsorted([4 * stream.starts, 4 * stream.ends])
        predictions = np.zeros(
            (NUM_PREDICTORS, len(nibbles) + _BLOCK_NIBBLES), np.uint32
        )
        for batch in _slices(len(nibbles), _SORTED_AT_ONCE):
            for row, keys in zip(
                predictions, contexts.all_keys(stream, nibbles[batch])
            ):
                row[batch] = predictor.take(keys)
        blocks = sliding_window_view(predictions, _BLOCK_NIBBLES, axis=1).swapaxes(0, 1)
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        nats = np.zeros(len(lengths))
        bin_losses = np.logaddexp(
            0, -_BIN_LOGITS * self.gains[_BIN_CONFIDENCE_LEVELS]
        ).astype(np.float32)
        for batch_start in range(0, len(order), _TEXT_BATCH_SIZE):
            text_indices = order[batch_start : batch_start + _TEXT_BATCH_SIZE]
            weights = np.repeat(self.weights[None], len(text_indices), axis=0)
            for offset in range(0, lengths[text_indices[0]], _BLOCK_NIBBLES):
                text_indices = text_indices[lengths[text_indices] > offset]
                # A text's last block overruns into the next text. That loss is masked, and the update is never used.
                inputs = np.ascontiguousarray(blocks[starts[text_indices] + offset])
                bins = _mix_and_update_weights(
                    inputs, weights[: len(text_indices)], _MIXER_LEARNING_RATE
                )
                losses = bin_losses.take(bins, mode="clip")
                remaining_bits = 4 * (lengths[text_indices] - offset)
                for row in np.flatnonzero(remaining_bits < losses.shape[1]):
                    losses[row, remaining_bits[row] :] = 0
                nats[text_indices] += losses.sum(axis=1)
        return nats / np.log(2)


def _mix_and_update_weights(
    predictions: np.ndarray, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Return the bin indices of the mixed log-odds of a block's observed bits, and update ``weights`` in place.

    Each row's weights take one gradient step after mixing. Bin indices may be out of range and must be clipped. The
    gate is whether the word predictor's context is frequent.
    """
    inputs = predictions.view(np.int8).astype(np.float32)
    is_frequent = (predictions.view(np.int8)[:, -1] & 1).astype(np.float32)
    scaled_weights = weights * (_BINS_PER_LOGIT / _STEPS_PER_LOGIT)
    scaled_weights[:, 1] -= scaled_weights[:, 0]
    base_logits, frequent_delta = (scaled_weights @ inputs).swapaxes(0, 1)
    mixed = frequent_delta * is_frequent
    mixed += base_logits
    np.rint(mixed, out=mixed)
    mixed += _CENTER_BIN
    bins = mixed.astype(np.intp)
    errors = _BIN_ERRORS.take(bins, mode="clip")
    total_gradient, gated_gradient = (
        np.vecdot(error[:, None], inputs) for error in (errors, errors * is_frequent)
    )
    weights[:, 0] += (
        learning_rate / _STEPS_PER_LOGIT * (total_gradient - gated_gradient)
    )
    weights[:, 1] += learning_rate / _STEPS_PER_LOGIT * gated_gradient
    return bins
