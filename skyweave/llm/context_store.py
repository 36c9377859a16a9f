"""Store the context counts of a corpus in a table that scales with it, and join them to the texts that need them.

Counters are stored and shuffled in packed pages, which is far cheaper than one row per counter. Keys are assigned to
pages by their leading bits, and the number of pages grows with the corpus.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, shiftright

from skyweave.llm.context_mixing import Contexts, Counts, Stream, find_run_bounds
from skyweave.llm.tasks import (
    Columns,
    get_chunk_slices,
    map_partitions,
    map_texts,
    release_memory,
)
from skyweave.llm.texts import split_words
from skyweave.operators.rows import top_n
from skyweave.session import get_parallelism
from skyweave.storage.scratch import snapshot

_PACKED_SCHEMA = "part int, size bigint, packed binary"
_COUNT_CHUNK_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 20
_LOOKUP_BATCH_SIZE = 1 << 15
_TEXT_BYTES_PER_PAGE = 1 << 22
_CONTEXTS_PER_JOINED_PAGE = 1 << 18
_PARTS_PER_TASK = 8
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

KeyValueArrays = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ContextStore:
    """Counts for ``size`` distinct contexts, stored in up to ``2**page_bits`` packed pages."""

    pages: DataFrame
    page_bits: int
    size: int

    @classmethod
    def of(
        cls, training_df: DataFrame, contexts: Contexts, n_bytes: int
    ) -> "ContextStore":
        """Build a store by counting the contexts in the ``text`` column, whose total size is about ``n_bytes``."""
        page_bits = max(
            get_parallelism(training_df.sparkSession) - 1,
            n_bytes // _TEXT_BYTES_PER_PAGE,
        ).bit_length()

        def pack_pages(counts: Counts) -> Columns:
            return _pack(_get_page_ids(counts.keys, page_bits), *counts)

        def count_contexts(chunks: Iterator[pa.Array]) -> Iterator[Columns]:
            chunk_counts = (
                contexts.count(Stream.of(split_words(texts).texts()))
                for texts in chunks
            )
            return map(pack_pages, _merge_counts(chunk_counts, 2 * _PAIR_BATCH_SIZE))

        def sum_page_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for part_batches in _group_batches_by_part(batches):
                for counts in _merge_counts(_unpack(part_batches)):
                    yield {**pack_pages(counts), "contexts": [len(counts.totals()[0])]}

        partials_df = _repartition_by_part(
            map_texts(training_df, _PACKED_SCHEMA, count_contexts, _COUNT_CHUNK_BYTES),
            1 << page_bits,
        )
        totals_df = map_partitions(
            partials_df, f"{_PACKED_SCHEMA}, contexts bigint", sum_page_counts
        )
        with freeing_shuffles(training_df.sparkSession):
            pages = snapshot(totals_df, contexts=F.sum("contexts"))
        return cls(
            pages.rows.drop("contexts"), page_bits, pages.metrics["contexts"] or 0
        )

    def most_frequent(self, limit: int) -> Counts:
        """Return the counts of at most ``limit`` top contexts, using a frequency cutoff to avoid sorting them."""

        def compute_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for page in _unpack(batches):
                yield dict(
                    zip(
                        ("total", "n"),
                        np.unique(Counts(*page).totals()[1], return_counts=True),
                    )
                )

        def select_frequent(counts: Counts) -> np.ndarray:
            contexts, totals = counts.totals()
            return contexts[totals > cutoff]

        cutoff = 0
        if self.size > limit:
            histogram_df = (
                map_partitions(self.pages, "total bigint, n bigint", compute_histograms)
                .groupBy("total")
                .agg(F.sum("n"))
            )
            histogram = top_n(histogram_df, [desc("total")], limit + 1).toArrow()
            cutoff = (
                histogram[0]
                .to_numpy()[np.cumsum(histogram[1].to_numpy()) > limit]
                .max()
            )
        return self.collect(select_frequent)

    def collect(self, selector: Callable[[Counts], np.ndarray]) -> Counts:
        """Collect counts for the contexts that ``selector`` returns per page. Callers must bound the result size."""

        def filter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for page in map(Counts._make, _unpack(batches)):
                selected, _ = page.select(selector(page))
                yield _pack(np.zeros(len(selected.keys), np.int32), *selected)

        return Counts.sum(
            _unpack(
                map_partitions(self.pages, _PACKED_SCHEMA, filter_pages)
                .toArrow()
                .to_batches()
            )
        )

    def map_joined(
        self,
        texts_df: DataFrame,
        n_parts: int,
        extract_contexts: Callable[[pa.Array], KeyValueArrays],
        schema: str,
        compute: Callable[[Counts, Iterator[pa.RecordBatch]], Iterable[Columns]],
    ) -> DataFrame:
        """Apply ``compute`` to each ``part`` of ``texts_df``, passing the part's required counts and its batches.

        Part ids must be less than ``n_parts``. ``extract_contexts`` maps a chunk of ``text`` to contexts, each paired
        with the index of a text that needs it. ``texts_df`` is read twice, so it must be deterministic.
        """
        n_pages = max(
            get_parallelism(texts_df.sparkSession),
            self.size // _CONTEXTS_PER_JOINED_PAGE,
        )
        page_bits = min(self.page_bits, (n_pages - 1).bit_length())

        def iter_required_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[KeyValueArrays]:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in get_chunk_slices(batch["text"])
            ):
                contexts, text_indices = extract_contexts(chunk["text"])
                yield contexts, chunk["part"].to_numpy().astype(np.int64)[text_indices]

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for contexts, parts in map(
                _concat_pairs, _batch_pairs(iter_required_contexts(batches))
            ):
                order = np.argsort(contexts)
                yield _pack(
                    _get_page_ids(contexts[order], page_bits),
                    contexts[order],
                    parts[order],
                )

        pages_df = self.pages.withColumn(
            "part", shiftright("part", self.page_bits - page_bits)
        )
        requests_df = map_partitions(
            texts_df.select("part", "text"), _PACKED_SCHEMA, build_requests
        )
        counts_df = _map_with_counts(
            pages_df, requests_df, 1 << page_bits, _PACKED_SCHEMA, _lookup_counts
        )
        return _map_with_counts(counts_df, texts_df, n_parts, schema, compute)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when the query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _lookup_counts(
    page: Counts, questions: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Look up the counters each part requests from a page. Batches are small because a context can have 16 counters."""
    for contexts, parts in map(_concat_pairs, _batch_pairs(_unpack(questions))):
        order = np.argsort(contexts, kind="stable")
        order = order[
            np.argsort(
                parts.astype(np.min_scalar_type(parts.max()))[order], kind="stable"
            )
        ]
        contexts, parts = contexts[order], parts[order]
        distinct_indices = np.flatnonzero(
            np.append(True, (contexts[1:] != contexts[:-1]) | (parts[1:] != parts[:-1]))
        )
        for batch_indices in np.split(
            distinct_indices,
            range(_LOOKUP_BATCH_SIZE, len(distinct_indices), _LOOKUP_BATCH_SIZE),
        ):
            matched_counts, request_indices = page.select(contexts[batch_indices])
            yield _pack(parts[batch_indices][request_indices], *matched_counts)


def _map_with_counts(
    counts_df: DataFrame,
    rows_df: DataFrame,
    n_parts: int,
    schema: str,
    compute: Callable[[Counts, Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Buffer one part's packed counts at a time, deduplicate them, and stream the part's rows through ``compute``."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part_batches in _group_batches_by_part(batches):
            buffered_counts = []
            for batch in part_batches:
                n_count_rows = batch["streamed"].false_count
                buffered_counts += _unpack([batch[:n_count_rows]])
                if n_count_rows < len(batch):
                    yield from compute(
                        Counts.union(_drain(buffered_counts)),
                        chain([batch[n_count_rows:]], part_batches),
                    )
                    break
            release_memory()

    join_sides = counts_df.withColumn("streamed", lit(False)), rows_df.withColumn(
        "streamed", lit(True)
    )
    union_df = join_sides[0].unionByName(join_sides[1], allowMissingColumns=True)
    return map_partitions(
        _repartition_by_part(union_df, n_parts, "streamed"), schema, join_partition
    )


def _repartition_by_part(df: DataFrame, n_parts: int, *sort_columns: str) -> DataFrame:
    """Distribute whole parts evenly across tasks, sorted so that each part's rows are contiguous."""
    n_tasks = max(get_parallelism(df.sparkSession), n_parts // _PARTS_PER_TASK)
    return df.repartitionById(n_tasks, "part").sortWithinPartitions(
        "part", *sort_columns
    )


def _group_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return an iterator of batch slices for each run of consecutive rows with the same ``part``."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_bounds(batch["part"].to_numpy()))
    )
    return map(
        itemgetter(1),
        groupby(slices, lambda batch_slice: batch_slice["part"][0].as_py()),
    )


def _get_page_ids(keys: np.ndarray, page_bits: int) -> np.ndarray:
    return (keys >> 64 - page_bits).astype(np.int32)


def _drain(buffer: list[KeyValueArrays]) -> Iterator[KeyValueArrays]:
    """Remove and yield a list's items in order, so that each array is freed once the consumer is done with it."""
    buffer.reverse()
    while buffer:
        yield buffer.pop()


def _batch_pairs(pairs: Iterable[KeyValueArrays]) -> Iterator[Iterator[KeyValueArrays]]:
    """Group pairs into batches of about ``_PAIR_BATCH_SIZE`` keys. A batch's last pair may take it over the limit."""
    buffer, size = [], 0
    for keys, values in pairs:
        buffer.append((keys, values))
        if (size := size + len(keys)) >= _PAIR_BATCH_SIZE:
            yield _drain(buffer)
            buffer, size = [], 0
    if size:
        yield _drain(buffer)


def _concat_pairs(pairs: Iterable[KeyValueArrays]) -> KeyValueArrays:
    return tuple(map(np.concatenate, zip(*pairs)))


def _merge_counts(
    counts: Iterable[KeyValueArrays], flush_threshold: float = np.inf
) -> Iterator[Counts]:
    """Sum counts by key, flushing a partial sum whenever it reaches ``flush_threshold`` counters."""
    buffer = []
    for batch in _batch_pairs(counts):
        buffer = [Counts.sum(chain(_drain(buffer), batch))]
        if len(buffer[0].keys) >= flush_threshold:
            yield buffer.pop()
    yield from _drain(buffer)
    release_memory()


def _pack(parts: np.ndarray, keys: np.ndarray, values: np.ndarray) -> Columns:
    """Pack each run of ``parts`` into one row. Key deltas are small, so they compress well as byte planes."""
    bounds, packed = find_run_bounds(parts), []
    for start, end in pairwise(bounds):
        words = np.stack(
            [
                np.diff(keys[start:end], prepend=np.uint64(0)),
                values[start:end].view(np.uint64),
            ],
            axis=1,
        )
        packed.append(pa.compress(words.view(np.uint8).T.ravel(), "zstd", asbytes=True))
    return {"part": parts[bounds[:-1]], "size": np.diff(bounds), "packed": packed}


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[KeyValueArrays]:
    for batch in batches:
        for size, packed in zip(batch["size"].to_pylist(), batch["packed"]):
            byte_planes = np.frombuffer(
                pa.decompress(packed.as_buffer(), 16 * size, "zstd"), np.uint8
            ).reshape(16, size)
            deltas, values = byte_planes.T.ravel().view(np.uint64).reshape(size, 2).T
            yield np.cumsum(deltas), values.astype(np.int64)
