"""Write a corpus as binary shards of token sequences, pre-shuffled into training order.

Documents are concatenated in storage order and split into fixed-length sequences. A keyed permutation assigns each
sequence a slot, and each shard stores a range of slots at a fixed stride. A trainer can therefore read sequentially and
resume from any slot with one seek. The output depends on the table and the key, never on the cluster configuration.

Texts are tokenized twice: once to count tokens and once to build sequences. In exchange, the token ids are shuffled
only once and need no intermediate storage.
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string

from skyweave.llm.feistel import FeistelPermutation
from skyweave.llm.tasks import Columns, get_chunk_slices, map_partitions, text_of
from skyweave.llm.texts import to_list_array, sizes_to_bounds, from_buffers, owners
from skyweave.llm.tokenizing import (
    TOKENIZER_CHUNK_BYTES,
    Encoder,
    broadcast_encoder,
    get_vocabulary_size,
)
from skyweave.session import get_parallelism
from skyweave.storage.files import VersionedFolder, qualify_path

_MANIFEST_FILENAME = "manifest.json"
_FRAGMENT_SCHEMA = "slot bigint, position bigint, ids binary, doc_ids array<bigint>"
_INDEX_SCHEMA = (
    "slot bigint, sequence_id bigint, shard int, byte_offset bigint, n_tokens bigint, ids_crc32 bigint,"
    " doc_ids array<bigint>"
)


@dataclass(frozen=True)
class Shards:
    """Metadata and reader for a set of shards. The last sequence of the corpus is padded with ``end_id``."""

    folder: str
    key: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int

    @classmethod
    def open(cls, folder: str) -> "Shards":
        """Load the manifest from a version folder, given as an absolute path or URI. Requires no Spark session."""
        fs, path = _resolve_filesystem(f"{folder}/{_MANIFEST_FILENAME}")
        with fs.open_input_stream(path) as manifest:
            return cls(**{**json.loads(manifest.read()), "folder": folder})

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the corpus to its slot."""
        return FeistelPermutation(-(-self.n_tokens // self.sequence_length), self.key)

    @property
    def count(self) -> int:
        """The number of shards."""
        return math.ceil(self.order.size / self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def location(self, shard_id: int) -> str:
        """Return the file path of a shard."""
        return f"{self.folder}/shard-{shard_id:07d}.bin"

    def read(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield the sequences in training order, starting at ``first_slot``."""
        first_shard, slot_offset = divmod(
            min(first_slot, self.order.size), self.sequences_per_shard
        )
        for shard_id in range(first_shard, self.count):
            fs, path = _resolve_filesystem(self.location(shard_id))
            with fs.open_input_file(path) as source:
                source.seek(slot_offset * self.stride if shard_id == first_shard else 0)
                while record := source.read(self.stride):
                    yield np.frombuffer(record, self.dtype)

    def index(self, spark: SparkSession) -> DataFrame:
        """Read each slot's sequence id, location, unpadded token count, CRC-32 of the stored bytes and document ids."""
        return spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")


def write_shards(
    spark: SparkSession,
    documents_path: str,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
) -> Shards:
    """Tokenize the Parquet table at ``documents_path`` and write its shards as a new version under ``output_dir``.

    Documents are ordered by file name, then by position in the file. Every row contributes its token ids followed by
    ``end_id``, including duplicates and rows with a null id; a null or empty text contributes only ``end_id``. Extra
    columns are ignored. An empty table produces a manifest, an empty index and no shards. Token ids are stored in
    16 bits if the whole vocabulary fits, and in 32 bits otherwise.
    """
    source_df = spark.read.parquet(documents_path)
    file_metadata = source_df.metadataColumn("_metadata")
    split_key = format_string(
        "%s %019d", file_metadata["file_path"], file_metadata["file_block_start"]
    )
    docs_df = source_df.select(
        split_key.alias("split"),
        col("doc_id").cast("bigint"),
        text_of("text").alias("text"),
    )
    encode = broadcast_encoder(spark, tokenizer_path, end_id)
    dtype = (
        "<u2"
        if max(get_vocabulary_size(tokenizer_path) - 1, end_id) < 1 << 16
        else "<u4"
    )

    with _pin_file_splits(spark), VersionedFolder(
        spark, qualify_path(spark, output_dir)
    ).writing() as folder:
        split_offsets, n_tokens = _compute_split_offsets(docs_df, encode)
        shards = Shards(
            folder, key, n_tokens, sequence_length, sequences_per_shard, dtype, end_id
        )
        offsets_broadcast = spark.sparkContext.broadcast(split_offsets)
        fragments_df = map_partitions(
            docs_df,
            _FRAGMENT_SCHEMA,
            lambda batches: _build_fragments(
                shards, offsets_broadcast.value, encode, batches
            ),
        )
        # Slots are dense, so the range partition boundaries are known without a sampling pass.
        shards_per_task = max(1, math.ceil(shards.count / get_parallelism(spark)))
        partition_id = expr(f"int(slot DIV {shards_per_task * sequences_per_shard})")
        partitioned_df = fragments_df.repartitionById(
            max(1, math.ceil(shards.count / shards_per_task)), partition_id
        )
        sorted_df = partitioned_df.sortWithinPartitions("slot", "position")
        map_partitions(
            sorted_df,
            _INDEX_SCHEMA,
            lambda batches: _write_shard_range(shards, batches),
        ).write.parquet(f"{folder}/index")
        fs, path = _resolve_filesystem(f"{folder}/{_MANIFEST_FILENAME}")
        with fs.open_output_stream(path) as manifest:
            manifest.write(json.dumps(asdict(shards), indent=2).encode())
    return shards


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe=":/@")
    )


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across scans. By default they depend on the executors available at scan time."""
    config_key = "spark.sql.files.minPartitionNum"
    original_value = spark.conf.get(config_key, None)
    spark.conf.set(config_key, original_value or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(config_key)


def _chunk_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(split, chunk)`` pairs, where each size-bounded chunk holds consecutive documents from one file split."""
    for batch in batches:
        splits = pc.run_end_encode(batch["split"])
        for split, (start, end) in zip(
            splits.values.to_pylist(), pairwise([0, *splits.run_ends.to_pylist()])
        ):
            docs = batch[start:end]
            yield from (
                (split, docs[chunk])
                for chunk in get_chunk_slices(docs["text"], TOKENIZER_CHUNK_BYTES)
            )


def _compute_split_offsets(
    docs_df: DataFrame, encode: Encoder
) -> tuple[dict[str, int], int]:
    """Return each file split's starting token offset and the total token count. Collects only one count per split."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"split": [split], "tokens": [len(encode(chunk["text"])[0])]}
            for split, chunk in _chunk_by_split(batches)
        )

    split_sizes = sorted(
        map_partitions(docs_df, "split string, tokens bigint", count_tokens)
        .groupBy("split")
        .sum("tokens")
        .collect()
    )
    offsets = sizes_to_bounds([n_tokens for _, n_tokens in split_sizes]).tolist()
    return {split: offset for (split, _), offset in zip(split_sizes, offsets)}, offsets[
        -1
    ]


def _build_fragments(
    shards: Shards,
    split_offsets: dict[str, int],
    encode: Encoder,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Tokenize documents into sequence fragments, each with its global token offset as ``position``."""
    sequence_length = shards.sequence_length
    for split, chunks in groupby(_chunk_by_split(batches), itemgetter(0)):
        position = split_offsets[split]
        for _, chunk in chunks:
            ids, doc_offsets = encode(chunk["text"])
            fragment_offsets = np.unique(
                [
                    0,
                    *range(-position % sequence_length, len(ids), sequence_length),
                    len(ids),
                ]
            )
            first_doc = (
                np.searchsorted(doc_offsets, fragment_offsets[:-1], side="right") - 1
            )
            list_offsets = sizes_to_bounds(
                np.searchsorted(doc_offsets, fragment_offsets[1:]) - first_doc
            )
            doc_indices = (
                np.arange(list_offsets[-1])
                + (first_doc - list_offsets[:-1])[owners(list_offsets)]
            )
            stored_ids = ids.astype(shards.dtype)
            yield {
                "slot": shards.order.forward(
                    (position + fragment_offsets[:-1]) // sequence_length
                ),
                "position": position + fragment_offsets[:-1],
                "ids": from_buffers(
                    stored_ids,
                    fragment_offsets * stored_ids.itemsize,
                    pa.large_binary(),
                ),
                "doc_ids": to_list_array(
                    chunk["doc_id"].take(doc_indices), list_offsets
                ),
            }
            position += len(ids)


def _write_shard_range(
    shards: Shards, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for shard_id, shard_fragments in groupby(
        fragments, lambda fragment: fragment["slot"] // shards.sequences_per_shard
    ):
        yield pa.Table.from_pylist(
            list(_write_shard(shards, shard_id, shard_fragments))
        ).to_pydict()


def _write_shard(
    shards: Shards, shard_id: int, fragments: Iterable[dict]
) -> Iterator[dict]:
    """Write one shard and yield its index rows.

    The shard is written to a temporary file and renamed once complete. Every task attempt writes identical bytes, so
    retries are idempotent.
    """
    fs, path = _resolve_filesystem(shards.location(shard_id))
    temp_path = f"{path.rpartition('/')[0]}/.attempt-{uuid.uuid4().hex}"
    padding = np.full(shards.sequence_length, shards.end_id, shards.dtype)
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as sink:
        for slot, group in groupby(fragments, itemgetter("slot")):
            slot_fragments = list(group)
            ids = b"".join(fragment["ids"] for fragment in slot_fragments)
            n_tokens = len(ids) // padding.itemsize
            record = ids + padding[n_tokens:].tobytes()
            sink.write(record)
            yield {
                "slot": slot,
                "sequence_id": slot_fragments[0]["position"] // shards.sequence_length,
                "shard": shard_id,
                "byte_offset": slot % shards.sequences_per_shard * shards.stride,
                "n_tokens": n_tokens,
                "ids_crc32": zlib.crc32(record),
                "doc_ids": [
                    doc_id
                    for fragment in slot_fragments
                    for doc_id in fragment["doc_ids"]
                ],
            }
    fs.move(temp_path, path)
