"""Parquet tables maintained by a streaming job and readable from their directory alone.

Rows are hash-partitioned into buckets. Each batch writes a new version containing the affected buckets, plus a
manifest that lists the current directories of all buckets.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from skyweave.session import get_parallelism
from skyweave.storage.files import (
    VersionedFolder,
    resolve_hadoop_path,
    read_json,
    list_subfolders,
    write_json,
)
from skyweave.storage.scratch import snapshot

# Batch ID for the initial load, i.e. rows that exist before the stream starts.
INITIAL_BATCH = -1

_MANIFEST_FILE = "table.json"
_SHOWN, _HIDDEN = "rows", "markers"


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of the table that a streaming job maintains in ``folder``."""
    version_path = VersionedFolder(spark, folder).current_path()
    if version_path is None:
        raise FileNotFoundError(f"No batch has been written to {folder}.")
    manifest = read_json(spark, f"{version_path}/{_MANIFEST_FILE}")
    return _scan(spark, folder, manifest, manifest["parts"], [_SHOWN]).selectExpr(
        *manifest["columns"]
    )


@dataclass
class IncrementalTable:
    """A table bucketed by ``keys``. Batches are upserted with ``merge``, or appended if ``merge`` is not set.

    Readers see the rows that satisfy the ``shown`` predicate, projected through the SQL expressions in ``columns``.
    Other rows, such as tombstones for deleted keys, are stored separately and used only by later merges. In merge
    mode, each bucket is always a single directory. In append mode, a bucket's directories are compacted whenever two
    hold the same number of batches, so each row is rewritten only a logarithmic number of times.

    Directories written by this instance are deleted ``grace_batches`` batches after being superseded, so in-flight
    reads can finish. Output from earlier runs is left to a retention policy. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    shown: str = "true"
    columns: Sequence[str] = ("*",)
    grace_batches: int = 4
    _own_folders: set[str] = field(default_factory=set)
    _superseded: list[list[str]] = field(default_factory=list)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently, so replays leave the table unchanged."""
        # Fully consume the batch even on replay; Spark only commits streaming state once it has been read to the end.
        batch = snapshot(
            batch_df.select(*self.schema.names), buckets=collect_set(self._bucket())
        )
        if not self.has(batch_id):
            self._commit(batch.rows, batch.metrics["buckets"], batch_id)
        batch.discard()

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id <= self._manifest["batch"]

    def read(self) -> DataFrame:
        """Read the current visible rows."""
        return self._state(self._manifest["parts"], [_SHOWN]).selectExpr(*self.columns)

    def read_buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Read all stored rows from only the buckets that the keys in ``keys_df`` hash to."""
        bucket_ids = {
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        }
        return self._state(
            {
                bucket: parts
                for bucket, parts in self._manifest["parts"].items()
                if bucket in bucket_ids
            }
        )

    @cached_property
    def _manifest(self) -> dict:
        if version_path := VersionedFolder(self.spark, self.folder).current_path():
            return read_json(self.spark, f"{version_path}/{_MANIFEST_FILE}")
        layout = {
            "schema": self.schema.jsonValue(),
            "columns": list(self.columns),
            "buckets": get_parallelism(self.spark),
        }
        return {**layout, "batch": INITIAL_BATCH - 1, "parts": {}}

    def _bucket(self) -> Column:
        return pmod(xxhash64(lit(0), *self.keys), lit(self._manifest["buckets"])).cast(
            "string"
        )

    def _state(
        self, parts: dict, kinds: Collection[str] = (_SHOWN, _HIDDEN)
    ) -> DataFrame:
        return _scan(self.spark, self.folder, self._manifest, parts, kinds)

    def _commit(
        self, batch_df: DataFrame, buckets: Sequence[str], batch_id: int
    ) -> None:
        parts = dict(self._manifest["parts"])
        parts_to_compact = {}
        for bucket in buckets:
            retained_parts, parts_to_compact[bucket], batch_count = (
                list(parts.get(bucket, [])),
                [],
                1,
            )
            while retained_parts and (
                self.merge or retained_parts[-1]["batches"] <= batch_count
            ):
                parts_to_compact[bucket].append(retained_parts.pop())
                batch_count += parts_to_compact[bucket][-1]["batches"]
            parts[bucket] = [*retained_parts, {"batches": batch_count}]

        combined_df = self._state(parts_to_compact).unionByName(batch_df)
        partition_cols = {
            "_bucket": self._bucket(),
            "_kind": when(expr(self.shown), _SHOWN).otherwise(_HIDDEN),
        }
        output_df = (
            self.merge(combined_df) if self.merge else combined_df
        ).withColumns(partition_cols)
        with VersionedFolder(self.spark, self.folder).writing(
            batch_id - INITIAL_BATCH
        ) as version_path:
            output_df.hint("rebalance", "_bucket").write.partitionBy(
                *partition_cols
            ).parquet(version_path)
            for bucket in buckets:
                path = f"{version_path.rpartition('/')[2]}/_bucket={bucket}"
                kinds = [
                    name.removeprefix("_kind=")
                    for name in list_subfolders(self.spark, f"{self.folder}/{path}")
                ]
                parts[bucket][-1] |= {"path": path, "kinds": kinds}
                self._own_folders.add(path)
            write_json(
                self.spark,
                f"{version_path}/{_MANIFEST_FILE}",
                {**self._manifest, "batch": batch_id, "parts": parts},
            )
        self._manifest.update(batch=batch_id, parts=parts)
        self._retire(
            [
                part["path"]
                for bucket_parts in parts_to_compact.values()
                for part in bucket_parts
            ]
        )

    def _retire(self, paths: list[str]) -> None:
        self._superseded.append([path for path in paths if path in self._own_folders])
        self._own_folders.difference_update(paths)
        for path in (
            self._superseded.pop(0)
            if len(self._superseded) > self.grace_batches
            else ()
        ):
            file_system, expired_path = resolve_hadoop_path(
                self.spark, f"{self.folder}/{path}"
            )
            file_system.delete(expired_path, True)


def _scan(
    spark: SparkSession,
    folder: str,
    manifest: dict,
    parts: dict,
    kinds: Collection[str],
) -> DataFrame:
    all_parts = (part for bucket_parts in parts.values() for part in bucket_parts)
    paths = [
        f"{folder}/{part['path']}/_kind={kind}"
        for part in all_parts
        for kind in part["kinds"]
        if kind in kinds
    ]
    return spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(*paths)
