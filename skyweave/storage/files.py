"""File utilities and versioned folders for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMPLETE_MARKER = "_COMPLETE"
_VERSION_DIGITS = 10


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path, including its scheme."""
    return resolve_hadoop_path(spark, location)[1].toString()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subfolders of ``folder``."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return [
        status.getPath().getName()
        for status in file_system.listStatus(path)
        if status.isDirectory()
    ]


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file on the driver."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(json.dumps(content, indent=2).encode())


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered version folders under ``root``, each visible only after it is committed with a marker file.

    A job writes to a new folder and creates the marker last. Readers therefore never see a partial write, and the
    previous version remains current if the job fails. Versions are never overwritten.
    """

    spark: SparkSession
    root: str

    def complete(self) -> dict[int, str]:
        """Return the paths of committed versions, keyed by version number, oldest first."""
        file_system, pattern = resolve_hadoop_path(
            self.spark, f"{self.root}/v{'[0-9]' * _VERSION_DIGITS}-*/{_COMPLETE_MARKER}"
        )
        folder_names = sorted(
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(pattern) or []
        )
        return {
            int(name[1 : 1 + _VERSION_DIGITS]): f"{self.root}/{name}"
            for name in folder_names
        }

    def current_path(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(reversed(self.complete().values()), None)

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a unique path for ``version`` (the next one by default) and commit it if the block succeeds."""
        if version is None:
            version = max(self.complete(), default=0) + 1
        path = f"{self.root}/v{version:0{_VERSION_DIGITS}d}-{uuid.uuid4().hex[:8]}"
        yield path
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{path}/{_COMPLETE_MARKER}"
        )
        file_system.create(marker_path, False).close()


def resolve_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version in ``folder``, or ``folder`` itself if it has none."""
    return VersionedFolder(spark, folder).current_path() or folder
