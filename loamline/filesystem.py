"""File system helpers for any storage the session can access (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the scheme Spark would use."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the entry names in ``directory`` in arbitrary order, or nothing if it is missing."""
    filesystem, hadoop_path = _resolve_path(spark, directory)
    if filesystem.exists(hadoop_path):
        entries = filesystem.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def validate_directory_contents(
    spark: SparkSession, directory: str, pattern: str, kind: str
) -> None:
    """Raise unless every entry in ``directory`` matches ``pattern`` or is a Spark write artifact.

    Call this before an overwrite so that a mistyped path cannot delete unrelated files.
    """
    expected = re.compile(
        rf"{pattern}|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
    )
    for name in list_directory(spark, directory):
        if not expected.fullmatch(name):
            raise ValueError(
                f"Not replacing {directory}: {name} is no part of a {kind}"
            )


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of the files under ``directory``."""
    filesystem, hadoop_path = _resolve_path(spark, directory)
    return filesystem.getContentSummary(hadoop_path).getLength()


def create_directory(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_path(spark, directory)
    filesystem.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire small file into memory."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


class StagingDirectory:
    """A uniquely named staging directory.

    Delete and move are exposed only on this class, so they affect only files created by this run.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the directory."""
        filesystem, source = _resolve_path(self._spark, f"{self.path}/{name}")
        _, target = _resolve_path(self._spark, f"{self.path}/{new_name}")
        if not filesystem.rename(source, target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def remove(self, name: str = "") -> None:
        """Recursively delete one entry or, by default, the whole directory."""
        filesystem, hadoop_path = _resolve_path(self._spark, f"{self.path}/{name}")
        filesystem.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        filesystem, hadoop_path = _resolve_path(self._spark, self.path)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
