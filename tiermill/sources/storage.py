"""Inspect and replace directories on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.mkdirs(jvm_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern, sorted by path."""
    filesystem, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(jvm_path) or []
    )


def require_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Like :func:`glob_paths`, but raise ``FileNotFoundError`` if nothing matches."""
    paths = glob_paths(spark, pattern)
    if not paths:
        raise FileNotFoundError(f"nothing matches {pattern}")
    return paths


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Return the size in bytes of a directory's data files, excluding markers like ``_SUCCESS``."""

    def get_size(path: str) -> int:
        filesystem, jvm_path = hadoop_path(spark, path)
        return filesystem.getContentSummary(jvm_path).getLength()

    return get_size(folder) - sum(map(get_size, glob_paths(spark, f"{folder}/_*")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this exact path."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    filesystem, jvm_path = hadoop_path(spark, path)
    if exists(spark, new_path) or not filesystem.rename(
        jvm_path, hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


@contextmanager
def next_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory to overwrite, which replaces ``path`` if the block succeeds.

    The staging directory is ``.<name>.spare``, a sibling of ``path``. The two are swapped by rename
    on exit, so no data is copied, readers never see a partially written table, and the previous
    version is retained. An interrupted swap is recovered on the next call.
    """
    _, jvm_path = hadoop_path(spark, path)
    hidden_prefix = f"{jvm_path.getParent().toString() or '.'}/.{jvm_path.getName()}"
    staging_path = f"{hidden_prefix}.spare"
    swap_path = f"{hidden_prefix}.leaving"
    if exists(spark, swap_path):
        rename(spark, swap_path, staging_path if exists(spark, path) else path)
    yield staging_path
    if exists(spark, path):
        rename(spark, path, swap_path)
        rename(spark, staging_path, path)
        rename(spark, swap_path, staging_path)
        spark.catalog.refreshByPath(path)
    else:
        rename(spark, staging_path, path)
