"""Intermediate tables that survive executor loss.

They are stored in a per-run directory under ``spark.checkpoint.dir``, which all nodes share.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tiermill.sources.storage import hadoop_path

_RUN_NAME = f"tiermill-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tiermill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside this run's scratch directory."""
    return f"{get_scratch_root(spark)}/{_RUN_NAME}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def recovery_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new directory path that is deleted on success and kept for recovery on failure."""
    recovery_dir = f"{parent}/{uuid.uuid4().hex}"
    yield recovery_dir
    _delete_folder(spark, recovery_dir)


def materialize(df: DataFrame, label: str, options: dict | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, computing it once and truncating lineage.

    ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as the query finishes.

    Chained :func:`materialize` steps never reuse earlier shuffle files, which would otherwise stay
    on the executors' disks until their query plans are garbage collected.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def released(spark: SparkSession) -> Iterator[None]:
    """Delete this run's scratch directory when the block exits, including any results stored in it."""
    run_dir = f"{get_scratch_root(spark)}/{_RUN_NAME}"
    try:
        yield
    finally:
        _delete_folder(spark, run_dir)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    filesystem, path = hadoop_path(spark, own_folder)
    filesystem.delete(path, True)
