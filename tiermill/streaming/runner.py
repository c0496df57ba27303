"""Read file streams and run checkpointed streaming queries."""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tiermill.sources.storage import make_folder

log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files that land in a directory, which may be empty or not yet exist.

    Without ``files_per_batch``, each micro-batch reads all files that arrived since the previous one.
    """
    make_folder(spark, path)
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark silently skips a new file whose timestamp is a week behind the newest one.
    return reader.option("maxFileAge", "36500d").load(path)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    follow_seconds: float | None = None,
    state_partitions: int | None = None,
) -> None:
    """Resume from ``checkpoint``, process all available files, and stop.

    With ``follow_seconds``, the query instead keeps running for that long. Set ``state_partitions``
    to keep a low-cardinality aggregation from writing thousands of empty state files per batch;
    the partition count is fixed in the checkpoint on the first run.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if follow_seconds is None:
        writer = writer.trigger(availableNow=True)
    query = _start_query(spark, writer, state_partitions)
    try:
        query.awaitTermination(follow_seconds)
    finally:
        query.stop()
    for progress in query.recentProgress:
        dropped_count = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        log.info(
            "batch %d: %d rows read, %d late groups dropped",
            progress.batchId,
            progress.numInputRows,
            dropped_count,
        )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int | None
) -> StreamingQuery:
    """Start the query, which copies the session config, then restore the shuffle partition count."""
    with _start_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, num_partitions or original_partitions)
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)
