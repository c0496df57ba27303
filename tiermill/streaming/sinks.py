"""Write a stream to a Parquet table in append, complete or update output mode.

All sinks are idempotent when a batch is replayed after a failure. Each function returns the table
as of the end of the run. Under ``target``, data is stored in ``table`` and the stream's progress
and state in ``checkpoint``; the two must be kept together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill.operators.cleaning import deduplicate_by_key
from tiermill.operators.layout import cached
from tiermill.sources.storage import make_folder
from tiermill.sources.tables import repartition_for_write, overwrite, read_with_schema
from tiermill.streaming.runner import run_stream

# State partition count for aggregations whose cardinality is bounded by a code list. Input tasks
# pre-aggregate, so these partitions receive one row per group and task.
SMALL_STATE_PARTITIONS = 2


def append_rows(
    stream_df: DataFrame,
    target: str,
    follow_seconds: float | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append each finalized row exactly once; the sink's metadata log hides uncommitted files."""
    spark = stream_df.sparkSession
    table_dir = f"{target}/table"
    make_folder(spark, table_dir)
    writer = (
        stream_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_dir)
    )
    run_stream(spark, writer, f"{target}/checkpoint", follow_seconds, state_partitions)
    return read_with_schema(spark, table_dir, stream_df.schema)


def append_deduplicated_rows(
    stream_df: DataFrame,
    period: Column,
    target: str,
    follow_seconds: float | None = None,
) -> DataFrame:
    """Append each distinct row once, however late its duplicates arrive. Comparison is null-safe.

    Batches are anti-joined against the target table, which avoids unbounded streaming state. The
    table is partitioned by ``period``, and a batch is compared only with the periods it contains.
    Within a period, each batch writes its own ``batch_id`` partition, which a replay overwrites.
    """
    spark = stream_df.sparkSession
    table_dir = f"{target}/table"
    make_folder(spark, table_dir)

    def add_partition_columns(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumns(
            {"period": period, "batch_id": F.lit(batch_id).cast("long")}
        )

    schema = add_partition_columns(stream_df, 0).schema

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            add_partition_columns(batch_df.distinct(), batch_id)
        ) as incoming_df:
            periods = [
                row.period for row in incoming_df.select("period").distinct().collect()
            ]
            in_periods = F.col("period").isin(periods) | F.isnull("period")
            stored_df = read_with_schema(batch_df.sparkSession, table_dir, schema)
            existing_df = stored_df.where(in_periods & (F.col("batch_id") != batch_id))
            join_conditions = [
                incoming_df[name].eqNullSafe(existing_df[name])
                for name in stream_df.columns
            ]
            writer = repartition_for_write(
                incoming_df.join(existing_df, join_conditions, "left_anti"), ["period"]
            ).write
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                table_dir, mode="overwrite", partitionBy=["period", "batch_id"]
            )

    writer = stream_df.writeStream.foreachBatch(append_batch)
    run_stream(spark, writer, f"{target}/checkpoint", follow_seconds)
    return read_with_schema(spark, table_dir, schema).select(*stream_df.columns)


def publish_snapshot(
    agg_df: DataFrame,
    target: str,
    follow_seconds: float | None = None,
    state_partitions: int | None = SMALL_STATE_PARTITIONS,
    present: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Overwrite the table with the complete result of a streaming aggregation after each batch.

    ``present`` transforms the result before it is written, for example to add display names.
    """
    spark = agg_df.sparkSession
    table_dir = f"{target}/table"
    make_folder(spark, table_dir)

    def write_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        overwrite(present(batch_df), table_dir)

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    run_stream(spark, writer, f"{target}/checkpoint", follow_seconds, state_partitions)
    return read_with_schema(spark, table_dir, present(agg_df).schema)


def publish_changes(
    agg_df: DataFrame,
    keys: Sequence[str],
    target: str,
    follow_seconds: float | None = None,
    state_partitions: int | None = SMALL_STATE_PARTITIONS,
) -> DataFrame:
    """Upsert the groups updated by each batch, keeping the latest row for each key.

    Each row carries the ``batch_id`` that last updated it. Even and odd batches write to separate
    directories, each merging its changes with the other directory's rows, so a batch never
    overwrites data it needs for a replay and the table does not grow with the number of batches.
    """
    spark = agg_df.sparkSession
    table_dirs = [f"{target}/table/even", f"{target}/table/odd"]
    for table_dir in table_dirs:
        make_folder(spark, table_dir)

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("long"))

    schema = add_batch_id(agg_df, 0).schema

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        previous_df = read_with_schema(
            updates_df.sparkSession, table_dirs[(batch_id - 1) % 2], schema
        )
        merged_df = deduplicate_by_key(
            previous_df.union(add_batch_id(updates_df, batch_id)), keys, ["batch_id"]
        )
        merged_df.write.parquet(table_dirs[batch_id % 2], mode="overwrite")

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_stream(spark, writer, f"{target}/checkpoint", follow_seconds, state_partitions)
    return deduplicate_by_key(
        spark.read.schema(schema).parquet(*table_dirs), keys, ["batch_id"]
    )
