"""Idempotent incremental loads into a Parquet table, delivery by delivery.

The table is partitioned by delivery, optionally nested under business partitions such as the
event month. Late-arriving rows can then be added to an old month without rewriting it, and a
delivery's rows can be replaced without reading any other data.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from posixpath import basename, dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tiermill.sources.storage import glob_paths


def replace_deliveries(
    df: DataFrame, path: str, partition_by: Sequence[str], deliveries: Collection[str]
) -> None:
    """Overwrite the given deliveries with ``df``. The last partition column identifies the delivery.

    Other deliveries are untouched, and nothing changes if reading ``df`` fails. The write is
    idempotent, even after an interrupted run. If a corrected delivery no longer has rows for a
    partition it previously populated, that partition is overwritten with an empty file.
    """
    spark = df.sparkSession
    delivery_dir_names = {f"{partition_by[-1]}={delivery}" for delivery in deliveries}

    def list_delivery_files() -> set[str]:
        partitions = glob_paths(
            spark, "/".join([path, *(f"{key}=*" for key in partition_by)])
        )
        delivery_partitions = [
            part for part in partitions if unquote(basename(part)) in delivery_dir_names
        ]
        return {
            file
            for part in delivery_partitions
            for file in glob_paths(spark, f"{part}/part-*")
        }

    previous_files = list_delivery_files()
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))

    for stale_partition in set(map(dirname, previous_files & list_delivery_files())):
        df.drop(*partition_by).limit(0).write.parquet(stale_partition, mode="overwrite")
