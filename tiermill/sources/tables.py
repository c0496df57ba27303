"""Read, overwrite and verify columnar tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiermill.errors import DataCheckError
from tiermill.operators.counting import RowCounter
from tiermill.sources.storage import next_version

log = logging.getLogger(__name__)

_SALT_BUCKETS_PER_PARTITION = 4


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with an explicit schema, in that schema's column order.

    Partition columns keep their type, so department ``01`` is not read as the number 1, and a
    table without files reads as empty. Filters on partition columns use partition pruning.
    """
    return (
        spark.read.schema(schema).format(file_format).load(path).select(*schema.names)
    )


def from_values(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike ``createDataFrame``, this starts no Python workers."""
    literals = (F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    return spark.tvf.inline(F.array(*literals).cast(f"array<struct<{schema}>>"))


def stored_row_id(table_name: str) -> Column:
    """Return a row ID hashed from the table-relative file path and the row's index in that file.

    It distinguishes duplicate rows, even in identical files in different directories. It is stable
    across input splits and task retries, and does not change when the data directory is moved.
    """
    relative_path = F.substring_index(
        "_metadata.file_path", table_path("", table_name), -1
    )
    return F.xxhash64(relative_path, "_metadata.row_index")


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that a partitioned write produces few, evenly sized files.

    Repartitioning by the partition columns alone would send a hot key to one task. Instead, each key
    is salted into a few buckets by input partition ID, and Spark splits any that are still too large.
    """
    if not partition_by:
        return df
    salted_df = df.withColumn(
        "_lane", F.spark_partition_id() % _SALT_BUCKETS_PER_PARTITION
    )
    return salted_df.hint("rebalance", *partition_by, "_lane").drop("_lane")


def overwrite(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Overwrite the whole table at ``path`` and return a DataFrame that reads it back.

    The new table is written to a staging directory, so a failed write leaves the existing table
    intact. ``options`` are passed to the writer.
    """
    with next_version(df.sparkSession, path) as staging_path:
        _write(
            repartition_for_write(df, partition_by),
            staging_path,
            partition_by,
            file_format,
            **options,
        )
    return read_with_schema(df.sparkSession, path, df.schema, file_format)


def overwrite_verified(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Like :func:`overwrite`, but verify the staged row count and schema before committing."""
    spark = df.sparkSession
    counter = RowCounter(repartition_for_write(df, partition_by))
    with next_version(spark, path) as staging_path:
        _write(counter.table, staging_path, partition_by, file_format)
        staged_df = read_with_schema(spark, staging_path, df.schema, file_format)
        verify_stored_table(
            staged_df, staging_path, counter.rows, partition_by, file_format
        )
    log.info("wrote and verified %d rows at %s", counter.rows, path)
    return read_with_schema(spark, path, df.schema, file_format)


def verify_stored_table(
    stored_df: DataFrame,
    path: str,
    expected_count: int,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Check the row count of a table read from ``path``, and that its files match its schema.

    Both checks need only file footers and partition directory names.
    """
    actual_count = stored_df.count()
    if actual_count != expected_count:
        raise DataCheckError(
            f"{path} holds {actual_count} rows instead of {expected_count}"
        )
    if not expected_count:
        return

    def get_column_types(df: DataFrame) -> dict[str, str]:
        return {
            name: "folder" if name in partition_by else dtype
            for name, dtype in df.dtypes
        }

    actual_types = get_column_types(
        stored_df.sparkSession.read.format(file_format).load(path)
    )
    if actual_types != get_column_types(stored_df):
        raise DataCheckError(
            f"{path} has the columns {actual_types} instead of {get_column_types(stored_df)}"
        )


def try_write(df: DataFrame, path: str, mode: str) -> bool:
    """Write Parquet with save mode ``error``, ``append``, ``ignore`` or ``overwrite``.

    Return False if the write fails because the target already exists. Other errors are re-raised.
    """
    try:
        df.write.mode(mode).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        log.info("write refused: %s already exists", path)
        return False
    return True


def _write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str,
    **options: str,
) -> None:
    writer = df.write.format(file_format).mode("overwrite").partitionBy(*partition_by)
    writer.options(**options, partitionOverwriteMode="static").save(path)
