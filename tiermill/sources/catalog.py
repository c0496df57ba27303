"""Partitioned Parquet tables in the session catalog, updated in place by upserts.

Plain Parquet has no transactions: a table supports one writer at a time, and readers may see a
partially applied upsert. An interrupted upsert never loses rows, and rerunning it completes it. All
recovery state is stored in the table directory, so a persistent catalog is not required.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.errors import DataCheckError
from tiermill.functions.predicates import any_of
from tiermill.sources.storage import exists, glob_paths, rename
from tiermill.sources.tables import (
    repartition_for_write,
    from_values,
    overwrite,
    read_with_schema,
    table_path,
)

log = logging.getLogger(__name__)

# Spark readers ignore directories whose names start with an underscore.
_JOURNAL_DIR = "_refreshes"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog database at ``location`` if it does not already exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        args={"name": name, "location": location},
    )


def create_table(
    rows: DataFrame, table: str, partition_by: str, location: str | None = None
) -> None:
    """Register a table in the catalog, initializing it with ``rows`` unless its directory exists.

    The location defaults to ``<name>.parquet`` under the database directory. Does nothing if the
    table is already registered.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        return
    database, _, name = table.rpartition(".")
    database_location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    location = location or table_path(database_location, name)
    if not exists(spark, location):
        overwrite(rows, location, [partition_by])
    # Set the location afterwards: a table created with one is external and keeps dropped partitions' files.
    table_ddl = f"({rows.schema.toNullable().toDDL()}) USING parquet PARTITIONED BY (`{partition_by}`)"
    spark.sql(f"CREATE TABLE IDENTIFIER(?) {table_ddl}", args=[table])
    spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", args=[table, location])
    spark.catalog.recoverPartitions(table)


def upsert(
    updates: DataFrame, table: str, keys: Sequence[str], partition_by: str
) -> None:
    """Upsert ``updates`` into ``table``, replacing rows that match on ``keys`` and inserting the rest.

    Null or duplicate keys in ``updates`` raise ``DataCheckError``. Only affected partitions are
    rewritten, and partitions left empty are dropped.

    The new partition data is first staged in a journal in the table directory. If the job stops
    while swapping partitions, the next call, from any process, completes that swap first.
    """
    spark, keys = updates.sparkSession, list(keys)
    recover_interrupted_upserts(spark, table, partition_by)
    existing = spark.table(table)
    changed_partitions, emptied_partitions = _affected_partitions(
        existing, updates, keys, partition_by
    )
    if not changed_partitions:
        return
    partition = F.col(partition_by).cast("string")
    in_changed_partition = partition.isin(changed_partitions) | (
        partition.isNull() & F.lit(None in changed_partitions)
    )
    merged = (
        existing.where(in_changed_partition)
        .join(updates, keys, "left_anti")
        .unionByName(updates)
    )

    with scratch.recovery_folder(spark, _journal_path(spark, table)) as entry:
        repartition_for_write(merged, [partition_by]).write.parquet(
            f"{entry}/draft/content"
        )
        from_values(spark, zip(emptied_partitions), "value string").write.parquet(
            f"{entry}/draft/emptied"
        )
        rename(spark, f"{entry}/draft", f"{entry}/pending")
        _publish(spark, entry, table, partition_by)
    log.info(
        "refreshed %s: partitions %s touched, %s left empty",
        table,
        changed_partitions,
        emptied_partitions,
    )


def recover_interrupted_upserts(
    spark: SparkSession, table: str, partition_by: str
) -> None:
    """Replay pending journal entries to complete any interrupted partition swaps."""
    for entry in map(
        dirname, glob_paths(spark, f"{_journal_path(spark, table)}/*/pending")
    ):
        _publish(spark, entry, table, partition_by)
        log.info(
            "finished a stopped refresh of %s; %s is no longer needed", table, entry
        )


def _journal_path(spark: SparkSession, table: str) -> str:
    table_metadata = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(?)", args=[table]
    ).collect()
    location = {row.col_name: row.data_type for row in table_metadata}["Location"]
    return f"{location}/{_JOURNAL_DIR}"


def _affected_partitions(
    existing: DataFrame, updates: DataFrame, keys: list[str], partition_by: str
) -> tuple[list[str | None], list[str | None]]:
    """Return the partitions an upsert changes and the subset it leaves empty."""
    partition = F.col(partition_by).cast("string")
    is_invalid_key = any_of(F.count("*") > 1, *map(F.isnull, keys))
    update_keys = updates.groupBy(*keys).agg(
        F.first(partition_by).alias("_target"), is_invalid_key.alias("_ambiguous")
    )
    is_replaced = F.col("_ambiguous").isNotNull()
    existing_flags = existing.join(update_keys, keys, "left").select(
        partition, is_replaced, ~is_replaced, "_ambiguous"
    )
    update_flags = update_keys.select(
        F.col("_target").cast("string"), F.lit(True), F.lit(True), "_ambiguous"
    )
    flag_cols = ("changes", "stays", "ambiguous")
    affected = (
        existing_flags.union(update_flags)
        .toDF("partition", *flag_cols)
        .groupBy("partition")
        .agg(*(F.bool_or(flag).alias(flag) for flag in flag_cols))
        .where("changes")
        .collect()
    )
    if any(row.ambiguous for row in affected):
        raise DataCheckError(f"the updates have a null or repeated value of {keys}")
    return [row.partition for row in affected], [
        row.partition for row in affected if not row.stays
    ]


def _publish(spark: SparkSession, entry: str, table: str, partition_by: str) -> None:
    """Swap a journal entry's partitions into the table. Every step is idempotent."""
    # Catalog inserts take their overwrite mode from the session config, so use a separate session.
    write_session = spark.newSession()
    write_session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    staged = read_with_schema(
        write_session, f"{entry}/pending/content", spark.table(table).schema
    )
    staged.write.insertInto(table, overwrite=True)

    for (partition_value,) in (
        spark.read.schema("value string").parquet(f"{entry}/pending/emptied").collect()
    ):
        spark.sql(
            f"ALTER TABLE IDENTIFIER(?) DROP IF EXISTS PARTITION (`{partition_by}` = ?)",
            args=[table, partition_value],
        )
    spark.catalog.refreshTable(table)
    rename(spark, f"{entry}/pending", f"{entry}/published")
