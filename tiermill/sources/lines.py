"""Plain text files: one record per line, or one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_lines(df: DataFrame, path: str) -> None:
    """Overwrite a directory of UTF-8 text files with exactly one line per row.

    Each row is serialized as a JSON object, so line breaks, tabs and quotes in values are escaped.
    """
    df.select(F.to_json(F.struct("*"))).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_lines`, failing on a malformed line."""
    record = F.from_json("value", schema, {"mode": "FAILFAST"})
    return spark.read.text(path).select(record.alias("record")).select("record.*")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row of ``file_path``, ``file_modification_time`` and ``text``."""
    return spark.read.text(path, wholetext=True).select(
        "_metadata.file_path",
        "_metadata.file_modification_time",
        F.col("value").alias("text"),
    )
