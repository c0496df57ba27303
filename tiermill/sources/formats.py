"""Store copies of a table in several file formats and compression codecs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiermill.session import run_concurrently
from tiermill.sources.delimited import SPLITTABLE

# By default the CSV and JSON writers truncate timestamps to milliseconds, and JSON omits null fields.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_LOSSLESS_OPTIONS = {
    "csv": {**SPLITTABLE.options(), **_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
    "parquet": {},
    "orc": {},
}


@dataclass(frozen=True)
class StoredCopy:
    """A table stored as ``csv``, ``json`` (JSON Lines), ``parquet`` or ``orc``."""

    file_format: str
    codec: str
    path: str

    def write(self, df: DataFrame) -> None:
        """Overwrite the copy."""
        writer = df.write.format(self.file_format).options(
            **_LOSSLESS_OPTIONS[self.file_format]
        )
        writer.option("compression", self.codec).mode("overwrite").save(self.path)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the copy. Without a schema, the text formats take an extra pass to infer one."""
        reader = spark.read.format(self.file_format).options(
            **_LOSSLESS_OPTIONS[self.file_format]
        )
        return reader.load(self.path, schema=schema)


def write_copies(
    df: DataFrame, root: str, format_codecs: Iterable[tuple[str, str]]
) -> list[StoredCopy]:
    """Overwrite one copy of ``df`` under ``root`` for each (format, codec) pair."""
    copies = [
        StoredCopy(fmt, codec, f"{root}/{fmt}_{codec}") for fmt, codec in format_codecs
    ]
    run_concurrently(df.sparkSession, lambda copy: copy.write(df), copies)
    return copies
