"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import to_sorted_tuples

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "document key _key Found row hash position word words length offset start end span spans score "
    "fingerprint statistics term terms entity contexts data piece section home lane size rank "
    "removed_spans n_words item_ids kept sequence_id"
).split()

_SYLLABLES = "ka lo mi nu pe ra si to vu ze an or é ß".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of pseudorandom words, deterministic for a given seed."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_rows() -> Rows:
    """Return document rows that cover edge cases.

    Includes null and duplicate IDs, duplicate rows, unusual characters, and null, empty or very
    long texts.
    """
    multiline_text = "\n".join(generate_text(seed, 30) for seed in range(900, 905))
    return [
        (None, multiline_text),
        (None, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n\x0b\x0c\n\n"),
        (9004, generate_text(910, 90)),
        (9004, generate_text(910, 90)),
        (9004, generate_text(911, 90)),
        (9005, multiline_text),
        (9006, "İstanbul ΣΟΦΟΣ 𝒳😀 e\u0301 a\x00b\u00a0c\u2028d"),
        (-9007, "x"),
        (9008, "\n".join(generate_text(seed, 12) for seed in range(1000, 3000))),
        (9009, "a" * 70_000),
    ]


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and conflicting extra columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def write_data_dir(spark: SparkSession, data_dir: Path, rows: Rows, items: Rows) -> str:
    """Write documents, benchmark items and matching labels and pages to ``data_dir`` as Parquet."""
    docs = create_corpus_df(spark, rows)
    tables = {
        "documents": docs.withColumns(
            {
                "lang": F.when(F.col("doc_id") > 1, "xx"),
                "n_chars": F.length("text").cast("long"),
            }
        ),
        "benchmark": create_corpus_df(spark, items).withColumnRenamed(
            "doc_id", "item_id"
        ),
        "labels": docs.select("doc_id", F.lit(1).alias("quality")),
        "pages": docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, optionally using only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def get_sequence_lengths(packed_df: DataFrame) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def assert_extra_columns_preserved(result: DataFrame, *output_columns: str) -> None:
    """Assert unique column names and unchanged extra columns, apart from ``output_columns``."""
    assert len(set(result.columns)) == len(result.columns)
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in output_columns
    ]
    assert set(count_row_occurrences(result, *extra_columns)) == {
        ("extra",) * len(extra_columns)
    }
