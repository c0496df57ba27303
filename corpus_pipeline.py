"""Transform a table of raw documents into packed training sequences.

Each stage reads the previous stage's full output, materialized as a Parquet table in the shared
scratch directory. All stages except the last preserve the columns of ``documents``, including extra
columns with any name. Every stage accepts nulls in any column, processes texts of any length
without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.llm.decontamination import drop_contaminated
from tiermill.llm.jobs import default_tokenizer_file
from tiermill.llm.language import fit_language_model, filter_by_language_score
from tiermill.llm.line_dedup import dedup_lines
from tiermill.llm.packing import tokenize_into_pieces, pack
from tiermill.llm.simhash import drop_near_duplicates
from tiermill.sources.tables import read_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no language with probability above 0.5.

    The model is trained on documents with a ``lang`` label. Predictions use only the text, so
    unlabeled documents can pass. If there are no labels, only documents without letters are
    dropped. Null and empty texts are dropped, and duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Null and empty input texts pass through unchanged.
    Each window is kept in the document with the smallest ID (nulls first), and duplicate rows have
    the same lines removed.
    """
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = dedup_lines(docs.select("doc_id", "text", row_struct))
    is_modified = F.col("n_removed_lines") > 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        updated_row = updated_row.withField("n_chars", n_chars)
    should_keep = ~is_modified | F.col("text").rlike(r"\S")
    # Use explode: Spark would push a filter below the projection and recompute the line removal.
    return deduped_df.select(
        F.explode(F.when(should_keep, F.array(updated_row))).alias("row")
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash cluster, choosing the smallest document ID.

    Null IDs sort last. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a 2048-token sequence.

    A null or empty text becomes a single end-of-text token. Duplicate rows are packed separately.
    """
    return pack(tokenize_into_pieces(docs, default_tokenizer_file()))


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = scratch.materialize(stage(spark, df, sf_dir), name)
    return df
