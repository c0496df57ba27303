"""Word counts for the ``documents`` table.

Text is tokenized by splitting on single spaces. Case, punctuation and line breaks are preserved,
and consecutive spaces produce empty tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions.text import split_literal
from tiermill.operators.layout import ensure_parallelism
from tiermill.operators.ranking import top_k
from tiermill.sources.lines import read_lines, write_lines
from tiermill.sources.tables import read_table

# Full table schema. The jobs in this module need only the first two columns.
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def word_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Count the ``occurrences`` of each ``word``, with partial aggregation before the shuffle."""
    words = ensure_parallelism(documents.select(text_col)).select(
        F.explode(split_literal(text_col)).alias("word")
    )
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens and token count for each document."""
    documents = read_table(spark, data_dir, "documents")
    tokenized = documents.select("doc_id", split_literal("text").alias("tokens"))
    return tokenized.withColumn("token_count", F.array_size("tokens"))


def word_count_top5(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the most frequent words and the exact vocabulary size."""
    counts = word_counts(read_table(spark, data_dir, "documents"))
    # Reference ``occurrences`` so both uses of ``counts`` share one shuffle and tokenize only once.
    vocabulary_size = counts.agg(F.count_if(F.col("occurrences") > 0)).scalar()
    top_words = top_k(counts, [F.desc("occurrences"), "word"], top)
    return top_words.withColumn("vocabulary_size", vocabulary_size)


def word_counts_to_text(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write word counts to text files, one line per word, and read them back."""
    counts = word_counts(read_table(spark, data_dir, "documents"))
    target = target or scratch.new_scratch_path(spark, "word-counts")
    write_lines(counts, target)
    return read_lines(spark, target, counts.schema)
