"""Jobs that run each corpus operator on a full table in a data directory, with per-row results.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Large operator outputs are returned as digests
so that runs can be compared. The ``sql`` directory holds DuckDB reference implementations of some
jobs, which the tests compare against.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.llm.decontamination import find_contamination
from tiermill.llm.html_extraction import extract_main_text
from tiermill.llm.identifiers import KINDS
from tiermill.llm.language import fit_language_model, identify_languages
from tiermill.llm.line_dedup import dedup_lines
from tiermill.llm.packing import tokenize_into_pieces, pack
from tiermill.llm.quality import classify_quality
from tiermill.llm.sanitisation import TERM_KIND, sanitise
from tiermill.llm.search import build_index, search
from tiermill.llm.simhash import group_near_duplicates
from tiermill.llm.substring_dedup import dedup_substrings
from tiermill.operators.layout import ensure_parallelism
from tiermill.sources.tables import read_table


def default_tokenizer_file() -> str:
    """Return the path of the word-level tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_lines(spark: SparkSession, data_dir: str, window: int = 3) -> DataFrame:
    """Deduplicate runs of lines across the corpus and return each document's remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents"), window).select(
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
        _array_size("removed_spans").alias("n_spans"),
    )


def personal_data(
    spark: SparkSession, data_dir: str, max_disclosure: float = 0.9
) -> DataFrame:
    """Locate PII in each document, along with the terms that could disclose it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return sanitise(_read_repartitioned(spark, data_dir), max_disclosure).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        _array_size(filter_spans(TERM_KIND)).alias("n_terms"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(_read_repartitioned(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def similar_documents(
    spark: SparkSession, data_dir: str, every: int = 100, k: int = 10
) -> DataFrame:
    """Run a BM25 search, using each document whose id is a multiple of ``every`` as a query."""
    docs = _read_repartitioned(spark, data_dir)
    queries = docs.where(F.col("doc_id") % every == 0)
    return search(
        build_index(docs), queries.select(F.col("doc_id").alias("query_id"), "text"), k
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_rows: int = 50_000
) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    is_held_out = _in_fold(1, folds=3)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    scored_docs = classify_quality(
        _read_repartitioned(spark, data_dir), train_labels, max_rows
    )
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(
        _read_repartitioned(spark, data_dir), shingle_words, max_distance
    ).select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_languages(
    spark: SparkSession, data_dir: str, max_rows: int = 4000
) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = _read_repartitioned(spark, data_dir)
    is_held_out = _in_fold(0, folds=5)
    model = fit_language_model(docs.where(~is_held_out), max_rows)
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, length: int = 400
) -> DataFrame:
    """Remove long duplicate byte substrings and report how much was removed per document."""
    return dedup_substrings(read_table(spark, data_dir, "documents"), length).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Tokenize all documents and assign each piece a training sequence and offset."""
    docs = _read_repartitioned(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_file or default_tokenizer_file(), capacity
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _read_repartitioned(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table, partitioned so costly per-row work runs in parallel even for one small file."""
    return ensure_parallelism(read_table(spark, data_dir, table))


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


JOBS = {
    job.__name__: job
    for job in (
        page_articles,
        document_languages,
        quality_scores,
        personal_data,
        repeated_lines,
        repeated_substrings,
        near_duplicates,
        benchmark_overlap,
        similar_documents,
        packed_pieces,
    )
}
