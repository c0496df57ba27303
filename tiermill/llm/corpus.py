"""Helpers for document keys, deterministic sampling and joining per-document results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill import scratch

DOCUMENT_KEY_COLUMN = "document"

_HASH_RANGE = 1 << 48


def document_key() -> Column:
    """Identify a document by its id and the hash of its text, since ids may be null or repeated.

    Keys sort by ``doc_id``, with null first. Repeated rows share a key.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
        DOCUMENT_KEY_COLUMN
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, or null if there is no match.
    ``results`` must have at most one row per ``document`` key. It is materialized first so that
    Spark knows its size and can split a join that is skewed by heavily duplicated rows.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    materialized = scratch.materialize(results, "findings")
    lookup = materialized.select(
        F.col(DOCUMENT_KEY_COLUMN).alias(key_col), F.struct("*").alias(result_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(lookup, key_col, "left")
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def hash_to_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / _HASH_RANGE
