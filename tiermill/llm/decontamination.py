"""Detect and remove benchmark contamination in training documents.

Only DataFrame functions are used. The benchmark's n-grams are matched against every word window of
the corpus with a broadcast hash join, so only the matches are shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.llm.corpus import DOCUMENT_KEY_COLUMN, document_key, join_document_results
from tiermill.llm.positions import (
    let,
    merge_spans,
    filter_outside_spans,
    positions_below,
    span,
    total_length,
)
from tiermill.operators.joins import MAX_BROADCAST_BYTES
from tiermill.operators.layout import union_all

# Non-alphanumeric ASCII characters, listed individually. Java's regex engine uses a lookup table
# for such a character class, which is several times faster than testing a chain of ranges.
_WORD_DELIMITERS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Texts are scanned in blocks of this many windows, so row size does not grow with document length.
_BLOCK_WINDOWS = 512
# Estimated memory overhead of a broadcast n-gram, in addition to its text.
_BYTES_PER_WORD = 16
_BYTES_PER_NGRAM = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag the word spans in each document that match an n-gram of a ``benchmark`` item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items are split into n-grams of ``window``
    words; a shorter item is a single n-gram, and an item with no words has none. If the n-grams
    exceed ``max_broadcast_bytes``, they are broadcast in partitions, with one corpus scan for each.

    Adds ``n_words``, ``hit_spans`` (zero-based word offsets, end exclusive), ``n_hit``,
    ``item_ids`` and ``contaminated``, replacing columns of the same name and preserving all others.
    Null or empty text has no words, and duplicate rows get the same result. ``item_ids`` is
    deduplicated; items with a null id still match but are not listed. Texts are never truncated.
    Empty input returns an empty result, and an empty benchmark produces no matches.
    """
    n_words = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{_WORD_DELIMITERS}]+")), F.lit(0)
    )

    def build_result_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        return {
            "hit_spans": spans,
            "n_hit": total_length(spans),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "contaminated": result.isNotNull(),
        }

    matches = _find_matches_by_document(docs, benchmark, window, max_broadcast_bytes)
    return join_document_results(
        docs.withColumn("n_words", n_words.cast("long")), matches, build_result_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged."""
    matches = _find_matches_by_document(docs, benchmark, window, max_broadcast_bytes)
    contaminated = scratch.materialize(
        matches.select(DOCUMENT_KEY_COLUMN), "contaminated"
    )
    return docs.join(
        contaminated, document_key() == contaminated[DOCUMENT_KEY_COLUMN], "left_anti"
    )


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the words that :func:`find_contamination` would flag from ``text``, keeping all rows.

    Whitespace and punctuation following a removed word are also removed.
    """
    prefix = F.regexp_extract("text", f"^[{_WORD_DELIMITERS}]*", 0)
    raw_words = F.regexp_extract_all(
        "text", F.lit(f"[^{_WORD_DELIMITERS}]+[{_WORD_DELIMITERS}]*"), 0
    )

    def remove_spans(result: Column) -> dict[str, Column]:
        clean_text = F.array_join(filter_outside_spans(raw_words, result["spans"]), "")
        return {
            "text": F.when(result.isNull(), F.col("text")).otherwise(
                F.concat(prefix, clean_text)
            )
        }

    return join_document_results(
        docs,
        _find_matches_by_document(docs, benchmark, window, max_broadcast_bytes),
        remove_spans,
    )


def _split_words() -> Column:
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowercased, f"[{_WORD_DELIMITERS}]+"), "")


def _find_matches_by_document(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return one row per contaminated document, with merged ``spans`` and sorted ``item_ids``."""
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    ngrams = scratch.materialize(_extract_item_ngrams(benchmark, window), "ngrams")
    n_partitions = max(
        1, math.ceil(_estimate_broadcast_bytes(ngrams) / max_broadcast_bytes)
    )
    partition_id = F.pmod(F.xxhash64("ngram", "item_id"), F.lit(n_partitions))
    blocks = _split_word_blocks(docs, window)
    # Materialize each scan before the next starts, so only one partition is broadcast at a time.
    matches = union_all(
        scratch.materialize(
            _match_ngrams(blocks, ngrams.where(partition_id == i)), "hits"
        )
        for i in range(n_partitions)
    )
    item_ids = F.array_distinct(F.flatten(F.collect_set("item_ids")))
    return matches.groupBy(DOCUMENT_KEY_COLUMN).agg(
        merge_spans(F.collect_set("span")).alias("spans"),
        F.sort_array(item_ids).alias("item_ids"),
    )


def _extract_item_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        n_words = F.array_size(words)
        starts = positions_below(
            F.greatest(n_words - window + 1, F.when(n_words > 0, 1))
        )
        return F.transform(starts, lambda start: F.slice(words, start + 1, window))

    return benchmark.select(
        "item_id", F.explode(let(_split_words(), build_ngrams)).alias("ngram")
    ).distinct()


def _estimate_broadcast_bytes(ngrams: DataFrame) -> int:
    text_bytes = F.octet_length(F.array_join("ngram", ""))
    ngram_bytes = text_bytes + F.size("ngram") * _BYTES_PER_WORD + _BYTES_PER_NGRAM
    return ngrams.agg(F.sum(ngram_bytes)).first()[0] or 0


def _split_word_blocks(docs: DataFrame, window: int) -> DataFrame:
    """Split each text into overlapping blocks of ``words``, so every window fits in one block."""

    def build_blocks(words: Column) -> Column:
        def build_block(offset: Column) -> Column:
            block_words = F.slice(words, offset + 1, _BLOCK_WINDOWS + window - 1)
            return F.struct(offset.alias("offset"), block_words.alias("words"))

        return F.transform(
            positions_below(F.array_size(words), _BLOCK_WINDOWS), build_block
        )

    return docs.select(document_key(), "text").select(
        DOCUMENT_KEY_COLUMN, F.inline(let(_split_words(), build_blocks))
    )


def _prefilter_hash(words: Column, start: Column, length: Column) -> Column:
    """Hash a window's first, middle and last words, to reject most windows without copying them."""
    middle = start + F.shiftright(length, 1)
    last = start + length - 1
    return F.xxhash64(*(F.get(words, position) for position in (start, middle, last)))


def _match_ngrams(blocks: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return one row per n-gram occurrence, with its ``span`` and the matching ``item_ids``.

    Each position is checked only for the lengths of n-grams that start with its word, and only if
    the window's prefilter hash matches an n-gram. Candidates are then joined on the full window
    hash and verified by comparing the actual words.
    """
    prefilter_hashes = ngrams.select(
        _prefilter_hash(F.col("ngram"), F.lit(0), F.size("ngram")).alias("outline")
    )
    first_words = ngrams.select(
        F.col("ngram")[0].alias("word"), F.size("ngram").alias("length")
    )
    ngrams_by_hash = (
        ngrams.groupBy("ngram")
        .agg(F.collect_list("item_id").alias("item_ids"))
        .groupBy(F.xxhash64("ngram").alias("hash"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("ngram", "item_ids"))).alias(
                "candidates"
            )
        )
    )
    window_starts = F.posexplode(F.slice("words", 1, _BLOCK_WINDOWS)).alias(
        "position", "word"
    )
    window_words = F.slice("words", F.col("position") + 1, "length")
    prefilter_key = _prefilter_hash(F.col("words"), F.col("position"), F.col("length"))
    start = F.col("offset") + F.col("position")
    return (
        blocks.select("*", window_starts)
        .join(F.broadcast(first_words.distinct()), "word")
        .where(F.col("position") + F.col("length") <= F.size("words"))
        .join(
            F.broadcast(prefilter_hashes.distinct()),
            prefilter_key == F.col("outline"),
            "left_semi",
        )
        .join(F.broadcast(ngrams_by_hash), F.xxhash64(window_words) == F.col("hash"))
        .select(
            DOCUMENT_KEY_COLUMN,
            span(start, start + F.col("length")).alias("span"),
            F.try_element_at("candidates", window_words).alias("item_ids"),
        )
        .where(F.col("item_ids").isNotNull())
    )
