"""Score text quality with gradient-boosted trees over document-level statistics."""

from __future__ import annotations

import operator
import string
import zlib
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions import ColumnOrName
from tiermill.llm.batches import map_chunks
from tiermill.llm.boosted_trees import BoostingSettings, Forest, fit_forest
from tiermill.llm.corpus import hash_to_uniform
from tiermill.operators.joins import join_lookup

_PUNCTUATION = list(b".,;:?'\"()-")
_SYMBOLS = sorted(set(string.punctuation.encode()) - set(_PUNCTUATION))
_CAPITALS = list(string.ascii_uppercase.encode())
_LETTERS = [*string.ascii_letters.encode(), *range(0x80, 0x100)]
_DIGITS = list(string.digits.encode())
_SENTENCE_ENDS = (".", "!", "?", '"', "。")


class TextStatistics(NamedTuple):
    """Input features for the quality model. Ratios with a zero denominator are 0."""

    chars: float
    words: float
    lines: float
    mean_word_length: float
    longest_word: float
    mean_line_length: float
    letter_share: float
    capital_share: float
    digit_share: float
    sentence_mark_share: float
    symbol_share: float
    symbols_per_word: float
    commonest_symbol_share: float
    repeated_word_share: float
    commonest_word_share: float
    doubled_word_share: float
    repeated_pair_share: float
    repeated_line_share: float
    finished_line_share: float
    compressed_share: float


def text_statistics(text: ColumnOrName) -> Column:
    """Compute the :class:`TextStatistics` fields as an array. Null text is treated as empty."""

    def extract_features(texts: list[str]) -> pa.Array:
        return pa.array(map(measure, texts), pa.list_(pa.float32()))

    return map_chunks(text, extract_features, "array<float>")


def fit_quality_model(
    examples: DataFrame,
    max_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit the model on ``statistics`` and a ``quality`` label in [0, 1], skipping unlabelled rows.

    At most ``max_rows`` distinct examples are used, sampled by a hash of their statistics.
    """
    labelled = (
        examples.select("statistics", F.col("quality").cast("double"))
        .dropna()
        .distinct()
    )
    labelled = scratch.materialize(labelled, "examples")
    sample = (
        labelled.where(hash_to_uniform("statistics") * labelled.count() < max_rows)
        .orderBy(hash_to_uniform("statistics"), "quality")
        .limit(max_rows)
        .toArrow()
    )
    features = _as_matrix(sample["statistics"].combine_chunks())
    return fit_forest(features, sample["quality"].to_numpy(), settings)


def quality_score(statistics: ColumnOrName, model: Forest) -> Column:
    """Predict the probability that a text is high quality from its statistics."""

    def score(batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_as_matrix(batch)))

    return F.arrow_udf(score, "double")(statistics)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and score all documents, reading each once.

    Returns ``doc_id``, ``statistics``, ``score`` and ``predicted`` (1 if ``score >= 0.5``) for
    every row; other columns are ignored. Null and empty texts get the same score. Null or unmatched
    labels are ignored, and multiple labels for one id are averaged. With no labels, every score is
    0.5. Scores depend only on the full text, so duplicate rows get the same score. Empty input
    returns an empty result. At most ``max_rows`` examples are used for training.
    """
    features = docs.select("doc_id", text_statistics("text").alias("statistics"))
    features = scratch.materialize(features, "statistics")
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    examples = join_lookup(features, mean_labels, ["doc_id"], "inner", "large")
    model = fit_quality_model(examples, max_rows, settings)
    scored = features.withColumn("score", quality_score("statistics", model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def measure(text: str) -> TextStatistics:
    """Compute the statistics for a single text."""
    encoded = text.encode()
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    byte_counts = np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
    symbol_counts = byte_counts[_SYMBOLS]
    n_letters = byte_counts[_LETTERS].sum()
    word_counts = Counter(words)
    n_bigrams = max(len(words) - 1, 0)
    return TextStatistics(
        chars=len(text),
        words=len(words),
        lines=len(lines),
        mean_word_length=_safe_divide(sum(map(len, words)), len(words)),
        longest_word=max(map(len, word_counts), default=0),
        mean_line_length=_safe_divide(len(text), len(lines)),
        letter_share=_safe_divide(n_letters, len(encoded)),
        capital_share=_safe_divide(byte_counts[_CAPITALS].sum(), n_letters),
        digit_share=_safe_divide(byte_counts[_DIGITS].sum(), len(encoded)),
        sentence_mark_share=_safe_divide(byte_counts[_PUNCTUATION].sum(), len(encoded)),
        symbol_share=_safe_divide(symbol_counts.sum(), len(encoded)),
        symbols_per_word=_safe_divide(symbol_counts.sum(), len(words)),
        commonest_symbol_share=_safe_divide(symbol_counts.max(), len(encoded)),
        repeated_word_share=_safe_divide(len(words) - len(word_counts), len(words)),
        commonest_word_share=_safe_divide(
            max(word_counts.values(), default=1) - 1, len(words)
        ),
        doubled_word_share=_safe_divide(
            sum(map(operator.eq, words, words[1:])), n_bigrams
        ),
        repeated_pair_share=_safe_divide(
            n_bigrams - len(set(pairwise(words))), n_bigrams
        ),
        repeated_line_share=_safe_divide(len(lines) - len(set(lines)), len(lines)),
        finished_line_share=_safe_divide(
            sum(x.endswith(_SENTENCE_ENDS) for x in lines), len(lines)
        ),
        compressed_share=_safe_divide(
            len(zlib.compress(encoded, level=1)), len(encoded)
        ),
    )


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    values = statistics.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(statistics), len(TextStatistics._fields))
