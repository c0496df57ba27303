"""Identify languages by logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample: each task runs FTRL with elastic-net regularisation on one shard, producing sparse weights,
and Spark averages the results (Mann et al., 2009). Probabilities are calibrated by temperature
scaling on a held-out split of the sample.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.functions import ColumnOrName
from tiermill.llm.batches import (
    ROW_BYTES,
    iter_chunk_slices,
    map_chunks,
    offsets,
    to_valid_utf8,
    run_start_indices,
    small_batches,
)
from tiermill.llm.corpus import hash_to_uniform
from tiermill.llm.ftrl import (
    FtrlSettings,
    SparseRows,
    fit_temperature,
    fit_weights,
    softmax,
)

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_CHUNK_BYTES = 256 * ROW_BYTES
# Fibonacci hashing: an odd multiplier near 2**32 / golden ratio spreads values over the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_SHARD = 1000
_CALIBRATION_FRACTION = 0.2
# Languages with fewer texts need all of them for training, so none are held out.
_MIN_TEXTS_TO_CALIBRATE = 12
_EXCERPT_CHARS = 40


class LanguageModel(NamedTuple):
    """A classifier with one weight row per language, omitting all-zero n-gram buckets.

    ``columns`` maps each bucket to its column in ``weights``; column 0 is all zeros.
    """

    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 4000,
    settings: FtrlSettings = FtrlSettings(),
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    The weights are fitted on at most ``max_rows`` distinct texts, balanced across languages and
    sampled by text hash. If no rows qualify, the returned model has no languages.
    """
    examples = labelled_docs.where(F.col("lang").isNotNull() & _has_letter())
    examples = examples.select("lang", to_valid_utf8("text").alias("text"))
    lang_counts = dict(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = sorted(lang_counts)
    columns = np.zeros(_NUM_BUCKETS, np.int32)
    weights = np.zeros((len(languages), 1))
    model = LanguageModel(languages, np.ones(_NUM_BUCKETS), columns, weights, 1.0)
    if not languages:
        return model

    with small_batches(labelled_docs.sparkSession):
        model = model._replace(idf=_compute_idf(examples, sum(lang_counts.values())))
    sample = scratch.materialize(
        _build_training_sample(examples, lang_counts, max_rows), "sample"
    )
    model = _fit_averaged_weights(model, sample.where(~F.col("aside")), settings)
    model = _calibrate_model(model, sample.where("aside"))
    log.info(
        "%d n-grams kept, temperature %.2f", model.columns.max(), model.temperature
    )
    return model


def predict_language(text: ColumnOrName, model: LanguageModel) -> Column:
    """Return a struct of the full text's most likely ``lang`` and its probability ``score``.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically.
    """

    def predict(texts: list[str]) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model.languages:
            logits, has_letters = _compute_logits(texts, model)
            probabilities = softmax(logits[has_letters] / model.temperature)
            langs[has_letters] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(langs), pa.array(scores)], ["lang", "score"]
        )

    return map_chunks(
        text, predict, "struct<lang: string, score: double>", _CHUNK_BYTES
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns using :func:`predict_language`.

    Both depend only on the text, regardless of length, so duplicate rows get the same result.
    Existing columns with these names are replaced and all others are preserved. Empty input
    returns an empty DataFrame.
    """
    prediction = predict_language("text", model)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language score exceeds ``min_score``, unmodified.

    A model with no languages cannot score texts, so it only drops those without letters.
    """
    if not model.languages:
        return docs.where(_has_letter())
    return docs.where(predict_language("text", model)["score"] > min_score)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _compute_idf(examples: DataFrame, n_docs: int) -> np.ndarray:
    def count_docs_per_bucket(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                np.add.at(
                    doc_counts,
                    _count_ngrams(batch["text"][chunk].to_pylist()).features,
                    1,
                )
        buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch({"bucket": buckets, "documents": doc_counts[buckets]})

    bucket_counts = (
        examples.select("text")
        .mapInArrow(count_docs_per_bucket, "bucket long, documents long")
        .groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_frequencies = np.zeros(_NUM_BUCKETS)
    doc_frequencies[bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "documents"
    ].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _build_training_sample(
    examples: DataFrame, lang_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Build a training and calibration sample, stratified by language.

    Returns ``example``, ``label``, ``shard``, ``turn`` (sort key within the shard) and ``aside``
    (whether the row is held out for calibration).

    Each text yields two examples: the full text and a short excerpt from its middle. Long texts
    are so easy to classify that weights and a temperature fitted on them alone would not
    generalise to short ones.
    """
    fractions = [max_rows / len(lang_counts) / count for count in lang_counts.values()]
    sample_fraction = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    n_shards = math.ceil(min(max_rows, sum(lang_counts.values())) / _TEXTS_PER_SHARD)
    can_hold_out = (
        F.count("*").over(Window.partitionBy("lang")) >= _MIN_TEXTS_TO_CALIBRATE
    )
    excerpt = F.substring("text", (F.length("text") / 2).cast("int"), _EXCERPT_CHARS)
    return (
        examples.where(hash_to_uniform("text") < sample_fraction)
        .distinct()
        .orderBy(hash_to_uniform("lang", "text"))
        .limit(max_rows)
        .withColumn(
            "aside",
            can_hold_out & (hash_to_uniform("text", "lang") < _CALIBRATION_FRACTION),
        )
        .select(
            F.explode(F.array("text", excerpt)).alias("example"),
            (F.array_position(F.lit(sorted(lang_counts)), F.col("lang")) - 1).alias(
                "label"
            ),
            F.pmod(F.hash("text"), F.lit(n_shards)).alias("shard"),
            hash_to_uniform("lang", "text").alias("turn"),
            "aside",
        )
    )


def _fit_averaged_weights(
    model: LanguageModel, sample: DataFrame, settings: FtrlSettings
) -> LanguageModel:
    """Fit each shard independently and return the model with the averaged weights."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("example", "ascending")])
        vectors = _vectorize_texts(shard["example"].combine_chunks(), model.idf)
        buckets, features = np.unique(vectors.features, return_inverse=True)
        labels = shard["label"].to_numpy()
        shape = (len(model.languages), len(buckets))
        vectors = vectors._replace(features=features)
        shard_weights = fit_weights(
            vectors, labels, range(len(labels)), shape, settings
        )
        label, column = np.nonzero(shard_weights)
        return pa.table(
            {
                "label": label,
                "bucket": buckets[column],
                "weight": shard_weights[label, column],
            }
        )

    n_shards = max(sample.select("shard").distinct().count(), 1)
    avg_weights = (
        sample.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "label long, bucket int, weight float")
        .groupBy("label", "bucket")
        .agg((F.sum("weight") / n_shards).cast("float").alias("weight"))
        .toArrow()
    )
    buckets, bucket_indices = np.unique(
        avg_weights["bucket"].to_numpy(), return_inverse=True
    )
    columns = np.zeros(_NUM_BUCKETS, np.int32)
    columns[buckets] = np.arange(1, len(buckets) + 1)
    weights = np.zeros((len(model.languages), len(buckets) + 1), np.float32)
    weights[avg_weights["label"].to_numpy(), bucket_indices + 1] = avg_weights[
        "weight"
    ].to_numpy()
    return model._replace(columns=columns, weights=weights)


def _calibrate_model(
    model: LanguageModel, held_out_examples: DataFrame
) -> LanguageModel:
    """Return the model with its temperature fitted on held-out examples."""

    def predict_logits(texts: list[str]) -> pa.Array:
        return pa.array(list(_compute_logits(texts, model)[0]), pa.list_(pa.float64()))

    logits = map_chunks("example", predict_logits, "array<double>", _CHUNK_BYTES).alias(
        "logits"
    )
    predictions = held_out_examples.select("label", logits).toArrow()
    logit_matrix = np.reshape(
        predictions["logits"].to_pylist(), (-1, len(model.languages))
    )
    return model._replace(
        temperature=fit_temperature(logit_matrix, predictions["label"].to_numpy())
    )


def _compute_logits(
    texts: list[str], model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's uncalibrated logits and a mask of the texts that contain a letter."""
    vectors = _apply_tf_idf(_count_ngrams(texts), model.idf)
    logits = vectors._replace(features=model.columns[vectors.features]).logits(
        model.weights
    )
    return logits, np.diff(vectors.bounds) > 0


def _vectorize_texts(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Convert any number of texts to TF-IDF n-gram vectors, one chunk at a time."""
    chunk_counts = (
        _count_ngrams(texts[chunk].to_pylist())
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
    )
    bounds, features, values = zip(
        *(_apply_tf_idf(counts, idf) for counts in chunk_counts)
    )
    row_sizes = np.concatenate([np.diff(chunk_bounds) for chunk_bounds in bounds])
    return SparseRows(
        offsets(row_sizes), np.concatenate(features), np.concatenate(values)
    )


def _count_ngrams(texts: list[str]) -> SparseRows:
    """Count hashed n-grams per lowercased text, treating all non-letters as the same separator."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    padded_texts = [padding + text.lower() for text in texts]
    chars = np.frombuffer(
        "".join([*padded_texts, padding]).encode("utf-32-le"), np.uint32
    )
    letters = chars * np.strings.isalpha(chars.view("U1"))
    # Keys pack the text index (high bits) and bucket (low bits), so one sort covers all texts.
    base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    key_prefixes = np.repeat(base_keys[:-1], [len(text) for text in padded_texts])
    hashes = np.zeros(len(key_prefixes), np.uint32)
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes + letters[offset : offset + len(key_prefixes)]
        ) * _HASH_MULTIPLIER
        buckets = ((hashes ^ (hashes >> 15)) + offset) * _HASH_MULTIPLIER >> (
            32 - _BUCKET_BITS
        )
        keys.append((key_prefixes | buckets)[hashes != 0])
    keys = np.sort(np.concatenate(keys))
    run_starts = run_start_indices(keys)
    counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
    keys = keys[run_starts]
    return SparseRows(
        np.searchsorted(keys, base_keys), (keys % _NUM_BUCKETS).view(np.int32), counts
    )


def _apply_tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Apply sublinear TF-IDF weighting and L2-normalise each row."""
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(counts.sums(values**2)).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))
