"""Redact personal identifiers (PII) and the terms that could re-identify them.

Masking an address is not enough if its document contains a word that occurs almost nowhere else.
With probabilities estimated from document frequencies, a protected entity has information content
``-log p(entity)``, of which a term discloses ``log p(entity | term) - log p(entity)``: their
pointwise mutual information. A term above the disclosure threshold is generalised to its stem, or
removed if the stem also exceeds it (Sánchez and Batet, "C-sanitized", 2016).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from re import Match
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.llm.batches import WORD_PATTERN, iter_chunk_slices, to_valid_utf8
from tiermill.llm.corpus import DOCUMENT_KEY_COLUMN, document_key, join_document_results
from tiermill.llm.identifiers import Identifier, find_identifiers
from tiermill.operators.joins import MAX_BROADCAST_ROWS, join_lookup

TERM_KIND = "term"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_STEM_LETTERS = 3
_TERM_COUNT_CHUNK_BYTES = 16 << 20


class Span(NamedTuple):
    """A character range in the original text and its replacement."""

    kind: str
    start: int
    end: int
    replacement: str


def sanitise(docs: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Replace identifiers with placeholders such as ``[EMAIL]`` and redact terms that reveal them.

    A term and an entity co-occur in every document that contains both, at any distance. The term
    reveals the entity if it discloses more than the fraction ``max_disclosure`` of its information,
    whether they co-occur once or in thousands of duplicates. A revealing term is redacted
    throughout each document where they co-occur. Documents without an identifier are never changed,
    and an entity that appears in every document carries no information.

    Rewrites ``text`` and adds ``spans``: ``kind``, ``start``, ``end`` (code point offsets in the
    original text, end exclusive) and ``replacement``, sorted by start. Null and empty texts are
    unchanged and have no spans. Texts are scanned in full regardless of length. Duplicate rows
    count as separate documents and get the same result; ids may be null. Other columns are
    preserved, except an existing ``spans`` column. Empty input returns an empty result.
    """
    with scratch.shuffles_released(docs.sparkSession):
        pii_docs = scratch.materialize(_find_documents_with_entities(docs), "exposed")
        terms_by_digest = scratch.materialize(
            _find_revealing_terms(docs, pii_docs, max_disclosure), "hidden"
        )
    keys = pii_docs.select(document_key(), "digest").distinct()
    terms_by_doc = join_lookup(
        keys, terms_by_digest, ["digest"], "inner", "large", key_source=pii_docs
    ).drop("digest")

    def find_spans(result: Column) -> dict[str, Column]:
        terms = F.coalesce(result["terms"], F.array())
        return {
            "spans": F.udf(_find_redaction_spans, _SPANS_SCHEMA, useArrow=True)(
                to_valid_utf8("text"), terms
            )
        }

    def redact_text(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        pii_text = to_valid_utf8(F.when(result.isNotNull(), F.col("text")))
        redacted = F.udf(_apply_redactions, "string", useArrow=True)(pii_text, spans)
        return {
            "text": F.when(result.isNull(), F.col("text")).otherwise(redacted),
            "spans": spans,
        }

    doc_spans = join_document_results(
        pii_docs.select("doc_id", "text").distinct(), terms_by_doc, find_spans
    )
    return join_document_results(
        docs, doc_spans.select(document_key(), "spans"), redact_text
    )


def _find_documents_with_entities(docs: DataFrame) -> DataFrame:
    """Return documents that contain ``entities``, with a content hash in ``digest``."""
    entities_udf = F.udf(_extract_entities, "array<string>", useArrow=True)
    # Spark would evaluate a deterministic UDF twice, for the filter and again for the projection.
    entities = entities_udf.asNondeterministic()(to_valid_utf8("text")).alias(
        "entities"
    )
    pii_docs = docs.select("doc_id", "text", entities).where(F.size("entities") > 0)
    return pii_docs.withColumn(
        "digest", F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    )


def _find_revealing_terms(
    docs: DataFrame, pii_docs: DataFrame, max_disclosure: float
) -> DataFrame:
    """Return the ``terms`` that reveal any of a text's entities, keyed by ``digest``."""
    n_docs = docs.count()

    def is_revealing(n_both: Column) -> Column:
        information = F.log(n_docs / F.col("n_entity"))
        conditional_information = F.log(F.col("n_term") / n_both)
        return (
            F.try_divide(information - conditional_information, information)
            > max_disclosure
        )

    texts = scratch.materialize(_deduplicate_texts(pii_docs), "texts")
    doc_freqs = scratch.materialize(_compute_document_frequencies(docs), "terms")
    cooccurrences = texts.join(_get_entity_mentions(texts), "digest").select(
        "digest", "copies", "entity", "n_entity", F.explode("terms").alias("term")
    )
    # A pair's co-occurrence count is at most its smaller document frequency. This bound prunes most
    # pairs with a frequent term before the shuffle. Pairs with any other term are all counted.
    is_candidate = F.isnull("n_term") | is_revealing(F.least("n_term", "n_entity"))
    cooccurrences = join_lookup(
        cooccurrences, _find_frequent_terms(doc_freqs), ["term"]
    ).where(is_candidate)
    cooccurrences = scratch.materialize(cooccurrences, "meetings")
    by_pair = cooccurrences.groupBy("entity", "n_entity", "term", "n_term")
    pairs = scratch.materialize(by_pair.agg(F.sum("copies").alias("n_both")), "pairs")
    # Frequent terms already have their counts, so they cannot become hot keys in this join.
    rare_pairs = pairs.where(F.isnull("n_term")).drop("n_term").join(doc_freqs, "term")
    revealing = (
        pairs.where(F.isnotnull("n_term"))
        .unionByName(rare_pairs)
        .where(is_revealing(F.col("n_both")))
    )
    revealing = scratch.materialize(revealing.select("entity", "term"), "revealing")
    return (
        cooccurrences.join(revealing, ["entity", "term"], "left_semi")
        .groupBy("digest")
        .agg(F.collect_set("term").alias("terms"))
    )


def _deduplicate_texts(pii_docs: DataFrame) -> DataFrame:
    """Return ``digest``, ``entities``, ``terms`` and the row count ``copies`` per distinct text."""
    terms_udf = F.udf(lambda text: sorted(_terms(text)), "array<string>", useArrow=True)
    texts = pii_docs.groupBy("digest", "text", "entities").agg(
        F.count("*").alias("copies")
    )
    return texts.withColumn("terms", terms_udf(to_valid_utf8("text"))).drop("text")


def _get_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per text and ``entity``, with the entity's document frequency ``n_entity``.

    Entities that occur in exactly the same texts are revealed by the same terms, so only one
    representative is kept. Otherwise, a contact directory would pair every address with every name.
    """
    mentions = texts.select("digest", "copies", F.explode("entities").alias("entity"))
    text_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "digest")) for seed in range(2))
    )
    entities = (
        mentions.groupBy("entity")
        .agg(F.sum("copies").alias("n_entity"), text_set_hash.alias("texts"))
        .groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    deduplicated = join_lookup(
        mentions, entities.drop("texts"), ["entity"], "inner", "large"
    )
    return deduplicated.select("digest", "entity", "n_entity")


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Count the documents that contain each ``term``, as ``n_term``."""
    return (
        docs.select(to_valid_utf8("text").alias("text"))
        .mapInArrow(_count_terms, "term string, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("n_term"))
    )


def _find_frequent_terms(doc_freqs: DataFrame) -> DataFrame:
    """Return the most frequent terms, with a cutoff that keeps them few enough to broadcast."""
    total = doc_freqs.agg(F.sum("n_term")).first()[0] or 0
    return doc_freqs.where(F.col("n_term") > total // MAX_BROADCAST_ROWS)


def _extract_entities(text: str) -> list[str]:
    return sorted({f"{match.kind}:{match.value}" for match in find_identifiers(text)})


def _mask_word(word: str) -> str:
    return word[:_STEM_LETTERS] + "*"


def _terms(text: str) -> set[str]:
    """Return a text's lowercased words and the stems they could be generalised to."""
    words = set(WORD_PATTERN.findall(text))
    # Letters adjacent to an identifier become a separate word once it is masked.
    if identifiers := find_identifiers(text):
        words.update(
            word[0] for word in _find_words_outside_identifiers(text, identifiers)
        )
    lowercased = set(map(str.lower, words))
    return lowercased.union(map(_mask_word, lowercased))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], _TERM_COUNT_CHUNK_BYTES):
            counts: Counter[str] = Counter()
            for text in batch["text"][rows].to_pylist():
                counts.update(_terms(text))
            terms = pa.array(counts, pa.string())
            doc_freqs = pa.array(counts.values(), pa.int64())
            yield pa.record_batch({"term": terms, "documents": doc_freqs})


def _find_words_outside_identifiers(
    text: str, identifiers: list[Identifier]
) -> list[Match[str]]:
    """Return the word matches that remain after replacing identifiers with spaces."""
    chars = list(text)
    for identifier in identifiers:
        chars[identifier.start : identifier.end] = " " * (
            identifier.end - identifier.start
        )
    return list(WORD_PATTERN.finditer("".join(chars)))


def _find_redaction_spans(text: str, revealing_terms: list[str]) -> list[Span]:
    identifiers = find_identifiers(text)
    revealing = set(revealing_terms)
    spans = [
        Span(kind, start, end, f"[{kind.upper()}]")
        for kind, start, end, _ in identifiers
    ]
    for word in _find_words_outside_identifiers(text, identifiers) if revealing else []:
        term = word[0].lower()
        if term in revealing:
            stem_is_safe = (
                len(term) > _STEM_LETTERS and _mask_word(term) not in revealing
            )
            spans.append(
                Span(
                    TERM_KIND, *word.span(), _mask_word(word[0]) if stem_is_safe else ""
                )
            )
    return sorted(spans, key=lambda span: span.start)


def _apply_redactions(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.end > cursor:
            parts += [text[cursor : span.start], span.replacement]
            cursor = span.end
    return "".join(parts) + text[cursor:]
