import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiermill import scratch
from tiermill.llm import search as search_module
from tiermill.llm.block_max_wand import SCORE_UNIT, Segment, TopDocuments
from tiermill.llm.jobs import similar_documents
from tiermill.llm.search import build_index, search


def extract_terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_search(rows, queries, k):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_freq = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    avg_doc_length = sum(counts.total() for _, counts in docs) / len(docs)
    terms_by_query = defaultdict(set)
    for query_id, text in queries:
        terms_by_query[query_id].update(extract_terms(text))

    def score_bm25(terms, counts):
        norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        matched_terms = terms & counts.keys()
        return math.fsum(
            idf[term] * counts[term] * 2.2 / (counts[term] + norm)
            for term in matched_terms
        )

    for query_id in sorted(terms_by_query.keys() - {None}):
        ranked = sorted(
            (-score_bm25(terms_by_query[query_id], counts), doc_id)
            for doc_id, counts in docs
        )
        for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1):
            if neg_score:
                yield query_id, rank, doc_id, pytest.approx(-neg_score, abs=1e-5)


def test_search_matches_brute_force_on_ties_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(search_module, "_TERMS_PER_BLOCK", 4000)
    rows = [(n, generate_text(n, 5 + n % 60)) for n in range(600)]
    rows += [(n, "tied text kalo") for n in range(900, 600, -1)] + make_edge_case_rows()
    queries = [
        *rows[:600:50],
        (1, "TIED"),
        (2, "kalo kalo mimi"),
        (3, "unknown"),
        *make_edge_case_rows(),
    ]
    queries_df = create_corpus_df(spark, queries).withColumnRenamed(
        "doc_id", "query_id"
    )
    actual = search(
        build_index(create_corpus_df(spark, rows)), queries_df, k=5
    ).collect()
    assert sorted(map(tuple, actual)) == list(brute_force_search(rows, queries, 5))


def test_query_blocks_run_sequentially_with_one_index_shuffle_each(spark, monkeypatch):
    rows = [(n, f"word{n} shared") for n in range(30)]
    index = build_index(create_corpus_df(spark, rows))
    plans = []
    materialize = scratch.materialize

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    monkeypatch.setattr(search_module, "_TERMS_PER_BLOCK", 20)
    result_df = search(
        index,
        create_corpus_df(spark, rows).withColumnRenamed("doc_id", "query_id"),
        k=1,
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        (n, 1, n) for n in range(30)
    ]
    # One exchange each for the segments, the queries and the search results.
    assert [plan.count("Exchange") for plan in plans if "CoGroups" in plan] == [3, 3, 3]


def test_returns_no_rows_for_corpus_without_terms(spark):
    queries_df = create_corpus_df(spark, [(1, "word")]).withColumnRenamed(
        "doc_id", "query_id"
    )
    assert search(
        build_index(create_corpus_df(spark, [(1, None), (2, "...")])), queries_df
    ).isEmpty()


@pytest.mark.parametrize("query_terms", [1, 3, 40])
def test_pruning_skips_most_documents_and_preserves_top_k(query_terms):
    rng = np.random.default_rng(query_terms)
    term_doc_mask = rng.random((60, 9000)) < 0.9 / np.arange(1, 61)[:, None]
    impacts = term_doc_mask * rng.random(term_doc_mask.shape).round(2)

    def build_segment(doc_ids):
        segment_impacts = impacts[:, doc_ids]
        doc_indices = np.nonzero(segment_impacts)[1].astype(np.uint16)
        return Segment(
            doc_ids,
            np.arange(60),
            np.count_nonzero(segment_impacts, axis=1),
            doc_indices,
            segment_impacts[segment_impacts > 0],
        )

    segments = [
        build_segment(doc_ids) for doc_ids in np.split(rng.permutation(9000), 3)
    ]
    for _ in range(20):
        terms = np.sort(rng.choice(60, query_terms, replace=False))
        weights = np.log(2 + terms) / SCORE_UNIT
        top_docs = TopDocuments(10)
        for segment in segments:
            segment.search(terms, weights, top_docs)
        scores = np.rint(weights[:, None] * impacts[terms]).sum(axis=0)
        assert (
            top_docs.doc_ids.tolist()
            == np.argsort(-scores, kind="stable")[:10].tolist()
        )
        assert top_docs.scores.tolist() == scores[top_docs.doc_ids].tolist()
        assert top_docs.scored < 9000 / 3


def test_similar_documents_job_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = brute_force_search(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert sorted(map(tuple, similar_documents(spark, sample_dir).collect())) == list(
        expected
    )


def test_segments_have_unique_numbers_and_separate_row_groups(spark, monkeypatch):
    monkeypatch.setattr(search_module, "_SEGMENT_BYTES", 1)
    text_expr = (
        "array_join(transform(sequence(1, 150000), n -> string(n + id)), ' ') AS text"
    )
    index = build_index(
        spark.range(9, numPartitions=3).selectExpr("id AS doc_id", text_expr)
    )
    assert sorted(row.number for row in index.segments.select("number").collect()) == [
        *range(9)
    ]
    assert (
        sum(
            pq.read_metadata(file).num_row_groups
            for file in index.segments.inputFiles()
        )
        == 9
    )


@pytest.mark.parametrize("table_cells", [1 << 9, 1 << 13])
def test_batched_queries_match_brute_force(monkeypatch, table_cells):
    monkeypatch.setattr("tiermill.llm.block_max_wand._TABLE_CELLS", table_cells)
    monkeypatch.setattr("tiermill.llm.block_max_wand._BATCH_CELLS", table_cells)
    rng = np.random.default_rng(0)
    term_doc_mask = rng.random((200, 1500)) < 0.9 / np.arange(1, 201)[:, None]
    # Many scores are tied or indistinguishable in single precision.
    impacts = term_doc_mask * rng.choice([0.5, 1, 1 + 1e-8], term_doc_mask.shape)
    weights = (rng.random((80, 200)) < 0.03) * np.log(2 + np.arange(200)) / SCORE_UNIT
    (queries, terms), top_docs = np.nonzero(weights), TopDocuments(5, n_queries=80)
    for doc_ids in np.split(rng.permutation(1500), 3):
        term_ids, doc_indices = np.nonzero(term_doc_mask[:, doc_ids])
        terms_and_counts = np.unique(term_ids, return_counts=True)
        segment = Segment(
            doc_ids,
            *terms_and_counts,
            doc_indices.astype(np.uint16),
            impacts[term_ids, doc_ids[doc_indices]],
        )
        segment.search(terms, weights[queries, terms], top_docs, queries)
    for query, query_weights in enumerate(weights):
        scores = np.rint(query_weights[:, None] * impacts).sum(axis=0)
        expected_ids = [
            doc_id
            for doc_id in np.argsort(-scores, kind="stable")[:5]
            if scores[doc_id]
        ]
        assert top_docs.doc_ids[top_docs.queries == query].tolist() == expected_ids
        assert (
            top_docs.scores[top_docs.queries == query].tolist()
            == scores[expected_ids].tolist()
        )
