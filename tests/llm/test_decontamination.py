import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_row_occurrences,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiermill.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tiermill.llm.jobs import benchmark_overlap

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(matched_ids - {None})
        ), bool(hit_positions)


def create_benchmark_df(spark, items):
    return create_corpus_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 12_000], ids=["whole", "in parts"]
)
def test_edge_case_rows_match_brute_force(spark, max_broadcast_bytes):
    passage = generate_text(1, 40)
    items = [
        (10, passage),
        (10, passage),
        (9, passage.upper()),
        (2, "Short item!"),
        (3, "short"),
        (None, "nameless item here"),
        (4, None),
        (5, " ... "),
        (6, "ΣΟΦΟΣ 𝒳😀"),
    ]
    rows = [
        (
            1,
            f"{generate_text(2, 500)} {passage.replace(' ', ',_')} {generate_text(3, 600)} SHORT",
        ),
        (2, "a short  item, a short-item and a shorter item"),
        (3, "the Nameless item here"),
        (3, "the Nameless item here"),
        (None, " ".join(passage.split()[:9])),
        *make_edge_case_rows(),
    ]
    docs = create_corpus_df(spark, rows)
    result = find_contamination(
        docs, create_benchmark_df(spark, items), 10, max_broadcast_bytes
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(brute_force_contamination(rows, items))
    assert_extra_columns_preserved(result, "n_words", "item_ids")


def test_removes_contaminated_documents_or_spans(spark):
    clean_rows = [(2, NUMBER_WORDS.replace("five", "5")), (3, None), (None, "")]
    docs = create_corpus_df(
        spark, [(1, f"* Count: {NUMBER_WORDS.title()}! Done."), *clean_rows]
    )
    benchmark_df = create_benchmark_df(spark, [(1, NUMBER_WORDS)])
    filtered_df = drop_contaminated(docs, benchmark_df)
    redacted_df = cut_contaminated_spans(docs, benchmark_df)
    assert count_row_occurrences(filtered_df, "doc_id", "text") == Counter(clean_rows)
    assert count_row_occurrences(redacted_df, "doc_id", "text") == Counter(
        [(1, "* Count: Done."), *clean_rows]
    )
    assert filtered_df.columns == redacted_df.columns == docs.columns


def test_ngram_with_one_changed_word_is_not_contaminated(spark):
    words = NUMBER_WORDS.split()[:10]
    rows = [(i, " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(11)]
    result = find_contamination(
        create_corpus_df(spark, rows),
        create_benchmark_df(spark, [(1, " ".join(words))]),
    )
    assert count_row_occurrences(result.where("contaminated"), "doc_id", "n_hit") == {
        (10, 10): 1
    }


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    rows = [
        (code, f"left{chr(code)}right") for code in [*range(0x180), 0x2028, 0x1F600]
    ]
    result = find_contamination(
        create_corpus_df(spark, rows), create_benchmark_df(spark, [(1, "left right")])
    )
    delimiters = {code for code in range(128) if not chr(code).isalnum()}
    expected = [
        (code, 2, 2) if code in delimiters else (code, 1, 0) for code, _ in rows
    ]
    assert count_row_occurrences(result, "doc_id", "n_words", "n_hit") == Counter(
        expected
    )


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        create_corpus_df(spark, [(1, NUMBER_WORDS)]), create_benchmark_df(spark, [])
    )
    assert count_row_occurrences(result, "n_words", "n_hit", "contaminated") == {
        (11, 0, False): 1
    }


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = Counter(
        (
            *fields,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *fields, ids, is_contaminated in brute_force_contamination(rows, items)
    )
    assert count_row_occurrences(benchmark_overlap(spark, sample_dir)) == expected
    assert any(row[-1] for row in expected)
