import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_row_occurrences,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiermill.llm.jobs import repeated_substrings
from tiermill.llm.substring_dedup import MAX_SHARD_BYTES, dedup_substrings
from tiermill.llm.suffix_array import shares_prefix_with_previous, build_suffix_array


def brute_force_dedup_substrings(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[n : n + length]) for n in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), data, doc_hashes in zip(rows, texts, window_hashes):
        duplicate_mask = bytearray(len(data))
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(data), sum(duplicate_mask), spans, bytes(
            b for b, m in zip(data, duplicate_mask) if not m
        )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab", b"aaaa", b"\0", b"\xff"])),
    st.integers(1, 20),
)
def test_suffix_order_and_shared_prefixes_match_bytewise_comparison(parts, length):
    text = b"".join(parts) * 2
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data.astype(np.int32) + 1)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffix_array = suffix_array[suffix_array + length <= len(text)]
    prefixes = [text[start : start + length] for start in suffix_array]
    expected = [
        current == previous for current, previous in zip(prefixes, [None, *prefixes])
    ]
    assert shares_prefix_with_previous(data, suffix_array, length).tolist() == expected


def test_removes_repeated_substrings_from_known_examples(spark):
    rows = [(1, "xxABCDEyy"), (2, "ABCDEz"), (3, "wABCD"), (4, "Eoooooo!")]
    rows += [(5, "1234é"), (6, "1234è"), (7, None)]
    actual = count_row_occurrences(
        dedup_substrings(create_corpus_df(spark, rows), 5), "doc_id", "text", "kept"
    )
    assert sorted(actual) == [
        (1, "xxyy", b"xxyy"),
        (2, "z", b"z"),
        (3, "wABCD", b"wABCD"),
        (4, "E!", b"E!"),
        (5, "\ufffd", b"\xa9"),
        (6, "\ufffd", b"\xa8"),
        (7, None, b""),
    ]


@pytest.mark.parametrize(
    "length, shard_bytes", [(400, MAX_SHARD_BYTES), (400, 700), (24, 60)]
)
def test_dedup_substrings_matches_brute_force_on_edge_cases(spark, length, shard_bytes):
    passage = generate_text(0, 200).encode("ascii", "ignore").decode()
    rows = [
        (n, f"{generate_text(n, 20)} {passage[n : 7 * n + 380]} {generate_text(-n, 9)}")
        for n in range(1, 40)
    ]
    rows += [(50, f"<{passage[:399].upper()}>"), (51, f"({passage[:399].upper()})")]
    rows += [(52, f"<{passage[:400].title()}>"), (53, f"({passage[:400].title()})")]
    rows += [(54, "ab" * 200), (55, "cd" * 201), *make_edge_case_rows()]
    rows += [(56, dict(rows)[9008][58_000:64_000])]
    result_df = dedup_substrings(create_corpus_df(spark, rows), length, shard_bytes)
    actual = [
        (row.doc_id, row.n_bytes, row.n_removed, tuple(row.removed_spans), row.kept)
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_dedup_substrings(rows, length))
    assert_extra_columns_preserved(result_df, "removed_spans", "kept")


def test_repeated_substrings_job_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = Counter(
        (*doc_stats, len(spans), sha256(retained_bytes).hexdigest())
        for *doc_stats, spans, retained_bytes in brute_force_dedup_substrings(rows, 400)
    )
    assert count_row_occurrences(repeated_substrings(spark, sample_dir)) == expected
