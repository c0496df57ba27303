import math
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_row_occurrences,
    create_corpus_df,
    make_edge_case_rows,
    read_sample_rows,
    get_sequence_lengths,
)
from tiermill.errors import DataCheckError
from tiermill.llm.jobs import default_tokenizer_file, packed_pieces
from tiermill.llm.packing import assemble_sequences, tokenize_into_pieces, pack
from tiermill.llm.packing_plan import fit_repeats, enumerate_full_patterns, plan_packing
from tiermill.llm.tokenizing import BatchTokenizer
from tiermill.operators import joins

FRAGMENTS = [*"aZ é.,!'<7\n\x0b\x1c\x00\u00a0\u0301\u0338İΣж中😀"]
FRAGMENTS += ["'s", "'RE", "Word", "<|endoftext|>"]


def reference_tokenize(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(piece), piece.tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_tokenization_matches_per_text_tokenization(name):
    tokenizer_json = Path(default_tokenizer_file()).with_name(name).read_text()
    batch_tokenizer = BatchTokenizer(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    def assert_token_ids_match(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            batch_tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
            == expected
        )

    assert_token_ids_match(
        [f"a{chr(code)}B. {chr(code)} <|ENDOFTEXT|>" for code in range(0x500)]
    )
    texts_strategy = st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
    settings(max_examples=300, deadline=None, database=None)(
        given(texts_strategy)(assert_token_ids_match)
    )()


def test_least_squares_recovers_unique_exact_solution():
    histogram = np.bincount([10] * 4 + [7, 3] * 20 + [6, 2, 2] * 50, minlength=11)
    patterns = enumerate_full_patterns(histogram)
    repeats = dict(zip(map(tuple, patterns.tolist()), fit_repeats(patterns, histogram)))
    assert repeats == pytest.approx({(10, 0, 0): 4, (7, 3, 0): 20, (6, 2, 2): 50})


@pytest.mark.parametrize("mean", [3, 40, 90])
def test_packing_plan_assigns_all_pieces_with_little_padding(mean):
    lengths = np.sort(
        np.random.default_rng(mean).geometric(1 / mean, 20_000).clip(max=256)
    )
    plan = plan_packing(np.bincount(lengths, minlength=257))
    ranks = np.arange(len(lengths)) - np.searchsorted(lengths, lengths)
    sequence_ids, offsets = plan.slots_of(lengths, ranks)
    sequence_lengths = np.zeros(sequence_ids.max() + 1, int)
    for sequence_id, offset, length in sorted(zip(sequence_ids, offsets, lengths)):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert 0 < sequence_lengths.min() and sequence_lengths.max() <= 256
    assert (
        len(sequence_lengths)
        == plan.n_sequences
        <= 1.005 * math.ceil(lengths.sum() / 256)
    )


def test_packing_plan_size_does_not_grow_with_piece_count():
    plan = plan_packing(np.array([0, *[10**10] * 64]))
    assert len(plan.first_pieces) < 2000
    assert plan.n_sequences == pytest.approx(32.5 * 10**10, rel=0.005)


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [*make_edge_case_rows(), (1, "a " * 63), (2, "a " * 64)]
    packed_df = pack(
        tokenize_into_pieces(
            create_corpus_df(spark, rows), default_tokenizer_file(), 64
        ),
        64,
    )
    expected = list(reference_tokenize(rows, 64))
    assert count_row_occurrences(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected)
    assert max(get_sequence_lengths(packed_df)) == 64

    unpacked = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        unpacked.update(zip(sequence.doc_ids, map(np.ndarray.tobytes, pieces)))
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected)


def test_packs_any_rows_with_length_column_into_long_sequences(spark):
    df = create_corpus_df(
        spark, [(length, "") for length in [10_001, 9999, 5000, 5000, 1, *[2500] * 40]]
    )
    packed_df = pack(df.withColumn("length", F.col("doc_id")), 10_001)
    assert sorted(get_sequence_lengths(packed_df)) == [1, 9999, *[10_000] * 11, 10_001]
    assert_extra_columns_preserved(packed_df, "length", "offset", "sequence_id")
    with pytest.raises(DataCheckError, match="2 pieces"):
        pack(df.withColumn("length", F.nullif("doc_id", F.lit(1))), 10_000)


def test_packing_avoids_shuffle_and_matches_non_broadcast_result(spark, monkeypatch):
    df = spark.range(900, numPartitions=5).selectExpr(
        "id", "greatest(id % 32, 12) AS length"
    )
    packed_df = pack(df, 32)
    assert "hashpartitioning" not in get_physical_plan(packed_df)
    assert max(get_sequence_lengths(packed_df)) == 32
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert count_row_occurrences(pack(df, 32)) == count_row_occurrences(packed_df)


def test_broadcast_has_one_row_per_partition_regardless_of_distinct_lengths(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    df = spark.range(640, numPartitions=5).selectExpr("id", "id % 64 + 1 AS length")
    packed_df = pack(df, 64)
    plan = get_physical_plan(packed_df)
    assert "hashpartitioning" not in plan and plan.count("slots_of") == 1
    assert "shifts" not in next(
        node for node in plan.splitlines() if "EvalPython" in node
    )
    assert sum(get_sequence_lengths(packed_df)) == 10 * sum(range(65))


def test_job_packs_all_tokens_with_near_optimal_sequence_count(spark, sample_dir):
    pieces = reference_tokenize(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    packed_df = packed_pieces(spark, sample_dir)
    expected = Counter((*metadata, crc32(ids)) for *metadata, ids in pieces)
    assert (
        count_row_occurrences(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.02 * sum(lengths) / 2048


def test_packing_sends_texts_to_python_in_small_batches(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"length": [1], "bytes": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(1000, numPartitions=1).selectExpr(
        "repeat('a', 10000) AS text"
    )
    packed_df = pack(
        texts_df.mapInArrow(get_batch_sizes, "length long, bytes long"), capacity=8
    )
    assert max(row.bytes for row in packed_df.collect()) < 3_000_000
