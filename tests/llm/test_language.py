from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_row_occurrences,
    create_corpus_df,
    make_edge_case_rows,
    read_sample_rows,
)
from tiermill.llm import language
from tiermill.llm.ftrl import (
    FtrlSettings,
    SparseRows,
    fit_temperature,
    fit_weights,
    softmax,
)
from tiermill.llm.jobs import document_languages
from tiermill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tiermill.sources.tables import from_values, read_table

LABELLED_SCHEMA = "lang: string, text: string"


def test_l1_penalty_zeroes_weights_of_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    features = np.column_stack([labels, rng.integers(3, 200, 600)]).ravel()
    rows = SparseRows(np.arange(0, 1201, 2), features, np.ones(1200, np.float32))
    weights = fit_weights(rows, labels, range(600), (3, 200), FtrlSettings(l1=1.0))
    assert weights[:, :3].argmax(axis=0).tolist() == [0, 1, 2]
    assert np.count_nonzero(weights[:, 3:]) < 5


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 4))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_language_identification_handles_edge_case_rows(spark):
    examples = [("el", "καλημέρα κόσμε"), *[("en", "good morning world")] * 2]
    examples += [(None, "bonjour"), ("xx", None), ("yy", "123")]
    model = fit_language_model(from_values(spark, examples, LABELLED_SCHEMA))
    assert model.languages == ["el", "en"]

    docs = create_corpus_df(
        spark,
        [
            (1, "ΚΌΣΜΕ"),
            (2, "... " * 9000 + "world"),
            (3, "4 ½ 😀"),
            *make_edge_case_rows(),
        ],
    )
    result = identify_languages(docs, model)
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in result.collect()}
    assert (predictions[1][0], predictions[2][0]) == ("el", "en")
    assert {predictions[n] for n in (3, 9001, 9002, 9003)} == {("und", 0.0)}
    assert all(0.5 <= predictions[n][1] <= 1 for n in (9004, 9006, -9007, 9008, 9009))
    assert_extra_columns_preserved(result, "score")
    filtered_df = filter_by_language_score(docs, model, min_score=0)
    assert filtered_df.columns == docs.columns
    assert count_row_occurrences(docs, "doc_id") - count_row_occurrences(
        filtered_df, "doc_id"
    ) == Counter(zip([3, None, 9001, 9002, 9003]))


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(from_values(spark, [], LABELLED_SCHEMA))
    docs = create_corpus_df(spark, [(1, "words"), (2, "42"), (3, None)])
    assert count_row_occurrences(
        identify_languages(docs, model), "lang_pred", "score"
    ) == {("und", 0.0): 3}
    assert count_row_occurrences(filter_by_language_score(docs, model), "doc_id") == {
        (1,): 1
    }


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    model = fit_language_model(
        from_values(spark, [("b", "bbb"), ("a", "aaa")], LABELLED_SCHEMA)
    )
    docs = create_corpus_df(spark, [(1, "zzz")])
    assert count_row_occurrences(
        identify_languages(docs, model), "lang_pred", "score"
    ) == {("a", 0.5): 1}
    assert filter_by_language_score(docs, model).isEmpty()


def test_sharded_training_is_accurate_and_calibrated(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(language, "_TEXTS_PER_SHARD", 150)
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir).where("held_out").collect()
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows])
    assert accuracy > 0.97
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)


def test_job_predicts_held_out_languages_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )

    masked_lang_expr = "if(crc32(string(doc_id)) % 5 = 0, 'xx', lang) AS lang"
    mislabelled_df = read_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "text", masked_lang_expr
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(document_languages(spark, str(tmp_path)).collect()) == sorted(rows)
