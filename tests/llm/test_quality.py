"""Quality classifier tests. The low-quality texts are synthetic."""

import math
from zlib import crc32

import numpy as np

from tests.llm.corpora import (
    count_row_occurrences,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiermill.llm.boosted_trees import BoostingSettings, fit_forest
from tiermill.llm.jobs import quality_scores
from tiermill.llm.quality import classify_quality, measure
from tiermill.sources.tables import from_values, read_table

LABELS_SCHEMA = "doc_id: long, quality: int"


def reference_predict_row(forest, row):
    logit = forest.prior
    leaves_per_tree = 2**forest.depth
    for tree_offset in range(0, len(forest.leaves), leaves_per_tree):
        node = 1
        while node < leaves_per_tree:
            node = 2 * node + (
                row[forest.features[tree_offset + node]]
                > forest.thresholds[tree_offset + node]
            )
        logit += forest.leaves[tree_offset + node - leaves_per_tree]
    return 1 / (1 + math.exp(-logit))


def test_trees_learn_feature_interaction_despite_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 5))
    true_labels = (features[:, 0] > 0.3) ^ (features[:, 3] > 0.8)
    noisy_labels = (true_labels ^ (rng.random(4000) < 0.05)).astype(float)
    forest = fit_forest(features[:3000], noisy_labels[:3000], BoostingSettings())
    scores = forest.probabilities(features[3000:])
    assert np.mean((scores >= 0.5) == true_labels[3000:]) > 0.96
    assert np.allclose(
        scores[:50], [reference_predict_row(forest, row) for row in features[3000:3050]]
    )


def test_text_statistics_match_hand_computed_values():
    stats = measure("Go go go!\n\nno 42\nno 42")
    assert (stats.chars, stats.words, stats.lines, stats.longest_word) == (22, 7, 3, 3)
    assert (stats.letter_share, stats.capital_share, stats.symbol_share) == (
        10 / 22,
        0.1,
        1 / 22,
    )
    assert (stats.repeated_word_share, stats.doubled_word_share) == (3 / 7, 1 / 6)
    assert (stats.repeated_line_share, stats.finished_line_share) == (1 / 3, 1 / 3)
    assert not any(measure(""))


def test_classifier_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_text(n, 30 + n).replace(" ", " " if n % 2 else "$$ "))
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (None, 1),
        (41, None),
        (1, 1),
        (3, 0),
        (777, 0),
    ]
    result = classify_quality(
        create_corpus_df(spark, rows + make_edge_case_rows()),
        from_values(spark, labels, LABELS_SCHEMA),
    )
    scored_rows = result.collect()
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows + make_edge_case_rows())
    assert [rows_by_id[n].predicted for n in range(40, 60)] == [0, 1] * 10
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert rows_by_id[9001].score == rows_by_id[9002].score


def test_scores_default_to_one_half_without_labels(spark):
    result = classify_quality(
        create_corpus_df(spark, make_edge_case_rows()),
        from_values(spark, [], LABELS_SCHEMA),
    )
    assert set(count_row_occurrences(result, "score", "predicted")) == {(0.5, 1)}


def test_job_predicts_held_out_quality_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.92

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    mislabelled_df = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    mislabelled_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(rows)
