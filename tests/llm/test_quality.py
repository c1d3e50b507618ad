"""Tests for the quality classifier and its gradient-boosted trees."""

import numpy as np
import pytest

from tallyhouse.llm.boosted_trees import BoostingConfig, fit_boosted_trees
from tallyhouse.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, generate_text
from tests.support.comparison import collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_boosted_trees_match_recursive_traversal_and_learn_feature_interaction():
    features = np.random.default_rng(1).normal(size=(1500, 4)).astype(np.float32)
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    trees = fit_boosted_trees(features[:1000], labels[:1000], BoostingConfig(trees=60))
    nodes_per_tree = len(trees.value) // 60

    def traverse(row, root, node=0):
        if 2 * node + 1 >= nodes_per_tree:
            return trees.value[root + node]
        go_right = row[trees.feature[root + node]] > trees.threshold[root + node]
        return traverse(row, root, 2 * node + 1 + go_right)

    expected = [
        trees.bias + sum(traverse(row, tree * nodes_per_tree) for tree in range(60))
        for row in features[:50]
    ]
    assert trees.log_odds(features[:50]) == pytest.approx(expected)
    assert np.mean((trees.log_odds(features[1000:]) > 0) == labels[1000:]) > 0.93


def test_text_statistics_match_hand_computed_values():
    actual = compute_text_statistics(["", "Go go GO.\nnow 12\nnow 12", "go"])
    expected = {
        "characters": [0, 23, 2],
        "words": [0, 7, 1],
        "capital_share": [0, 3 / 23, 0],
        "digit_share": [0, 4 / 23, 0],
        "mean_word_length": [0, 16 / 7, 2],
        "distinct_word_share": [0, 3 / 7, 1],
        "stutter_share": [0, 2 / 7, 0],
        "repeated_pair_share": [0, 2 / 6, 0],
        "repeated_line_share": [0, 1 / 3, 0],
        "finished_line_share": [0, 1 / 3, 0],
    }
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values), name


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_TEXTS]
    per_text_stats = [compute_text_statistics([text]) for text in texts]
    for name, values in compute_text_statistics(texts).items():
        assert values == pytest.approx(
            [stats[name][0] for stats in per_text_stats]
        ), name


def test_rejects_held_out_low_quality_texts_and_scores_edge_case_rows(
    table, odd_documents
):
    # Every fourth text is a synthetic low-quality example.
    rows = [
        (n, generate_text(n) if n % 4 else f"{generate_text(n, 2).upper()}!! " * 30)
        for n in range(160)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (1, 1),
        (None, 0),
        (130, None),
        (131, 7),
    ]
    documents_df = table(TEXTS_SCHEMA, rows)
    model = fit_quality_model(documents_df, table(LABELS_SCHEMA, labels))
    filtered_df = filter_by_quality(documents_df.where("doc_id >= 120"), model)
    assert sorted(collect_rows(filtered_df)) == [
        row for row in rows[120:] if row[0] % 4
    ]

    scored_rows = collect_rows(
        score_quality(odd_documents, model).select("text", "score", "predicted")
    )
    scores = {text: score for text, score, _ in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) and scores[None] == scores[""]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored_rows
    )
    assert filter_by_quality(odd_documents, model).schema == odd_documents.schema


def test_score_defaults_to_one_half_without_labels(table, odd_documents, no_documents):
    model = fit_quality_model(no_documents, table(LABELS_SCHEMA, []))
    assert set(collect_rows(score_quality(odd_documents, model).select("score"))) == {
        (0.5,)
    }
    assert score_quality(no_documents, model).collect() == []


def test_model_trained_on_single_class_predicts_that_class(table, odd_documents):
    model = fit_quality_model(
        odd_documents, table(LABELS_SCHEMA, [(n, 0) for n in range(11)])
    )
    assert filter_by_quality(odd_documents, model).collect() == []
