"""Tests for the toxicity classifier and its factorization machine."""

from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.factorization import FactorizationMachine, FactorizationConfig
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, generate_text
from tests.support.comparison import collect_rows

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


def accuracy(documents, model):
    return (
        score_toxicity(documents, model)
        .selectExpr("avg(int(predicted = toxic))")
        .first()[0]
    )


def test_log_odds_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(3, 6)))
    rows = [[0, 2, 5], [], [4], [1, 2, 3, 4]]
    expected = [
        0.3
        + model.weights[row].sum()
        + sum(
            model.factors[:, a] @ model.factors[:, b] for a, b in combinations(row, 2)
        )
        for row in rows
    ]
    row_indices, col_indices = np.array(
        [(n, feature) for n, features in enumerate(rows) for feature in features]
    ).T
    assert model.log_odds(row_indices, col_indices, len(rows)) == pytest.approx(
        expected
    )


def test_learns_feature_interactions_that_linear_model_cannot(table):
    # The insults and groups are fictional. Each insult is toxic only when paired with its target group.
    insults = ["zorpish", "quaggy"]
    groups = ["fenfolk", "hillers"]
    rows = [
        (
            n,
            f"{insults[n % 2]} {generate_text(n, 12)} {groups[n // 2 % 2]}",
            int(n % 2 == n // 2 % 2),
        )
        for n in range(800)
    ]
    train_df = table(LABELLED_SCHEMA, rows[:600])
    test_df = table(LABELLED_SCHEMA, rows[600:])
    assert accuracy(test_df, fit_toxicity_model(train_df, train_df)) > 0.95
    linear_model = fit_toxicity_model(
        train_df, train_df, factorizing=FactorizationConfig(factors=0)
    )
    assert accuracy(test_df, linear_model) < 0.8


def test_detects_insult_in_unseen_form_and_at_end_of_long_text(table, odd_documents):
    # The insult is fictional.
    rows = [
        (n, generate_text(n, 10 + 9 * n) + " zorpish" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(200)
    ]
    train_df = table(
        LABELLED_SCHEMA,
        [*rows, rows[0], (300, None, 1), (301, "x", None), (None, "y", 0)],
    )
    model = fit_toxicity_model(train_df, train_df)
    long_text = generate_text("long", 70_000)
    test_rows = [
        (1, f"{long_text} zorpish", 1),
        (2, long_text, 0),
        (3, f"{generate_text(3)} ZORPISHLY", 1),
    ]
    assert accuracy(table(LABELLED_SCHEMA, test_rows), model) == 1

    scored_rows = collect_rows(
        score_toxicity(odd_documents, model).select("score", "predicted")
    )
    assert len(scored_rows) == len(EDGE_CASE_TEXTS)
    assert all(0 <= score < 0.5 and predicted == 0 for score, predicted in scored_rows)


def test_model_fit_without_labels_scores_one_half(table, no_documents):
    model = fit_toxicity_model(no_documents, table(LABELLED_SCHEMA, []))
    scored_df = score_toxicity(table(TEXTS_SCHEMA, [(1, None), (2, "a b")]), model)
    assert collect_rows(scored_df.select("score")) == [(0.5,), (0.5,)]
    assert score_toxicity(no_documents, model).collect() == []
