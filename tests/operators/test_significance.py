"""Check hypothesis tests and classification metrics against the textbook formulas."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.metrics import classification_report, roc_auc
from tallyhouse.operators.significance import (
    chi_square_independence,
    chi_square_uniform,
    welch_t_test,
)
from tests.support import plain_statistics
from tests.support.comparison import assert_same_rows


def test_welch_t_test_per_group(table):
    samples = {
        "ordinary": ([1.0, 2.5, 4.0, 9.0], [0.5, 0.7, 0.6]),
        "one constant": ([3.0, 3.0], [1.0, 2.0, 4.0]),
        "both constant": ([0.1] * 49, [0.7] * 23),
        "too small": ([1.0], [1.0, 2.0]),
        "one sided": ([], [1.0, 2.0]),
    }
    rows = [
        (name, side == 0, value)
        for name, pair in samples.items()
        for side, sample in enumerate(pair)
        for value in [*sample, None]
    ]
    df = table("name string, side boolean, x double", [*rows, ("ordinary", None, 99.0)])
    result_df = welch_t_test(df.repartition(5), F.col("x"), F.col("side"), ["name"])
    assert_same_rows(
        result_df, [(n, *plain_statistics.welch(*pair)) for n, pair in samples.items()]
    )


@pytest.mark.parametrize(
    "counts",
    [
        [[30, 10], [12, 25]],
        [[10, 10], [10, 11]],
        [[9, 0], [0, 4]],
        [[20, 5, 0], [0, 9, 14], [3, 3, 3]],
        [[5, 7]],
        [[0]],
    ],
)
def test_chi_square_independence_includes_empty_cells_and_applies_continuity_correction(
    table, counts
):
    pairs = [
        (a, b)
        for a, row in enumerate(counts)
        for b, n in enumerate(row)
        for _ in range(n)
    ]
    df = table("x int, y int", [*pairs, (None, 0), (0, None)])
    result_df = chi_square_independence(df, "x", "y")
    assert_same_rows(result_df, [plain_statistics.chi_square_independence_test(pairs)])


def test_chi_square_uniform_keeps_precision_for_large_counts(table):
    counts_df = table("n bigint", [(10**12 + 3,), (10**12 - 3,)])
    result = chi_square_uniform(counts_df, "n", 2).first()
    assert result.chi2 == pytest.approx(18e-12, rel=1e-12, abs=0)


def test_roc_auc_with_many_distinct_scores(table):
    rng = Random(2)
    labels = [int(rng.random() < 0.03) for _ in range(14_000)]
    scores = [round(rng.gauss(label, 1), 4) for label in labels]
    result = roc_auc(
        table("score double, label int", zip(scores, labels)), "score", "label"
    ).first()
    assert result.auc == pytest.approx(
        plain_statistics.pairwise_auc(scores, labels), rel=1e-12
    )


def test_classification_report_includes_never_predicted_class(table):
    pairs = [("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("c", "a")]
    report_df = classification_report(
        table("y string, guess string", pairs), "y", "guess", "abc"
    )
    assert_same_rows(
        report_df,
        [
            ("a", 2 / 3, 2 / 3, 2 / 3, 3),
            ("b", 1 / 2, 1.0, 2 / 3, 1),
            ("c", 0.0, 0.0, 0.0, 1),
            ("accuracy", None, None, 3 / 5, 5),
            ("macro avg", 7 / 18, 5 / 9, 4 / 9, 5),
            ("weighted avg", 1 / 2, 3 / 5, 8 / 15, 5),
        ],
    )
