"""Reference statistics in plain Python, with tail probabilities from numerical integration."""

import math
import statistics
from collections import Counter

import numpy as np


def _integrate_tail(log_density, start):
    """Integrate a density from ``start`` to infinity using exp-sinh quadrature."""
    step = 1 / 128
    grid = np.arange(-5, 5, step)
    offsets = np.exp(math.pi / 2 * np.sinh(grid))
    weights = math.pi / 2 * np.cosh(grid) * offsets * step
    return float(np.sum(np.exp(log_density(start + offsets)) * weights))


def t_two_sided_p_value(t, dof):
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * _integrate_tail(
        lambda x: log_norm - (dof + 1) / 2 * np.log1p(x * x / dof), abs(t)
    )


def chi_square_p_value(chi2, dof):
    log_norm = -math.lgamma(dof / 2) - dof / 2 * math.log(2)
    return _integrate_tail(lambda x: log_norm + (dof / 2 - 1) * np.log(x) - x / 2, chi2)


def welch(sample_a, sample_b):
    """Return both sample sizes, both means, and Welch's t, degrees of freedom and p-value."""
    samples = (sample_a, sample_b)
    means = [statistics.fmean(sample) if sample else None for sample in samples]
    squared_std_errors = [
        statistics.variance(s) / len(s) for s in samples if len(s) > 1
    ]
    if len(squared_std_errors) < 2 or not any(squared_std_errors):
        return len(sample_a), len(sample_b), *means, None, None, None
    t = (means[0] - means[1]) / math.sqrt(sum(squared_std_errors))
    dof = sum(squared_std_errors) ** 2 / sum(
        e * e / (len(s) - 1) for e, s in zip(squared_std_errors, samples)
    )
    return len(sample_a), len(sample_b), *means, t, dof, t_two_sided_p_value(t, dof)


def chi_square_independence_test(pairs):
    """Return n, chi-square, degrees of freedom and p-value over all contingency table cells."""
    if not pairs:
        return 0, None, None, None
    observed = Counter(pairs)
    row_totals, column_totals = (Counter(values) for values in zip(*pairs))
    dof = (len(row_totals) - 1) * (len(column_totals) - 1)
    if dof == 0:
        return len(pairs), 0.0, 0, 1.0
    chi2 = 0.0
    for row, row_total in row_totals.items():
        for column, column_total in column_totals.items():
            expected = row_total * column_total / len(pairs)
            deviation = abs(observed[row, column] - expected)
            chi2 += (max(deviation - 0.5, 0) if dof == 1 else deviation) ** 2 / expected
    return len(pairs), chi2, dof, chi_square_p_value(chi2, dof)


def pairwise_auc(scores, labels):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    scores = np.array(scores)
    labels = np.array(labels)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((np.sign(score_diffs) + 1) / 2))
