"""A second-order factorization machine for binary classification on sparse binary features."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import expand_counts
from tallyhouse.llm.training import prior_log_odds, sigmoid


@dataclass(frozen=True)
class FactorizationConfig:
    """Training hyperparameters for the factorization machine.

    Attributes:
        factors: Dimension of each feature's latent vector.
        sparsity: L1 penalty on a feature's weight and on the norm of its latent vector. It is
            scaled by the square root of the number of rows with that feature, because gradient
            noise grows at that rate.
        dropout: Fraction of a row's features dropped at each step, so that features that usually
            co-occur also learn to be predictive on their own.
    """

    factors: int = 8
    steps: int = 600
    batch_rows: int = 1024
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.1
    sparsity: float = 0.03
    dropout: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """A model of log odds with a bias, linear weights, and latent vectors for feature interactions.

    Each pair of active features adds the dot product of their latent vectors, which are the columns
    of ``factors``. Input is in coordinate (COO) format: row ``row[i]`` has feature ``column[i]``.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(
        self, row: np.ndarray, column: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self.forward(row, column, num_rows)[0]

    def forward(
        self, row: np.ndarray, column: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Return the log odds and the sum of the latent vectors for each row."""
        sums = _scatter_add(row, self.factors.take(column, axis=1), num_rows)
        # The sum of pairwise interactions equals (square of the sum - sum of the squares) / 2.
        linear = self.weights - (self.factors**2).sum(axis=0) / 2
        return (
            self.bias
            + np.bincount(row, linear[column], num_rows)
            + (sums**2).sum(axis=0) / 2,
            sums,
        )


def fit_factorization_machine(
    indptr: np.ndarray,
    indices: np.ndarray,
    labels: np.ndarray,
    width: int,
    config: FactorizationConfig = FactorizationConfig(),
) -> FactorizationMachine:
    """Fit a factorization machine by minimizing logistic loss with proximal AdaGrad.

    Input is in CSR format: row i has the features ``indices[indptr[i]:indptr[i + 1]]``.
    """
    rng = np.random.default_rng(config.seed)
    bias = _AdaGradParameters(np.full((1, 1), prior_log_odds(labels)))
    weights = _AdaGradParameters(np.zeros((1, width)))
    factors = _AdaGradParameters(rng.normal(0, 0.1, (config.factors, width)))
    batch_size = min(config.batch_rows, len(labels))
    row_sizes = np.diff(indptr)
    penalty = config.sparsity * np.sqrt(np.bincount(indices, minlength=width))
    penalty *= batch_size / max(len(labels), 1)

    def build_model() -> FactorizationMachine:
        return FactorizationMachine(
            bias.values.item(), weights.values[0], factors.values
        )

    for _ in range(config.steps if width else 0):
        batch = rng.choice(len(labels), batch_size, replace=False)
        row, offset = expand_counts(row_sizes[batch])
        column = indices[indptr[batch][row] + offset].astype(np.intp)
        keep_mask = rng.random(len(row)) >= config.dropout
        row, column = row[keep_mask], column[keep_mask]
        log_odds, sums = build_model().forward(row, column, batch_size)
        error = sigmoid(log_odds) - labels[batch]
        weight_grad = np.bincount(column, error[row], width)
        factor_grad = (
            _scatter_add(column, (sums * error).take(row, axis=1), width)
            - factors.values * weight_grad
        )
        bias.step(error.sum().reshape(1, 1), config.learning_rate, 0.0)
        weights.step(weight_grad[None], config.learning_rate, penalty)
        factors.step(factor_grad, config.factor_learning_rate, penalty)
    return build_model()


class _AdaGradParameters:
    """A parameter matrix with a separate AdaGrad step size for each column."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self._squares = np.ones(values.shape[1])

    def step(
        self, grad: np.ndarray, learning_rate: float, penalty: np.ndarray | float
    ) -> None:
        """Take a gradient step, then soft-threshold each column's norm by its penalty."""
        self._squares += (grad**2).sum(axis=0)
        step_size = learning_rate / np.sqrt(self._squares)
        updated = self.values - step_size * grad
        norm = np.maximum(np.linalg.norm(updated, axis=0), 1e-12)
        self.values = updated * np.maximum(1 - step_size * penalty / norm, 0)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the columns of ``values``, grouped by their destination in ``indices``."""
    return np.array([np.bincount(indices, row, size) for row in values]).reshape(
        len(values), size
    )
