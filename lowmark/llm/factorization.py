"""A second-order factorization machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a low-rank latent vector, and each pair of features contributes
the dot product of their vectors. This captures interactions between terms without enumerating the
pairs: the total interaction is half of (the square of the sum minus the sum of the squares).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` spans ``starts[i]:starts[i + 1]`` of ``columns`` and ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices, in that order."""
        sizes = self.starts[indices + 1] - self.starts[indices]
        starts = np.append(0, np.cumsum(sizes))
        entries = np.arange(starts[-1]) + np.repeat(
            self.starts[indices] - starts[:-1], sizes
        )
        return SparseRows(starts, self.columns[entries], self.values[entries])


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Regularization is relative to the loss summed over all rows."""

    rank: int = 4
    steps: int = 600
    batch_rows: int = 1024
    rate: float = 0.1
    l1: float = 0.3
    l2: float = 0.1
    factor_l2: float = 5.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. ``factors`` has one row per latent dimension and one column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability of each row."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss for the bias, weights and factors."""
        probabilities, row_indices, scaled, sums = self._forward(rows)
        errors = (probabilities - labels) / len(rows)
        entry_grads = errors[row_indices] * rows.values
        other_sums = (total[row_indices] - term for total, term in zip(sums, scaled))
        num_features = len(self.weights)
        factor_grads = [
            np.bincount(rows.columns, entry_grads * s, num_features) for s in other_sums
        ]
        return [
            errors.sum(keepdims=True),
            np.bincount(rows.columns, entry_grads, num_features),
            np.reshape(factor_grads, self.factors.shape),
        ]

    def _forward(self, rows: SparseRows) -> tuple:
        row_indices = rows.owners()
        scaled = self.factors.take(rows.columns, axis=1) * rows.values
        sums = [np.bincount(row_indices, term, len(rows)) for term in scaled]
        unary_terms = (
            self.weights[rows.columns] * rows.values - (scaled**2).sum(axis=0) / 2
        )
        logits = (
            self.bias
            + np.bincount(row_indices, unary_terms, len(rows))
            + sum(s**2 for s in sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, row_indices, scaled, sums


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Minimize the regularized log loss with mini-batch Adam and linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
    factors = rng.normal(0, 0.01, (config.rank, num_features))
    model = FactorizationMachine(np.log([odds]), np.zeros(num_features), factors)
    if not num_features:
        return model
    parameters = [model.bias, model.weights, model.factors]
    penalties = np.array([(0, 0), (config.l1, config.l2), (0, config.factor_l2)]) / len(
        rows
    )
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, config.steps + 1):
        batch = rng.choice(len(rows), min(config.batch_rows, len(rows)), replace=False)
        grads = model.gradients(rows.take(batch), labels[batch])
        learning_rate = config.rate * (1 - (step - 1) / config.steps)
        for param, grad, (l1, l2), (avg, avg_sq) in zip(
            parameters, grads, penalties, moments
        ):
            grad = grad + l2 * param
            avg += 0.1 * (grad - avg)
            avg_sq += 0.01 * (grad**2 - avg_sq)
            step_size = learning_rate / (np.sqrt(avg_sq / (1 - 0.99**step)) + 1e-8)
            param -= step_size * avg / (1 - 0.9**step)
            param -= np.clip(param, -step_size * l1, step_size * l1)
    return model
