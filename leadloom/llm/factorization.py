"""A factorization machine for sparse features (Rendle, 2010) and its per-task training loop."""

import math
from dataclasses import dataclass

import numpy as np

from leadloom.llm.arrays import lengths_to_offsets, concat_ranges
from leadloom.llm.words import mix64

# All features of a row are updated together, so long rows would destabilise training. The step size
# halves at these squared row norms, and each row's factor sum is norm-clipped to _MAX_PULL.
_COARSE_ROW_SIZE, _FINE_ROW_SIZE = 50.0, 15.0
_MAX_PULL = 0.1
# Multiplier for the weight regularisation in coarse rounds.
_COARSE_PENALTY_FACTOR = 4.0


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format, storing only non-zero ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> tuple[np.ndarray, "SparseRows"]:
        """Return the active columns of the given rows and the corresponding submatrix."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        positions = concat_ranges(self.bounds[row_indices], lengths)
        active_cols, columns = np.unique(self.columns[positions], return_inverse=True)
        return active_cols, SparseRows(
            columns, self.values[positions], lengths_to_offsets(lengths)
        )

    def squared(self) -> "SparseRows":
        """Return the element-wise square of the matrix."""
        return SparseRows(self.columns, np.square(self.values), self.bounds)

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix @ column_weights``."""
        products = column_weights.take(self.columns) * self.values
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums = np.zeros(len(self.bounds) - 1, products.dtype)
        sums[nonempty_rows] = np.add.reduceat(products, self.bounds[nonempty_rows])
        return sums

    def column_sums(self, row_weights: np.ndarray, num_cols: int) -> np.ndarray:
        """Compute ``row_weights @ matrix`` for a matrix with ``num_cols`` columns."""
        products = np.repeat(row_weights, np.diff(self.bounds)) * self.values
        sums = np.zeros(num_cols, products.dtype)
        np.add.at(sums, self.columns, products)
        return sums


def probability(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid without overflow."""
    return (1 + np.tanh(margin / 2)) / 2


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a ``bias`` and ``parameters``: linear weights in row 0, then a row per factor."""

    bias: float
    parameters: np.ndarray

    def margin(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and factor sums. Pairwise interactions take linear time."""
        weights = self.parameters[0]
        factors = self.parameters[1:]
        factor_sums = np.array([rows.row_sums(factor) for factor in factors])
        sum_of_squares = rows.squared().row_sums(np.square(factors).sum(axis=0))
        interactions = (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2
        return self.bias + rows.row_sums(weights) + interactions, factor_sums

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, clip_norm: float = np.inf
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the total logistic loss with respect to the bias and parameters.

        A row's factor gradient scales with its factor sums, whose norm is clipped to ``clip_norm``.
        """
        (margins, factor_sums), num_cols = self.margin(rows), self.parameters.shape[1]
        errors = probability(margins) - labels
        scaled_errors = errors / np.maximum(
            1, np.linalg.norm(factor_sums, axis=0) / clip_norm
        )
        grads = np.array(
            [
                rows.column_sums(row_weights, num_cols)
                for row_weights in (errors, *scaled_errors * factor_sums)
            ]
        )
        grads[1:] -= self.parameters[1:] * rows.squared().column_sums(
            scaled_errors, num_cols
        )
        return float(errors.sum()), grads


@dataclass(frozen=True)
class DescentConfig:
    """Training settings: ``rounds`` of ``steps`` mini-batches of at least ``batch_rows`` rows each.

    The first half of the rounds is coarse, with larger steps and sparser weights. This fits strong
    features and their interactions first, before rare features can overfit.
    """

    rounds: int = 7
    steps: int = 80
    batch_rows: int = 64
    weight_penalty: float = 0.25
    factor_penalty: float = 0.15


def _init_factors(
    model: FactorizationMachine,
    feature_ids: np.ndarray,
    round_index: int,
    damping: float,
) -> np.ndarray:
    """Return the parameters with noise added to the factors, as all-zero factors have no gradient.

    Round 0 adds small noise to every feature, which is enough to learn any interaction in short
    rows. In long rows the noise masks the signal, so round 1 adds larger noise to features with a
    non-zero weight. The noise is seeded by feature id only, so all tasks initialise identically.
    """
    parameters = model.parameters.copy()
    rank = len(model.parameters) - 1
    if round_index < 2:
        seeds = (
            feature_ids.astype(np.int64) * rank + np.arange(rank)[:, None] + 1
        ).astype(np.uint64)
        scale = np.tanh(np.abs(parameters[0])) if round_index else 0.07 / damping
        parameters[1:] += (mix64(seeds) / 2**64 - 0.5) * scale
    return parameters


class _DualAveragingOptimizer:
    """Adaptive dual averaging (Duchi, Hazan and Singer, 2011) with a per-column group lasso.

    Each column depends only on its own accumulators, so inactive columns need no update.
    """

    def __init__(self, initial_values: np.ndarray, damping: float):
        self._origin = initial_values
        self._damping = damping
        self._slopes = np.zeros_like(initial_values)
        self._squares, self._penalties = np.zeros(
            (2, initial_values.shape[1]), initial_values.dtype
        )

    def step(
        self, active_cols: np.ndarray, grads: np.ndarray, penalties: np.ndarray
    ) -> np.ndarray:
        """Accumulate a batch's gradients and penalties, and return the updated active columns."""
        self._slopes[:, active_cols] = grad_sums = (
            self._slopes.take(active_cols, axis=1) + grads
        )
        self._squares[active_cols] += np.square(grads).sum(axis=0)
        self._penalties[active_cols] += penalties
        step_size = 1 / (self._damping + np.sqrt(self._squares[active_cols]))
        unregularised = self._origin.take(active_cols, axis=1) - step_size * grad_sums
        norm = np.sqrt(np.square(unregularised).sum(axis=0)) + 1e-12
        return unregularised * np.maximum(
            0, 1 - step_size * self._penalties[active_cols] / norm
        )


def train_round(
    initial_model: FactorizationMachine,
    feature_ids: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    config: DescentConfig,
    round_index: int,
) -> FactorizationMachine:
    """Train for one round of full epochs over ``rows``, whose columns map to ``feature_ids``.

    Each step updates only the features active in its batch. Regularisation keeps the weights and
    factors of uninformative features at zero; otherwise their noise would grow with row length,
    quadratically for interactions. The factor penalty is warmed up during round 0.
    """
    rng = np.random.default_rng(round_index)
    epochs = config.steps * config.batch_rows / len(labels)
    order = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(math.ceil(epochs))]
    )
    # Spurious correlation with the label grows with the square root of a feature's frequency, so
    # its penalty scales the same way and is split evenly across its occurrences.
    penalty_per_entry = 1 / np.sqrt(np.bincount(rows.columns))
    is_coarse = round_index < config.rounds // 2
    weight_penalty = config.weight_penalty * (
        _COARSE_PENALTY_FACTOR if is_coarse else 1
    )
    mean_squared_norm = float(np.square(rows.values).sum()) / len(labels)
    damping = 1 + mean_squared_norm / (
        _COARSE_ROW_SIZE if is_coarse else _FINE_ROW_SIZE
    )

    bias = initial_model.bias
    parameters = _init_factors(initial_model, feature_ids, round_index, damping)
    initial_values = np.array([[bias]]), parameters[:1].copy(), parameters[1:].copy()
    bias_opt, weight_opt, factor_opt = (
        _DualAveragingOptimizer(values, damping) for values in initial_values
    )
    for step, batch_indices in enumerate(np.array_split(order, config.steps), 1):
        active_cols, batch = rows.take(batch_indices)
        model = FactorizationMachine(bias, parameters.take(active_cols, axis=1))
        bias_grad, grads = model.gradients(batch, labels[batch_indices], _MAX_PULL)
        penalty_scale = np.bincount(batch.columns) * penalty_per_entry[active_cols]
        warmup_scale = (
            penalty_scale if round_index else penalty_scale * (step / config.steps) ** 2
        )
        parameters[:1, active_cols] = weight_opt.step(
            active_cols, grads[:1], weight_penalty * penalty_scale
        )
        parameters[1:, active_cols] = factor_opt.step(
            active_cols, grads[1:], config.factor_penalty * warmup_scale
        )
        bias = bias_opt.step(
            np.zeros(1, int), np.array([[bias_grad]]), np.zeros(1)
        ).item()
    return FactorizationMachine(bias, parameters)
