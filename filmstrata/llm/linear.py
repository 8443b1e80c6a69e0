"""Logistic regression on sparse rows, each serialized as a compact binary value in Spark."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmstrata.llm.words import lengths_to_offsets

# Feature dimension, which is also the maximum number of entries per row.
NUM_FEATURES = 2**13

_ENTRY_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f2")])
_NEWTON_STEPS = 12
_SOLVER_STEPS = 8

# Convergence tolerance: stop once a step's predicted reduction in total loss falls below this.
_MIN_IMPROVEMENT = 0.05


def pack_rows(
    lengths: np.ndarray, features: np.ndarray, values: np.ndarray
) -> pa.BinaryArray:
    """Serialize each sparse row to a binary value. ``lengths`` gives the number of entries per row."""
    entries = np.empty(len(features), _ENTRY_DTYPE)
    entries["feature"], entries["value"] = features, values
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * _ENTRY_DTYPE.itemsize),
        pa.py_buffer(entries.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix stored as row lengths, column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int = NUM_FEATURES

    @classmethod
    def unpack(cls, packed: pa.Array | pa.ChunkedArray) -> "SparseRows":
        """Deserialize rows produced by ``pack_rows``."""
        entries = np.frombuffer(
            b"".join(packed.to_numpy(zero_copy_only=False)), _ENTRY_DTYPE
        )
        lengths = pc.binary_length(packed).to_numpy() // _ENTRY_DTYPE.itemsize
        return cls(
            lengths, entries["feature"].astype(np.intp), entries["value"].astype(float)
        )

    @classmethod
    def of_columns(cls, *columns: np.ndarray) -> "SparseRows":
        """Build a matrix from a small number of dense columns."""
        num_rows, num_cols = len(columns[0]), len(columns)
        return cls(
            np.full(num_rows, num_cols),
            np.tile(np.arange(num_cols), num_rows),
            np.column_stack(columns).ravel(),
            num_cols,
        )

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights``, treating the last weight as the intercept."""
        logits = np.full(len(self.lengths), weights[-1])
        non_empty = self.lengths > 0
        logits[non_empty] += np.add.reduceat(
            weights[self.columns] * self.values,
            lengths_to_offsets(self.lengths[non_empty])[:-1],
        )
        return logits

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, each extended with a constant 1 for the intercept."""
        sums = np.bincount(
            self.columns, np.repeat(row_weights, self.lengths) * self.values, self.width
        )
        return np.append(sums, row_weights.sum())


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with the logistic (sigmoid) function."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    examples: SparseRows, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights minimizing log loss plus ``penalty`` times half their squared L2 norm. Empty input returns zeros."""
    weights = np.zeros(examples.width + 1)
    for _ in range(_NEWTON_STEPS):
        predicted = probability(examples.log_odds(weights))
        gradient = examples.weighted_sum(predicted - targets) + penalty * weights
        step = _solve_newton_step(
            examples, predicted * (1 - predicted), penalty, gradient
        )
        weights -= step
        if step @ gradient < 2 * _MIN_IMPROVEMENT:
            break
    return weights


def _solve_newton_step(
    examples: SparseRows, variances: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = gradient`` with the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(_SOLVER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq < 1e-12:
            break
        hessian_product = (
            examples.weighted_sum(variances * examples.log_odds(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
