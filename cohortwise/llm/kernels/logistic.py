"""Sparse logistic regression on bags of hashed features plus a few dense inputs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep the top-scoring features among those whose G statistic is significant at p < 0.001.
MAX_FEATURES = 1000
MIN_FEATURE_SCORE = 10.83
L1_PENALTY = 0.5
N_ITERATIONS = 30
# Added to every length. The log is so steep near zero that length would dominate for short texts.
LENGTH_OFFSET = 100
# Features are counted one hash range at a time and looked up one block at a time, so that
# intermediate arrays stay smaller than the examples themselves.
_HASH_RANGE = 2**28
_BLOCK_SIZE = 2**18


@dataclass(frozen=True, eq=False)
class LinearModel:
    features: pa.Array
    feature_weights: np.ndarray
    input_weights: np.ndarray
    bias: float

    def predict(self, examples: pa.ListArray, inputs: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each example and its row of dense inputs."""
        rows, columns = _occurrences(examples, self.features)
        sparse_logits = np.bincount(rows, self.feature_weights[columns], len(examples))
        return _sigmoid(
            self.bias
            + _add_length_feature(inputs, examples) @ self.input_weights
            + sparse_logits
        )


def fit_logistic(
    examples: pa.ListArray, inputs: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Fit a model to boolean labels by coordinate descent. It predicts 0 if no label is positive.

    The L1 penalty zeroes out features that merely co-occur with predictive ones, whose weights
    would otherwise accumulate in any long text. Length is also an input, so the model can require
    more evidence from longer texts.
    """
    inputs = _add_length_feature(inputs, examples)
    n_inputs = inputs.shape[1]
    if labels.all() or not labels.any():
        bias = np.inf if labels.any() else -np.inf
        return LinearModel(
            pa.array([], pa.int32()), np.zeros(0), np.zeros(n_inputs), bias
        )
    features = _select_features(examples, labels)
    rows, feature_idx = _occurrences(examples, features)
    ends = np.cumsum(np.bincount(feature_idx, minlength=len(features)))
    rows_by_feature = np.split(rows[np.argsort(feature_idx, kind="stable")], ends)[:-1]
    all_rows, means = slice(None), inputs.mean(axis=0)
    columns = [
        (all_rows, 1.0, 0.0),
        *((all_rows, values, L1_PENALTY) for values in (inputs - means).T),
        *(
            (*np.unique(feature_rows, return_counts=True), L1_PENALTY)
            for feature_rows in rows_by_feature
        ),
    ]
    weights = np.zeros(len(columns))
    logits = np.zeros(len(labels))
    for _ in range(N_ITERATIONS):
        for col_idx, (row_idx, values, penalty) in enumerate(columns):
            predicted = _sigmoid(logits[row_idx])
            gradient = ((predicted - labels[row_idx]) * values).sum()
            hessian = (predicted * (1 - predicted) * values**2).sum() + 1e-6
            rho = weights[col_idx] * hessian - gradient
            target_weight = np.sign(rho) * max(abs(rho) - penalty, 0) / hessian
            if step := min(max(target_weight - weights[col_idx], -1), 1):
                weights[col_idx] += step
                logits[row_idx] += step * values
    input_weights, feature_weights = np.split(weights[1:], [n_inputs])
    bias = weights[0] - means @ input_weights
    is_nonzero = feature_weights != 0
    return LinearModel(
        features.filter(is_nonzero), feature_weights[is_nonzero], input_weights, bias
    )


def _select_features(examples: pa.ListArray, labels: np.ndarray) -> pa.Array:
    hashes = examples.flatten().to_numpy()
    is_positive = np.repeat(labels, examples.value_lengths().to_numpy())
    n, n_positive = len(hashes), is_positive.sum()

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        outcomes = (
            (count, count / np.maximum(trials, 1))
            for count in (successes, trials - successes)
        )
        return sum(
            count * np.log(np.where(count > 0, rate, 1)) for count, rate in outcomes
        )

    def find_significant_features(range_start: int) -> tuple[np.ndarray, np.ndarray]:
        in_range = hashes >= range_start
        in_range &= hashes < range_start + _HASH_RANGE
        candidates, counts = _count_repeated_values(np.sort(hashes[in_range]))
        pos_hashes = np.sort(hashes[in_range & is_positive])
        pos_counts = pos_hashes.searchsorted(
            candidates, "right"
        ) - pos_hashes.searchsorted(candidates)
        alt_loglik = log_likelihood(pos_counts, counts) + log_likelihood(
            n_positive - pos_counts, n - counts
        )
        g_scores = 2 * (alt_loglik - log_likelihood(n_positive, n))
        return (
            candidates[g_scores >= MIN_FEATURE_SCORE],
            g_scores[g_scores >= MIN_FEATURE_SCORE],
        )

    range_starts = range(
        hashes.min(initial=0), int(hashes.max(initial=0)) + 1, _HASH_RANGE
    )
    features, g_scores = map(
        np.concatenate, zip(*map(find_significant_features, range_starts))
    )
    return pa.array(features[np.argsort(-g_scores, kind="stable")[:MAX_FEATURES]])


def _count_repeated_values(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the repeated values and their counts. Singletons are too numerous to score."""
    is_repeat = sorted_values[1:] == sorted_values[:-1]
    values = sorted_values[1:][is_repeat & ~np.append(False, is_repeat)[:-1]]
    return values, sorted_values.searchsorted(
        values, "right"
    ) - sorted_values.searchsorted(values)


def _occurrences(
    examples: pa.ListArray, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the example index and feature index of each feature occurrence."""
    hashes = examples.flatten()
    ends = np.cumsum(examples.value_lengths().to_numpy())
    rows, columns = [], []
    for start in range(0, len(hashes) + 1, _BLOCK_SIZE):
        feature_idx = pc.index_in(hashes.slice(start, _BLOCK_SIZE), features)
        positions = start + np.flatnonzero(feature_idx.is_valid())
        rows.append(np.searchsorted(ends, positions, side="right").astype(np.int32))
        columns.append(feature_idx.drop_null().to_numpy())
    return np.concatenate(rows), np.concatenate(columns)


def _add_length_feature(inputs: np.ndarray, examples: pa.ListArray) -> np.ndarray:
    return np.column_stack(
        [inputs, np.log(LENGTH_OFFSET + examples.value_lengths().to_numpy())]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
