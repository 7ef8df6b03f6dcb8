"""Tests for the peak memory usage of logistic regression relative to its training data size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from cohortwise.llm.kernels.logistic import fit_logistic


def test_fit_does_not_make_sorted_copies_of_all_features():
    feature_hashes = np.random.default_rng(0).integers(
        -(2**31), 2**31, (2000, 1000), np.int32
    )
    labels = np.arange(len(feature_hashes)) % 4 > 0
    feature_hashes[:, 0] = np.where(labels, 2**31 - 1, -(2**31))
    offsets = np.arange(0, feature_hashes.size + 1, feature_hashes.shape[1], np.int32)
    features = pa.ListArray.from_arrays(offsets, feature_hashes.ravel())
    inputs = np.empty((len(feature_hashes), 0))
    tracemalloc.start()
    model = fit_logistic(features, inputs, labels)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.25 * feature_hashes.nbytes
    assert np.array_equal(model.predict(features, inputs) > 0.5, labels)
