"""Vectorized union-find, so that a task can emit a spanning forest instead of all its edges."""

import numpy as np


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each src[i] with dst[i] and return the lowest index in every node's component."""
    roots = roots.copy()
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
