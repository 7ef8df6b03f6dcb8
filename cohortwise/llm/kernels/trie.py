"""Hamming distance join between two subtrees of a binary trie over 64-bit values."""

from itertools import product

import numpy as np


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs from two sorted sets whose values differ in at most `max_distance` bits.

    Both tries are traversed together, level by level. Each node pair tracks the Hamming distance
    between its prefixes and is pruned, along with its subtrees, once that exceeds `max_distance`.
    In a self-join (both inputs are the same array), each pair is returned in one order only.
    """
    a, b, distances = np.zeros((3, 1), np.int32)
    for bit in reversed(range(64)):
        left_children = _children(left, bit)
        right_children = _children(right, bit)
        a_children = left_children[:, a]
        b_children = right_children[:, b]
        candidates = []
        for left_bit, right_bit in product((0, 1), repeat=2):
            x = a_children[left_bit]
            y = b_children[right_bit]
            child_distances = distances + (left_bit ^ right_bit)
            valid = (
                (x >= 0)
                & (y >= (x if left is right else 0))
                & (child_distances <= max_distance)
            )
            valid = np.flatnonzero(valid)
            candidates.append((x[valid], y[valid], child_distances[valid]))
        a, b, distances = map(np.concatenate, zip(*candidates))
        if not len(a):
            break
    return a, b


def _children(values: np.ndarray, bit: int) -> np.ndarray:
    """Return the 0-child and 1-child indices of each node that branches on `bit` (-1 if absent)."""
    prefixes = values >> bit
    nodes = prefixes[np.append(True, prefixes[1:] != prefixes[:-1])]
    parents = np.append(0, np.cumsum(nodes[1:] >> 1 != nodes[:-1] >> 1))
    children = np.full((2, parents[-1] + 1), -1, np.int32)
    children[nodes & 1, parents] = np.arange(len(nodes))
    return children
