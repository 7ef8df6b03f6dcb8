"""Epsilon grid order similarity join between two blocks of sorted vectors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cohortwise.llm.kernels.forest import merge_components

# Ranges of up to this many rows are compared with a single matrix product.
LEAF_ROWS = 256
# Prevents rounding error in the projections from pruning pairs just inside the radius.
_TOLERANCE = 1e-7


def cosine_to_radius(min_cosine: float) -> float:
    """Convert a minimum cosine similarity to a maximum Euclidean distance between unit vectors."""
    return float(np.sqrt(2 - 2 * min_cosine)) + _TOLERANCE


def scaled_rows(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, scaled exactly so squares cannot overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def truncated_unit_vectors(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to `n_dims` components."""
    lengths = vectors.value_lengths().to_numpy()
    result = np.zeros((len(vectors), n_dims))
    for length in np.unique(lengths):
        rows = scaled_rows(vectors.filter(lengths == length))
        result[lengths == length, :length] = (
            rows[:, :n_dims] / np.linalg.norm(rows, axis=1)[:, None]
        )
    return result


def join_blocks(
    members: pa.StructArray, n_left: int, min_cosine: float
) -> pa.RecordBatch:
    """Return (node, n_links, root) for vectors that match across two blocks, or within one.

    `members` contains the left block's `n_left` vectors followed by the right block's, in grid
    order. If it has at most `n_left` vectors, the block is self-joined. `n_links` sums the `copies`
    of a node's neighbors, and `root` is the lowest node connected to it through these matches.
    """
    nodes, groups, copies = (
        members.field(f).to_numpy() for f in ("node", "group", "copies")
    )
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start, end in pairwise(
        [0, *np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(nodes)]
    ):
        left = right = range(end - start)
        if n_left < len(nodes):
            left, right = left[: max(n_left - start, 0)], left[max(n_left - start, 0) :]
        for a, b in _find_similar_pairs(members[start:end], left, right, min_cosine):
            a, b = a + start, b + start
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            roots = merge_components(roots, a, b)
    result = pa.record_batch({"node": nodes, "n_links": n_links, "root": nodes[roots]})
    return result.filter(n_links > 0)


def _find_similar_pairs(
    members: pa.StructArray, left: range, right: range, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar index pairs a < b by recursively bisecting ranges and pruning distant ones."""
    rows = scaled_rows(members.field("vector"))
    norms = np.linalg.norm(rows, axis=1)
    points = members.field("point").flatten().to_numpy().reshape(len(rows), -1)
    radius = cosine_to_radius(min_cosine)

    def join_ranges(
        left: range, right: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not left or not right or left.start >= right.stop - 1:
            return
        a = slice(left.start, left.stop)
        b = slice(right.start, right.stop)
        gaps = np.maximum(
            points[a].min(0) - points[b].max(0), points[b].min(0) - points[a].max(0)
        )
        if np.linalg.norm(gaps.clip(min=0)) > radius:
            return
        if max(len(left), len(right)) <= LEAF_ROWS:
            i, j = np.nonzero(
                rows[a] @ rows[b].T / np.outer(norms[a], norms[b]) >= min_cosine
            )
            i, j = i + left.start, j + right.start
            yield i[i < j], j[i < j]
        elif len(left) >= len(right):
            yield from join_ranges(left[: len(left) // 2], right)
            yield from join_ranges(left[len(left) // 2 :], right)
        else:
            yield from join_ranges(left, right[: len(right) // 2])
            yield from join_ranges(left, right[len(right) // 2 :])

    return join_ranges(left, right)
