from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cohortwise.llm.embedding_dedup import (
    find_candidate_block_pairs,
    group_by_embedding,
)
from cohortwise.llm.tables import EMBEDDINGS
from tests.llm import corpora

NAN, INF = float("nan"), float("inf")


def make_synthetic_vectors():
    rng = np.random.default_rng(5)
    center = rng.normal(size=16)
    angles = np.arange(12) * 0.19
    labeled_vectors = [
        *((v, 0) for v in rng.normal(size=(700, 4))),
        *((center + v, 1) for v in rng.normal(size=(150, 16)) * 0.12),
        *[(center, 1), (center * 1e-20, 1), (center, 2), (center[:4], 1)] * 20,
        *((v, 3) for v in np.column_stack([np.cos(angles), np.sin(angles)])),
    ]
    ids = rng.permutation(len(labeled_vectors)).tolist()
    return [
        (i, np.float32(v).tolist(), label)
        for i, (v, label) in zip(ids, labeled_vectors)
    ]


@pytest.mark.parametrize("block_rows", [20, 2048])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_rows):
    valid_rows = make_synthetic_vectors()
    unit_vectors = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in valid_rows}
    edges = [
        (i, j)
        for (i, a, label_a), (j, b, label_b) in combinations(valid_rows, 2)
        if (label_a, len(a)) == (label_b, len(b))
        and unit_vectors[i] @ unit_vectors[j] >= 0.98
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    singletons = [(-1 - i, v, 3) for i, v in enumerate(invalid_vectors)] + [
        (-50, [1.0, 0.0]),
        (-51, [1.0, 0.0]),
    ]
    components = corpora.reference_components(
        [row[0] for row in valid_rows + singletons], edges
    )
    degree = Counter(node for edge in edges for node in edge)
    vectors_df = corpora.with_clashing_columns(
        corpora.make_df(spark, valid_rows + singletons, EMBEDDINGS)
    )
    rows = group_by_embedding(vectors_df, block_rows=block_rows).collect()
    expected = Counter(
        (i, degree[i], min_id, i == min_id) for i, min_id in components.items()
    )
    assert (
        corpora.row_multiset(rows, "vec_id", "n_links", "component_id", "kept")
        == expected
    )
    assert corpora.preserves_colliding_columns(rows)


def test_handles_duplicate_rows_null_ids_and_extreme_magnitudes(spark):
    rows = [(2, [1e300, 1e300], "x")] * 2 + [
        (None, [1e-300, 1.1e-300], "x"),
        (None, [1.0], "y"),
    ]
    vectors_df = corpora.make_df(
        spark, rows, "vec_id bigint, embedding array<double>, label string"
    )
    result = group_by_embedding(vectors_df).collect()
    assert corpora.row_multiset(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == {
        (2, 2, 2, True): 2,
        (None, 2, 2, False): 1,
        (None, 0, None, False): 1,
    }


def test_prunes_distant_and_cross_label_block_pairs(spark):
    rows = [(block, block // 50, [block % 50 * 0.15]) for block in range(100)]
    blocks_df = corpora.make_df(
        spark, rows, "block bigint, group bigint, point array<double>"
    )
    expected = {(a, b) for a in range(100) for b in (a, a + 1) if a // 50 == b // 50}
    assert (
        set(
            map(
                tuple,
                find_candidate_block_pairs(blocks_df, n_axes=1, reach=0.2).collect(),
            )
        )
        == expected
    )
