import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cohortwise.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_by_simhash,
)
from tests.llm import corpora
from tests.llm.corpora import reference_components, random_text


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(h >> bit & 1 for h in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_and_groups_match_reference(spark):
    near_duplicates = [
        f"{random_text(seed, 400)} {random_text(edit, 2)}"
        for seed in range(3)
        for edit in range(9, 30)
    ]
    texts = [
        *near_duplicates,
        *corpora.EDGE_CASE_TEXTS,
        "a b c d",
        "a a a a a b",
        random_text(5, 20_000),
        *near_duplicates[:5],
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert {hamming_distance(fingerprints[a], fingerprints[b]) for a, b in edges} == {
        0,
        1,
        2,
    }
    expected = [
        (i, fingerprints[i], group_id)
        for i, group_id in reference_components(ids, edges).items()
    ]
    assert (
        sorted(group_by_simhash(corpora.documents(spark, texts)).collect()) == expected
    )


@pytest.mark.parametrize(("max_distance", "subtree_leaves"), [(2, 60), (3, 5000)])
def test_trie_join_preserves_components_for_any_subtree_size(
    spark, max_distance, subtree_leaves
):
    rng = random.Random(7)
    values = [
        0,
        2**64 - 1,
        *(rng.getrandbits(rng.choice([56, 64])) for _ in range(200)),
    ]
    for _ in range(600):
        bits = rng.sample(rng.choice([range(64), range(50, 64)]), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits))
    nodes = {to_signed_int64(value) for value in values}
    expected_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if hamming_distance(a, b) <= max_distance
    ]
    nodes_df = corpora.make_df(spark, [(node,) for node in nodes], "node bigint")
    actual_edges = link_fingerprints(nodes_df, max_distance, subtree_leaves).collect()
    assert reference_components(nodes, actual_edges) == reference_components(
        nodes, expected_edges
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (5, a),
        (3, a.upper()),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (8, None),
        (9, " "),
    ]
    docs = corpora.with_clashing_columns(corpora.make_df(spark, rows + [(3, b)] * 30))
    deduplicated = drop_near_duplicates(docs).collect()
    expected = [(3, a.upper()), (3, b), (None, c), (8, None)]
    assert corpora.row_multiset(deduplicated, "doc_id", "text") == corpora.row_multiset(
        expected, 0, 1
    )
    assert corpora.preserves_colliding_columns(deduplicated)
