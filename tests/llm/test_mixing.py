import random
from collections import Counter
from itertools import accumulate

import pytest

from cohortwise.llm.mixing import WEIGHTS_SCHEMA, apply_mix, cyclic_weights, plan_mix
from tests.llm import corpora

# Source: (weight, words, target). "A" and the null source are capped at 3,000 of the 15,000-word budget.
# The rest would be 2,000 per unit of weight, which caps "é" too, leaving 9,000 to split 1:3.
SOURCES = {
    "A": (3, 1000, 2000),
    "a": (1, 3000, 2250),
    "é": (2, 1500, 3000),
    "😀": (3, 4000, 6750),
    None: (1, 500, 1000),
}


def make_synthetic_rows():
    rng = random.Random(6)
    texts = []
    for source, (_, size, _) in SOURCES.items():
        for n_words in rng.choices(range(1, 20), k=size // 20):
            texts += [("w " * n_words, source), ("\tx\u00a0y" * (20 - n_words), source)]
    texts += [(None, "A"), ("", "a"), (" \n", None)]
    return [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = make_synthetic_rows()
    return corpora.with_clashing_columns(corpora.make_df(spark, rows + rows[:9]))


@pytest.fixture(scope="module")
def plan(docs):
    plan_df = plan_mix(docs, cyclic_weights(docs, (3, 1, 2)), 1.5, 2)
    assert corpora.has_no_python_udfs(plan_df)
    return plan_df


def test_source_totals_are_within_one_document_of_target(plan):
    rows = plan.collect()
    assert len(rows) == len(make_synthetic_rows())
    for source, (_, size, target) in SOURCES.items():
        source_rows = [row for row in rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, target)
        }
        assert abs(sum(row.taken for row in source_rows) - target) < 19
        epochs = {row.taken / row["size"] for row in source_rows if row["size"]}
        assert epochs <= {target // size, -(-target // size)}


def test_draws_fill_budget_contiguously_and_maintain_source_proportions(plan):
    draws = sorted(
        (offset, row["size"], row.source)
        for row in plan.collect()
        for offset in row.offsets
    )
    *starts, end = accumulate((size for _, size, _ in draws), initial=0)
    assert [offset for offset, _, _ in draws] == starts and 15_000 - 19 < end <= 15_000
    words_by_source = Counter()
    for offset, size, source in draws:
        words_by_source[source] += size
        assert (
            abs(words_by_source[source] - (offset + size) * SOURCES[source][2] / 15_000)
            < 40
        )


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan, uncoalesced):
    docs = corpora.make_df(spark, make_synthetic_rows()[::-1]).repartition(5)
    weights = corpora.make_df(
        spark, [(s, float(w[0])) for s, w in SOURCES.items()], WEIGHTS_SCHEMA
    )
    assert sorted(plan_mix(docs, weights, 1.5, 2).collect()) == sorted(plan.collect())


def test_documents_appear_once_per_draw(docs, plan):
    mixed = apply_mix(docs, plan).collect()
    draws = Counter(
        (row.doc_id, offset) for row in plan.collect() for offset in row.offsets
    )
    assert corpora.row_multiset(mixed, "doc_id", "mix_offset") == draws
    assert corpora.preserves_colliding_columns(mixed)


def test_skips_unweighted_sources_and_allows_unreachable_budget(spark):
    rows = [
        (None, "w " * 100_000, None, "long"),
        (1, "a b", None, "zero"),
        (2, "c", None, "none"),
    ]
    weights = [("long", 1.0), ("long", float("nan")), ("zero", 0.0), ("absent", 5.0)]
    plan = plan_mix(
        corpora.make_df(spark, rows),
        corpora.make_df(spark, weights, WEIGHTS_SCHEMA),
        9.0,
        3,
    )
    expected = {("long", 300_000, 300_000), ("zero", 0, 0), ("none", 0, 0)}
    assert (
        set(corpora.row_multiset(plan.collect(), "source", "target", "taken"))
        == expected
    )
