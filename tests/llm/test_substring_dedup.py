import random
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cohortwise.llm import substring_dedup
from cohortwise.llm.kernels.chaining import align, collinear_chains
from cohortwise.llm.substring_dedup import SearchConfig, find_passages, remove_passages
from cohortwise.runtime.scratch import scratch_dir, short_lived_scratch
from tests.llm import corpora
from tests.llm.corpora import random_text, random_words


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_best_chain_score_matches_brute_force():
    rng = random.Random(9)
    for _ in range(100):
        shifts = rng.sample(range(80), 25)
        anchors = sorted(
            (x := rng.randrange(300), x + d, rng.randint(3, 12)) for d in shifts
        )
        best_scores = []
        for x, y, length in anchors:
            gains = [
                score - 0.1 * (x - a - n + y - b - n)
                for score, (a, b, n) in zip(best_scores, anchors)
                if a + n <= x and b + n <= y
            ]
            best_scores.append(length + max([0, *gains]))
        chain = next(collinear_chains(anchors, 0.1, min_words=50))
        gaps = [
            (x - a - n, y - b - n) for (a, b, n), (x, y, _) in zip(chain, chain[1:])
        ]
        assert all(min(gap) >= 0 for gap in gaps)
        assert sum(n for _, _, n in chain) - 0.1 * sum(map(sum, gaps)) == pytest.approx(
            max(best_scores)
        )


def test_full_match_is_superseded_only_by_another_full_match():
    fragments = [(0, 0, 35), (35, 60, 35)]
    full_match = (5, 500, 55)
    overlapping_match = (6, 900, 52)
    chains = collinear_chains(
        [*fragments, full_match, overlapping_match], 0.1, min_words=50
    )
    assert list(chains) == [fragments, [full_match]]


def test_alignment_reports_edit_distance():
    rng = random.Random(10)
    for _ in range(30):
        source = rng.choices(range(50), k=120)
        text = list(source)
        for pos in range(105, 15, -15):
            text[pos : pos + rng.randint(0, 2)] = [-1] * rng.randint(0, 2)
        expected = (0, len(text), 0, len(source), edit_distance(text, source))
        assert list(align(text, source, [(5, 5, 8)], penalty=4, drop=26)) == [expected]


def test_aligning_long_fragmented_duplicate_has_linear_read_count():
    n_read = 0

    class ReadCountingList(list):
        def __getitem__(self, index):
            nonlocal n_read
            value = super().__getitem__(index)
            n_read += len(value) if isinstance(index, slice) else 1
            return ReadCountingList(value) if isinstance(index, slice) else value

    source = ReadCountingList(range(30_000))
    text = ReadCountingList(word if word % 100 < 80 else -1 for word in source)
    starts = range(0, len(source), 100)
    alignments = align(
        text, source, [(pos + 5, pos + 5, 8) for pos in starts], penalty=4, drop=26
    )
    assert list(alignments) == [(pos, pos + 80, pos, pos + 80, 0) for pos in starts]
    assert n_read < 10 * len(source)


EDITED_WORDS = random_words(2, 150)
EDITED_WORDS[120:122], EDITED_WORDS[80:80], EDITED_WORDS[40] = (
    [],
    ["inserted"],
    "changed",
)
MOSAIC, PREVIEWED = random_words(3, 70), random_words(6, 70)
LONG_TEXT = random_text(4, 40_000)
ROWS = [
    *enumerate(corpora.EDGE_CASE_TEXTS * 2),
    (20, f"{random_text(20, 30)} {random_text(1, 50)} {random_text(2, 150)}"),
    (21, f"  before\n{random_text(1, 50)}\tafter  {random_text(1, 50)}"),
    (22, f"{random_text(22, 30)} {random_text(1, 49)} {random_text(23, 30)}"),
    (23, f"start {' '.join(EDITED_WORDS)} end"),
    # Every seed of MOSAIC first occurs in a document that contains only part of the passage.
    (30, " ".join(random_words(30, 30) + MOSAIC[:40])),
    (31, " ".join(MOSAIC[30:] + random_words(31, 30))),
    (32, " ".join(MOSAIC)),
    (33, " ".join(["own", *MOSAIC])),
    # Here the fragments precede the full passage within the source document itself.
    (
        34,
        " ".join(
            PREVIEWED[:40]
            + random_words(34, 30)
            + PREVIEWED[30:]
            + random_words(35, 30)
            + PREVIEWED
        ),
    ),
    (35, " ".join(["own", *PREVIEWED])),
    (40, LONG_TEXT),
    (41, f"{LONG_TEXT} tail"),
    (41, f"{LONG_TEXT} tail"),
    (41, random_text(41, 60)),
    (None, LONG_TEXT),
    (50, "la " * 3000),
    (51, "la " * 2000 + "end"),
    (60, f"{random_text(60, 80)} {random_text(60, 80)}"),
    *((100 + n, f"first{n} {random_text(5, 55)} last{n}") for n in range(300)),
    # Document pairs that share a minimum-length passage, covering every window offset.
    *(
        (
            1000 + n,
            f"{random_text(1000 + n, n % 31)} {random_text(500 + n // 2, 50)} x{n}",
        )
        for n in range(200)
    ),
]


@pytest.fixture(scope="module")
def found(spark):
    docs = corpora.with_clashing_columns(corpora.make_df(spark, ROWS))
    passages = find_passages(docs)
    return passages.collect(), remove_passages(docs, passages).collect()


def test_removes_only_duplicate_passages(found):
    deduplicated = {
        21: "  before\nafter  ",
        23: "start end",
        33: "own ",
        35: "own ",
        51: "end",
    }
    deduplicated |= {100 + n: f"first{n} last{n}" for n in range(1, 300)}
    deduplicated |= {
        1000 + n: f"{random_text(1000 + n, n % 31)} x{n}" for n in range(1, 200, 2)
    }
    expected = [
        (i, "tail" if t == f"{LONG_TEXT} tail" else deduplicated.get(i, t))
        for i, t in ROWS
    ]
    assert corpora.row_multiset(found[1], "doc_id", "text") == corpora.row_multiset(
        expected, 0, 1
    )
    assert corpora.preserves_colliding_columns(found[1])


def test_locates_edited_passage_in_both_documents(found):
    columns = ("source_id", "start", "end", "source_start", "source_end", "edits")
    passages = [row for row in found[0] if row.doc_id == 23]
    assert corpora.row_multiset(passages, *columns) == {(20, 1, 150, 80, 230, 4): 1}
    row = next(row for row in found[1] if row.doc_id == 23)
    assert (row.removed_spans, row.n_removed_words, row.source_ids) == (
        [(1, 150)],
        149,
        [20],
    )


def test_common_passage_produces_one_match_per_duplicate(found):
    matches = [row for row in found[0] if 100 <= row.doc_id < 400]
    assert corpora.row_multiset(matches, "source_id") == {(100,): 299}
    assert next(row.n_shared for row in found[1] if row.doc_id == 100) == 299


def test_finds_all_long_duplicates_in_repetitive_corpus(spark):
    rng, config = random.Random(11), SearchConfig()
    lines = [random_words(70 + i, rng.randint(9, 25)) for i in range(7)]
    texts = [sum(rng.choices(lines, k=12), []) for _ in range(80)]
    passages = find_passages(
        corpora.documents(spark, map(" ".join, texts)), config
    ).collect()
    for row in passages:
        source = texts[row.source_id][row.source_start : row.source_end]
        assert (
            edit_distance(texts[row.doc_id][row.start : row.end], source) <= row.edits
        )
    ngram_size = config.min_words
    first_doc_by_ngram = {}
    n_duplicates = 0
    for doc_id, text in enumerate(texts):
        doc_passages = [row for row in passages if row.doc_id == doc_id]
        for pos in range(len(text) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(text[pos : pos + ngram_size]), doc_id
                )
                < doc_id
            ):
                n_duplicates += 1
                overlaps = (
                    min(row.end, pos + ngram_size) - max(row.start, pos)
                    for row in doc_passages
                )
                assert max(overlaps, default=0) >= config.min_words
    assert n_duplicates > 500


def test_finds_short_passage_despite_earlier_partial_matches(spark):
    texts, expected = [], set()
    for i, (length, prefix_len, suffix_len) in enumerate(
        product(range(50, 62), (40, 45, 49), (0, 30, 49))
    ):
        passage = random_words(2000 + i, length)
        for part in (
            passage[:prefix_len],
            passage[length - suffix_len :],
            passage,
            passage,
        ):
            pos = len(texts) % 15
            filler = random_words(3000 + len(texts), 80)
            n_trailing = len(texts) % 3 if part is passage else 60
            texts.append(" ".join(filler[:pos] + part + filler[pos : pos + n_trailing]))
        expected.add((len(texts) - 1, len(texts) - 2, pos, pos + length))
    passages = find_passages(corpora.documents(spark, texts)).collect()
    assert (
        set(corpora.row_multiset(passages, "doc_id", "source_id", "start", "end"))
        == expected
    )


def test_finds_edited_passage_from_single_intact_seed(spark):
    texts = []
    for i in range(40):
        # These synthetic edits leave only one seed window intact.
        source, edit_positions = random_words(4000 + i, 61), (6, 13, 20, 40, 47, 54)
        texts += [
            source,
            [
                "changed" if pos in edit_positions else word
                for pos, word in enumerate(source)
            ],
        ]
    texts.append(random_words(4100, 30) + source[21:40] + random_words(4101, 30))
    passages = find_passages(corpora.documents(spark, map(" ".join, texts))).collect()
    expected = {(doc_id, doc_id - 1, 0, 61, 6): 1 for doc_id in range(1, 80, 2)}
    assert (
        corpora.row_multiset(passages, "doc_id", "source_id", "start", "end", "edits")
        == expected
    )


def test_config_rejects_seeds_too_sparse_for_min_words():
    with pytest.raises(ValueError, match="two windows"):
        SearchConfig(min_words=20)


def test_each_step_deletes_upstream_intermediate_tables(spark, monkeypatch):
    # Both documents contain the same synthetic text.
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id bigint, text string")
    table_counts = []

    def record_table_count():
        table_counts.append(
            len({file.parent for file in scratch_root.rglob("*.parquet")})
        )

    def with_table_count(step):
        return lambda *inputs: record_table_count() or step(*inputs)

    for name in ("_matches", "_excerpts"):
        monkeypatch.setattr(
            substring_dedup, name, with_table_count(getattr(substring_dedup, name))
        )
    with short_lived_scratch(spark):
        scratch_root = Path(urlparse(scratch_dir(spark, "unused")).path).parent
        passages = find_passages(docs)
        record_table_count()
        assert passages.select("doc_id", "source_id", "start", "end").collect() == [
            (2, 1, 0, 80)
        ]
    assert table_counts == [1, 1, 1]
