import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from cohortwise.llm.fingerprints import (
    format_fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm import corpora
from tests.llm.corpora import random_words


def closed_syncmers(text, k, s):
    def hash_smer(smer):
        value = 42
        for word in smer:
            value = xxh64_intdigest(
                xxh64_intdigest(word, 42).to_bytes(8, "little"), value
            )
        return value - (value >> 63 << 64)

    words = (text or "").encode().split()
    smer_hashes = [hash_smer(words[i : i + s]) for i in range(len(words) - s + 1)]
    kmers = (smer_hashes[i : i + k - s + 1] for i in range(len(words) - k + 1))
    return [i for i, kmer in enumerate(kmers) if min(kmer) in (kmer[0], kmer[-1])]


@pytest.mark.parametrize(("k", "s"), [(5, 2), (9, 1)])
def test_anchors_match_closed_syncmers(spark, k, s):
    repetitive_text = " ".join(random.Random(4).choices("ab", k=300))
    rows = [
        *enumerate(
            [*corpora.EDGE_CASE_TEXTS, repetitive_text, corpora.random_text(1, 60_000)]
        ),
        (3, "one"),
        (None,),
    ]
    fingerprints_df = with_fingerprints(
        corpora.with_clashing_columns(corpora.make_df(spark, rows)), k, s
    )
    assert corpora.has_no_python_udfs(fingerprints_df)
    result = fingerprints_df.withColumn(
        "written", format_fingerprint(col("fingerprint"))
    ).collect()
    assert len(result) == len(rows) and corpora.preserves_colliding_columns(result)
    for row in result:
        positions, hashes = row.fingerprint
        assert positions == (closed_syncmers(row.text, k, s) or [0])
        assert all(b - a <= k - s for a, b in pairwise(positions))
        assert row.written == ",".join(
            f"{pos}:{h % 2**32:X}" for pos, h in zip(positions, hashes)
        )


def test_similarity_reflects_passage_overlap_and_order(spark):
    base = random_words(1, 2000)
    phrases = [[*base[i : i + 5], f"gap{i}"] for i in range(len(base) - 4)]
    variants = {
        "same": base,
        "rotated": base[700:] + base[:700],
        "quarter replaced": base[:1500] + random_words(2, 500),
        "unrelated": random_words(3, 2000),
        "scattered": [word for phrase in phrases for word in phrase],
        "empty": [],
    }
    rows = [
        (name, " ".join(base), " ".join(variant)) for name, variant in variants.items()
    ]
    pairs_df = corpora.make_df(
        spark, [*rows, ("nothing", None, "")], "name string, a string, b string"
    )
    for side in "ab":
        pairs_df = with_fingerprints(pairs_df, text_col=side, output_col=side)
    scored_rows = pairs_df.withColumn(
        "near", fingerprint_similarity(col("a"), col("b"))
    ).collect()
    scores = {row.name: row.near for row in scored_rows}
    assert (
        scores["same"],
        scores["nothing"],
        scores["unrelated"],
        scores["empty"],
    ) == (1, 1, 0, 0)
    assert scores["rotated"] > 0.99 and scores["quarter replaced"] == pytest.approx(
        0.75, abs=0.02
    )
    # Anchors are context-independent, but a displaced anchor scores only one of its two matches.
    a, b = next(
        (row.a.hashes, row.b.hashes) for row in scored_rows if row.name == "scattered"
    )
    assert set(a) <= set(b)
    assert scores["scattered"] == pytest.approx(len(a) / (len(a) + len(b) - 1))
