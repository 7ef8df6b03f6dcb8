"""Document fingerprints from closed syncmers, using only native Spark expressions.

Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers" (2021): a word
k-gram is an anchor if its first or last s-gram has the minimum hash of all its s-grams. Selection
depends only on those k words, so a passage has the same anchors at any position, and an edit only
affects the anchors it overlaps. Every window of 2k - s - 1 consecutive words contains an anchor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    concat_ws,
    least,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortwise.llm.text import WORD_PATTERN, bind, indices, find_matches, to_valid_text


def with_fingerprints(
    docs: DataFrame,
    k: int = 5,
    s: int = 2,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add struct(positions, hashes) of anchors in text order to every row, including duplicates.

    Positions are 0-based word offsets, and anchor density is about 2 / (k - s + 1). Text too short
    to have an anchor, including null or empty text, gets a single anchor covering all its words.
    Texts that differ only in whitespace have equal fingerprints. No shuffle is required.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must lie between 0 and k.")

    def get_window(values: Column, start: Column, length: int) -> list[Column]:
        return [values[start], *(values[start + offset] for offset in range(1, length))]

    def find_syncmer_starts(sgram_hashes: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            hashes = get_window(sgram_hashes, start, k - s + 1)
            return least(hashes[0], hashes[-1]) == least(*hashes)

        return F.filter(indices(size(sgram_hashes) - (k - s)), is_closed_syncmer)

    def compute_fingerprint(words: Column) -> Column:
        sgram_hashes = transform(
            indices(size(words) - s + 1), lambda i: xxhash64(*get_window(words, i, s))
        )
        return bind(
            bind(sgram_hashes, find_syncmer_starts),
            lambda starts: when(
                size(starts) > 0,
                _make_fingerprint(
                    starts,
                    transform(starts, lambda i: F.hash(*get_window(words, i, k))),
                ),
            ).otherwise(_make_fingerprint(array(lit(0)), array(F.hash(words)))),
        )

    word_hashes = transform(
        find_matches(to_valid_text(text_col), WORD_PATTERN), lambda word: xxhash64(word)
    )
    return docs.withColumn(output_col, bind(word_hashes, compute_fingerprint))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, using positional matching.

    Each anchor can match twice: once if it occurs in the other text, and again if it is followed
    there by the same anchor at the same distance (on the same alignment diagonal). A moved passage
    therefore gets full weight, while the same phrases scattered apart get half. The result is the
    Dice coefficient of these matches; equal fingerprints score 1.
    """

    def dice(a: Column, b: Column) -> Column:
        return 2 * size(array_intersect(a, b)) / (size(a) + size(b))

    return bind(
        bind(left, _match_features),
        lambda a: bind(bind(right, _match_features), lambda b: dice(a, b)),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format the anchors as comma-separated `position:hash` pairs with hexadecimal hashes."""
    anchors = zip_with(
        fingerprint["positions"],
        fingerprint["hashes"],
        lambda position, anchor_hash: concat_ws(
            ":", position, F.hex(anchor_hash.bitwiseAND(lit(0xFFFFFFFF)))
        ),
    )
    return array_join(anchors, ",")


def _match_features(fingerprint: Column) -> Column:
    """Return the distinct hashes of anchors and of consecutive anchor pairs with their distance."""
    positions = fingerprint["positions"]
    hashes = fingerprint["hashes"]
    pair_hashes = transform(
        indices(size(positions) - 1),
        lambda i: F.hash(hashes[i], hashes[i + 1], positions[i + 1] - positions[i]),
    )
    return array_union(hashes, pair_hashes)


def _make_fingerprint(positions: Column, hashes: Column) -> Column:
    return struct(positions.alias("positions"), hashes.alias("hashes"))
