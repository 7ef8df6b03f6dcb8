"""Seed extraction for a single text, and anchor chaining and alignment for a pair of texts.

Texts are arrays of word hashes. An anchor (x, y, length) is an exact match of `length` words
starting at position x in the text and position y in its source.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import count
from zlib import crc32

import numpy as np

Words = Sequence[int]
Anchor = tuple[int, int, int]

# With at most this many words left, checking for a common n-gram is cheaper than exploring edits.
_SHORT_TAIL_WORDS = 128


def word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, text.split()), "<u4")


def hash_ngrams(words: np.ndarray, coeffs: np.ndarray) -> np.ndarray:
    """Hash each n-gram of `len(coeffs)` words as its dot product with the random `coeffs`."""
    return _sliding_windows(words.astype(np.uint64, copy=False), len(coeffs)) @ coeffs


def minimizers(
    words: np.ndarray, seed_words: int, window: int, coeffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, hash, context and stretch signature of each window's minimum seed.

    Each n-gram of `len(coeffs)` words is assigned to the minimizer of its first window. The context
    hashes the words, starting at the seed, that any such n-gram must contain. The stretch signature
    summarizes all of the seed's n-grams: their combined hash followed by two base-`window` digits,
    the seed's offset within the first n-gram and the number of subsequent n-grams. Context and
    signature are both 0 for a seed with no n-grams.
    """
    words = words.astype(np.uint64)
    seeds = hash_ngrams(words, coeffs[:seed_words])
    ngrams = hash_ngrams(words, coeffs)
    min_positions = _sliding_windows(seeds, window).argmin(axis=1)
    min_positions += np.arange(len(min_positions))
    is_boundary = np.ones(len(min_positions) + 1, bool)
    is_boundary[1:-1] = min_positions[1:] != min_positions[:-1]
    bounds = is_boundary.nonzero()[0]
    positions = min_positions[bounds[:-1]]
    n = bounds.searchsorted(len(ngrams))
    starts = bounds[:n]
    ends = np.minimum(bounds[1 : n + 1], len(ngrams))
    contexts = np.zeros(len(positions), np.int32)
    signatures = np.zeros(len(positions), np.int64)
    context_words = len(coeffs) - window + 1
    contexts[:n] = (
        _sliding_windows(words, context_words)[positions[:n]] @ coeffs[:context_words]
        >> 32
        | 1
    )
    hashes = (np.add.reduceat(ngrams, starts) >> 32).view(np.int64)
    signatures[:n] = (
        (hashes * window + positions[:n] - starts) * window + ends - starts - 1
    )
    return (
        positions.astype(np.int32),
        seeds[positions].view(np.int64),
        contexts,
        signatures,
    )


class MaxFenwickTree:
    """Fenwick tree of (score, item) entries with O(log n) prefix maximum queries."""

    def __init__(self, size: int):
        self._best = [(-np.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._best):
            self._best[index] = max(self._best[index], entry)
            index += index & -index

    def best_of_first(self, n: int) -> tuple[float, int]:
        best = self._best[0]
        while n:
            best = max(best, self._best[n])
            n -= n & -n
        return best


def collinear_chains(
    anchors: Sequence[Anchor], gap_cost: float, min_words: int
) -> Iterator[list[Anchor]]:
    """Yield chains of anchors that advance in both texts, highest score first.

    A chain's score is its matched word count minus `gap_cost` per word skipped in either text. Each
    anchor is used once, and chains that cover no new words of the text are dropped. A match of at
    least `min_words` is a passage on its own, so it is never suppressed by shorter matches, which
    may fail to align.
    """
    merged = _merge_diagonals(anchors)
    if len(merged) == 1:
        yield merged
        return
    scores, predecessors = _best_predecessors(merged, gap_cost)
    unused = set(range(len(merged)))
    covered = bytearray(max(x + length for x, _, length in merged))
    covered_by_long = covered.copy()
    for anchor_idx in sorted(unused, key=lambda i: (-scores[i], i)):
        chain = []
        while anchor_idx in unused:
            unused.remove(anchor_idx)
            chain.append(merged[anchor_idx])
            anchor_idx = predecessors[anchor_idx]
        if any(
            0 in (covered if n < min_words else covered_by_long)[x : x + n]
            for x, _, n in chain
        ):
            for x, _, length in chain:
                covered[x : x + length] = b"\1" * length
                if length >= min_words:
                    covered_by_long[x : x + length] = b"\1" * length
            yield chain[::-1]


def align(
    text: Words, source: Words, chain: Sequence[Anchor], penalty: float, drop: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (start, end, source_start, source_end, edits) for each alignment along a chain.

    Each anchor that ends beyond the previous alignment is extended in both directions. Matching
    words score 1 and edits cost `penalty`, so an alignment has at most one edit per `penalty`
    matches. An extension scans only slightly past the aligned region, regardless of text length.
    """
    reversed_texts = (text[::-1], source[::-1])
    n = len(text)
    m = len(source)
    end = 0
    for x, y, length in chain:
        if x + length > end:
            rev_end, rev_source_end, left_edits = _extend_alignment(
                *reversed_texts, n - x, m - y, penalty, drop
            )
            end, source_end, right_edits = _extend_alignment(
                text, source, x, y, penalty, drop
            )
            yield n - rev_end, end, m - rev_source_end, source_end, left_edits + right_edits


def _sliding_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Like `sliding_window_view`, but without the validation that dominates on short texts."""
    shape = len(values) - length + 1, length
    return np.ndarray(shape, values.dtype, values, strides=values.strides * 2)


def _merge_diagonals(anchors: Sequence[Anchor]) -> list[Anchor]:
    """Merge overlapping or adjacent anchors on the same diagonal and sort them by position."""
    merged: list[Anchor] = []
    for x, y, length in sorted(
        anchors, key=lambda anchor: (anchor[1] - anchor[0], anchor[0])
    ):
        if (
            merged
            and merged[-1][1] - merged[-1][0] == y - x
            and x <= merged[-1][0] + merged[-1][2]
        ):
            prev_x, prev_y, prev_length = merged[-1]
            merged[-1] = prev_x, prev_y, max(prev_length, x + length - prev_x)
        else:
            merged.append((x, y, length))
    return sorted(merged)


def _best_predecessors(
    anchors: list[Anchor], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each anchor, and its predecessor (-1 if none).

    The gap cost separates into one term per anchor. A sweep along the text can therefore insert
    each finished anchor into a Fenwick tree keyed by source end and query the best predecessor.
    """
    source_ends = sorted({y + length for _, y, length in anchors})
    pending_ends = sorted(
        ((x + length, i) for i, (x, _, length) in enumerate(anchors)), reverse=True
    )
    tree = MaxFenwickTree(len(source_ends))
    scores, predecessors = [], []
    for x, y, length in anchors:
        while pending_ends[-1][0] <= x:
            end, i = pending_ends.pop()
            source_end = anchors[i][1] + anchors[i][2]
            adjusted_score = scores[i] + gap_cost * (end + source_end)
            tree.offer(bisect_left(source_ends, source_end), (adjusted_score, i))
        adjusted_score, best_idx = tree.best_of_first(bisect_right(source_ends, y))
        gain = adjusted_score - gap_cost * (x + y)
        scores.append(length + max(gain, 0))
        predecessors.append(best_idx if gain > 0 else -1)
    return scores, predecessors


def _extend_alignment(
    text: Words, source: Words, x: int, y: int, penalty: float, drop: float
) -> tuple[int, int, int]:
    """Return (end, source_end, edits) of the best alignment starting at positions x and y.

    Uses the X-drop extension of Zhang et al., "A greedy algorithm for aligning DNA sequences"
    (2000): for each additional edit, extend every diagonal while words match, and prune paths that
    score more than `drop` below the best.
    """
    n, m = len(text), len(source)

    def extend_match(i: int, diagonal: int) -> int:
        limit = min(n, m - diagonal)
        while i < limit and text[i] == source[i + diagonal]:
            i += 1
        return i

    prefix_length = extend_match(x, y - x) - x
    x, y = x + prefix_length, y + prefix_length
    best_score, best = prefix_length, (x, y, 0)
    # Edits can only improve the score if a later run of matches outweighs one edit penalty.
    min_match_length = int(penalty) + 1
    is_short_tail = max(n - x, m - y) <= _SHORT_TAIL_WORDS
    if is_short_tail and not _has_common_ngram(text[x:], source[y:], min_match_length):
        return best
    frontier = {y - x: (x, prefix_length)}
    for edits in count():
        next_frontier: dict[int, tuple[int, int]] = {}
        for diagonal, (start, n_matches) in frontier.items():
            i = extend_match(start, diagonal)
            n_matches += i - start
            score = n_matches - penalty * edits
            if i > n or i + diagonal > m or score < best_score - drop:
                continue
            if score > best_score:
                best_score, best = score, (i, i + diagonal, edits)
            for next_diagonal, next_i in (
                (diagonal, i + 1),
                (diagonal - 1, i + 1),
                (diagonal + 1, i),
            ):
                if next_diagonal not in next_frontier or next_frontier[
                    next_diagonal
                ] < (next_i, n_matches):
                    next_frontier[next_diagonal] = next_i, n_matches
        if not next_frontier:
            return best
        frontier = next_frontier


def _has_common_ngram(text: Words, source: Words, length: int) -> bool:
    """Check whether the texts share an n-gram. A cheap word-level prefilter decides most cases."""
    in_source = bytes(map(set(source).__contains__, text))
    if b"\1" * length not in in_source:
        return False
    return not set(_ngrams(source, length)).isdisjoint(_ngrams(text, length))


def _ngrams(words: Words, length: int) -> Iterator[tuple[int, ...]]:
    return zip(*[words[offset:] for offset in range(length)])
