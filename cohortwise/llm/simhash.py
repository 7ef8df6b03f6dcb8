"""Near-duplicate detection using SimHash and an exact self-join over a binary trie.

The distinct fingerprints form a trie. Nodes are traversed in pairs, and a pair is pruned as soon
as the Hamming distance between its prefixes exceeds the threshold. Spark traverses the upper levels
until both subtrees of a pair are small, regardless of skew in the fingerprints. Tasks traverse the
rest and emit a spanning forest instead of all pairs. Identical fingerprints share one leaf.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from cohortwise.llm.frames import (
    document_key,
    join_lookup,
    label_components,
    checkpoint,
    use_small_batches,
)
from cohortwise.llm.kernels.forest import merge_components
from cohortwise.llm.kernels.trie import find_hamming_pairs
from cohortwise.llm.text import to_valid_text
from cohortwise.operators.skew import join_summary
from cohortwise.runtime.session import shuffle_partitions

HASH_SEED = 42
# Number of trie levels Spark traverses per iteration.
STRIDE = 4
# Maximum number of fingerprints in a subtree processed by a single task.
SUBTREE_LEAVES = 32_768


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_leaves: int = SUBTREE_LEAVES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, fingerprint, component_id) for every row, including duplicates.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes, computed
    with A-Z lowercased. A text shorter than `shingle_words` is a single shingle; a null text or one
    with no words has fingerprint 0. Fingerprints within Hamming distance `max_distance` are linked.
    `component_id` is the lowest id in the connected component, and is null only if no member has an
    id. `subtree_leaves` controls task size and never affects the result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    return join_summary(
        fingerprints,
        _find_representatives(fingerprints, max_distance, subtree_leaves),
        ["node"],
    ).select(
        col("key.id").alias(id_col),
        col("node").alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_leaves: int = SUBTREE_LEAVES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per `group_by_simhash` group: a row with the lowest id."""
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    representatives = _find_representatives(
        fingerprints, max_distance, subtree_leaves
    ).where("is_leader")
    keys_to_keep = checkpoint(representatives.select(col("leader").alias("key")))
    return join_lookup(
        docs,
        document_key(id_col, text_col),
        keys_to_keep,
        lambda _: {},
        "inner",
        once=True,
    )


def link_fingerprints(
    leaves: DataFrame, max_distance: int, subtree_leaves: int
) -> DataFrame:
    """Return edges between the distinct 64-bit `node` values.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["left_leaves"], batch["right_leaves"]):
                left, right = (
                    np.sort(side.values.to_numpy().view(np.uint64)) for side in pair
                )
                yield _spanning_forest(
                    left, left if left[0] == right[0] else right, max_distance
                )

    pairs = _subtree_pairs(leaves, max_distance, subtree_leaves)
    repartitioned = pairs.repartition(
        shuffle_partitions(leaves.sparkSession), "left", "right"
    )
    return repartitioned.mapInArrow(build_edges, "node bigint, root bigint")


def _simhash(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash. On bytes, `lower` and `split` are ASCII-only."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return (key, node) for each document, where `node` is its fingerprint."""

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    use_small_batches(docs.sparkSession)
    fingerprint = simhash_udf(to_valid_text(text_col).cast("binary"))
    return checkpoint(
        docs.select(document_key(id_col, text_col), fingerprint).toDF("key", "node")
    )


def _find_representatives(
    fingerprints: DataFrame, max_distance: int, subtree_leaves: int
) -> DataFrame:
    """Return (node, leader, is_leader) for each fingerprint.

    `leader` is the key of the component's lowest-id document, with null ids sorted last.
    """
    sort_key = struct(col("key.id").isNull().alias("lacks_id"), "key")
    leaves = checkpoint(fingerprints.groupBy("node").agg(F.min(sort_key).alias("name")))
    components = label_components(
        leaves, link_fingerprints(leaves, max_distance, subtree_leaves)
    )
    is_representative = col("name") == col("lowest")
    return components.select(
        "node", col("lowest.key").alias("leader"), is_representative.alias("is_leader")
    )


def _subtree_pairs(
    leaves: DataFrame, max_distance: int, subtree_leaves: int
) -> DataFrame:
    """Return the unpruned pairs (left <= right) of small subtrees, with the leaves of each."""
    left, right = col("left"), col("right")
    is_small = greatest("left_count", "right_count") <= subtree_leaves
    pairs = leaves.sparkSession.range(1).select("id", "id").toDF("left", "right")
    small_pair_dfs = []
    for depth in range(0, 65, STRIDE):
        nodes = leaves.groupBy(_path(depth)).agg(
            count("*"), collect_set(_path(depth + STRIDE))
        )
        for side in ("left", "right"):
            pairs = join_summary(
                pairs, nodes.toDF(side, f"{side}_count", f"{side}_children"), [side]
            )
        pairs = checkpoint(pairs)
        n_small, n_large = pairs.agg(count_if(is_small), count_if(~is_small)).first()
        if n_small or not n_large:
            small_pair_dfs.append(
                _with_leaves(pairs.where(is_small).select(left, right), leaves, depth)
            )
        if not n_large:
            break
        pairs = (
            pairs.where(~is_small)
            .select(explode("left_children").alias("left"), "right_children")
            .select(left, explode("right_children").alias("right"))
            .where(
                (left <= right) & (bit_count(left.bitwiseXOR(right)) <= max_distance)
            )
        )
    return reduce(DataFrame.unionByName, small_pair_dfs)


def _with_leaves(pairs: DataFrame, leaves: DataFrame, depth: int) -> DataFrame:
    prefixes = pairs.select(explode(array("left", "right")).alias("path")).distinct()
    matching_leaves = join_summary(
        leaves.select(_path(depth), "node"), prefixes, ["path"], "left_semi"
    )
    subtrees = matching_leaves.groupBy("path").agg(collect_list("node"))
    for side in ("left", "right"):
        pairs = join_summary(pairs, subtrees.toDF(side, f"{side}_leaves"), [side])
    return pairs


def _path(depth: int) -> Column:
    """Return a fingerprint's trie prefix: its leading `depth` bits, followed by zeros."""
    mask = -1 << (64 - min(depth, 64)) if depth else 0
    return col("node").bitwiseAND(lit(mask)).alias("path")


def _spanning_forest(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    left_idx, right_idx = find_hamming_pairs(left, right, max_distance)
    nodes = (left if left is right else np.append(left, right)).view(np.int64)
    roots = nodes[
        merge_components(
            np.arange(len(nodes)), left_idx, right_idx + len(nodes) - len(right)
        )
    ]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
