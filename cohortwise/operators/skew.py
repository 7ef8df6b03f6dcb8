"""Join, partitioning and aggregation helpers for data with skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cohortwise.runtime.actions import persisted
from cohortwise.runtime.scratch import materialize
from cohortwise.runtime.session import shuffle_partitions

# Maximum number of values per group that a single task may collect in memory.
MAX_COLLECTED_ROWS = 100_000

# Number of 64-bit words in a `prefilter` bitmap: 32 MB, enough for about ten million keys.
BITMAP_WORDS = 2**22

# Long-format tables take about five bytes per row on disk, so a task gets roughly 400,000 rows.
STORED_BYTES_PER_TASK = 2 * 2**20
# Up to this many partitions, Spark writes shuffle output without an in-memory sort.
_BYPASS_MERGE_THRESHOLD = 200

Transformation = Callable[[DataFrame], DataFrame]


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key summary to `df` so that adaptive query execution can split skewed keys.

    Spark skips skew join optimization if either side was just aggregated by the join keys, or if
    the next step groups by them. Adding one bit of the key hash to the join keys gives the join a
    distinct partitioning, which avoids both restrictions. A small side is still broadcast.
    """
    hash_columns = {"key_hash": xxhash64(*keys) < 0}
    joined = df.withColumns(hash_columns).join(
        summary_df.withColumns(hash_columns), [*keys, *hash_columns], how
    )
    return joined.drop(*hash_columns)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition long-format data before an aggregation with nearly as many groups as rows.

    Otherwise, Spark's map-side partial aggregation spills each file split without reducing it.
    The partition count scales with input size, up to the larger of 200 and the session's shuffle
    partition count.
    """
    spark = df.sparkSession
    n_partitions = _estimate_source_bytes(df) // STORED_BYTES_PER_TASK
    if n_partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(
        min(n_partitions, max(_BYPASS_MERGE_THRESHOLD, shuffle_partitions(spark))),
        *keys,
    )


def prefilter(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop nearly all rows with no matching key in `keys_df` before an exact join shuffles them.

    Broadcasts a bitmap of key hashes (a single-hash Bloom filter) with at most BITMAP_WORDS rows,
    regardless of the key count. More keys only increase the false positive rate.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), BITMAP_WORDS)
    bit_index = pmod(key_hash, 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("word_no")).agg(
        bit_or(bit_mask).alias("word")
    )
    is_set = (word_index == col("word_no")) & (getbit("word", bit_index) == 1)
    return df.join(broadcast(bitmap), is_set).drop("word_no", "word")


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Transformation,
    large: Transformation,
    max_rows: int = MAX_COLLECTED_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply `small` to groups of at most `max_rows` rows and `large` to the rest.

    Group sizes are computed first, so `small` can safely collect a group in memory. Pass `sizes`
    to reuse a precomputed `row_count` per group. Keys must not be null.
    """
    if sizes is None:
        sizes = df.groupBy(*keys).agg(count("*").alias("row_count"))
    with persisted(
        sizes.where(col("row_count") > max_rows).select(*keys)
    ) as cached_hot_keys:
        if cached_hot_keys.isEmpty():
            return small(df)
        hot_keys = materialize(cached_hot_keys)
    small_result = small(join_summary(df, hot_keys, keys, "left_anti"))
    return small_result.unionByName(
        large(join_summary(df, hot_keys, keys, "left_semi"))
    )


def _estimate_source_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the largest source table of `df`, without reading data."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
