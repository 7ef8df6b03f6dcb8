"""DataFrame helpers shared by the corpus operators. None collects a whole group into one task."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from cohortwise.llm.text import to_valid_text
from cohortwise.operators.components import connected_components
from cohortwise.operators.skew import join_summary
from cohortwise.runtime.scratch import materialize, materialize_result
from cohortwise.runtime.session import SQL_DEFAULTS, by_default

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_JOIN_THRESHOLD = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory and let Spark clean up upstream shuffle files."""
    with by_default(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize(df)


def checkpoint_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `build_df` and clean up its intermediate checkpoints."""
    with by_default(spark, _SHUFFLE_CLEANUP, "true"):
        return materialize_result(spark, build_df)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already sets a limit.

    Working arrays are much larger than the text, so the 64 MB default would exhaust worker memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES, "2m")


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context where AQE uses shuffled hash joins if one side's partitions are all small."""
    return by_default(spark, _HASH_JOIN_THRESHOLD, SQL_DEFAULTS[_HASH_JOIN_THRESHOLD])


def document_key(id_col: str, text_col: str, *other_cols: str) -> Column:
    """Build a struct(id, version) key that distinguishes documents with null or duplicate ids."""
    version = xxhash64(to_valid_text(text_col), *other_cols)
    return struct(col(id_col).alias("id"), version.alias("version"))


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_outputs: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
    once: bool = False,
) -> DataFrame:
    """Join `lookup_df` on its `key` column and add `build_outputs(lookup_row)` to each row of `df`.

    Lookup columns are nested in a struct to avoid name collisions. As in `join_summary`, adaptive
    execution can split a skewed key. With `once`, `df` is deduplicated by key; tasks drop local
    duplicates before the shuffle, and the join reuses that shuffle.
    """
    key_col, lookup_col = (_unique_column_name(df, name) for name in ("key", "fact"))
    # A cast in the join condition, even for nullability alone, would hide the partitioning.
    key_type = lookup_df.schema["key"].dataType.simpleString()
    keyed_df = df.withColumn(key_col, key.cast(key_type))
    lookup_row = col(lookup_col)
    join_condition = col(key_col) == lookup_row["key"]
    if once:
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(_row_hash(df))
        )
        keyed_df = (
            keyed_df.withColumn(lookup_col, row_number)
            .where(col(lookup_col) == 1)
            .drop(lookup_col)
        )
    else:
        join_condition &= xxhash64(key_col) == xxhash64(lookup_row["key"])
    joined_df = keyed_df.join(
        lookup_df.select(struct("*").alias(lookup_col)), join_condition, how
    )
    return joined_df.withColumns(dict(build_outputs(lookup_row))).drop(
        key_col, lookup_col
    )


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sums: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum for each expression in `sums`, within each `per` group.

    Rows are range-partitioned evenly and checkpointed so that retries see the same boundaries. Each
    partition is then summed by one task, starting from an offset row with the earlier ones' total.
    """
    partitioned = df.withColumns(dict(sums)).repartitionByRange(*per, *order_by)
    checkpointed = checkpoint(partitioned.withColumn("slice_no", spark_partition_id()))
    offset_window = (
        Window.partitionBy(*per)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        checkpointed.groupBy(*per, "slice_no")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .withColumns({name: F.sum(name).over(offset_window) for name in sums})
    )
    running_window = (
        Window.partitionBy(*per, "slice_no")
        .orderBy("is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        checkpointed.withColumn("is_row", lit(True))
        .unionByName(offsets.withColumn("is_row", lit(False)), allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in sums})
        .where("is_row")
        .drop("is_row", "slice_no")
    )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `lowest`, the minimum name in its connected component, to each (node, name, ...) row."""
    members = join_summary(
        nodes, connected_components(checkpoint(edges)), ["node"], "left"
    )
    members = members.withColumn("component", coalesce("component", "node"))
    min_names = members.groupBy("component").agg(F.min("name").alias("lowest"))
    return join_summary(members, min_names, ["component"]).drop("component")


def _unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns into a deterministic sort key that works for any column types."""
    columns = (col("`" + name.replace("`", "``") + "`") for name in df.columns)
    return xxhash64(*(column.cast("string") for column in columns))
