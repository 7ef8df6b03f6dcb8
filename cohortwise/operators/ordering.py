"""Ranks and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from cohortwise.functions.numeric import round_score
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import GENE, STUDY


def gene_order(score_col: str) -> list[Column]:
    """Return sort keys for descending score, rounded to nine decimals, then ascending gene id."""
    return [round_score(col(score_col)).desc(), col(GENE).asc()]


def top_genes(gene_scores: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return the top `k` genes per study with their `gene_rank`, excluding null scores.

    For k up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), every task keeps only its
    local top k per study before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(STUDY).orderBy(*gene_order(score_col)))
    ranked = gene_scores.where(col(score_col).isNotNull()).withColumn("gene_rank", rank)
    return ranked.where(col("gene_rank") <= k)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `weight` within each group, including the current row.

    Rows are range-partitioned evenly. Each partition computes a local running total, offset by the
    total of the preceding partitions. The partitions are materialized, so a retried task sees the
    same boundaries. Keys must not be null.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "slice_no", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_keys = [*keys, "slice_no"]
    offset_window = Window.partitionBy(*keys).orderBy("slice_no")
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(weight).alias("own"))
        .select(
            *partition_keys,
            (F.sum("own").over(offset_window) - col("own")).alias("slice_start")
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = col("slice_start") + F.sum(weight).over(running_window)
    return partitioned.join(offsets, partition_keys).select(
        *df.columns, total.alias(output_col)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Number all rows of each group from 1, like `row_number`, for groups of any size."""
    numbered = with_running_total(df, keys, order_by, lit(1), output_col)
    return numbered.withColumn(output_col, col(output_col).cast("int"))
