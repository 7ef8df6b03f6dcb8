"""Per-study sample-by-gene matrices, with duplicates averaged and missing cells treated as 0.

The matrix stays in sparse form, as cells (study, sample, gene, value), for as long as possible. Gene
statistics account for implicit zeros analytically, and only selected genes are assembled into a dense
vector per sample. One shuffle by study and gene is reused for the averaging, the statistics and the
join to the gene index. To avoid a shuffle, functions that take `samples` accept any DataFrame
containing exactly the same samples as the cells, such as their source rows.

When most cells end up in vectors, pass the same `blocks` to every step. Rows are then shuffled
once, by sample block, and only per-gene data is exchanged afterwards.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    size,
    sqrt,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from cohortwise.functions.arrays import densify, lookup_values
from cohortwise.operators.ordering import top_genes
from cohortwise.operators.sample_blocks import BLOCK_KEY, SampleBlocks
from cohortwise.operators.skew import join_summary, prefilter, repartition_by_keys
from cohortwise.vocabulary import GENE, LOG, SAMPLE, STUDY, VARIABLE_GENES

VARIABLE_GENE_COLUMNS = (STUDY, "gene_rank", GENE, "variance")

# Averaging equal values can introduce rounding error. A standard deviation this small relative to
# the mean is floating-point noise; dividing by it would scale a constant gene to unit variance.
_CONSTANT_GENE_TOLERANCE = 1e-13
# Scaling by a power of two is exact and avoids overflow when summing values near the largest double.
_HEADROOM = 2.0**64


def mean_log_cells(logs: DataFrame, blocks: SampleBlocks | None = None) -> DataFrame:
    """Aggregate rows into cells containing the mean log2 expression."""
    return _aggregate_cells(logs, LOG, avg(LOG), blocks)


def log_mean_cells(df: DataFrame, blocks: SampleBlocks | None = None) -> DataFrame:
    """Compute ln(1 + mean raw value) per cell, averaging first to match the exploratory analysis."""
    mean = least(
        avg(col("expression") / _HEADROOM) * _HEADROOM, lit(sys.float_info.max)
    )
    return _aggregate_cells(df, "expression", log1p(mean), blocks)


def gene_moments(cells: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Compute per-gene statistics over all samples in the study, treating missing cells as zeros.

    Returns n_samples, n_filled, gene_mean, gene_std (population), variance (sample) and span.
    """
    sample_counts = (
        _distinct_samples(cells, samples)
        .groupBy(STUDY)
        .agg(count("*").alias("n_samples"))
    )
    measured_stats = cells.groupBy(STUDY, GENE).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("spread"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    n_samples = col("n_samples")
    n = col("n")
    mean = col("mean")
    measured_var = when(
        sqrt("spread") > _CONSTANT_GENE_TOLERANCE * F.abs(mean), col("spread")
    ).otherwise(0.0)
    # Sum of squares within the measured cells, plus the between-group term for the implicit zeros.
    sum_of_squares = n * (measured_var + mean * mean * (n_samples - n) / n_samples)
    implicit_zero = when(n < n_samples, 0.0)
    return join_summary(measured_stats, sample_counts, [STUDY]).select(
        STUDY,
        GENE,
        "n_samples",
        (n_samples - n).alias("n_filled"),
        (mean * (n / n_samples)).alias("gene_mean"),
        sqrt(sum_of_squares / n_samples).alias("gene_std"),
        try_divide(sum_of_squares, n_samples - 1).alias("variance"),
        (greatest("high", implicit_zero) - least("low", implicit_zero)).alias("span"),
    )


def most_variable(
    cells: DataFrame, k: int = VARIABLE_GENES, samples: DataFrame | None = None
) -> DataFrame:
    """Return the `gene_moments` and `gene_rank` of each study's top `k` genes by variance."""
    return top_genes(gene_moments(cells, samples), "variance", k)


def index_genes(genes: DataFrame) -> DataFrame:
    """Assign each study's distinct genes a `column_no` in id order.

    Each window partition is the length of one dense vector, so it fits whenever the matrix does.
    """
    position = row_number().over(Window.partitionBy(STUDY).orderBy(GENE))
    return (
        genes.select(STUDY, GENE)
        .distinct()
        .select(STUDY, position.alias("column_no"), GENE)
    )


def dense_matrix(
    cells: DataFrame, gene_index: DataFrame, blocks: SampleBlocks | None = None
) -> DataFrame:
    """Build zero-filled `values` and `n_filled` per sample; `gene_index` must cover all cells."""
    if blocks:
        studies = gene_index.groupBy(STUDY).agg(collect_list(GENE).alias("genes"))
        return block_vectors(cells, studies, col("genes"), blocks).select(
            STUDY,
            SAMPLE,
            "values",
            (size("values") - col("n_measured")).alias("n_filled"),
        )
    gene_index = gene_index.withColumn(
        "width", count("*").over(Window.partitionBy(STUDY)).cast("int")
    )
    return _collect_entries(
        _with_column_index(cells, gene_index), F.max("width").alias("width")
    ).select(
        STUDY,
        SAMPLE,
        densify(col("entries"), col("width")).alias("values"),
        (col("width") - size("entries")).cast("bigint").alias("n_filled"),
    )


def pivot_genes(cells: DataFrame, genes: Sequence[str]) -> DataFrame:
    """Pivot a short list of genes into one row per sample and one column per gene."""
    values = (
        zeroifnull(F.max(when(col(GENE) == gene, col("value")))) for gene in genes
    )
    return cells.groupBy(STUDY, SAMPLE).agg(*values).toDF(STUDY, SAMPLE, *genes)


def sparse_vectors(
    cells: DataFrame,
    gene_index: DataFrame,
    samples: DataFrame | None,
    *extra_aggs: Column
) -> DataFrame:
    """Collect each sample's `entries` for a small set of genes, keeping samples with no entries.

    Cells of genes outside `gene_index` are filtered out before the shuffle.
    """
    indexed_cells = _with_column_index(
        prefilter(cells, gene_index, [STUDY, GENE]), gene_index
    )
    all_samples = _distinct_samples(cells, samples)
    return _collect_entries(
        indexed_cells.unionByName(all_samples, allowMissingColumns=True), *extra_aggs
    )


def block_vectors(
    cells: DataFrame, studies: DataFrame, genes: Column, blocks: SampleBlocks
) -> DataFrame:
    """Join each sample to its study and add `values` for the study's `genes` and `n_measured`.

    Values follow the order of the gene ids. `cells` must have been built with the same `blocks`.
    """
    list_aggs = collect_list(GENE).alias(GENE), collect_list("value").alias("value")
    samples = blocks.join_study(
        cells.groupBy(*BLOCK_KEY, SAMPLE).agg(*list_aggs), studies
    )
    return samples.withColumn(
        "found", lookup_values(genes, col(GENE), col("value"))
    ).select(
        *studies.columns,
        SAMPLE,
        transform("found", lambda value: coalesce(value, lit(0.0))).alias("values"),
        size(array_compact("found")).cast("bigint").alias("n_measured"),
    )


def _aggregate_cells(
    df: DataFrame, source_col: str, agg_expr: Column, blocks: SampleBlocks | None
) -> DataFrame:
    if blocks:
        partitioned = blocks.gather(df, source_col)
        return partitioned.groupBy(*BLOCK_KEY, SAMPLE, GENE).agg(
            agg_expr.alias("value")
        )
    return (
        repartition_by_keys(df, STUDY, GENE)
        .groupBy(STUDY, SAMPLE, GENE)
        .agg(agg_expr.alias("value"))
    )


def _with_column_index(cells: DataFrame, gene_index: DataFrame) -> DataFrame:
    """Add the gene index with a shuffle hash join, which avoids reshuffling or sorting the cells."""
    return cells.join(gene_index.hint("shuffle_hash"), [STUDY, GENE])


def _collect_entries(indexed_cells: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Collect both lists in one aggregation so they stay aligned, at a third the cost of structs."""
    list_aggs = collect_list("column_no").alias("column_no"), collect_list(
        "value"
    ).alias("value")
    return (
        repartition_by_keys(indexed_cells, STUDY, SAMPLE)
        .groupBy(STUDY, SAMPLE)
        .agg(*list_aggs, *extra_aggs)
        .withColumn("entries", arrays_zip("column_no", "value"))
        .drop("column_no", "value")
    )


def _distinct_samples(cells: DataFrame, samples: DataFrame | None) -> DataFrame:
    return (cells if samples is None else samples).select(STUDY, SAMPLE).distinct()
