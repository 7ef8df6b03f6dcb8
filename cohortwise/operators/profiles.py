"""Exact data profiling of a cohort's raw values, by sample and by cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from cohortwise.functions.arrays import sorted_quantile
from cohortwise.functions.numeric import is_finite, is_outlier
from cohortwise.operators.quantiles import BOX_EDGES, exact_quantiles, ranked_quantiles
from cohortwise.operators.skew import (
    MAX_COLLECTED_ROWS,
    join_summary,
    apply_by_group_size,
    repartition_by_keys,
)
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import GENE, LABEL, SAMPLE, STUDY

SAMPLE_GROUP = (STUDY, SAMPLE, LABEL)
_MEDIAN = "median_expression"
_OUTLIER_FLAGS = {"zero_fraction": "zero_outlier", _MEDIAN: "median_outlier"}


def finite_expression() -> Column:
    """Return the raw expression value if it is finite, otherwise null."""
    return when(is_finite(col("expression")), col("expression"))


def labeled_sample_rows(cohort: DataFrame) -> DataFrame:
    """Filter to rows with a non-null sample id and label."""
    return cohort.where(col(SAMPLE).isNotNull() & col(LABEL).isNotNull())


def summarize_samples(
    cohort: DataFrame,
    max_gathered: int = MAX_COLLECTED_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute each sample's distinct gene count, mean, exact median and fraction of zeros.

    Pass `sizes` with each SAMPLE_GROUP's `row_count` to avoid an extra scan of the cohort.
    """
    mean = avg("value").alias("mean_expression")
    zero_fraction = (count_if(col("value") == 0) / count("*")).alias("zero_fraction")

    def summarize_small_groups(df: DataFrame) -> DataFrame:
        samples = (
            repartition_by_keys(df, *SAMPLE_GROUP)
            .groupBy(*SAMPLE_GROUP)
            .agg(
                size(collect_set(GENE)).cast("bigint").alias("n_genes"),
                sort_array(collect_list("value")).alias("values"),
                mean,
                zero_fraction,
            )
        )
        return samples.withColumn(_MEDIAN, sorted_quantile(col("values"), 0.5)).drop(
            "values"
        )

    def summarize_large_groups(df: DataFrame) -> DataFrame:
        n_genes = count_distinct(GENE).alias("n_genes")
        stats = df.groupBy(*SAMPLE_GROUP).agg(n_genes, mean, zero_fraction)
        medians = ranked_quantiles(
            df.dropna(subset="value"), SAMPLE_GROUP, {_MEDIAN: 0.5}
        )
        return stats.join(medians, list(SAMPLE_GROUP), "left")

    value = finite_expression().alias("value")
    df = labeled_sample_rows(cohort).select(*SAMPLE_GROUP, GENE, value)
    summary = apply_by_group_size(
        df,
        SAMPLE_GROUP,
        summarize_small_groups,
        summarize_large_groups,
        max_gathered,
        sizes,
    )
    return summary.select(
        *SAMPLE_GROUP, "n_genes", "mean_expression", _MEDIAN, "zero_fraction"
    )


def flag_outlier_samples(summary: DataFrame) -> DataFrame:
    """Flag samples whose zero fraction or median lies outside their study's IQR fences."""
    samples = materialize(summary.select(*SAMPLE_GROUP, *_OUTLIER_FLAGS))
    measures = samples.unpivot(STUDY, list(_OUTLIER_FLAGS), "measure", "value")
    quartiles = exact_quantiles(measures, [STUDY, "measure"], col("value"), BOX_EDGES)
    study_quartiles = quartiles.groupBy(STUDY).agg(
        *(
            F.max(when(col("measure") == name, struct("q1", "q3"))).alias(f"{name}_box")
            for name in _OUTLIER_FLAGS
        )
    )

    def is_measure_outlier(name: str) -> Column:
        box = col(f"{name}_box")
        return coalesce(is_outlier(col(name), box["q1"], box["q3"]), lit(False))

    flags = (
        is_measure_outlier(name).alias(flag) for name, flag in _OUTLIER_FLAGS.items()
    )
    return join_summary(samples, study_quartiles, [STUDY]).select(
        *samples.columns, *flags
    )


def find_duplicate_cells(cohort: DataFrame) -> DataFrame:
    """Return duplicate (study, gene, sample) keys with their row counts and value statistics."""
    cell_keys = [STUDY, GENE, SAMPLE]
    return (
        cohort.where(col(GENE).isNotNull() & col(SAMPLE).isNotNull())
        .groupBy(*cell_keys, finite_expression().alias("value"))
        .agg(count("*").alias("copies"))
        .groupBy(*cell_keys)
        .agg(
            F.sum("copies").alias("row_count"),
            count("value").alias("distinct_values"),
            F.min("value").alias("min_expression"),
            F.max("value").alias("max_expression"),
        )
        .where(col("row_count") > 1)
    )
