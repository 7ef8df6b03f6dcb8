"""Single-pass approximate aggregations for very large datasets. Only fixed-size sketches shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from cohortwise.operators.profiles import (
    SAMPLE_GROUP,
    finite_expression,
    labeled_sample_rows,
)
from cohortwise.operators.quantiles import QUARTILES
from cohortwise.vocabulary import GENE, LABEL, LOG, SAMPLE, STUDY

# 2^14 HyperLogLog buckets give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_BITS = 14
# The relative rank error of an approximate quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def estimate_sample_summary(cohort: DataFrame) -> DataFrame:
    """Summarize each sample: exact finite-value count and mean, approximate median and gene count."""
    value = finite_expression()
    return (
        labeled_sample_rows(cohort)
        .groupBy(*SAMPLE_GROUP)
        .agg(
            count(value).alias("n_values"),
            avg(value).alias("mean_expression"),
            percentile_approx(value, 0.5, QUANTILE_ACCURACY).alias("approx_median"),
            hll_sketch_estimate(_distinct_sketch(GENE)).alias("approx_genes"),
        )
    )


def estimate_gene_quartiles(log_df: DataFrame) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles per gene and label across studies."""
    gene_stats = log_df.groupBy(GENE, LABEL).agg(
        count("*").alias("n"),
        F.min(LOG).alias("min_log"),
        percentile_approx(LOG, list(QUARTILES.values()), QUANTILE_ACCURACY).alias(
            "quartiles"
        ),
        F.max(LOG).alias("max_log"),
    )
    quartiles = (
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return gene_stats.select(GENE, LABEL, "n", "min_log", *quartiles, "max_log")


def estimate_sizes(cohort: DataFrame) -> DataFrame:
    """Estimate distinct sample, gene and cell counts per study and overall.

    The overall row has a null study. It merges the per-study sketches to avoid a second pass.
    """
    sketch_columns = {
        "approx_samples": [SAMPLE],
        "approx_genes": [GENE],
        "approx_cells": [SAMPLE, GENE],
    }
    per_study = cohort.groupBy(STUDY).agg(
        count("*").alias("row_count"),
        *(
            _distinct_sketch(*columns).alias(name)
            for name, columns in sketch_columns.items()
        ),
    )
    overall = per_study.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    sketches = per_study.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_columns}
    )


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch of null-free column combinations, hashed first so empty ids count."""
    all_not_null = lit(True)
    for name in columns:
        all_not_null &= col(name).isNotNull()
    return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), HLL_BITS)
