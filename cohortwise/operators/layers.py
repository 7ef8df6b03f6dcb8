"""Model layers built on a stored cohort: staging, log expression, group statistics and the mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    stddev_samp,
    substring,
    when,
)

from cohortwise.functions.numeric import has_finite_log, is_present, log2p1
from cohortwise.functions.samples import is_labeled_baseline
from cohortwise.operators.skew import repartition_by_keys
from cohortwise.vocabulary import (
    GENE,
    LABEL,
    LABELS,
    LOG,
    NON_RESPONDER,
    RESPONDER,
    SAMPLE,
    STUDY,
)

MART_COLUMNS = (STUDY, GENE, "responder_mean", "non_responder_mean", "abs_mean_diff")
CURATED_COLUMNS = (GENE, SAMPLE, LOG, LABEL, STUDY)
_STAGED_TYPES = {
    GENE: "string",
    SAMPLE: "string",
    "expression": "double",
    LABEL: "string",
    "timepoint": "string",
    STUDY: "string",
}


def stage_cohort(cohort: DataFrame) -> DataFrame:
    """Cast to the staging schema and drop rows missing a gene, sample or expression value."""
    source_types = dict(cohort.dtypes)
    typed = cohort.select(
        *(
            name if source_types[name] == dtype else col(name).cast(dtype)
            for name, dtype in _STAGED_TYPES.items()
        )
    )
    return typed.where(_has_ids() & is_present(col("expression")))


def with_log(df: DataFrame) -> DataFrame:
    """Add the `log2_expression` column."""
    return df.withColumn(LOG, log2p1(col("expression")))


def log_layer(staged: DataFrame) -> DataFrame:
    """Log-transform labeled baseline rows, keeping null results for the data tests to report."""
    return with_log(staged.where(is_labeled_baseline())).select(
        GENE, SAMPLE, "expression", LOG, LABEL, "timepoint", STUDY
    )


def filter_finite_log(df: DataFrame) -> DataFrame:
    """Keep rows with a study and a finite log expression, using Parquet predicate pushdown."""
    return df.where(col(STUDY).isNotNull() & has_finite_log(col("expression")))


def curate(log_rows: DataFrame) -> DataFrame:
    """Select the analysis columns from the log layer, keeping rows with a finite log expression."""
    return filter_finite_log(log_rows).select(*CURATED_COLUMNS)


def curated_logs(cohort: DataFrame) -> DataFrame:
    """Stage, log-transform and curate a cohort."""
    return curate(log_layer(stage_cohort(cohort)))


def curated_logs_with_load_time(cohort: DataFrame) -> DataFrame:
    """Return the same rows as `curated_logs`, including the `loaded_at` column."""
    valid_rows = filter_finite_log(cohort).where(_has_ids() & is_labeled_baseline())
    return with_log(valid_rows).select(*CURATED_COLUMNS, "loaded_at")


def pool_studies(df: DataFrame) -> DataFrame:
    """Pool all studies into one by setting the accession to an empty string.

    The empty string is derived from the column because Spark would constant-fold a literal,
    turning joins by study into nested loop joins and top-k windows into global windows.
    """
    return df.withColumn(STUDY, substring(STUDY, 1, 0))


def group_stats(log_rows: DataFrame) -> DataFrame:
    """Compute distinct sample count, log mean and sample stddev per study, gene and label."""
    grouped = repartition_by_keys(log_rows, STUDY, GENE).groupBy(STUDY, GENE, LABEL)
    return grouped.agg(
        count_distinct(SAMPLE).alias("sample_count"),
        avg(LOG).alias("mean_log2_expression"),
        stddev_samp(LOG).alias("std_log2_expression"),
    )


def when_label(label: str, column: str) -> Column:
    """Return the column's value for rows with the given label, and null otherwise."""
    return when(col(LABEL) == label, col(column))


def group_means(log_rows: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Compute per-label row counts, log means and their `gap` for genes with both labels.

    A single partial aggregation with conditional means avoids a self-join of the group statistics
    and also supports streaming. `extra_aggs` adds further aggregates per study and gene.
    """
    row_counts = (
        count_if(col(LABEL) == label).alias(f"{label}_rows") for label in LABELS
    )
    means = (avg(when_label(label, LOG)).alias(f"{label}_mean") for label in LABELS)
    gap = col(f"{RESPONDER}_mean") - col(f"{NON_RESPONDER}_mean")
    return (
        log_rows.groupBy(STUDY, GENE)
        .agg(*row_counts, *means, *extra_aggs)
        .where((col(f"{RESPONDER}_rows") > 0) & (col(f"{NON_RESPONDER}_rows") > 0))
        .withColumns({"gap": gap, "abs_mean_diff": F.abs(gap)})
    )


def differential_mart(log_rows: DataFrame) -> DataFrame:
    """Compute both labels' mean log expression and their absolute difference per study and gene."""
    return group_means(log_rows).select(*MART_COLUMNS)


def _has_ids() -> Column:
    return col(GENE).isNotNull() & col(SAMPLE).isNotNull()
