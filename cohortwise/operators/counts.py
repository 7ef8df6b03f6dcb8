"""Row, sample and gene counts for a cohort, and sample counts by label."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    struct,
    when,
    zeroifnull,
)

from cohortwise.operators.ordering import number_rows
from cohortwise.operators.skew import join_summary
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import GENE, LABEL, SAMPLE, STUDY

SIZE_COLUMNS = ("baseline_rows", "baseline_samples", "baseline_genes")


def marginal_counts(
    cells: DataFrame, sample_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate long-format rows by (study, gene) and by (study, `sample_cols`) in one pass.

    `is_sample` identifies the grouping set; both include `row_count` and `extra_aggs`.
    """
    return cells.groupingSets(
        [[STUDY, *sample_cols], [STUDY, GENE]], STUDY, *sample_cols, GENE
    ).agg(
        (grouping(GENE) == 1).alias("is_sample"),
        count("*").alias("row_count"),
        *extra_aggs
    )


def size_count_inputs(cohort: DataFrame) -> DataFrame:
    """Return the input rows from which `aggregate_counts` computes a cohort's SIZE_COLUMNS."""
    return _size_count_inputs(marginal_counts(cohort, [SAMPLE]))


def _size_count_inputs(totals: DataFrame) -> DataFrame:
    row_count = when(col("is_sample"), col("row_count"))
    return totals.select(STUDY, row_count, SAMPLE, GENE).toDF(STUDY, *SIZE_COLUMNS)


def aggregate_counts(*dfs: DataFrame, by: Sequence[str] = (STUDY,)) -> DataFrame:
    """Union the DataFrames, then sum numeric columns and count distinct values in string columns.

    Uses one aggregation and no joins. A study missing from an input gets 0 for that input's counts.
    Distinct counts shuffle on the id itself, so large studies do not cause skew.
    """
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    totals = (
        (count_distinct(name) if dtype == "string" else zeroifnull(F.sum(name))).alias(
            name
        )
        for name, dtype in combined.drop(STUDY).dtypes
    )
    return combined.groupBy(*by).agg(*totals)


def summarize_cohort(cohort: DataFrame) -> DataFrame:
    """Count rows, distinct samples and distinct genes per study, plus a grand total (null study)."""
    return overview_of_margins(marginal_counts(cohort, [SAMPLE]))


def overview_of_margins(totals: DataFrame) -> DataFrame:
    """Build the `summarize_cohort` result from precomputed `marginal_counts`."""
    inputs = _size_count_inputs(totals)
    return aggregate_counts(inputs).unionByName(
        aggregate_counts(inputs, by=()), allowMissingColumns=True
    )


def sample_labels(cohort: DataFrame) -> DataFrame:
    """Return the distinct (sample, label) pairs for each study."""
    return cohort.select(STUDY, SAMPLE, LABEL).distinct()


def samples_per_label(cohort: DataFrame) -> DataFrame:
    """Count distinct samples per study and label. Null labels form their own group."""
    return (
        sample_labels(cohort)
        .groupBy(STUDY, LABEL)
        .agg(count("*").alias("sample_count"))
    )


def report_order() -> list[Column]:
    """Return the sort order for samples in reports: non-responders first, unlabeled last."""
    return [col(LABEL).asc_nulls_last(), col(SAMPLE).asc()]


def build_manifest(cohort: DataFrame) -> DataFrame:
    """Number each study's samples in report order, flagging label conflicts across the cohort."""
    samples = materialize(sample_labels(cohort.where(col(SAMPLE).isNotNull())))
    label = struct(LABEL)
    conflicts = samples.groupBy(SAMPLE).agg(
        (F.min(label) != F.max(label)).alias("has_conflict")
    )
    flagged = join_summary(samples, conflicts, [SAMPLE])
    numbered = number_rows(flagged, [STUDY], report_order(), "sample_no")
    return numbered.select(STUDY, "sample_no", SAMPLE, LABEL, "has_conflict")
