"""Audits for values that ingestion would silently drop or duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from cohortwise.functions.numeric import is_number
from cohortwise.functions.samples import is_labeled
from cohortwise.operators.admission import is_accepted
from cohortwise.operators.sheets import melt, filter_numeric_cells
from cohortwise.operators.skew import join_summary
from cohortwise.vocabulary import BASELINE, LABEL, SAMPLE, SAMPLE_KEY, STUDY

_JOIN_KEYS = [STUDY, SAMPLE_KEY]


def orphan_columns(
    segments: DataFrame, sheet_rows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Find matrix columns with no matching metadata record, with total and numeric cell counts."""
    unmatched = join_summary(
        segments, metadata.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_anti"
    )
    return (
        melt(unmatched, sheet_rows)
        .groupBy(STUDY, "sheet_id", "column_no", SAMPLE_KEY)
        .agg(
            count("*").alias("cell_count"),
            count_if(is_number(col("cell_text"))).alias("value_count"),
        )
    )


def join_fanout(segments: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find duplicate join keys and count the extra rows they would add, without running the join."""
    cell_counts = segments.groupBy(*_JOIN_KEYS).agg(
        F.sum("cell_count").alias("cell_count")
    )
    return (
        metadata.where(col(SAMPLE_KEY).isNotNull())
        .groupBy(*_JOIN_KEYS)
        .agg(
            count("*").alias("record_count"),
            count_distinct(SAMPLE).alias("distinct_samples"),
            count_distinct(LABEL).alias("distinct_labels"),
        )
        .where(col("record_count") > 1)
        .join(cell_counts, _JOIN_KEYS, "left")
        .fillna({"cell_count": 0})
        .withColumn("extra_rows", col("cell_count") * (col("record_count") - 1))
    )


def unparseable_cells(cells: DataFrame) -> DataFrame:
    """Return each study's non-numeric cell values with their counts and first location."""
    first_cell = F.min(struct("sheet_id", "row_no", "column_no"))
    return (
        cells.where(~is_number(col("cell_text")))
        .groupBy(STUDY, "cell_text", "sheet_id", "column_no")
        .agg(count("*").alias("n"), F.min("row_no").alias("row_no"))
        .groupBy(STUDY, "cell_text")
        .agg(
            F.sum("n").alias("cell_count"),
            count("*").alias("column_count"),
            *(
                first_cell[name].alias(f"first_{name}")
                for name in ("sheet_id", "row_no", "column_no")
            ),
        )
    )


def exclusion_reasons(
    parsed: DataFrame, outcomes: DataFrame, segments: DataFrame, sheet_rows: DataFrame
) -> DataFrame:
    """Return each record's exclusion reason, or the number of cohort rows it contributes."""
    value_counts = (
        filter_numeric_cells(melt(segments, sheet_rows))
        .groupBy(*_JOIN_KEYS)
        .agg(count("*").alias("n_values"))
    )
    reason = (
        when(~is_accepted(), "study_rejected")
        .when(col("timepoint").isNull(), "no_timepoint")
        .when(col("timepoint") != BASELINE, "not_baseline")
        .when(col("response_raw").isNull(), "no_response")
        .when(col(LABEL).isNull() | ~is_labeled(), "unusable_response")
        .when(col("n_values").isNull(), "no_values")
        .otherwise("included")
    )
    cohort_row_count = when(col("reason") == "included", col("n_values")).otherwise(0)
    return (
        join_summary(
            join_summary(parsed, outcomes, [STUDY]), value_counts, _JOIN_KEYS, "left"
        )
        .withColumn("reason", reason)
        .select(
            "record_id", STUDY, SAMPLE, "reason", cohort_row_count.alias("cohort_rows")
        )
    )
