"""Expressions for a sample's timepoint, response label and matrix column key."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, col, concat, when

from cohortwise.vocabulary import BASELINE, LABEL, LABELS


def normalize_timepoint(timepoint: Column, baseline_values: Column) -> Column:
    """Map study-specific baseline values to "baseline", leaving other values unchanged."""
    return when(array_contains(baseline_values, timepoint), BASELINE).otherwise(
        timepoint
    )


def sample_key(
    patient: Column, timepoint: Column, suffixes: Mapping[str, Column | str]
) -> Column:
    """Build a sample's matrix column header; null for a null patient or an unknown timepoint."""
    suffix = coalesce(
        *(when(timepoint == name, value) for name, value in suffixes.items())
    )
    return concat(patient, suffix)


def is_labeled() -> Column:
    """Check whether a row is labeled as a responder or non-responder."""
    return col(LABEL).isin(*LABELS)


def is_labeled_baseline() -> Column:
    """Check whether a row meets the cohort criteria: baseline timepoint and a valid label."""
    return (col("timepoint") == BASELINE) & is_labeled()
