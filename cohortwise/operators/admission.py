"""Validation checks a study must pass before any of its data is written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from cohortwise.operators.skew import join_summary
from cohortwise.vocabulary import BASELINE, ON_TREATMENT, SAMPLE, SAMPLE_KEY, STUDY

ACCEPTED = "accepted"


class RejectedStudies(Exception):
    """Raised when a study fails validation and the caller requires all studies to pass."""


def check_keys(metadata: DataFrame, matrix_keys: DataFrame) -> DataFrame:
    """Flag records as `unmatched` if their timepoint requires a key missing from `matrix_keys`.

    `matrix_keys` holds matrix columns or long-format rows. A record with no patient label is also
    unmatched. A record with an unknown timepoint has no key but is not flagged.
    """
    available_keys = (
        matrix_keys.select(STUDY, SAMPLE_KEY)
        .distinct()
        .withColumn("offered", lit(True))
    )
    requires_key = col("timepoint").isNotNull() & col("timepoint").isin(
        BASELINE, ON_TREATMENT
    )
    return join_summary(metadata, available_keys, [STUDY, SAMPLE_KEY], "left").select(
        *metadata.columns, (requires_key & col("offered").isNull()).alias("unmatched")
    )


def unmatched_records(checked: DataFrame) -> DataFrame:
    """Return the unmatched records, which cause their study to be rejected."""
    return checked.where("unmatched").select(STUDY, "record_id", SAMPLE, SAMPLE_KEY)


def key_report(checked: DataFrame) -> DataFrame:
    """Count each study's records with a null key (warning) or no matching matrix column (error)."""
    severity = (
        when(col("unmatched_count") > 0, "error")
        .when(col("none_key_count") > 0, "warning")
        .otherwise("ok")
    )
    counts = checked.groupBy(STUDY).agg(
        count_if(col(SAMPLE_KEY).isNull()).alias("none_key_count"),
        count(SAMPLE_KEY).alias("valid_key_count"),
        count_if("unmatched").alias("unmatched_count"),
    )
    return counts.withColumn("severity", severity)


def validate_studies(
    studies: DataFrame, registry: DataFrame, checked: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Return one row per study with its `outcome`: "accepted", or the first failed check.

    `studies` lists every study at least once, with `has_series` true if its metadata could be
    read, and `sheets` holds the expression sheets. Failures are returned rather than raised, so
    that one invalid study does not block the others.
    """
    matrices = sheets.select(
        STUDY,
        lit(True).alias("has_matrix"),
        (col("gene_column_no") == 0).alias("lacks_genes"),
    )
    registered = registry.select(
        col("accession").alias(STUDY), lit(True).alias("registered")
    )
    flags = studies.select(STUDY, "has_series", lit(True).alias("submitted"))
    for df in (
        registered,
        checked.select(STUDY, "has_id_field", "unmatched"),
        matrices,
    ):
        flags = flags.unionByName(df, allowMissingColumns=True)

    def any_true(flag_col: str) -> Column:
        return count_if(flag_col) > 0

    outcome = (
        when(~any_true("registered"), "unknown_study")
        .when(~any_true("has_series"), "no_series")
        .when(~any_true("has_id_field"), "no_sample_id_field")
        .when(~any_true("has_matrix"), "no_matrix")
        .when(any_true("lacks_genes"), "no_gene_column")
        .when(any_true("unmatched"), "unmatched_key")
        .otherwise(ACCEPTED)
    )
    outcomes = flags.groupBy(STUDY).agg(
        outcome.alias("outcome"), any_true("submitted").alias("seen")
    )
    return outcomes.where("seen").drop("seen")


def is_accepted() -> Column:
    """Return a predicate for the `validate_studies` rows that passed every check."""
    return col("outcome") == ACCEPTED


def require_accepted(outcomes: DataFrame) -> None:
    """Raise RejectedStudies, with study counts per reason, if any study was rejected."""
    if failures := sorted(
        outcomes.where(~is_accepted()).groupBy("outcome").count().collect()
    ):
        raise RejectedStudies(
            "Rejected: " + ", ".join(f"{n} {reason}" for reason, n in failures)
        )
